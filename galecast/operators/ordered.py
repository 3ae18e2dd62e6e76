"""Positions in one global order without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead rows are range-partitioned on the order (sampling balances the
ranges, so hot values spread over tasks), sorted within each partition, and
numbered there; a per-partition row count (one small row per partition)
gives each partition its offset.

The range-partitioned rows are checkpointed before they are read twice (for
the counts and for the rows).  Each execution of a range exchange samples
its input anew, and when an input partition is larger than the sample
budget the re-sample is seeded by the id of the RDD, so two executions can
draw different range bounds and put rows in different partitions.  The
checkpoint fixes one assignment, and being written to the cluster's
checkpoint folder it also survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galecast.session import shared_dir

DELETE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fixed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that every reader sees the same rows in the same
    partitions (see the module note on range exchanges).

    Shuffle files of the plan behind it go at once: its rows are read from the
    checkpoint from here on, and long jobs would otherwise fill the disks.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(DELETE_SHUFFLE_FILES, "false")
    spark.conf.set(DELETE_SHUFFLE_FILES, "true")
    try:
        # a plan takes over the setting when it is made, hence the select
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(DELETE_SHUFFLE_FILES, before)


def with_global_position(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None,
                         name: str = "_pos") -> DataFrame:
    """Adds ``name``: the 0-based position of each row in ``order``.

    ``order`` must be total (end it with a unique column) so positions do not
    depend on the partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the row index within the partition in the lower 33 bits.
    ranged = fixed(ranged.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window over at most n rows.
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off"))


def with_previous(df: DataFrame, order: Sequence[Column], cols: Sequence[str], prefix: str = "prev_",
                  num_partitions: int | None = None) -> DataFrame:
    """Adds ``prefix + c`` for each of ``cols``: the value on the previous row
    in the global ``order`` (null on the first row), by an equi-join of
    positions instead of a global ``lag``."""
    pos = with_global_position(df, order, num_partitions)
    prev = pos.select((F.col("_pos") + 1).alias("_pos"), *[F.col(c).alias(prefix + c) for c in cols])
    return pos.join(prev, "_pos", "left")


def with_running_sum(df: DataFrame, group: Sequence[str], order: str, value: str, name: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over this and all earlier rows of the group in ``order``.

    Rows need a distinct ``order`` within their group, and groups no nulls.
    One large group is spread over tasks.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = fixed(df.repartitionByRange(n, *group, order).withColumn("_pid", F.spark_partition_id()))
    within = Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid", *group).agg(F.sum(value).alias("_total"))
               .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total"))
    return (ranged.withColumn(name, F.sum(value).over(within)).join(offsets, ["_pid", *group])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_pid", "_before"))
