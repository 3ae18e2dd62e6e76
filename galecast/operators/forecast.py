"""Forecasting next week's price spikes.

A feature row's own label tells of a change that its features already hold.  A
forecaster learns the label of the series' next row instead, so each series'
newest row has no label yet and is the one to score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.operators.dedup import keep_first
from galecast.operators.features import FEATURE_COLUMNS, STORM_FEATURES, next_week_label
from galecast.operators.ml import complete_cases
from galecast.operators.ordered import with_global_position

#: Inputs whose part in a forecast is measured, with the features that each stands for.
INPUTS = {**{c: [c] for c in FEATURE_COLUMNS}, "all_storm_features": STORM_FEATURES}


def forecast_rows(gold: DataFrame) -> DataFrame:
    """Complete feature rows whose ``label`` is that of the series' next row, where there is one."""
    return complete_cases(next_week_label(gold)).where(F.col("next_label").isNotNull()).drop("label").withColumnRenamed("next_label", "label")


def newest_rows(gold: DataFrame) -> DataFrame:
    """Each series' newest feature row, unless one of its features is missing."""
    newest = keep_first(gold, ["series"], [F.desc("period")])
    for c in FEATURE_COLUMNS:
        newest = newest.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    return newest


def weekly_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds cut between weeks, so that no week is in both train and test.

    With ``f`` the number of distinct weeks div (k + 1), fold i trains on the
    first f(i + 1) weeks and tests on the next f; leftover weeks are unused.
    Folds whose test rows hold fewer than two label values are left out.
    Returns the input columns with ``fold`` and ``role``.
    """
    # one row per calendar week, so the unpartitioned window stays small
    weeks = rows.groupBy("week").agg(F.collect_set("label").alias("labels"))
    everything = Window.orderBy("week")
    size = F.floor(F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))) / (k + 1))
    numbered = weeks.withColumns({"number": F.row_number().over(everything) - 1, "size": size}).where(
        F.col("number") < F.col("size") * (k + 1))
    slice_no = F.floor(F.col("number") / F.col("size")).cast("int")
    # a week is tested in the fold before its slice and trains all later ones
    roles = numbered.withColumn("slice", slice_no).select(
        "week", "labels", "slice", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")).where("slice <= fold + 1")
    roles = roles.withColumn("role", F.when(F.col("slice") == F.col("fold") + 1, "test").otherwise("train"))
    tested = F.array_distinct(F.flatten(F.collect_set(F.when(F.col("role") == "test", F.col("labels"))).over(Window.partitionBy("fold"))))
    usable = roles.withColumn("tested", tested).where(F.size("tested") > 1).select("week", "fold", "role")
    return rows.join(usable, "week")


def shuffled_inputs(rows: DataFrame, repeats: int, seed: int) -> DataFrame:
    """The rows once for each of INPUTS and ``repeat``, with that input's values dealt anew among all rows.

    Each row gives its values to one other, and features of one input stay
    together.  Both orders of a repeat hold the same number of rows, so giver
    and receiver meet by position.  One order serves all inputs of a repeat.
    """
    base = rows.select("series", "period", "label", *[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    repeated = base.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    keys = [F.col(c) for c in ("repeat", "series", "period")]
    receivers = with_global_position(repeated, keys)
    givers = with_global_position(repeated, [keys[0], F.xxhash64(F.lit(seed), *keys), *keys[1:]])
    met = receivers.join(givers.select("_pos", F.struct(*FEATURE_COLUMNS).alias("given")), "_pos")
    versions = [F.struct(F.lit(name).alias("input"), *[(F.col(f"given.{c}") if c in changed else F.col(c)).alias(c) for c in FEATURE_COLUMNS])
                for name, changed in INPUTS.items()]
    return met.select("repeat", "label", F.inline(F.array(*versions)))
