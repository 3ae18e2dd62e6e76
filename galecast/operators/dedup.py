"""Keeping one row per key.

``keep_first`` ranks rows within each key with ``row_number`` and keeps rank
1.  Spark plans this with a partial ``WindowGroupLimit`` before the shuffle,
so each map task sends at most one row per key: a hot key with millions of
repeats costs no more shuffle than a cold one.  The ordering must be total
(callers end it with a unique column) so the kept row never depends on the
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def null_safe_key(df: DataFrame, cols: Sequence[str], name: str = "_key") -> DataFrame:
    """A struct of ``cols``; as a grouping key, null equals null."""
    return df.withColumn(name, F.struct(*[F.col(c) for c in cols]))
