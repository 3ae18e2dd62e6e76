"""Facility list: landed as raw rows stamped with source and load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SOURCE = "facility_list"


def facility_rows(facilities: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Raw facility rows, unvalidated; ``ingested_at`` is the load time."""
    return facilities.select(
        "refinery_id", "name", "state",
        F.col("lat").cast("float"), F.col("lon").cast("float"), F.col("capacity_bpd").cast("float"),
        F.lit(source).alias("source"), F.col("loaded_at").alias("ingested_at"))
