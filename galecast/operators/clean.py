"""Silver layer: typed, validated and deduplicated rows.

Validation runs before deduplication so a malformed duplicate can never
displace a good row, and each dedup keeps the newest row under a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.casts import as_date, as_int
from galecast.functions.geo import compass_to_degrees
from galecast.functions.timefmt import compact_timestamp, feed_timestamp
from galecast.operators.dedup import keep_first

STORM_POINT_COLUMNS = ["storm_id", "storm_name", "status", "pub_date", "lat", "lon", "wind_speed_kt"]


# Of several advisories of one storm and time, the one with the greatest values here stays.
ADVISORY_ORDER = ["ingested_at", "feed_id", "wind_speed_kt", "lat", "lon", "status", "storm_name"]


def typed_advisories(raw: DataFrame) -> DataFrame:
    """Raw advisory rows with a non-empty storm id and a readable RSS date:
    compass coordinates signed, wind as int."""
    typed = raw.where(F.col("storm_id").isNotNull() & (F.col("storm_id") != "")).select(
        "storm_id", "storm_name", "status",
        feed_timestamp(F.col("pub_date")).alias("pub_date"),
        compass_to_degrees(F.col("lat"), "S").alias("lat"),
        compass_to_degrees(F.col("lon"), "W").alias("lon"),
        as_int(F.col("wind_speed_kt")).alias("wind_speed_kt"),
        "ingested_at", F.col("feed_id").cast("bigint"))
    return typed.where(F.col("pub_date").isNotNull())


def clean_advisories(raw: DataFrame) -> DataFrame:
    """One typed row per (storm_id, pub_date): the newest ingested_at wins, then the higher feed_id."""
    return keep_first(typed_advisories(raw), ["storm_id", "pub_date"], [F.desc(c) for c in ADVISORY_ORDER])


def clean_best_track(raw: DataFrame) -> DataFrame:
    """One row per (storm_id, pub_date) of raw history rows; the greatest
    (file_name, line_no) wins.  Dates back to 1851 are valid."""
    typed = raw.select(
        "storm_id", "storm_name", "status",
        compact_timestamp(F.col("pub_date")).alias("pub_date"),
        compass_to_degrees(F.col("lat"), "S").alias("lat"),
        compass_to_degrees(F.col("lon"), "W").alias("lon"),
        as_int(F.col("wind_speed_kt")).alias("wind_speed_kt"),
        "file_name", F.col("line_no").cast("bigint"))
    typed = typed.where(F.col("pub_date").isNotNull())
    return keep_first(typed, ["storm_id", "pub_date"], [F.desc("file_name"), F.desc("line_no")])


def clean_prices(raw: DataFrame) -> DataFrame:
    """One row per (series, period): a valid date and a price above 0 (not
    NaN); the newest ingested_at wins, then the higher payload_id."""
    typed = raw.select(
        "series", as_date(F.col("period")).alias("period"), "region", "grade", "price_usd",
        "source_url", "ingested_at", F.col("payload_id").cast("bigint"))
    typed = typed.where(F.col("period").isNotNull() & (F.col("price_usd") > 0) & ~F.isnan("price_usd"))
    order = [F.desc("ingested_at"), F.desc("payload_id"), F.desc("price_usd")]
    return keep_first(typed, ["series", "period"], order)


def clean_facilities(raw: DataFrame, loaded_col: str = "ingested_at") -> DataFrame:
    """One current row per facility with capacity above 0.

    Invalid capacities are dropped first; then the newest load wins, ties to
    the larger capacity, then the smaller name.  Coordinates and capacity are
    widened to double; null coordinates are kept.
    """
    cap = F.col("capacity_bpd")
    typed = raw.where(cap.isNotNull() & ~F.isnan(cap) & (cap > 0)).select(
        "refinery_id", "name", "state",
        F.col("lat").cast("double"), F.col("lon").cast("double"), cap.cast("double").alias("capacity_bpd"),
        F.col(loaded_col).alias("loaded_at"))
    order = [F.desc("loaded_at"), F.desc("capacity_bpd"), F.asc_nulls_last("name"), F.asc("state"),
             F.asc("lat"), F.asc("lon")]
    return keep_first(typed, ["refinery_id"], order)


def union_live_history(live: DataFrame, history: DataFrame | None) -> DataFrame:
    """Live and historical storm points by column name; live wins per
    (storm_id, pub_date).  Without history the result is the live rows."""
    live_pts = live.select(*STORM_POINT_COLUMNS).withColumn("source", F.lit("live"))
    if history is None:
        return live_pts
    hist_pts = history.select(*STORM_POINT_COLUMNS).withColumn("source", F.lit("history"))
    both = live_pts.unionByName(hist_pts, allowMissingColumns=True)
    return keep_first(both, ["storm_id", "pub_date"], [F.desc("source")])
