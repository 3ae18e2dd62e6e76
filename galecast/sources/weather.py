"""Current-weather responses joined to their forecast site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.casts import json_document

_BODY_SCHEMA = ("current STRUCT<time: STRING, weather_code: STRING, is_day: STRING, temperature_2m: STRING>, "
                "daily STRUCT<sunrise: ARRAY<STRING>, sunset: ARRAY<STRING>>")


def _local_time(text):
    # Local wall-clock text read without a zone: parse in the (UTC) session
    # zone and keep the wall clock as TIMESTAMP_NTZ.
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")


def weather_rows(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per payload with its site and current fields.

    ``ok`` = the body is a JSON object.  When ok: weather_code (0 if absent),
    is_day (1 if absent), temperature_c, local_time, sunrise and sunset (first
    element, null if absent or empty); all null otherwise.
    """
    whole = json_document(F.col("body"))
    body = F.from_json(whole, _BODY_SCHEMA)
    p = payloads.withColumns({"_j": body, "ok": F.json_object_keys(whole).isNotNull(),
                              "_site_key": F.lower("site_name")})
    s = sites.select(F.lower("site_name").alias("_site_key"), F.col("site_name").alias("_site_name"),
                     "region", "utc_offset_min")
    j = p.join(s, "_site_key", "left")

    def when_ok(c):
        return F.when(F.col("ok"), c)

    return j.select(
        F.col("payload_id").cast("bigint"), F.col("_site_name").alias("site_name"), "region",
        F.col("utc_offset_min").cast("int"), "observed_at", "ok",
        when_ok(F.coalesce(F.col("_j.current.weather_code").try_cast("int"), F.lit(0))).alias("weather_code"),
        when_ok(F.coalesce(F.col("_j.current.is_day").try_cast("int"), F.lit(1))).alias("is_day"),
        when_ok(F.col("_j.current.temperature_2m").try_cast("double")).alias("temperature_c"),
        when_ok(_local_time(F.col("_j.current.time"))).alias("local_time"),
        when_ok(_local_time(F.get(F.col("_j.daily.sunrise"), 0))).alias("sunrise"),
        when_ok(_local_time(F.get(F.col("_j.daily.sunset"), 0))).alias("sunset"),
    )
