"""Weekly price responses: one bronze row per reported period.

Bodies are parsed with ``from_json`` (permissive: unreadable bodies give a
null struct and so no rows).  The series and region come from the request,
not the body; the grade comes from the series catalog, a small dimension
that the planner broadcasts on its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.functions.casts import as_date, as_decimal_double, is_decimal_text, json_document

_BODY_SCHEMA = "response STRUCT<data: ARRAY<STRUCT<period: STRING, value: STRING>>>"


def elements(payloads: DataFrame) -> DataFrame:
    """Every ``response.data`` element of readable bodies, value still text.

    Adds ``period`` and ``value`` (JSON null -> null) to the payload columns.
    """
    parsed = payloads.withColumn("_j", F.from_json(json_document(F.col("body")), _BODY_SCHEMA))
    return (parsed.select("*", F.explode(F.col("_j.response.data")).alias("_e"))
            .withColumns({"period": F.col("_e.period"), "value": F.col("_e.value")})
            .drop("_j", "_e"))


def price_rows(payloads: DataFrame, series: DataFrame) -> DataFrame:
    """Bronze price rows: elements with a decimal value, tagged from the request.

    Columns: payload_id, period, series, region, grade (null when the series
    is not in the catalog), price_usd, source_url, ingested_at (= fetched_at).
    Zero and negative prices are kept for the cleaning step.
    """
    els = elements(payloads).where(is_decimal_text(F.col("value")))
    catalog = series.select(F.col("series_id").alias("_sid"), F.col("grade"))
    tagged = els.join(catalog, els["series_id"] == catalog["_sid"], "left")
    return tagged.select(
        F.col("payload_id").cast("bigint").alias("payload_id"), "period",
        F.col("series_id").alias("series"), "region", "grade",
        as_decimal_double(F.col("value")).alias("price_usd"), "source_url",
        F.col("fetched_at").alias("ingested_at"))


def dropped_values(payloads: DataFrame) -> DataFrame:
    """Elements dropped as missing values: JSON null or non-numeric text."""
    els = elements(payloads)
    reason = F.when(F.col("value").isNull(), "null_value").when(~is_decimal_text(F.col("value")), "not_numeric")
    return (els.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit("price").alias("source"),
                    F.concat_ws(":", F.col("payload_id").cast("string"), F.coalesce(F.col("period"), F.lit(""))).alias("ref"),
                    "reason"))


def recent_periods(payloads: DataFrame, n: int = 104) -> DataFrame:
    """Newest ``n`` distinct periods of each series, whatever their value.

    Counted before missing values are dropped, as a poll of ``n`` weeks
    returns them.  Columns: series, period (date), rank (1 = newest).
    """
    per = (elements(payloads)
           .select(F.col("series_id").alias("series"), as_date(F.col("period")).alias("period"))
           .where(F.col("period").isNotNull()).distinct())
    w = Window.partitionBy("series").orderBy(F.desc("period"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
