"""Readers of the landed input tables and the bronze schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType, TimestampType


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed input table (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Raw advisory table: every parsed field stays text; only the feed id and the
# fetch time are typed.
RAW_ADVISORY_SCHEMA = StructType(
    [StructField("feed_id", LongType())]
    + _text("storm_id", "storm_name", "status", "pub_date", "lat", "lon", "wind_speed_kt", "raw_xml")
    + [StructField("ingested_at", TimestampType())])

RAW_HISTORY_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType())]
    + _text("storm_id", "storm_name", "status", "pub_date", "lat", "lon", "wind_speed_kt")
    + [StructField("ingested_at", TimestampType())])

RAW_PRICE_SCHEMA = StructType(
    [StructField("payload_id", LongType())]
    + _text("period", "series", "region", "grade")
    + [StructField("price_usd", DoubleType()), StructField("source_url", StringType()),
       StructField("ingested_at", TimestampType())])

RAW_FACILITY_SCHEMA = StructType(
    _text("refinery_id", "name", "state")
    + [StructField("lat", FloatType()), StructField("lon", FloatType()), StructField("capacity_bpd", FloatType()),
       StructField("source", StringType()), StructField("ingested_at", TimestampType())])

FEED_REJECT_SCHEMA = StructType([
    StructField("feed_id", LongType()), StructField("feed_name", StringType()),
    StructField("fetched_at", TimestampType()), StructField("reason", StringType())])


_SIMPLE_TYPES = {"string": StringType(), "double": DoubleType(), "float": FloatType(), "bigint": LongType(),
                 "timestamp": TimestampType()}


def flat_schema(columns: str) -> StructType:
    """Schema of flat columns written ``name type, name type`` (simple types)."""
    from pyspark.sql.types import BooleanType, DateType, IntegerType
    types = {**_SIMPLE_TYPES, "int": IntegerType(), "date": DateType(), "boolean": BooleanType()}
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, types[type_name]))
    return StructType(fields)
