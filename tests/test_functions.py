"""Column functions on small rows built here, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from galecast.functions import casts, geo, text, timefmt, weather


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("value,want", [
    ("Thu, 27 Aug 2020 06:00:00 GMT", dt.datetime(2020, 8, 27, 6)),
    ("27 Aug 2020 06:00:00 GMT", dt.datetime(2020, 8, 27, 6)),
    ("Mon, 7 Sep 2020 18:00:00 GMT", dt.datetime(2020, 9, 7, 18)),
    ("Xyz, 27 Aug 2020 06:00:00 GMT", dt.datetime(2020, 8, 27, 6)),
    ("2020-08-27T06:00:00Z", None), ("", None), ("Thu, 31 Feb 2020 06:00:00 GMT", None),
    ("Thu, 27 Foo 2020 06:00:00 GMT", None), (None, None)])
def test_feed_timestamp(spark, value, want):
    assert one(spark, timefmt.feed_timestamp, value) == want


@pytest.mark.parametrize("value,want", [
    ("20200824 0600", dt.datetime(2020, 8, 24, 6)), ("18511019 0000", dt.datetime(1851, 10, 19)),
    ("20200824 2400", None), ("20200824 0660", None), ("20200824 12000", None), ("2020082 0600", None)])
def test_compact_timestamp(spark, value, want):
    assert one(spark, timefmt.compact_timestamp, value) == want


@pytest.mark.parametrize("value,want", [("0", "0000"), ("600", "0600"), ("1200", "1200"), ("12000", "12000")])
def test_pad_time(spark, value, want):
    assert one(spark, timefmt.pad_time_field, value) == want


@pytest.mark.parametrize("value,want", [
    ("Hurricane Tessa Advisory 12", "TESSA"), ("Tropical Storm Ana Public Advisory 3", "PUBLIC"),
    ("Advisory 3 for Storm Nine", ""), ("No advisory word", "NO"), ("No storms today", ""), ("", ""), (None, ""),
    ("cyclone  ana\tadvisory", "ANA"), ("Straße Advisory 1", "STRASSE")])
def test_storm_name(spark, value, want):
    assert one(spark, text.storm_name_from_title, value) == want


@pytest.mark.parametrize("value,letter,want", [
    ("29.8N", "S", 29.8), ("29.8S", "S", -29.8), ("93.3W", "W", -93.3), ("93.3E", "W", 93.3),
    (" -85.0", "W", -85.0), ("85.0w", "W", 85.0), ("N/A", "S", None), ("1.2.3N", "S", None), ("", "S", None)])
def test_compass(spark, value, letter, want):
    assert one(spark, lambda c: geo.compass_to_degrees(c, letter), value) == want


@pytest.mark.parametrize("value,i,d,date", [
    (" 42 ", 42, 42.0, None), ("-7", -7, -7.0, None), ("2.5", None, 2.5, None), ("1e3", None, 1000.0, None),
    ("99999999999", None, 99999999999.0, None), ("2020-02-30", None, None, None),
    ("2020-02-28", None, None, dt.date(2020, 2, 28)), ("N/A", None, None, None), ("", None, None, None)])
def test_lenient_casts(spark, value, i, d, date):
    assert one(spark, casts.as_int, value) == i
    assert one(spark, casts.as_double, value) == d
    assert one(spark, casts.as_date, value) == date


def test_haversine_laws(spark):
    rows = [(10.0, 20.0, -30.0, 170.0), (45.0, -179.5, 45.0, 179.5), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
                    geo.haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y"),
                    geo.haversine_km(F.col("a"), F.col("b") + 360, F.col("c"), F.col("d")).alias("z")).collect()
    for r in out[:3]:
        assert math.isclose(r.x, r.y) and math.isclose(r.x, r.z, rel_tol=1e-9) and r.x <= 6371 * math.pi + 1e-6
    assert out[1].x < 80
    assert out[3].x is None


def test_iso_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 8, 27, 6, 0, 0),), (dt.datetime(2020, 8, 27, 6, 0, 0, 120),), (None,)],
                               "x timestamp")
    got = [r.y for r in df.select(timefmt.iso_utc(F.col("x")).alias("y")).collect()]
    assert got == ["2020-08-27T06:00:00+00:00", "2020-08-27T06:00:00.000120+00:00", None]


def test_week_start(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 8, 30, 23, 0),), (dt.datetime(2020, 8, 31, 0, 0),)], "x timestamp")
    got = [r.y for r in df.select(timefmt.week_start(F.col("x")).alias("y")).collect()]
    assert got == [dt.date(2020, 8, 24), dt.date(2020, 8, 31)]


def test_weather_rules(spark):
    rows = [(0, True), (2, True), (-1, True), (45, True), (61, True), (85, True), (95, True), (100, True), (61, False)]
    df = spark.createDataFrame(rows, "code int, ok boolean")
    got = [r.c for r in df.select(weather.weather_category(F.col("code"), F.col("ok")).alias("c")).collect()]
    assert got == ["clear", "partly_cloudy", "partly_cloudy", "cloudy", "rain", "cloudy", "storm", "storm", "clear"]
    temps = spark.createDataFrame([(0.0,), (-17.5,), (None,), (37.5,)], "c double")
    got_t = [r.f for r in temps.select(weather.fahrenheit_whole(F.col("c")).alias("f")).collect()]
    assert got_t == [32, 1, None, 100]


def test_day_phase(spark):
    t = dt.datetime(2028, 6, 25, 5, 0)
    rows = [(True, 1, t, dt.datetime(2028, 6, 25, 5, 30), dt.datetime(2028, 6, 25, 19, 0), "dawn"),
            (True, 1, dt.datetime(2028, 6, 25, 6, 10), dt.datetime(2028, 6, 25, 5, 30), dt.datetime(2028, 6, 25, 19, 0), "day"),
            (True, 0, dt.datetime(2028, 6, 25, 18, 20), dt.datetime(2028, 6, 25, 5, 30), dt.datetime(2028, 6, 25, 19, 0), "dusk"),
            (True, 0, t, None, None, "night"),
            (False, None, None, None, None, "day")]
    df = spark.createDataFrame(rows, "ok boolean, d int, lt timestamp_ntz, sr timestamp_ntz, ss timestamp_ntz, want string")
    df = df.withColumns({"obs": F.lit(dt.datetime(2028, 6, 25, 17, 0)).cast("timestamp"), "off": F.lit(-300)})
    got = df.select(weather.day_phase(F.col("ok"), F.col("d"), F.col("lt"), F.col("sr"), F.col("ss"), F.col("obs"),
                                      F.col("off")).alias("p"), "want").collect()
    assert [r.p for r in got] == [r.want for r in got]
