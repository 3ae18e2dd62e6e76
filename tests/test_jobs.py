"""Whole jobs on a small made-up folder of landed tables, with the rows they must give."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from galecast.lake import Lake
from galecast.plans import jobs, queries
from galecast.plans.stages import DEFAULT_AS_OF, Inputs
from galecast.streaming import jobs as sj
from tests.test_sources import NOW, rss

WEEKS = [dt.date(2029, 12, 31), dt.date(2030, 1, 7), dt.date(2030, 1, 14)]
HOUR = dt.timedelta(hours=1)


def advisory(guid, title, day, at, wind):
    return (f"<item><title>{title}</title><guid>{guid}</guid><pubDate>{day:%a, %d %b %Y %H:%M:%S} GMT</pubDate>"
            f"<adv:lat>{at[0]}</adv:lat><adv:lon>{at[1]}</adv:lon><adv:wind>{wind}</adv:wind></item>")


def price_body(*values):
    return '{"response":{"data":[' + ",".join(f'{{"period":"{p}","value":"{v}"}}' for p, v in values) + "]}}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two storms, of which one passes a refinery; prices of a listed and an unlisted series."""
    root = str(tmp_path_factory.mktemp("landed"))
    ida, bob = (lambda wind: advisory("AL012030", "HURRICANE IDA ADVISORY 7", NOW, ("29.8N", "93.3W"), wind),
                advisory("EP022030", "STORM BOB ADVISORY 1", NOW + 7 * dt.timedelta(1), ("10.0N", "120.0W"), "N/A"))
    tables = {
        "advisory_feeds": (sj.FEED_SCHEMA, [(1, "atlantic", NOW, rss(ida(80))), (2, "atlantic", NOW + HOUR, rss(ida(85) + bob)),
                                            (3, "atlantic", NOW, rss("<item><title>No current storms</title></item>")), (4, "atlantic", NOW, "")]),
        "track_lines": ("line_id long, file_name string, line_no long, line string", [
            (k, "f.txt", k, line) for k, line in enumerate(["AL012030, IDA, 2,", "20300107, 0000, , HU, 29.0N, 93.0W, 70, 1,", "20300107, 0600, , HU, 30.0N, 93.0W, 90, 1,"])]),
        "price_payloads": (sj.PAYLOAD_SCHEMA, [(1, "S1", "gulf-coast", 3, "u", NOW, price_body(*zip(WEEKS, [2.0, 2.1, 2.1]))),
                                               (2, "X", "gulf-coast", 1, "u", NOW, price_body((WEEKS[1], 3.0))), (3, "S1", "gulf-coast", 1, "u", NOW, "error")]),
        "price_series": ("series_id string, region string, grade string, description string", [("S1", "gulf-coast", "regular", "d")]),
        "facilities": ("refinery_id string, name string, state string, lat float, lon float, capacity_bpd float, loaded_at timestamp", [
            ("R1", "Near", "TX", 29.75, -93.25, 100.0, NOW), ("R2", "Far", "CA", 60.0, 10.0, 300.0, NOW)]),
        "published_prices": ("price_row_id string, region string, grade string, price_usd double, ingested_at timestamp, period date, series string", [
            ("p", "gulf-coast", "regular", 9.5, NOW, WEEKS[1], "S1"), ("q", "gulf-coast", "regular", 1.0, NOW, None, None)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows_of(frame, *columns):
    return sorted(tuple(r) for r in (frame.select(*columns) if columns else frame).collect())


FEATURES = ["max_wind_kt", "active_storm_count", "storm_centroid_lat", "storm_centroid_lon", "refinery_capacity_at_risk_pct"]
#: Storm features of each week: calm, one storm near a quarter of all capacity, one far away without a known wind.
WEEKLY = {WEEKS[0]: (0, 0, 0.0, 0.0, 0.0), WEEKS[1]: (90, 1, 29.9, -93.15, 0.25), WEEKS[2]: (0, 1, 10.0, -120.0, 0.0)}


def check_gold(frame):
    rows = {(r.series, r.period): r for r in frame.collect()}
    assert rows.keys() == {*(("S1", w) for w in WEEKS), ("X", WEEKS[1])}
    for (_, week), r in rows.items():
        assert [r[c] for c in FEATURES] == pytest.approx(WEEKLY[week]) and r.week == week
    assert [rows["S1", w].label for w in WEEKS] == [0, 1, 0] and rows["X", WEEKS[1]].grade is None


def test_cleaned_storms(spark, folder):
    columns = ["storm_id", "storm_name", "pub_date", "lat", "lon", "wind_speed_kt"]
    ida = ("AL012030", "IDA", NOW, 29.8, -93.3, 85)
    bob = ("EP022030", "BOB", NOW + 7 * dt.timedelta(1), 10.0, -120.0, None)
    assert rows_of(queries.clean_advisories(spark, folder), *columns, "feed_id") == [(*ida, 2), (*bob, 2)]
    assert rows_of(queries.union_live_history(spark, folder), *columns, "source") == [
        (*ida, "live"), ("AL012030", "IDA", NOW + 6 * HOUR, 30.0, -93.0, 90, "history"), (*bob, "live")]
    assert rows_of(queries.active_storms(spark, folder), "storm_id", "active", "recorded_at") == [(s, True, NOW + HOUR) for s in ("AL012030", "EP022030")]
    assert [r.active for r in queries.storm_activity_flag(spark, folder).collect()] == [True]
    assert rows_of(queries.headline_metrics(spark, folder)) == [(2, 85, 9.5, WEEKS[1])]
    exposed = queries.storm_capacity_exposure(spark, folder).collect()
    assert [(r.storm_id, r.n_facilities, r.capacity_at_risk, r.share, r.first_in_range) for r in exposed] == [("AL012030", 1, 100.0, 0.25, NOW)]


def test_prices_are_published_once(spark, folder):
    new = queries.insert_if_absent(spark, folder)
    assert rows_of(new, "series", "period", "price_usd") == [("S1", WEEKS[0], 2.0), ("S1", WEEKS[2], 2.1)]
    again = queries.insert_if_absent(spark, folder)
    assert rows_of(new, "price_row_id") == rows_of(again, "price_row_id")


def test_publishing_again_adds_no_points_or_prices(spark, folder):
    inp, lake = Inputs(spark, folder), Lake.for_run(spark, "test_publish")
    check_gold(jobs.routine_refresh(inp, lake))
    again = jobs.serving_publish(lake, inp.published_prices, DEFAULT_AS_OF)
    assert rows_of(again) == [("flags", 1), ("prices", 0), ("storm_track", 0), ("storms", 2)]
    assert rows_of(queries.serving_publish(spark, folder)) == [("flags", 1), ("prices", 2), ("storm_track", 2), ("storms", 2)]
    assert rows_of(queries.silver_refresh(spark, folder)) == [("advisories", 2), ("best_track", 2), ("facilities", 2), ("prices", 4)]


def test_backfill_and_features(spark, folder):
    assert rows_of(queries.historical_backfill(spark, folder)) == [("gold", 4), ("raw_history", 2), ("silver_history", 2), ("silver_prices", 4)]
    check_gold(queries.gold_features(spark, folder))
    newest = queries.latest_features(spark, folder).collect()
    assert [(r.series, r.week, r.active_storm_count) for r in newest] == [("S1", WEEKS[2], 1)]
    vectors = {r.period: (r.features, r.label) for r in queries.feature_vector(spark, folder).collect()}
    assert vectors.keys() == {WEEKS[1], WEEKS[2]}  # the first price has no change
    assert vectors[WEEKS[1]] == (pytest.approx([90, 1, 29.9, -93.15, 2.05, 0.05, 0.25]), 1)


def test_only_real_advisories_rebuild_features(spark, folder):
    check_gold(queries.stream_gated_refresh(spark, folder))
    inp, quiet = Inputs(spark, folder), os.path.join(folder, "quiet")
    inp.table("advisory_feeds").where("feed_id > 2").write.parquet(quiet)
    assert sj.stream_gated_refresh(spark, quiet + "*", inp, Lake.for_run(spark, "test_quiet")).count() == 0
    assert queries.stream_price_ingest(spark, folder).count() == 4


def test_documents_of_one_file_are_parsed_in_many_tasks(spark, tmp_path):
    for name, key in (("advisory_feeds", "feed_id"), ("price_payloads", "payload_id")):
        spark.range(200).select(F.col("id").alias(key), F.lit("").alias("body")).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        dealt = Inputs(spark, str(tmp_path)).table(name).groupBy(F.spark_partition_id()).count().collect()
        assert len(dealt) > 1 and sum(r["count"] for r in dealt) == 200
