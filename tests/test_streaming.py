"""Streams equal their batch form across micro-batches and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from galecast.lake import Lake
from galecast.operators import serving
from galecast.plans.stages import Inputs
from galecast.streaming import jobs as sj
from tests.conftest import canonical


def _land(df, folder, n_files, key):
    """Write ``df`` as ``n_files`` Parquet files split on ``key``; returns file paths."""
    rows = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(n_files)))
    for i in range(n_files):
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(n_files)]


@pytest.fixture
def landing():
    return tempfile.mkdtemp(prefix="galecast-landing-")


def _lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="galecast-lake-"))


def test_advisory_ingest_restart_equals_batch(spark, data_dir, landing):
    inp = Inputs(spark, os.path.join(data_dir, "odd"))
    feeds = inp.table("advisory_feeds")
    _land(feeds.where(F.col("feed_id") % 2 == 0), os.path.join(landing, "a"), 3, "feed_id")
    lake = _lake(spark)
    src = os.path.join(landing, "*", "*")
    sj.stream_advisory_ingest(spark, src, lake, max_files=1)
    _land(feeds.where(F.col("feed_id") % 2 == 1), os.path.join(landing, "b"), 2, "feed_id")
    got = sj.stream_advisory_ingest(spark, src, lake, max_files=1)
    assert canonical(got.drop("raw_xml").collect()) == canonical(inp.raw_advisories().drop("raw_xml").collect())
    rejects = sj._read_batches(lake, "raw", "advisory_rejects", sj.FEED_REJECT_SCHEMA)
    from galecast.sources import advisories
    assert canonical(rejects.collect()) == canonical(advisories.quarantine(feeds).collect())


def test_price_dedup_keeps_earliest(spark, data_dir, landing):
    inp = Inputs(spark, os.path.join(data_dir, "odd"))
    payloads = inp.table("price_payloads")
    src = os.path.join(landing, "*", "*")
    _land(payloads, os.path.join(landing, "a"), 4, "payload_id")
    got = sj.stream_price_dedup(spark, src, inp.table("price_series"), _lake(spark), max_files=1)
    raw = inp.raw_prices()
    from galecast.functions.casts import as_date
    from galecast.operators.dedup import keep_first
    valid = raw.select("series", as_date(F.col("period")).alias("period"), "region", "grade", "price_usd",
                       "ingested_at", "payload_id").where(F.col("period").isNotNull() & (F.col("price_usd") > 0))
    want = keep_first(valid, ["series", "period"], [F.asc("ingested_at"), F.asc("payload_id"), F.asc("price_usd")])
    assert canonical(got.collect()) == canonical(want.collect())


def test_snapshot_stream_equals_batch_and_replay_is_noop(spark, data_dir, landing):
    inp = Inputs(spark, os.path.join(data_dir, "odd"))
    src = os.path.join(landing, "*", "*")
    _land(inp.table("advisory_feeds"), os.path.join(landing, "a"), 4, "feed_id")
    lake = _lake(spark)
    got = sj.stream_snapshot_upsert(spark, src, lake, max_files=1)
    want = serving.latest_storm_snapshot(inp.silver_advisories())
    assert canonical(got.collect()) == canonical(want.collect())
    again = sj.stream_snapshot_upsert(spark, src, lake, max_files=1)
    assert canonical(again.collect()) == canonical(want.collect())


def test_batches_add_rows_that_readers_resolve(spark, data_dir, landing, monkeypatch):
    monkeypatch.setattr(sj, "COMPACT_EVERY", 3)
    inp = Inputs(spark, os.path.join(data_dir, "odd"))
    src, lake = os.path.join(landing, "*", "*"), _lake(spark)
    _land(inp.table("advisory_feeds"), os.path.join(landing, "a"), 5, "feed_id")
    got = sj.stream_snapshot_upsert(spark, src, lake, max_files=1)
    assert canonical(got.collect()) == canonical(serving.latest_storm_snapshot(inp.silver_advisories()).collect())
    root = lake.path("serving", "storm_track")
    assert sorted(os.listdir(root)) == [*(f"batch={k:012d}" for k in range(5)), "merged=000000000002"]

    track = sj.published_track(lake)
    ids = inp.silver_advisories().select("storm_id", "pub_date")
    assert canonical(track.read().select("storm_id", "pub_date").collect()) == canonical(ids.collect())
    storm = ids.first().storm_id
    one = track.read(storm)
    assert canonical(one.select("storm_id", "pub_date").collect()) == canonical(ids.where(F.col("storm_id") == storm).collect())
    scans = [line for line in one._jdf.queryExecution().toString().split("\n") if "PartitionFilters: [" in line]
    assert scans and all("PartitionFilters: [isnotnull(bucket" in line for line in scans)

    # a batch that comes again replaces its own rows, and a later one does not displace published points
    again = track.read().withColumn("lat", F.lit(0.0)).persist()
    again.count()
    track.add(again, 7)
    track.add(again, 7)
    assert track.read().where("lat = 0.0").count() < again.count() == track.read().count()


def test_buy_alerts_stream_out_of_order_equals_batch(spark, data_dir, landing):
    inp = Inputs(spark, os.path.join(data_dir, "odd"))
    log = inp.table("signal_log")
    src = os.path.join(landing, "*", "*")
    # Files split on a hash of the id, so each file holds rows from the whole time span.
    _land(log, os.path.join(landing, "a"), 4, "signal_id")
    got = sj.stream_buy_alerts(spark, src, _lake(spark), max_files=1)
    assert canonical(got.collect()) == canonical(serving.buy_signal_alerts(log).collect())
