"""Spells of storms near facilities, as streamed, against a plain version on made-up advisories."""

import datetime as dt
import os
import random
import tempfile

from galecast.lake import Lake
from galecast.streaming import jobs as sj
from tests.test_sources import rss

START = dt.datetime(2029, 8, 6)
HOUR = dt.timedelta(hours=1)
SITES = {"near": (29.0, -90.0), "west": (29.0, -93.0), "unplaced": (None, None)}
# longitudes within 250 km of each site at its latitude
REACH = {"90.0W": {"near"}, "91.5W": {"near", "west"}, "93.5W": {"west"}, "70.0W": set(), "": None}


def _feed(n, storm, hour, lon, wind, fetched):
    item = (f"<item><title>Storm {storm} ADVISORY {n}</title><guid>{storm}</guid><pubDate>{(START + hour * HOUR):%a, %d %b %Y %H:%M:%S} GMT</pubDate>"
            f"<adv:lat>29.0N</adv:lat><adv:lon>{lon}</adv:lon><adv:wind>{wind}</adv:wind></item>")
    return n, "atlantic", START + fetched * HOUR, rss(item)


def _spells(feeds):
    """Spells by walking each storm's points in time order."""
    newest = {}
    for n, storm, hour, lon, wind, fetched in sorted(feeds, key=lambda f: (f[5], f[0])):
        newest[storm, hour] = (lon, wind)
    found = set()
    for storm in {s for s, _ in newest}:
        track = [(h, *newest[storm, h]) for s, h in sorted(newest) if s == storm and newest[s, h][0]]
        for site in SITES:
            run = []
            for k, (hour, lon, wind) in enumerate(track):
                run += [(hour, wind)] if site in REACH[lon] else []
                last = k == len(track) - 1
                if run and (last or site not in REACH[track[k + 1][1]]):
                    winds = [w for _, w in run if w != ""]
                    found.add((storm, site, START + run[0][0] * HOUR, START + run[-1][0] * HOUR, len(run), max(winds, default=None), last))
                    run = []
    return found


def _watch(spark, landing, lake):
    sites = spark.createDataFrame([(k, *v) for k, v in SITES.items()], "refinery_id string, lat double, lon double")
    return sj.stream_facility_watch(spark, os.path.join(landing, "*"), sites, lake, max_files=1)


def _land(spark, landing, name, feeds):
    spark.createDataFrame([_feed(*f) for f in feeds], sj.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))


def _rows(found):
    rows = found.collect()
    assert all(0 <= r.min_distance_km <= 250 for r in rows)
    got = {(r.storm_id, r.refinery_id, r.entered_at, r.last_seen_at, r.n_points, r.peak_wind_kt, r.ongoing) for r in rows}
    assert len(got) == len(rows)
    return got


def test_late_and_corrected_advisories_change_spells(spark, monkeypatch):
    monkeypatch.setattr(sj, "COMPACT_EVERY", 2)
    rng = random.Random(3)
    landing, lake = tempfile.mkdtemp(prefix="galecast-landing-"), Lake(spark, tempfile.mkdtemp(prefix="galecast-lake-"))
    feeds = [(n, rng.choice("XYZ"), rng.randrange(14), rng.choice(list(REACH)), rng.choice([40, 75, ""]), rng.randrange(50)) for n in range(60)]
    for k in range(3):
        _land(spark, landing, f"a{k}", feeds[k * 15:k * 15 + 15])
    assert _rows(_watch(spark, landing, lake)) == _spells(feeds[:45])
    _land(spark, landing, "b", feeds[45:])
    assert _rows(_watch(spark, landing, lake)) == _spells(feeds)  # goes on from its checkpoint
    assert _rows(_watch(spark, landing, lake)) == _spells(feeds)


def test_alert_once_when_a_storm_comes_within_reach(spark):
    landing, lake = tempfile.mkdtemp(prefix="galecast-landing-"), Lake(spark, tempfile.mkdtemp(prefix="galecast-lake-"))
    steps = ["70.0W", "90.0W", "90.0W", "70.0W", "90.0W"]
    alerts = lambda: sorted((r.batch, r.refinery_id, r.entered_at) for r in sj._read_batches(
        lake, "serving", "facility_alerts", sj.FACILITY_ALERT_SCHEMA, with_batch=True).collect())
    for hour, lon in enumerate(steps):
        _land(spark, landing, f"s{hour}", [(hour, "X", hour, lon, 50, hour)])
        _watch(spark, landing, lake)
    want = [(1, "near", START + HOUR), (4, "near", START + 4 * HOUR)]
    assert alerts() == want
    # the last batch is lost after it has written everything, and runs again
    os.remove(os.path.join(lake.path("_checkpoints", "facility_watch"), "commits", "4"))
    os.remove(os.path.join(lake.path("_checkpoints", "facility_watch"), "commits", ".4.crc"))
    _watch(spark, landing, lake)
    assert alerts() == want
