"""Numbered serving queries on rows built here, repeats and nulls included."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from galecast.operators import serving
from galecast.plans.stages import Inputs
from tests.conftest import canonical

PUBLISHED = ("price_row_id string, region string, grade string, price_usd double, ingested_at timestamp, "
             "period date, series string")
TRACK = ("storm_id string, lat double, lon double, wind_speed_kt int, recorded_at timestamp, "
         "pub_date timestamp")


def test_price_history_brute_force(spark):
    rnd = random.Random(21)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(3000):
        rows.append((rnd.choice([f"p{i}", f"p{i % 50}", None]), rnd.choice(["gulf-coast", "east-coast"]),
                     rnd.choice(["regular", "diesel"]), round(rnd.uniform(2, 5), 2),
                     dt.datetime(2024, 6, 1), rnd.choice([base + dt.timedelta(days=rnd.randint(0, 200)), None]),
                     "S1"))
    df = spark.createDataFrame(rows, PUBLISHED).coalesce(1)
    as_of = dt.date(2024, 6, 15)
    got = [tuple(r) for r in serving.price_history(df, days=90, as_of=as_of).collect()]
    keep = [r for r in rows if r[1] == "gulf-coast" and r[2] == "regular" and r[5] is not None
            and r[5] >= as_of - dt.timedelta(days=90)]
    keep.sort(key=lambda r: (r[5], r[0] is not None, r[0] or "", r[3]))
    want = [(i + 1, r[5], r[3], r[2], r[1]) for i, r in enumerate(keep)]
    assert sorted(got) == want


def test_price_history_rejects_bad_days(spark):
    df = spark.createDataFrame([], PUBLISHED)
    with pytest.raises(ValueError):
        serving.price_history(df, days=0, as_of=dt.date(2024, 1, 1))


def test_storm_track_brute_force(spark):
    rnd = random.Random(22)
    t0 = dt.datetime(2024, 8, 1)
    rows = [("AL01", rnd.uniform(10, 30), rnd.uniform(-90, -60), rnd.choice([None, 40, 80]),
             t0 + dt.timedelta(hours=rnd.randint(0, 40)), t0 + dt.timedelta(hours=i)) for i in range(2500)]
    rows += [("AL02", 20.0, -70.0, 50, t0, t0)]
    df = spark.createDataFrame(rows, TRACK).coalesce(1)
    got = [tuple(r) for r in serving.storm_track(df, "AL01").collect()]
    mine = sorted((r for r in rows if r[0] == "AL01"), key=lambda r: (r[4], r[5]))
    assert sorted(got) == [(i + 1,) + r for i, r in enumerate(mine)]
    assert serving.storm_track(df, "NONE").count() == 0


def test_one_storm_is_read_without_cleaning_the_others(spark, data_dir):
    for name in ("sf0.001", "odd"):
        inp = Inputs(spark, os.path.join(data_dir, name))
        for storm in ("AL47002027", inp.silver_history().first().storm_id):
            own = F.col("storm_id") == storm
            assert canonical(inp.advisories_of_storm(storm).collect()) == canonical(inp.silver_advisories().where(own).collect())
            assert canonical(inp.points_of_storm(storm).collect()) == canonical(inp.storm_points().where(own).collect())
