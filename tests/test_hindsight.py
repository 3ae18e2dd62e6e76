"""Features without hindsight, and drift of the live model's inputs, against plain versions on made-up rows."""

import datetime as dt
import json
import random

import pytest

from galecast.operators import clean, drift, hindsight

MONDAY = dt.datetime(2029, 11, 5)
DAY = dt.timedelta(1)
PRICES = "payload_id long, period string, series string, region string, grade string, price_usd double, source_url string, ingested_at timestamp"
ADVISORIES = ("feed_id long, storm_id string, storm_name string, status string, pub_date string, lat string, lon string, "
              "wind_speed_kt string, ingested_at timestamp")
POINTS = "storm_id string, storm_name string, status string, pub_date timestamp, lat double, lon double, wind_speed_kt int"
SITES = "refinery_id string, lat double, lon double, capacity_bpd double"


def _made_up_rows(rng):
    """Polls that repeat, revise and delay weeks, and advisories that are corrected later."""
    prices, advisories, history = [], [], []
    for poll in range(12):
        at = MONDAY + poll * 7 * DAY + rng.choice([0, 1, 1]) * DAY
        for s in "AB":
            for week in range(max(0, poll - 4), poll + 1):
                if rng.random() < 0.6:
                    price = rng.choice([2.0, 2.1, 2.5, 0.0, float("nan")])
                    prices.append((len(prices), str((MONDAY + week * 7 * DAY).date()), s, f"r{s}", "regular", price, "u", at))
    prices += [(999, "no date", "A", "rA", "regular", 2.0, "u", MONDAY)]
    for n in range(90):
        pub = MONDAY + rng.randrange(100) * DAY
        storm, lat, lon = rng.choice("XYZ"), rng.choice([27, 29, 31]), rng.choice([89, 90, 95])
        advisories.append((n, storm, storm, "TS", pub.strftime("%a, %d %b %Y %H:%M:%S GMT"), f"{lat}.0N", f"{lon}.0W",
                           rng.choice(["40", "80", None]), pub + rng.choice([0, 0, 1, 9, 40]) * DAY))
        if n % 2:
            history.append((storm, storm, "HU", pub + rng.choice([0, 1]) * DAY, lat + 0.5, -float(lon), rng.choice([50, 90])))
    return prices, advisories, list({(h[0], h[3]): h for h in history}.values())


def test_no_rows_without_prices(spark):
    empty = spark.createDataFrame([], PRICES)
    rows = hindsight.point_in_time_features(empty, clean.clean_prices(empty), spark.createDataFrame([], ADVISORIES),
                                            spark.createDataFrame([], POINTS), spark.createDataFrame([], SITES))
    assert rows.collect() == []


LOG = "signal_id long, created_at timestamp, signal string, probability double, threshold double, features string"
