"""Forecasts of next week's price spikes."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from galecast.lake import Lake
from galecast.operators import forecast
from galecast.plans import jobs

WEEK = dt.timedelta(7)
SMALL = dict(maxIter=3, maxDepth=2, stepSize=0.1)
AS_OF = dt.datetime(2031, 1, 1)


@pytest.fixture(scope="module")
def gold(spark):
    """Made-up feature rows whose next spike shows in this week's wind, while their own label shows in the price change."""
    rng, rows = random.Random(12), []
    for k, name in enumerate(["A", "B", "C", "D"]):
        change = None
        for week in range(3 * k, 70):
            monday = dt.date(2029, 1, 1) + week * WEEK
            wind = rng.choice([0, 90])
            rows.append((f"r{k}", "regular", name, monday, 2.0, monday, wind, 1, 20.0, -80.0, 2.0, change, 0.0, int((change or 0) > 0.03)))
            change = 0.1 if wind else 0.0
    rows = [r for r in rows if r[2] != "D" or r[3] != max(x[3] for x in rows)]
    rows[-1] = (*rows[-1][:10], None, *rows[-1][11:])  # the newest row of series D lacks a feature
    return spark.createDataFrame(rows, "region string, grade string, series string, period date, price_usd double, week date, max_wind_kt int, "
                                 "active_storm_count long, storm_centroid_lat double, storm_centroid_lon double, price_7d_avg double, "
                                 "price_pct_change double, refinery_capacity_at_risk_pct double, label int").persist()


def test_rows_carry_the_label_of_the_next_week(gold):
    own = {(r.series, r.period): r for r in gold.collect()}
    rows = forecast.forecast_rows(gold).collect()
    assert all(r.label == own[r.series, r.period + WEEK].label == int(r.max_wind_kt > 0) for r in rows)
    assert any(r.label != own[r.series, r.period].label for r in rows)
    complete = [r for r in own.values() if r.price_pct_change is not None and r.price_7d_avg is not None]
    assert len(rows) == sum((r.series, r.period + WEEK) in own for r in complete)


@pytest.mark.parametrize("k", [1, 5, 70])
def test_folds_are_cut_between_weeks(spark, gold, k):
    rows = [(r.series, r.week, r.label) for r in forecast.forecast_rows(gold).collect()]
    quiet = sorted({r[1] for r in rows})[30:45]
    rows = [(s, w, 0 if w in quiet else label) for s, w, label in rows]
    weeks = sorted({r[1] for r in rows})
    f, want = len(weeks) // (k + 1), set()
    for i in range(k):
        test = [r for r in rows if r[1] in weeks[f * (i + 1):f * (i + 2)]]
        if len({r[2] for r in test}) == 2:
            want |= {(i, "test", *r) for r in test} | {(i, "train", *r) for r in rows if r[1] in weeks[:f * (i + 1)]}
    found = forecast.weekly_folds(spark.createDataFrame(rows, "series string, week date, label int"), k)
    got = [tuple(r) for r in found.select("fold", "role", "series", "week", "label").collect()]
    assert len(got) == len(set(got)) and set(got) == want
    sides = {}
    for fold, role, _, week, _ in got:
        assert sides.setdefault((fold, week), role) == role


def test_retraining_keeps_the_better_forecaster(spark, gold):
    lake = Lake(spark, tempfile.mkdtemp(prefix="galecast-lake-"))
    # weeks before 2029-07 move to the year before, as a run tests a whole year
    early = F.col("period") < F.lit(dt.date(2029, 7, 2))
    rows = gold.withColumns({c: F.when(early, F.date_sub(c, 364)).otherwise(F.col(c)) for c in ("period", "week")})
    reports = jobs.forecast_retrain(rows, lake, runs=2, params=SMALL).collect()
    labelled = {(r.series, r.period): r.label for r in forecast.forecast_rows(rows).collect()}
    later = lambda s, p: min(r.period for r in rows.collect() if r.series == s and r.period > p)
    newest = max(p for _, p in labelled).replace(day=1)
    assert [r.run_date for r in reports] == [(newest - dt.timedelta(1)).replace(day=1), newest]
    outcome = {k: later(*k) for k in labelled}
    for r in reports:
        known = [k for k in labelled if outcome[k] < r.run_date]
        test = [k for k in known if k[1] >= r.run_date.replace(year=r.run_date.year - 1)]
        assert (r.n_train, r.n_test, r.n_spikes) == (len(known) - len(test), len(test), sum(labelled[k] for k in test))
        assert r.promoted == (r.live_auc is None or r.candidate_auc > r.live_auc)
    first, second = reports
    assert first.live_auc is None and first.promoted and second.live_auc > 0.95
    # an equally good candidate does not replace the live forecaster
    assert jobs.live_forecaster(lake).endswith(str(second.run_date if second.promoted else first.run_date))
    assert jobs.forecast_retrain(rows, lake, runs=2, params=SMALL).collect() == reports
    assert jobs.forecast_retrain(rows.limit(0), lake, params=SMALL).collect() == []
