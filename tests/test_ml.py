"""Metrics, folds and splits against brute force; model invariants with few trees."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from galecast.operators import ml
from galecast.operators.ordered import with_global_position, with_previous


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pairwise_count(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randint(0, 9)) / 10, rnd.randint(0, 1)) for _ in range(300)]
    rows += [("c", 0.5, 1)]  # a group with one class only
    df = spark.createDataFrame(rows, "g string, s double, label int")
    got = {r.g: r.auc for r in ml.roc_auc(df, "s", group=["g"]).collect()}
    for g in ["a", "b", None, "c"]:
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert (got[g] is None and want is None) or abs(got[g] - want) < 1e-12


def test_threshold_metrics(spark):
    rows = [(0.9, 1), (0.65, 1), (0.64, 1), (0.7, 0), (0.1, 0)]
    r = ml.threshold_metrics(spark.createDataFrame(rows, "s double, label int"), "s", 0.65).first()
    assert (r.tp, r.fp, r.fn) == (2, 1, 1)
    assert abs(r.precision - 2 / 3) < 1e-12 and abs(r.recall - 2 / 3) < 1e-12 and abs(r.f1 - 2 / 3) < 1e-12
    none = ml.threshold_metrics(spark.createDataFrame([(0.1, 0)], "s double, label int"), "s", 0.65).first()
    assert (none.precision, none.recall, none.f1) == (0.0, 0.0, 0.0)


def test_global_position_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 5), f"k{i}") for i in range(500)] + [(None, "knull")]
    df = spark.createDataFrame(rows, "a int, k string")
    got = {r.k: r._pos for r in with_global_position(df, [F.asc_nulls_first("a"), F.asc("k")], 5).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert got == {k: i for i, (_, k) in enumerate(ordered)}


def test_positions_when_a_partition_outgrows_the_range_sample(spark):
    # One input partition of 6000 rows is more than the range exchange samples
    # for 8 output partitions, so each execution re-samples; positions and
    # predecessors must still follow the sort exactly.
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), i, rnd.choice(["BUY", "WAIT"])) for i in range(6000)]
    df = spark.createDataFrame(rows, "a int, k long, signal string").coalesce(1)
    order = [F.asc("a"), F.asc("k")]
    ordered = sorted(rows)
    got = {r.k: r._pos for r in with_global_position(df, order, 8).collect()}
    assert got == {k: i for i, (_, k, _) in enumerate(ordered)}
    prev = {r.k: r.prev_signal for r in with_previous(df, order, ["signal"], num_partitions=8).collect()}
    assert prev == {k: (ordered[i - 1][2] if i else None) for i, (_, k, _) in enumerate(ordered)}


def test_roc_auc_when_a_partition_outgrows_the_range_sample(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "b"]), rnd.random(), rnd.randint(0, 1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, s double, label int").coalesce(1)
    got = {r.g: r.auc for r in ml.roc_auc(df, "s", group=["g"], num_partitions=8).collect()}
    for g in ["a", "b"]:
        assert abs(got[g] - brute_auc([(s, y) for gg, s, y in rows if gg == g])) < 1e-12


def test_walk_forward_folds_brute_force(spark):
    rnd = random.Random(11)
    base = dt.date(2020, 1, 6)
    rows = [(base + dt.timedelta(weeks=i // 3), f"r{i % 3}", "g", f"S{i % 3}", base + dt.timedelta(weeks=i // 3),
             rnd.randint(0, 1)) for i in range(40)]
    rows[-5:] = [r[:5] + (0,) for r in rows[-5:]]  # last test slice holds one label only
    df = spark.createDataFrame(rows, "week date, region string, grade string, series string, period date, label int")
    got = {(r.fold, r.series, r.period, r.role) for r in ml.walk_forward_folds(df, 5).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4]))
    n, k = len(ordered), 5
    f = n // (k + 1)
    want = set()
    for i in range(k):
        test = ordered[f * (i + 1):f * (i + 2)]
        if not test or len({r[5] for r in test}) < 2:
            continue
        want |= {(i, r[3], r[4], "train") for r in ordered[:f * (i + 1)]}
        want |= {(i, r[3], r[4], "test") for r in test}
    assert got == want


def test_holdout_share_and_determinism(spark):
    df = spark.range(5000).select(F.concat(F.lit("S"), (F.col("id") % 7).cast("string")).alias("series"),
                                  F.date_add(F.lit(dt.date(1990, 1, 1)), F.col("id").cast("int")).alias("period"))
    a = df.select("series", "period", ml.holdout_flag().alias("t"))
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.03
    b = df.repartition(13).select("series", "period", ml.holdout_flag().alias("t"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_few_rows_are_fitted_in_few_tasks(spark):
    rows = spark.range(0, 400, numPartitions=40).select(
        *[(F.col("id") % (i + 2)).cast("double").alias(c) for i, c in enumerate(ml.FEATURE_COLUMNS)], (F.col("id") % 2).cast("int").alias("label"))
    spark.sparkContext.setJobGroup("few_tasks", "fit")
    ml.fit_classifier(rows, dict(maxIter=2, maxDepth=2))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("few_tasks") for s in tracker.getJobInfo(job).stageIds]
    tasks = [s.numTasks for s in stages if s and "RandomForest" in s.name]
    assert tasks and set(tasks) == {1}
