"""Serving tables and the queries the dashboard and API answer.

Keyed snapshots are merged as ``anti-join + union`` into a new version;
append-only logs are written with ids derived from natural keys (``sha2``),
so a retried publish produces the same ids and inserts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galecast.operators.dedup import keep_first
from galecast.operators.ordered import with_global_position, with_previous

BUY, WAIT = "BUY", "WAIT"
DEFAULT_THRESHOLD = 0.65
GRADES = ["regular", "midgrade", "premium"]
SNAPSHOT_COLUMNS = ["storm_id", "storm_name", "status", "lat", "lon", "wind_speed_kt", "active", "recorded_at",
                    "pub_date"]
TRACK_COLUMNS = ["point_id", "storm_id", "lat", "lon", "wind_speed_kt", "recorded_at", "pub_date"]
PUBLISHED_PRICE_COLUMNS = ["price_row_id", "region", "grade", "price_usd", "ingested_at", "period", "series"]


def stable_id(*cols: Column) -> Column:
    """Id that depends only on the given key values (same on every retry)."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


# -- storms -------------------------------------------------------------------
def latest_storm_snapshot(advisories: DataFrame, as_of: dt.datetime | None = None,
                          active_within: dt.timedelta | None = None) -> DataFrame:
    """Newest cleaned advisory of each storm as a snapshot row.

    Newest ingested_at wins, then the later pub_date, then the higher feed_id.
    ``active`` is true, or, with ``active_within``, whether the row was
    recorded within that age of ``as_of``.
    """
    newest = keep_first(advisories, ["storm_id"], [F.desc("ingested_at"), F.desc("pub_date"), F.desc("feed_id")])
    if active_within is None:
        active = F.lit(True)
    else:
        if as_of is None:
            raise ValueError("active_within needs as_of")
        active = F.col("ingested_at") >= F.lit(as_of - active_within).cast("timestamp")
    return newest.select("storm_id", "storm_name", "status", "lat", "lon", "wind_speed_kt",
                         active.alias("active"), F.col("ingested_at").alias("recorded_at"), "pub_date")


def active_storms(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("active"))


def snapshot_upsert(target: DataFrame, incoming: DataFrame, key: str = "storm_id") -> DataFrame:
    """Every incoming row plus the target rows whose key is not incoming."""
    kept = target.join(incoming.select(key), key, "left_anti")
    return incoming.unionByName(kept)


def snapshot_merge_newest(target: DataFrame, incoming: DataFrame, key: str = "storm_id") -> DataFrame:
    """Order-independent merge: per key the newest (recorded_at, pub_date) wins,
    whichever side it comes from; replaying the same rows changes nothing."""
    both = target.select(*SNAPSHOT_COLUMNS, F.lit(0).alias("_side")).unionByName(
        incoming.select(*SNAPSHOT_COLUMNS, F.lit(1).alias("_side")))
    return keep_first(both, [key], [F.desc("recorded_at"), F.desc("pub_date"), F.desc("_side")]).drop("_side")


def track_points(advisories: DataFrame) -> DataFrame:
    """Each cleaned advisory as a track point with a key-derived id."""
    return advisories.select(stable_id(F.col("storm_id"), F.col("pub_date")).alias("point_id"), "storm_id", "lat",
                             "lon", "wind_speed_kt", F.col("ingested_at").alias("recorded_at"), "pub_date")


def insert_if_absent(candidates: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates whose key is not stored yet (a stored row always wins)."""
    stored = target.select(*keys)
    for k in keys:
        stored = stored.where(F.col(k).isNotNull())
    return candidates.join(stored.distinct(), keys, "left_anti")


def price_publish_rows(clean_prices: DataFrame, published: DataFrame) -> DataFrame:
    """Clean prices with a grade whose (series, period) is not yet published."""
    cands = clean_prices.where(F.col("grade").isNotNull()).select(
        stable_id(F.col("series"), F.col("period")).alias("price_row_id"), "region", "grade", "price_usd",
        "ingested_at", "period", "series")
    return insert_if_absent(cands, published, ["series", "period"])


def storm_activity_flag(advisories: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: is there any cleaned advisory, stamped with ``as_of``."""
    return advisories.agg((F.count(F.lit(1)) > 0).alias("active")).withColumn(
        "created_at", F.lit(as_of).cast("timestamp"))


def storm_track(track: DataFrame, storm_id: str) -> DataFrame:
    """One storm's points in time order with 1-based ``seq``.

    Numbered by range partitions rather than one global window, so even a
    storm holding a large share of all points is spread over many tasks.
    """
    cols = ["storm_id", "lat", "lon", "wind_speed_kt", "recorded_at", "pub_date"]
    one = track.where(F.col("storm_id") == storm_id).select(*cols)
    # The output columns end the order so that it is total.
    order = [F.asc(c) for c in ("recorded_at", "pub_date", "lat", "lon", "wind_speed_kt")]
    return with_global_position(one, order).select((F.col("_pos") + 1).cast("int").alias("seq"), *cols)


# -- prices -------------------------------------------------------------------
def headline_metrics(snapshot: DataFrame, published: DataFrame, region: str = "gulf-coast") -> DataFrame:
    """One row: active storms, top wind (null wind as 0; null without storms),
    newest regular price of the region and its week."""
    act = active_storms(snapshot)
    latest = (published.where((F.col("grade") == "regular") & (F.col("region") == region) & F.col("period").isNotNull())
              .orderBy(F.desc("period"), F.desc("ingested_at"), F.asc("price_row_id")).limit(1))
    return act.agg(F.count(F.lit(1)).alias("active_storms"),
                   F.max(F.coalesce(F.col("wind_speed_kt"), F.lit(0))).alias("max_wind_kt")).select(
        "active_storms", "max_wind_kt",
        latest.select("price_usd").scalar().alias("latest_price"),
        latest.select("period").scalar().alias("latest_period"))


def price_pivot(published: DataFrame, region: str = "gulf-coast") -> DataFrame:
    """One row per period, one column per grade (highest price), gaps null."""
    rows = published.where((F.col("region") == region) & F.col("period").isNotNull())
    return rows.groupBy("period").pivot("grade", GRADES).agg(F.max("price_usd")).select("period", *GRADES)


def price_coverage(published: DataFrame, region: str = "gulf-coast") -> DataFrame:
    rows = published.where(F.col("region") == region)
    return rows.agg(F.count_distinct("period").alias("n_periods"), F.max("period").alias("latest_period"))


def latest_price_per_grade(published: DataFrame) -> DataFrame:
    """Newest published price of every (region, grade)."""
    rows = published.where(F.col("period").isNotNull())
    newest = keep_first(rows, ["region", "grade"], [F.desc("period"), F.desc("ingested_at"), F.asc("price_row_id")])
    return newest.select("region", "grade", "period", "price_usd", "series")


def latest_prices_top_k(published: DataFrame, k: int = 9) -> DataFrame:
    """First ``k`` rows by period descending (nulls first), then newest ingest."""
    order = [F.desc_nulls_first("period"), F.desc("ingested_at"), F.asc("price_row_id")]
    top = published.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "period", "price_usd",
                      "grade", "region", "series")


def price_history(published: DataFrame, region: str = "gulf-coast", grade: str = "regular", days: int = 90,
                  as_of: dt.date | None = None) -> DataFrame:
    """One region and grade since ``as_of - days`` (inclusive), ascending.

    ``as_of`` defaults to the newest published period.  Rows are numbered by
    range partitions, not one global window.
    """
    if not 1 <= days <= 730:
        raise ValueError("days must be between 1 and 730")
    start_from = F.lit(as_of) if as_of is not None else published.agg(F.max("period")).scalar()
    rows = published.where((F.col("region") == region) & (F.col("grade") == grade) & F.col("period").isNotNull()
                           & (F.col("period") >= F.date_sub(start_from, days)))
    cols = ["period", "price_usd", "grade", "region"]
    # price_usd ends the order so that it is total over the output columns.
    order = [F.asc("period"), F.asc("price_row_id"), F.asc("price_usd")]
    pos = with_global_position(rows.select(*cols, "price_row_id"), order)
    return pos.select((F.col("_pos") + 1).cast("int").alias("seq"), *cols)


# -- signals and metrics ------------------------------------------------------
def signal_of(probability: Column, threshold: float | Column = DEFAULT_THRESHOLD) -> Column:
    """BUY when the unrounded probability reaches the threshold, else WAIT."""
    return F.when(probability >= threshold, F.lit(BUY)).otherwise(F.lit(WAIT))


def signal_rule_check(log: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Re-derive each logged signal and flag rows that disagree."""
    rows = log.where(F.col("probability").isNotNull())
    derived = signal_of(F.col("probability"), threshold)
    return rows.select("signal_id", F.bround("probability", 4).alias("probability"),
                       F.lit(threshold).cast("double").alias("threshold"), derived.alias("signal"),
                       F.col("signal").alias("logged_signal"), (F.col("signal") == derived).alias("agrees"))


def latest_signal(log: DataFrame) -> DataFrame:
    """Newest logged signal (ties to the higher id); WAIT with 0.0 when empty.

    A global ``max_by`` aggregates partially on every task, so the log is
    never gathered in one place.
    """
    newest = log.agg(F.max_by(F.struct("signal", "probability", "threshold", "features", "created_at"),
                              F.struct("created_at", "signal_id")).alias("s"))
    s = F.col("s")
    return newest.select(
        F.when(s.isNull(), F.lit(WAIT)).otherwise(s.getField("signal")).alias("signal"),
        F.when(s.isNull(), F.lit(0.0)).otherwise(s.getField("probability")).alias("probability"),
        s.getField("threshold").alias("threshold"), s.getField("features").alias("features"),
        s.getField("created_at").alias("created_at"))


def latest_model_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.orderBy(F.desc("created_at"), F.desc("metric_id")).limit(1)


def dedup_signal_log(log: DataFrame) -> DataFrame:
    """One row per logged signal (created_at, signal, probability, threshold,
    features; null equals null), the one with the smallest signal_id."""
    key = F.struct("created_at", "signal", "probability", "threshold", "features")
    keyed = log.withColumn("_key", key)
    return keep_first(keyed, ["_key"], [F.asc("signal_id")]).drop("_key")


def buy_signal_alerts(log: DataFrame) -> DataFrame:
    """Rows where the signal becomes BUY (first row, or predecessor not BUY),
    in (created_at, signal_id) order, with confidence as a whole percent."""
    order = [F.asc("created_at"), F.asc("signal_id")]
    with_prev = with_previous(log.select("signal_id", "created_at", "signal", "probability"), order, ["signal"])
    is_turn = (F.col("signal") == BUY) & (F.col("prev_signal").isNull() | (F.col("prev_signal") != BUY))
    conf = F.floor(F.coalesce(F.col("probability"), F.lit(0.0)) * 100 + 0.5).cast("int")
    return with_prev.where(is_turn).select("signal_id", "created_at", "probability", conf.alias("confidence_pct"))


def constraint_violations(published: DataFrame, log: DataFrame) -> DataFrame:
    """Six rows: rows breaking each serving rule (0 included)."""
    p_not_null = F.count_if(F.col("region").isNull() | F.col("grade").isNull() | F.col("price_usd").isNull()
                            | F.col("ingested_at").isNull())
    p_grade = F.count_if(F.col("grade").isNotNull() & ~F.col("grade").isin(*GRADES))
    p = published.agg(p_not_null.alias("not_null"), p_grade.alias("grade_allowed"))
    dup = (published.where(F.col("period").isNotNull()).groupBy("series", "period").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("unique_series_period")))
    s_not_null = F.count_if(F.col("created_at").isNull() | F.col("signal").isNull() | F.col("probability").isNull()
                            | F.col("threshold").isNull())
    s_allowed = F.count_if(F.col("signal").isNotNull() & ~F.col("signal").isin(BUY, WAIT))
    s_range = F.count_if((F.col("probability") < 0) | (F.col("probability") > 1) | F.isnan("probability"))
    s = log.agg(s_not_null.alias("not_null"), s_allowed.alias("signal_allowed"), s_range.alias("probability_range"))

    def rows(df: DataFrame, table: str, rules: list[str]) -> DataFrame:
        stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
        return df.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, violations)").select(
            F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint"))

    return (rows(p, "published_prices", ["not_null", "grade_allowed"])
            .unionByName(rows(dup, "published_prices", ["unique_series_period"]))
            .unionByName(rows(s, "signal_log", ["not_null", "signal_allowed", "probability_range"])))


def backtest_summary_row(folds: DataFrame) -> DataFrame:
    """Mean metrics over folds that ran, rounded half-to-even to 4 places; no
    row when none ran.  ``folds`` has auc, precision and recall per fold."""
    agg = folds.agg(F.count(F.lit(1)).cast("int").alias("n_folds"),
                    F.bround(F.avg("auc"), 4).alias("mean_auc"),
                    F.bround(F.avg("precision"), 4).alias("mean_precision"),
                    F.bround(F.avg("recall"), 4).alias("mean_recall"))
    return agg.where(F.col("n_folds") > 0)
