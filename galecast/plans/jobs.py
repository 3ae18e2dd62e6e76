"""Jobs that write layered tables.

Every job takes its inputs as DataFrames or a :class:`~galecast.plans.stages.Inputs`
and a :class:`~galecast.lake.Lake`, writes its tables, and returns what it
reports (row counts, appended rows, metrics) as a DataFrame.  Row counts are
observed during the write, so each plan runs once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, MapType, StringType, StructField,
                               StructType, TimestampType, DateType)

from galecast.lake import Lake, list_children, path_exists
from galecast.operators import clean, features, forecast, ml, serving
from galecast.plans.stages import Inputs
from galecast.sources import advisories, best_track, prices
from galecast.sources.tables import (FEED_REJECT_SCHEMA, RAW_ADVISORY_SCHEMA, RAW_FACILITY_SCHEMA,
                                     RAW_HISTORY_SCHEMA, RAW_PRICE_SCHEMA)

SNAPSHOT_SCHEMA = StructType([
    StructField("storm_id", StringType()), StructField("storm_name", StringType()),
    StructField("status", StringType()), StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    StructField("wind_speed_kt", IntegerType()), StructField("active", BooleanType()),
    StructField("recorded_at", TimestampType()), StructField("pub_date", TimestampType())])
TRACK_SCHEMA = StructType([
    StructField("point_id", StringType()), StructField("storm_id", StringType()), StructField("lat", DoubleType()),
    StructField("lon", DoubleType()), StructField("wind_speed_kt", IntegerType()),
    StructField("recorded_at", TimestampType()), StructField("pub_date", TimestampType())])
PUBLISHED_SCHEMA = StructType([
    StructField("price_row_id", StringType()), StructField("region", StringType()), StructField("grade", StringType()),
    StructField("price_usd", DoubleType()), StructField("ingested_at", TimestampType()),
    StructField("period", DateType()), StructField("series", StringType())])
FLAG_SCHEMA = StructType([StructField("active", BooleanType()), StructField("created_at", TimestampType())])
SIGNAL_SCHEMA = StructType([
    StructField("signal", StringType()), StructField("probability", DoubleType()),
    StructField("threshold", DoubleType()), StructField("features", MapType(StringType(), DoubleType())),
    StructField("created_at", TimestampType())])
# One row per series and forecast; ``created_at`` and the features as in the signal log.
FORECAST_SCHEMA = StructType([
    StructField("series", StringType()), StructField("region", StringType()), StructField("grade", StringType()),
    StructField("period", DateType()), *SIGNAL_SCHEMA.fields])
FORECASTER_SCHEMA = StructType([
    StructField("created_at", TimestampType()), StructField("n_rows", LongType()), StructField("n_train", LongType()),
    StructField("n_test", LongType()), StructField("auc", DoubleType()), StructField("f1", DoubleType())])
METRICS_SCHEMA = StructType([
    StructField("created_at", TimestampType()), StructField("run_id", StringType()),
    StructField("n_folds", IntegerType()), StructField("mean_auc", DoubleType()),
    StructField("mean_precision", DoubleType()), StructField("mean_recall", DoubleType())])

DRIVER_SCHEMA = "input string, fold int, n_test bigint, auc double, shuffled_auc double, importance double"
RETRAIN_SCHEMA = ("run_date date, n_train bigint, n_test bigint, n_spikes bigint, live_auc double, candidate_auc double, "
                  "promoted boolean")


def _counts(spark: SparkSession, name_col: str, value_col: str, rows: list[tuple[str, int]]) -> DataFrame:
    schema = StructType([StructField(name_col, StringType()), StructField(value_col, LongType())])
    return spark.createDataFrame(rows, schema)


# -- ingest -------------------------------------------------------------------
def advisory_ingest(feeds: DataFrame, lake: Lake) -> int:
    """Parse polled documents, append rows to the raw advisory table and the
    documents that gave no rows to the rejects beside it.  The documents are
    parsed once (persisted) for both outputs."""
    docs = advisories.parse_documents(feeds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = lake.append(advisories.advisory_rows(docs), "raw", "advisories", RAW_ADVISORY_SCHEMA)
        lake.append(advisories.quarantine(docs), "raw", "advisory_rejects", FEED_REJECT_SCHEMA)
    finally:
        docs.unpersist()
    return n


def best_track_ingest(track_lines: DataFrame, lake: Lake, as_of: dt.datetime,
                      block_lines: int = best_track.DEFAULT_BLOCK_LINES) -> int:
    """Parse all best-track files and replace the raw history table."""
    rows = best_track.track_rows(track_lines, as_of, block_lines)
    return lake.overwrite(rows.select(*RAW_HISTORY_SCHEMA.fieldNames()), "raw", "history")


def price_ingest(payloads: DataFrame, series: DataFrame, lake: Lake) -> int:
    """Flatten price responses and append them to the raw price table."""
    return lake.append(prices.price_rows(payloads, series), "raw", "prices", RAW_PRICE_SCHEMA)


def facility_load(facility_rows: DataFrame, lake: Lake) -> int:
    """Append the facility list to the raw facility table."""
    return lake.append(facility_rows, "raw", "facilities", RAW_FACILITY_SCHEMA)


# -- silver and gold ----------------------------------------------------------
def silver_refresh(lake: Lake, as_of: dt.datetime) -> DataFrame:
    """Rebuild the four silver tables from the raw tables of the lake."""
    stamp = F.lit(as_of).cast("timestamp")
    built = {
        "advisories": clean.clean_advisories(lake.read("raw", "advisories", RAW_ADVISORY_SCHEMA, optional=True)),
        "best_track": clean.clean_best_track(lake.read("raw", "history", RAW_HISTORY_SCHEMA, optional=True)),
        "prices": clean.clean_prices(lake.read("raw", "prices", RAW_PRICE_SCHEMA, optional=True)),
        "facilities": clean.clean_facilities(lake.read("raw", "facilities", RAW_FACILITY_SCHEMA, optional=True)),
    }
    counts = [(name, lake.overwrite(df.withColumn("processed_at", stamp), "silver", name)) for name, df in built.items()]
    return _counts(lake.spark, "table_name", "row_count", counts)


def silver_table(lake: Lake, name: str) -> DataFrame:
    return lake.read("silver", name).drop("processed_at")


def gold_from_silver(lake: Lake) -> tuple[DataFrame, int]:
    """Rebuild and overwrite the gold feature table from the silver tables."""
    history = silver_table(lake, "best_track") if lake.exists("silver", "best_track") else None
    points = clean.union_live_history(silver_table(lake, "advisories"), history)
    gold = features.build_gold(points, silver_table(lake, "prices"), silver_table(lake, "facilities"))
    n = lake.overwrite(gold, "gold", "features")
    return lake.read("gold", "features"), n


def gold_features(inputs: Inputs, lake: Lake) -> tuple[DataFrame, int]:
    """Gold features straight from the landed inputs; overwrites the table."""
    n = lake.overwrite(inputs.gold(), "gold", "features")
    return lake.read("gold", "features"), n


# -- serving ------------------------------------------------------------------
def serving_publish(lake: Lake, published: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Publish silver storms and prices to the serving tables of the lake.

    Snapshot upsert by storm id (new version), idempotent track append,
    insert-if-absent prices (against ``published`` and earlier inserts) and
    one activity flag.  Returns rows written per serving table.
    """
    adv = silver_table(lake, "advisories")
    snap_in = serving.latest_storm_snapshot(adv)
    snap_old = lake.read_latest("serving", "storms", SNAPSHOT_SCHEMA)
    lake.write_version(serving.snapshot_upsert(snap_old, snap_in), "serving", "storms")
    n_storms = snap_in.count()

    track_old = lake.read("serving", "storm_track", TRACK_SCHEMA, optional=True)
    new_points = serving.insert_if_absent(serving.track_points(adv), track_old, ["storm_id", "pub_date"])
    n_track = lake.append(new_points, "serving", "storm_track", TRACK_SCHEMA)

    stored = published.select(*PUBLISHED_SCHEMA.fieldNames()).unionByName(
        lake.read("serving", "prices", PUBLISHED_SCHEMA, optional=True))
    new_prices = serving.price_publish_rows(silver_table(lake, "prices"), stored)
    n_prices = lake.append(new_prices, "serving", "prices", PUBLISHED_SCHEMA)

    n_flags = lake.append(serving.storm_activity_flag(adv, as_of), "serving", "storm_flags", FLAG_SCHEMA)
    return _counts(lake.spark, "table_name", "rows_written",
                   [("storms", n_storms), ("storm_track", n_track), ("prices", n_prices), ("flags", n_flags)])


def routine_refresh(inputs: Inputs, lake: Lake) -> DataFrame:
    """Land advisories, prices and facilities; clean; rebuild gold; publish.

    History comes from the raw history table when present, else from the
    landed best-track lines.  Returns the gold rows.
    """
    advisory_ingest(inputs.table("advisory_feeds"), lake)
    price_ingest(inputs.table("price_payloads"), inputs.table("price_series"), lake)
    facility_load(inputs.raw_facilities(), lake)
    if not lake.exists("raw", "history"):
        best_track_ingest(inputs.table("track_lines"), lake, inputs.as_of, inputs.block_lines)
    silver_refresh(lake, inputs.as_of)
    gold, _ = gold_from_silver(lake)
    serving_publish(lake, inputs.published_prices, inputs.as_of)
    return gold


def historical_backfill(inputs: Inputs, lake: Lake) -> DataFrame:
    """Reload all track history and all price history, then rebuild the
    silver history, silver prices and gold tables."""
    n_raw = best_track_ingest(inputs.table("track_lines"), lake, inputs.as_of, inputs.block_lines)
    price_ingest(inputs.table("price_payloads"), inputs.table("price_series"), lake)
    stamp = F.lit(inputs.as_of).cast("timestamp")
    hist = clean.clean_best_track(lake.read("raw", "history"))
    n_hist = lake.overwrite(hist.withColumn("processed_at", stamp), "silver", "best_track")
    prc = clean.clean_prices(lake.read("raw", "prices", RAW_PRICE_SCHEMA, optional=True))
    n_prices = lake.overwrite(prc.withColumn("processed_at", stamp), "silver", "prices")
    live = clean.clean_advisories(inputs.raw_advisories())
    points = clean.union_live_history(live, silver_table(lake, "best_track"))
    gold = features.build_gold(points, silver_table(lake, "prices"), inputs.silver_facilities())
    n_gold = lake.overwrite(gold, "gold", "features")
    return _counts(lake.spark, "table_name", "row_count", [("raw_history", n_raw), ("silver_history", n_hist),
                                                           ("silver_prices", n_prices), ("gold", n_gold)])


# -- model --------------------------------------------------------------------
def train_classifier(gold: DataFrame, model_path: str, params: dict | None = None,
                     seed: int = ml.DEFAULT_SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit on the hash-split train rows, save over the previous model, and
    report n_rows, n_train, n_test, hold-out AUC and F1 at 0.5."""
    rows = ml.complete_cases(gold).withColumn("is_test", ml.holdout_flag(seed))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    n_rows = rows.count()
    if n_rows < ml.MIN_TRAIN_ROWS:
        rows.unpersist()
        raise ValueError(f"need at least {ml.MIN_TRAIN_ROWS} complete rows to train, found {n_rows}")
    model = ml.fit_classifier(rows.where(~F.col("is_test")), params, seed)
    model.write().overwrite().save(model_path)
    test = ml.score(model, rows.where(F.col("is_test")), "p")
    auc = ml.roc_auc(test, "p").select("auc")
    f1 = ml.threshold_metrics(test, "p", 0.5).select("f1")
    counts = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("is_test")).alias("n_train"),
                      F.count_if(F.col("is_test")).alias("n_test"))
    report = counts.select("n_rows", "n_train", "n_test",
                           F.coalesce(auc.scalar(), F.lit(0.0)).alias("auc"),
                           F.coalesce(f1.scalar(), F.lit(0.0)).alias("f1"))
    return model, report


def load_model(model_path: str) -> PipelineModel:
    return PipelineModel.load(model_path)


def model_available(spark: SparkSession, model_path: str) -> bool:
    return path_exists(spark, f"{model_path}/metadata")


def batch_score(model: PipelineModel, gold: DataFrame) -> DataFrame:
    """Probability of a spike for each gold row; exposure defaults to 0.0 and
    rows missing any other feature are dropped."""
    rows = gold.withColumn("refinery_capacity_at_risk_pct",
                           F.coalesce(F.col("refinery_capacity_at_risk_pct"), F.lit(0.0)))
    for c in features.FEATURE_COLUMNS:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.select("series", "period", *[F.col(c).cast("double") for c in features.FEATURE_COLUMNS])
    return ml.score(model, rows, "probability")


def latest_features(gold: DataFrame) -> DataFrame:
    """The newest gold row (ties by region, grade, series; nulls first)."""
    newest = gold.orderBy(F.desc("week"), F.asc_nulls_first("region"), F.asc_nulls_first("grade"),
                          F.asc_nulls_first("series")).limit(1)
    return newest.select("region", "grade", "series", "week", *features.FEATURE_COLUMNS)


def new_signal(gold: DataFrame, model_path: str, as_of: dt.datetime,
               threshold: float = serving.DEFAULT_THRESHOLD) -> DataFrame:
    """BUY or WAIT for the newest feature row; no row without features or a saved model.

    A feature that is missing there counts as 0: no storm, or no earlier price to compare with.
    The logged features show it as missing.
    """
    spark = gold.sparkSession
    if not model_available(spark, model_path):
        return spark.createDataFrame([], SIGNAL_SCHEMA)
    value = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
    bag = F.create_map(*[x for c in features.FEATURE_COLUMNS for x in (F.lit(c), F.col(c).cast("double"))])
    newest = latest_features(gold).withColumn("as_found", bag).withColumns({c: value(c) for c in features.FEATURE_COLUMNS})
    scored = ml.score(load_model(model_path), newest, "p")
    return scored.select(serving.signal_of(F.col("p"), threshold).alias("signal"),
                         F.bround("p", 4).alias("probability"), F.lit(threshold).cast("double").alias("threshold"),
                         F.col("as_found").alias("features"), F.lit(as_of).cast("timestamp").alias("created_at"))


def signal_job(gold: DataFrame, model_path: str, lake: Lake, as_of: dt.datetime,
               threshold: float = serving.DEFAULT_THRESHOLD) -> DataFrame:
    """Append the signal of the newest feature row to the log, if there is one."""
    signal = new_signal(gold, model_path, as_of, threshold)
    if model_available(lake.spark, model_path):
        lake.append(signal, "serving", "signals", SIGNAL_SCHEMA)
    return lake.read("serving", "signals", SIGNAL_SCHEMA, optional=True)


def walk_forward_backtest(gold: DataFrame, lake: Lake | None, as_of: dt.datetime, k: int = 5,
                          params: dict | None = None, threshold: float = serving.DEFAULT_THRESHOLD,
                          seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Refit per walk-forward fold, score its test slice, report per-fold
    metrics and append the rounded means to the metrics log (nothing when no
    fold ran)."""
    folds = ml.walk_forward_folds(ml.complete_cases(gold), k)
    per_fold = _fit_folds(folds, params, threshold, seed)
    _log_backtest(per_fold, lake, as_of)
    return per_fold.select("fold", "n_train", "n_test", "auc", "precision", "recall")


def _fit_folds(folds: DataFrame, params: dict | None, threshold: float, seed: int) -> DataFrame:
    """A new model for each fold, with the metrics of its test rows."""
    folds = folds.persist(StorageLevel.MEMORY_AND_DISK)
    fold_ids = [r["fold"] for r in folds.select("fold").distinct().orderBy("fold").collect()]
    parts = [folds.where(F.col("fold") == i) for i in fold_ids]
    models = ml.fit_classifiers([part.where(F.col("role") == "train") for part in parts], params or ml.BACKTEST_PARAMS, seed)
    results = []
    for i, part, model in zip(fold_ids, parts, models):
        test = ml.score(model, part.where(F.col("role") == "test"), "p")
        m = ml.threshold_metrics(test, "p", threshold).select("precision", "recall")
        auc = ml.roc_auc(test, "p").select("auc")
        is_test = F.col("role") == "test"
        tested = lambda c: F.when(is_test, F.col(c))
        counts = part.agg(F.min(tested("week")).alias("test_from"), F.max(tested("week")).alias("test_to"),
                          F.count_if(~is_test).alias("n_train"), F.count_if(is_test).alias("n_test"),
                          F.count_if(is_test & (F.col("label") == 1)).alias("n_spikes"))
        row = counts.select(F.lit(i).cast("int").alias("fold"), *counts.columns, auc.scalar().alias("auc"),
                            m.select("precision").scalar().alias("precision"),
                            m.select("recall").scalar().alias("recall"))
        results.append(row.collect()[0])
    schema = ("fold int, test_from date, test_to date, n_train bigint, n_test bigint, n_spikes bigint, auc double, "
              "precision double, recall double")
    per_fold = folds.sparkSession.createDataFrame(results, schema)
    folds.unpersist()
    return per_fold


def _log_backtest(per_fold: DataFrame, lake: Lake | None, as_of: dt.datetime) -> None:
    if lake is not None:
        summary = serving.backtest_summary_row(per_fold).select(
            F.lit(as_of).cast("timestamp").alias("created_at"), F.lit(uuid.uuid4().hex).alias("run_id"),
            "n_folds", "mean_auc", "mean_precision", "mean_recall")
        lake.append(summary, "serving", "model_metrics", METRICS_SCHEMA)


# -- forecasts ----------------------------------------------------------------
def forecast_signals(gold: DataFrame, model_path: str, lake: Lake, as_of: dt.datetime,
                     threshold: float = serving.DEFAULT_THRESHOLD, params: dict | None = None,
                     seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Retrain the forecaster on next week's labels, then log a BUY or WAIT for every series' newest row.

    The forecaster has a path of its own, as the same-week classifier answers
    another question.  Its hold-out quality and the signals, with the features
    behind them, are appended to the lake.  Fails below 10 labelled rows.
    """
    model, report = train_classifier(forecast.forecast_rows(gold), model_path, params, seed)
    stamp = F.lit(as_of).cast("timestamp").alias("created_at")
    quality = report.select(stamp, "*").first()
    lake.append(gold.sparkSession.createDataFrame([quality], FORECASTER_SCHEMA), "serving", "forecaster_quality", FORECASTER_SCHEMA)
    scored = ml.score(model, forecast.newest_rows(gold), "p")
    as_given = [F.col(c).cast(gold.schema[c].dataType).alias(c) for c in features.FEATURE_COLUMNS]  # scoring makes them doubles
    signals = scored.select(
        "series", "region", "grade", "period", *as_given, F.lit(quality["n_rows"]).cast("long").alias("n_rows"),
        F.bround("p", 4).alias("probability"), F.lit(threshold).cast("double").alias("threshold"),
        serving.signal_of(F.col("p"), threshold).alias("signal"))
    bag = F.create_map(*[x for c in features.FEATURE_COLUMNS for x in (F.lit(c), F.col(c).cast("double"))])
    lake.append(signals.select("*", bag.alias("features"), stamp), "serving", "forecasts", FORECAST_SCHEMA)
    return signals


def forecast_backtest(gold: DataFrame, lake: Lake | None, as_of: dt.datetime, k: int = 5, params: dict | None = None,
                      threshold: float = serving.DEFAULT_THRESHOLD, seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Walk-forward test of next-week forecasts on folds cut between weeks; logs the mean metrics if any fold ran."""
    per_fold = _fit_folds(forecast.weekly_folds(forecast.forecast_rows(gold), k), params, threshold, seed)
    _log_backtest(per_fold, lake, as_of)
    return per_fold


def forecast_drivers(gold: DataFrame, k: int = 5, repeats: int = 5, params: dict | None = None,
                     seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """How much AUC the newest fold's forecasts lose when one input's values are shuffled among its test rows.

    The model is fitted once.  All shuffled versions are scored together, so
    the number of jobs doesn't grow with inputs and repeats.
    """
    folds = forecast.weekly_folds(forecast.forecast_rows(gold), k).persist(StorageLevel.MEMORY_AND_DISK)
    newest = folds.agg(F.max("fold")).first()[0]
    if newest is None:
        return gold.sparkSession.createDataFrame([], DRIVER_SCHEMA)
    part = folds.where(F.col("fold") == newest)
    model = ml.fit_classifier(part.where("role = 'train'"), params or ml.BACKTEST_PARAMS, seed)
    test = part.where("role = 'test'")
    plain = ml.roc_auc(ml.score(model, test, "p"), "p").select((F.col("n_pos") + F.col("n_neg")).alias("n_test"), "auc").first()
    shuffled = ml.roc_auc(ml.score(model, forecast.shuffled_inputs(test, repeats, seed), "p"), "p", group=["input", "repeat"])
    folds.unpersist()
    return shuffled.groupBy("input").agg(F.avg("auc").alias("shuffled_auc")).select(
        "input", F.lit(newest).cast("int").alias("fold"), F.lit(plain["n_test"]).cast("long").alias("n_test"),
        F.lit(plain["auc"]).alias("auc"), "shuffled_auc", (F.lit(plain["auc"]) - F.col("shuffled_auc")).alias("importance"))


def live_forecaster(lake: Lake, before: dt.date | None = None) -> str | None:
    """Path of the forecaster promoted last, by a run earlier than ``before``."""
    root = lake.path("models", "forecaster")
    dates = [c for c in list_children(lake.spark, root) if before is None or c < before.isoformat()]
    return f"{root}/{dates[-1]}" if dates else None


def forecast_retrain(gold: DataFrame, lake: Lake, runs: int = 3, params: dict | None = None,
                     seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Retrain the forecaster on the first of each of the newest ``runs`` months.

    A run sees the rows whose outcome was known by then.  The last year of
    them tests the new model and the live one; the better one is live from
    then on.  Promoted models are kept by run date, so a repeated run meets
    the same live model.  Runs with too few rows, or one kind of outcome in
    the test year, are skipped.
    """
    following = F.lead("period").over(Window.partitionBy("series").orderBy("period"))
    rows = forecast.forecast_rows(gold.withColumn("known_from", following)).persist(StorageLevel.MEMORY_AND_DISK)
    months = rows.select(F.max(F.trunc("period", "month")).alias("m")).select(
        F.transform(F.sequence(F.lit(runs - 1), F.lit(0), F.lit(-1)), lambda i: F.add_months("m", -i)).alias("dates")).first()
    usable = []
    for run_date in [d for d in months["dates"] if d is not None]:
        known = rows.where(F.col("known_from") < F.lit(run_date))
        is_test = F.col("period") >= F.add_months(F.lit(run_date), -12)
        n = known.agg(F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test"),
                      F.count_if(is_test & (F.col("label") == 1)).alias("spikes")).first()
        if n["train"] >= ml.MIN_TRAIN_ROWS and n["spikes"] not in (0, n["test"]):
            usable.append((run_date, n, known.where(~is_test), known.where(is_test)))
    # only the comparisons depend on earlier runs, so all candidates are fitted at once
    candidates = ml.fit_classifiers([train for _, _, train, _ in usable], params, seed)
    reports = []
    for (run_date, n, _, test), candidate in zip(usable, candidates):
        auc = lambda model: ml.roc_auc(ml.score(model, test, "p"), "p").first()["auc"]
        live = live_forecaster(lake, run_date)
        live_auc, candidate_auc = auc(load_model(live)) if live else None, auc(candidate)
        promoted = live_auc is None or candidate_auc > live_auc
        if promoted:
            candidate.write().overwrite().save(f"{lake.path('models', 'forecaster')}/{run_date.isoformat()}")
        reports.append((run_date, n["train"], n["test"], n["spikes"], live_auc, candidate_auc, promoted))
    rows.unpersist()
    return gold.sparkSession.createDataFrame(reports, RETRAIN_SCHEMA)
