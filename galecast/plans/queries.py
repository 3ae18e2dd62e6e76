"""Named queries over a folder of landed input tables.

Each function takes ``(spark, folder)``, reads the landed tables of that
folder and returns a DataFrame.  Jobs that must write tables write them into
a fresh lake under the cluster's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions import casts, geo, text, timefmt, weather as wx
from galecast.lake import Lake
from galecast.operators import aftermath, clean, drift, hindsight, ml, proximity, serving
from galecast.plans import jobs
from galecast.plans.stages import Inputs
from galecast.session import shared_dir
from galecast.sources import advisories, best_track, prices

DEFAULT_STORM = "AL47002027"
SNAPSHOT_CUTOFF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _model_path(spark: SparkSession, folder: str, name: str = "price_spike") -> str:
    """Saved-model location for the inputs of one folder."""
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.abspath(folder).strip("/"))
    return os.path.join(shared_dir(spark), "models", tag, name)


def _saved_model(spark: SparkSession, inp: Inputs):
    """The saved model of these inputs; trained and saved when there is none."""
    path = _model_path(spark, inp.folder)
    if not jobs.model_available(spark, path):
        jobs.train_classifier(inp.gold(), path)
    return jobs.load_model(path), path


# -- scalar functions over the tables ------------------------------------------
def haversine_km(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance between every valid facility and weather site."""
    inp = Inputs(spark, folder)
    fac = inp.silver_facilities().select("refinery_id", F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    sites = inp.table("weather_sites").select("site_name", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    # every pair is the result; the site list is short and fixed
    return fac.crossJoin(sites).select(
        "refinery_id", "site_name", geo.haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("distance_km"))


def web_mercator(spark: SparkSession, folder: str) -> DataFrame:
    """Facility coordinates projected to Web Mercator metres."""
    fac = Inputs(spark, folder).silver_facilities()
    return fac.select("refinery_id", "lat", "lon", geo.web_mercator_x(F.col("lon")).alias("x"),
                      geo.web_mercator_y(F.col("lat")).alias("y"))


def storm_name_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Storm name taken from each distinct advisory title."""
    titles = Inputs(spark, folder).raw_advisories().select(F.col("status").alias("title")).distinct()
    return titles.select("title", text.storm_name_from_title(F.col("title")).alias("storm_name"))


def iso_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Advisory times rendered as ISO-8601 UTC text."""
    adv = Inputs(spark, folder).silver_advisories()
    return adv.select("storm_id", "pub_date", timefmt.iso_utc(F.col("pub_date")).alias("pub_date_iso"),
                      timefmt.iso_utc(F.col("ingested_at")).alias("recorded_at_iso"))


def _weather_summary(inp: Inputs) -> DataFrame:
    w = inp.weather()
    category = wx.weather_category(F.col("weather_code"), F.col("ok"))
    phase = wx.day_phase(F.col("ok"), F.col("is_day"), F.col("local_time"), F.col("sunrise"), F.col("sunset"),
                         F.col("observed_at"), F.col("utc_offset_min"))
    return w.withColumns({"category": category, "phase": phase}).withColumns(
        {"label": wx.weather_label(F.col("category"), F.col("phase")),
         "temp_f": wx.fahrenheit_whole(F.col("temperature_c"))})


def weather_category(spark: SparkSession, folder: str) -> DataFrame:
    """Display category of each weather observation."""
    return _weather_summary(Inputs(spark, folder)).select("payload_id", "weather_code", "category")


def day_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Dawn, dusk, day or night of each weather observation."""
    return _weather_summary(Inputs(spark, folder)).select("payload_id", "phase")


def weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Condition label and whole Fahrenheit of each weather observation."""
    return _weather_summary(Inputs(spark, folder)).select("payload_id", "category", "phase", "label", "temp_f")


def weather_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Current conditions per site: its newest observation."""
    from galecast.operators.dedup import keep_first
    s = _weather_summary(Inputs(spark, folder)).where(F.col("site_name").isNotNull())
    newest = keep_first(s, ["site_name"], [F.desc("observed_at"), F.desc("payload_id")])
    return newest.select("site_name", "region", "observed_at", "category", "phase", "label", "temp_f")


def weather_payload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Current weather fields of each response with its site."""
    return Inputs(spark, folder).weather()


def compass_to_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Signed degrees of each best-track position."""
    raw = Inputs(spark, folder).raw_history()
    return raw.select("file_name", "line_no", F.col("lat").alias("lat_text"), F.col("lon").alias("lon_text"),
                      geo.compass_to_degrees(F.col("lat"), "S").alias("lat"),
                      geo.compass_to_degrees(F.col("lon"), "W").alias("lon"))


def feed_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Instant of each distinct RSS publication date text."""
    texts = Inputs(spark, folder).raw_advisories().select(F.col("pub_date").alias("pub_date_text")).distinct()
    return texts.select("pub_date_text", timefmt.feed_timestamp(F.col("pub_date_text")).alias("pub_date"))


def compact_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Instant of each distinct best-track date-time text."""
    texts = Inputs(spark, folder).raw_history().select(F.col("pub_date").alias("pub_date_text")).distinct()
    return texts.select("pub_date_text", timefmt.compact_timestamp(F.col("pub_date_text")).alias("pub_date"))


def lenient_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw texts converted to int, double and date, null on failure."""
    inp = Inputs(spark, folder)
    wind = inp.raw_advisories().select(F.col("wind_speed_kt").alias("raw"))
    els = prices.elements(inp.table("price_payloads"))
    raw = wind.unionByName(els.select(F.col("period").alias("raw"))).unionByName(els.select(F.col("value").alias("raw")))
    texts = raw.where(F.col("raw").isNotNull()).select(casts.strip_ws(F.col("raw")).alias("text")).distinct()
    return texts.select("text", casts.as_int(F.col("text")).alias("as_int"),
                        casts.as_double(F.col("text")).alias("as_double"), casts.as_date(F.col("text")).alias("as_date"))


def week_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Monday of the week of every storm time and price date."""
    inp = Inputs(spark, folder)
    vals = inp.storm_points().select(F.col("pub_date").alias("value")).unionByName(
        inp.silver_prices().select(F.col("period").cast("timestamp").alias("value"))).distinct()
    return vals.select("value", timefmt.week_start(F.col("value")).alias("week"))


# -- sources --------------------------------------------------------------------
def advisory_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per real advisory item of every polled document."""
    return Inputs(spark, folder).raw_advisories()


def best_track_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per best-track line, with its storm header."""
    return Inputs(spark, folder).raw_history()


def price_payload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per reported period with a numeric value."""
    return Inputs(spark, folder).raw_prices()


def facility_load(spark: SparkSession, folder: str) -> DataFrame:
    """Facility list appended to the raw facility table."""
    inp = Inputs(spark, folder)
    lake = Lake.for_run(spark, "facility_load")
    jobs.facility_load(inp.raw_facilities(), lake)
    return lake.read("raw", "facilities")


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Polled documents that give no advisory rows, with the reason."""
    return advisories.quarantine(Inputs(spark, folder).table("advisory_feeds"))


def placeholder_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Off-season placeholder items removed by parsing."""
    return advisories.placeholder_items(Inputs(spark, folder).table("advisory_feeds"))


def missing_value_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Track lines and price elements dropped as missing values."""
    inp = Inputs(spark, folder)
    return best_track.missing_wind_lines(inp.table("track_lines"), inp.block_lines).unionByName(
        prices.dropped_values(inp.table("price_payloads")))


def header_fill_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Every best-track line with the storm of the nearest header above it."""
    inp = Inputs(spark, folder)
    return best_track.header_assignment(inp.table("track_lines"), inp.block_lines)


def recent_n_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Newest 104 weekly periods of each series."""
    out = prices.recent_periods(Inputs(spark, folder).table("price_payloads"), 104)
    return out.select("series", "period", F.col("rank").cast("int"))


# -- ingest jobs -------------------------------------------------------------------
def advisory_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse polled advisory documents and append them to the raw table."""
    inp = Inputs(spark, folder)
    lake = Lake.for_run(spark, "advisory_ingest")
    jobs.advisory_ingest(inp.table("advisory_feeds"), lake)
    return lake.read("raw", "advisories")


def best_track_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all best-track files and replace the raw history table."""
    inp = Inputs(spark, folder)
    lake = Lake.for_run(spark, "best_track_ingest")
    jobs.best_track_ingest(inp.table("track_lines"), lake, inp.as_of, inp.block_lines)
    return lake.read("raw", "history")


def price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten polled price responses and append them to the raw table."""
    inp = Inputs(spark, folder)
    lake = Lake.for_run(spark, "price_ingest")
    jobs.price_ingest(inp.table("price_payloads"), inp.table("price_series"), lake)
    return lake.read("raw", "prices")


# -- silver -------------------------------------------------------------------------
def clean_advisories(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, validated advisories: one row per storm and advisory time."""
    return Inputs(spark, folder).silver_advisories()


def clean_best_track(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, validated history: one row per storm and time."""
    return Inputs(spark, folder).silver_history()


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Validated prices: one row per series and week."""
    return Inputs(spark, folder).silver_prices()


def clean_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """One valid current row per facility."""
    return Inputs(spark, folder).silver_facilities()


def union_live_history(spark: SparkSession, folder: str) -> DataFrame:
    """Live advisories and history as one point set, live rows preferred."""
    return Inputs(spark, folder).storm_points()


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four cleaned tables from raw inputs and report their sizes."""
    inp = Inputs(spark, folder)
    lake = Lake.for_run(spark, "silver_refresh")
    jobs.advisory_ingest(inp.table("advisory_feeds"), lake)
    jobs.best_track_ingest(inp.table("track_lines"), lake, inp.as_of, inp.block_lines)
    jobs.price_ingest(inp.table("price_payloads"), inp.table("price_series"), lake)
    jobs.facility_load(inp.raw_facilities(), lake)
    return jobs.silver_refresh(lake, inp.as_of)


# -- proximity and features -----------------------------------------------------------
def proximity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every storm point and facility pair within 250 km."""
    inp = Inputs(spark, folder)
    return proximity.proximity_pairs(inp.storm_points(), inp.silver_facilities())


def total_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Total capacity of all valid facilities."""
    return proximity.total_capacity(Inputs(spark, folder).silver_facilities())


def weekly_capacity_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, the share of facility capacity within 250 km of a storm."""
    inp = Inputs(spark, folder)
    return proximity.weekly_capacity_at_risk(inp.storm_points(), inp.silver_facilities())


def storm_capacity_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per storm, facilities ever within 250 km and their capacity share."""
    inp = Inputs(spark, folder)
    return proximity.storm_capacity_exposure(inp.storm_points(), inp.silver_facilities())


def track_buffer_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities inside the projected buffer of one storm's track."""
    inp = Inputs(spark, folder)
    return proximity.track_buffer_facilities(inp.points_of_storm(DEFAULT_STORM), inp.silver_facilities(), DEFAULT_STORM)


def storm_landfall_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per storm and facility within 250 km: first contact time and the wind
    then, peak wind in range, closest distance (for landfall reports)."""
    inp = Inputs(spark, folder)
    return proximity.storm_first_contact(inp.storm_points(), inp.silver_facilities())


def storm_facility_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Every storm and facility pair within the projected buffer."""
    inp = Inputs(spark, folder)
    return proximity.storm_facility_exposure(inp.storm_points(), inp.silver_facilities())


def gold_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table from raw feeds: seven features and the spike label per
    weekly price row; overwrites the gold table."""
    inp = Inputs(spark, folder)
    gold, _ = jobs.gold_features(inp, Lake.for_run(spark, "gold_features"))
    return gold


def routine_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Routine run: land, clean, rebuild features and publish."""
    return jobs.routine_refresh(Inputs(spark, folder), Lake.for_run(spark, "routine_refresh"))


def historical_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Reload all history and prices, rebuild cleaned tables and features."""
    return jobs.historical_backfill(Inputs(spark, folder), Lake.for_run(spark, "historical_backfill"))


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Seven features as an ordered array of doubles, with the label."""
    rows = ml.complete_cases(Inputs(spark, folder).gold())
    return rows.select("series", "period", ml.feature_array().alias("features"), "label")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded hash split of training rows into train and test."""
    rows = ml.complete_cases(Inputs(spark, folder).gold())
    return rows.select("series", "period", ml.holdout_flag().alias("is_test"))


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifier, save it over the previous one, report quality."""
    inp = Inputs(spark, folder)
    _, report = jobs.train_classifier(inp.gold(), _model_path(spark, folder))
    return report


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Spike probability of every gold row from the saved model."""
    inp = Inputs(spark, folder)
    model, _ = _saved_model(spark, inp)
    return jobs.batch_score(model, inp.gold())


def _standin_scored(inp: Inputs) -> DataFrame:
    # The exposure share stands in for a model score, so the metric
    # operators can be checked without a fitted model.
    return ml.complete_cases(inp.gold()).withColumn("score", F.col("refinery_capacity_at_risk_pct"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per grade of the exposure share against the label."""
    return ml.roc_auc(_standin_scored(Inputs(spark, folder)), "score", group=["grade"])


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per grade at score >= 0.65."""
    return ml.threshold_metrics(_standin_scored(Inputs(spark, folder)), "score", 0.65, group=["grade"])


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Expanding-window train and test slices of the feature rows."""
    rows = ml.complete_cases(Inputs(spark, folder).gold())
    return ml.walk_forward_folds(rows).select("fold", "series", "period", "role")


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold metrics of the exposure share as a stand-in score."""
    folds = ml.walk_forward_folds(_standin_scored(Inputs(spark, folder)))
    test = folds.where(F.col("role") == "test")
    auc = ml.roc_auc(test, "score", group=["fold"]).select("fold", "auc")
    pr = ml.threshold_metrics(test, "score", 0.65, group=["fold"]).select("fold", "precision", "recall")
    return serving.backtest_summary_row(auc.join(pr, "fold"))


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Refit per fold, score its test slice, log the mean metrics."""
    inp = Inputs(spark, folder)
    return jobs.walk_forward_backtest(inp.gold(), Lake.for_run(spark, "walk_forward_backtest"), inp.as_of)


def forecast_signals(spark: SparkSession, folder: str) -> DataFrame:
    """BUY or WAIT for every fuel series, by a forecaster of next week's spikes trained on all weeks before."""
    inp = Inputs(spark, folder)
    return jobs.forecast_signals(inp.gold(), _model_path(spark, folder, "next_week_spike"), Lake.for_run(spark, "forecast_signals"), inp.as_of)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well next week's spikes would have been forecast, in folds that share no week."""
    inp = Inputs(spark, folder)
    return jobs.forecast_backtest(inp.gold(), Lake.for_run(spark, "forecast_backtest"), inp.as_of)


def forecast_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much the forecast of next week's spikes loses when each of its inputs is shuffled."""
    return jobs.forecast_drivers(Inputs(spark, folder).gold())


def forecast_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retraining of the forecaster; a new model goes live only if it does better on the last year."""
    return jobs.forecast_retrain(Inputs(spark, folder).gold(), Lake.for_run(spark, "forecast_retrain"))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with the prices and features that were known when each week was first reported."""
    inp = Inputs(spark, folder)
    return hindsight.point_in_time_features(inp.raw_prices(), inp.silver_prices(), inp.raw_advisories(), inp.silver_history(),
                                            inp.silver_facilities())


def signal_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's logged model inputs have moved from the training rows."""
    inp = Inputs(spark, folder)
    return drift.signal_input_drift(inp.table("signal_log"), inp.gold())


def signal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the newest feature row with the saved model, if there is one, and log a BUY or WAIT signal."""
    inp = Inputs(spark, folder)
    return jobs.signal_job(inp.gold(), _model_path(spark, folder), Lake.for_run(spark, "signal_job"), inp.as_of)


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """The seven features of the newest feature row."""
    return jobs.latest_features(Inputs(spark, folder).gold())


# -- serving --------------------------------------------------------------------------
def latest_storm_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Newest advisory of each storm as its snapshot row."""
    return serving.latest_storm_snapshot(Inputs(spark, folder).silver_advisories())


def active_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Storms marked active in the snapshot."""
    return serving.active_storms(serving.latest_storm_snapshot(Inputs(spark, folder).silver_advisories()))


def snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of advisories before 2027 merged with the newer ones."""
    adv = Inputs(spark, folder).silver_advisories()
    cutoff = F.lit(SNAPSHOT_CUTOFF).cast("timestamp")
    target = serving.latest_storm_snapshot(adv.where(F.col("ingested_at") < cutoff))
    incoming = serving.latest_storm_snapshot(adv.where(F.col("ingested_at") >= cutoff))
    lake = Lake.for_run(spark, "snapshot_upsert")
    lake.write_version(target, "serving", "storms")
    stored = lake.read_latest("serving", "storms", jobs.SNAPSHOT_SCHEMA)
    lake.write_version(serving.snapshot_upsert(stored, incoming), "serving", "storms")
    return lake.read_latest("serving", "storms", jobs.SNAPSHOT_SCHEMA)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Clean prices not yet published; appended to the published prices."""
    inp = Inputs(spark, folder)
    rows = serving.price_publish_rows(inp.silver_prices(), inp.published_prices)
    lake = Lake.for_run(spark, "insert_if_absent")
    lake.append(rows, "serving", "prices", jobs.PUBLISHED_SCHEMA)
    return lake.read("serving", "prices", jobs.PUBLISHED_SCHEMA)


def track_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned advisory published once as a track point."""
    adv = Inputs(spark, folder).silver_advisories()
    lake = Lake.for_run(spark, "track_publish")
    existing = lake.read("serving", "storm_track", jobs.TRACK_SCHEMA, optional=True)
    new = serving.insert_if_absent(serving.track_points(adv), existing, ["storm_id", "pub_date"])
    lake.append(new, "serving", "storm_track", jobs.TRACK_SCHEMA)
    return lake.read("serving", "storm_track", jobs.TRACK_SCHEMA)


def serving_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish cleaned storms and prices to the serving tables."""
    inp = Inputs(spark, folder)
    lake = Lake.for_run(spark, "serving_publish")
    jobs.advisory_ingest(inp.table("advisory_feeds"), lake)
    jobs.price_ingest(inp.table("price_payloads"), inp.table("price_series"), lake)
    jobs.facility_load(inp.raw_facilities(), lake)
    jobs.silver_refresh(lake, inp.as_of)
    return jobs.serving_publish(lake, inp.published_prices, inp.as_of)


def storm_activity_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any advisory exists, appended to the flag log."""
    inp = Inputs(spark, folder)
    lake = Lake.for_run(spark, "storm_activity_flag")
    lake.append(serving.storm_activity_flag(inp.silver_advisories(), inp.as_of), "serving", "storm_flags",
                jobs.FLAG_SCHEMA)
    return lake.read("serving", "storm_flags", jobs.FLAG_SCHEMA)


def storm_track(spark: SparkSession, folder: str) -> DataFrame:
    """All track points of one storm in time order."""
    adv = Inputs(spark, folder).advisories_of_storm(DEFAULT_STORM)
    return serving.storm_track(serving.track_points(adv), DEFAULT_STORM)


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline: active storms, top wind, newest regular price."""
    inp = Inputs(spark, folder)
    return serving.headline_metrics(serving.latest_storm_snapshot(inp.silver_advisories()), inp.published_prices)


def price_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per week, one price column per grade."""
    return serving.price_pivot(Inputs(spark, folder).published_prices)


def price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks of prices of a region and the newest one."""
    return serving.price_coverage(Inputs(spark, folder).published_prices)


def latest_price_per_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Newest published price of every region and grade."""
    return serving.latest_price_per_grade(Inputs(spark, folder).published_prices)


def latest_prices_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The nine published rows that sort first by period descending."""
    return serving.latest_prices_top_k(Inputs(spark, folder).published_prices)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Regular gulf-coast prices of the last 90 days before the newest week."""
    return serving.price_history(Inputs(spark, folder).published_prices)


def latest_signal(spark: SparkSession, folder: str) -> DataFrame:
    """The newest logged signal, or WAIT when the log is empty."""
    return serving.latest_signal(Inputs(spark, folder).table("signal_log"))


def latest_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The newest logged backtest summary."""
    return serving.latest_model_metrics(Inputs(spark, folder).table("backtest_log"))


def signal_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Logged signals re-derived from their probability, with agreement."""
    return serving.signal_rule_check(Inputs(spark, folder).table("signal_log"))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Signal log without replayed entries."""
    return serving.dedup_signal_log(Inputs(spark, folder).table("signal_log"))


def buy_signal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Points where the logged signal turns to BUY."""
    return serving.buy_signal_alerts(Inputs(spark, folder).table("signal_log"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the serving tables' rules, per rule."""
    inp = Inputs(spark, folder)
    return serving.constraint_violations(inp.published_prices, inp.table("signal_log"))


# -- what followed ----------------------------------------------------------------------
def signal_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged BUY or WAIT with the price change within a week, per fuel series."""
    inp = Inputs(spark, folder)
    return aftermath.signal_outcome(inp.table("signal_log"), inp.silver_prices())


def fuel_purchase_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What following the logged signals would have saved a buyer of each fuel series."""
    inp = Inputs(spark, folder)
    return aftermath.purchase_savings(inp.table("signal_log"), inp.silver_prices())


def _first_contacts(inp: Inputs) -> DataFrame:
    return aftermath.first_contacts(proximity.proximity_pairs(inp.storm_points(), inp.silver_facilities()))


def price_spike_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks from each storm's first contact with a facility to the next price spike of each series."""
    inp = Inputs(spark, folder)
    return aftermath.spike_lead_time(_first_contacts(inp), inp.silver_prices())


def storm_price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes in the weeks after storms reach facilities, beside the usual ones."""
    inp = Inputs(spark, folder)
    return aftermath.storm_price_response(_first_contacts(inp), inp.silver_prices())


# -- streams ----------------------------------------------------------------------------
def _landed(folder: str, name: str) -> str:
    """Glob of the landed files of one input table (a stream source path)."""
    return f"{folder.rstrip('/')}/{name}.parquet*"


def stream_advisory_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of landed advisory documents into the raw table."""
    from galecast.streaming import jobs as sj
    Inputs(spark, folder)
    return sj.stream_advisory_ingest(spark, _landed(folder, "advisory_feeds"),
                                     Lake.for_run(spark, "stream_advisory_ingest"))


def stream_price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of landed price responses into the raw table."""
    from galecast.streaming import jobs as sj
    inp = Inputs(spark, folder)
    return sj.stream_price_ingest(spark, _landed(folder, "price_payloads"), inp.table("price_series"),
                                  Lake.for_run(spark, "stream_price_ingest"))


def stream_price_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each series week once from overlapping price polls, earliest ingest wins."""
    from galecast.streaming import jobs as sj
    inp = Inputs(spark, folder)
    return sj.stream_price_dedup(spark, _landed(folder, "price_payloads"), inp.table("price_series"),
                                 Lake.for_run(spark, "stream_price_dedup"))


def stream_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Storm snapshot kept current on each poll."""
    from galecast.streaming import jobs as sj
    Inputs(spark, folder)
    return sj.stream_snapshot_upsert(spark, _landed(folder, "advisory_feeds"),
                                     Lake.for_run(spark, "stream_snapshot_upsert"))


def stream_gated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rebuild (and signal) only for polls that hold a real advisory."""
    from galecast.streaming import jobs as sj
    inp = Inputs(spark, folder)
    return sj.stream_gated_refresh(spark, _landed(folder, "advisory_feeds"), inp,
                                   Lake.for_run(spark, "stream_gated_refresh"),
                                   model_path=_model_path(spark, folder))


def stream_weekly_storm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly storm summary maintained over streamed advisories."""
    from galecast.streaming import jobs as sj
    Inputs(spark, folder)
    return sj.stream_weekly_storm_summary(spark, _landed(folder, "advisory_feeds"),
                                          Lake.for_run(spark, "stream_weekly_storm_summary"))


def stream_buy_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """BUY alerts raised as logged signals stream in."""
    from galecast.streaming import jobs as sj
    Inputs(spark, folder)
    return sj.stream_buy_alerts(spark, _landed(folder, "signal_log"), Lake.for_run(spark, "stream_buy_alerts"))


def stream_facility_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell that streamed storms spend within reach of a facility, with an alert as each begins."""
    from galecast.streaming import jobs as sj
    inp = Inputs(spark, folder)
    return sj.stream_facility_watch(spark, _landed(folder, "advisory_feeds"), inp.silver_facilities(),
                                    Lake.for_run(spark, "stream_facility_watch"))
