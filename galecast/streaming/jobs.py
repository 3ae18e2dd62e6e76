"""Streaming jobs over landed advisory documents, price responses and signals."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from galecast.lake import Lake, list_children, path_exists
from galecast.operators import clean, features, serving
from galecast.operators.dedup import keep_first
from galecast.operators.proximity import DEFAULT_RADIUS_KM
from galecast.operators.watch import facility_spells
from galecast.plans import jobs
from galecast.functions.casts import as_date
from galecast.functions.timefmt import week_start
from galecast.sources import advisories, prices
from galecast.sources.tables import FEED_REJECT_SCHEMA, RAW_ADVISORY_SCHEMA, RAW_PRICE_SCHEMA, flat_schema

FEED_SCHEMA = "feed_id bigint, feed_name string, fetched_at timestamp, body string"
PAYLOAD_SCHEMA = ("payload_id bigint, series_id string, region string, requested_weeks int, source_url string, "
                  "fetched_at timestamp, body string")
SIGNAL_LOG_SCHEMA = ("signal_id bigint, created_at timestamp, signal string, probability double, threshold double, "
                     "features string")


def read_landed(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream of rows of newly landed Parquet files under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, lake: Lake, name: str, handler=None, sink_path: str | None = None,
         available_now: bool = True) -> None:
    writer = stream.writeStream.option("checkpointLocation", lake.path("_checkpoints", name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if handler is not None:
        query = writer.foreachBatch(handler).start()
    else:
        query = writer.format("parquet").outputMode("append").start(sink_path)
    query.awaitTermination()


#: Batches after which a table's folders are merged into one.
COMPACT_EVERY = 50
#: Parts of each batch of a table that is looked up by key.
BUCKETS = 16


def _batch_path(lake: Lake, layer: str, name: str, batch_id: int) -> str:
    return f"{lake.path(layer, name)}/batch={batch_id:012d}"


def _write_batch(df: DataFrame, lake: Lake, layer: str, name: str, batch_id: int, schema: StructType) -> None:
    """Write one micro-batch's rows to its own folder (replays overwrite it)."""
    out = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    out.write.mode("overwrite").parquet(_batch_path(lake, layer, name, batch_id))


def _read_batches(lake: Lake, layer: str, name: str, schema: StructType, before: int | None = None,
                  with_batch: bool = False) -> DataFrame:
    """Rows of all written micro-batches (optionally only those before a
    batch id, so a replayed batch never sees its own earlier output)."""
    cols = schema.fieldNames() + (["batch"] if with_batch else [])
    if not lake.exists(layer, name):
        empty = lake.spark.createDataFrame([], schema)
        return empty.withColumn("batch", F.lit(None).cast("long")) if with_batch else empty
    df = lake.spark.read.parquet(lake.path(layer, name))
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col("batch").cast("long"))
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.select(*cols)


class KeyedBatches:
    """A keyed table that batches add to and readers resolve.

    A batch writes its own rows only, in its own folder, so its cost does not
    grow with the table.  Readers keep the first row of each key in ``order``,
    whichever batch brought it.  Every COMPACT_EVERY batches all rows are
    resolved into one folder, which readers take instead of those before it.
    Folders are divided by a hash of the first key column, so that a lookup of
    one value opens a part of each folder.
    """

    def __init__(self, lake: Lake, name: str, schema: StructType, keys: list[str], order: list):
        self.lake, self.name, self.schema, self.keys, self.order = lake, name, schema, keys, order

    def _bucket(self, value) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("int")

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        (rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("added") if kind == "batch" else "added",
                     self._bucket(F.col(self.keys[0])).alias("bucket"))
         .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.lake.path('serving', self.name)}/{kind}={batch_id:012d}"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch; adding it again changes nothing."""
        self._write(rows, "batch", batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self._write(self._resolved(), "merged", batch_id)

    def _resolved(self, key=None, among: DataFrame | None = None, before: int | None = None) -> DataFrame:
        root = self.lake.path("serving", self.name)
        written = [c for c in list_children(self.lake.spark, root) if path_exists(self.lake.spark, f"{root}/{c}/_SUCCESS")]
        if before is not None:
            written = [c for c in written if int(c.partition("=")[2]) < before]
        merged = max((c for c in written if c.startswith("merged=")), default="merged=")
        folders = [c for c in written if c == merged or c.startswith("batch=") and c[6:] > merged[7:]]
        schema = StructType([*self.schema.fields, *flat_schema("added bigint, bucket int").fields])
        rows = self.lake.spark.createDataFrame([], schema)
        for folder in folders:
            rows = rows.unionByName(self.lake.spark.read.schema(schema).parquet(f"{root}/{folder}"))
        if key is not None:
            rows = rows.where((F.col("bucket") == self._bucket(F.lit(key))) & (F.col(self.keys[0]) == key))
        if among is not None:
            wanted = among.select(self.keys[0], self._bucket(F.col(self.keys[0])).alias("bucket")).distinct()
            rows = rows.join(wanted, [self.keys[0], "bucket"], "left_semi")
        return keep_first(rows, self.keys, [*self.order, F.asc("added")])

    def read(self, key=None) -> DataFrame:
        """One row per key; with ``key``, of that value of the first key column alone."""
        return self._resolved(key).select(*self.schema.fieldNames())

    def read_among(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """One row per key whose first column has a value that ``rows`` hold.

        With ``before``, as the table was before that batch: a replayed batch
        doesn't see what its first attempt added.
        """
        return self._resolved(among=rows, before=before).select(*self.schema.fieldNames())


# -- ingest -------------------------------------------------------------------
def stream_advisory_ingest(spark: SparkSession, source: str, lake: Lake, max_files: int | None = None) -> DataFrame:
    """Parse each newly landed advisory document once; append its rows to the
    raw table and documents without rows to the rejects."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = advisories.parse_documents(batch).persist(StorageLevel.MEMORY_AND_DISK)
        _write_batch(advisories.advisory_rows(docs), lake, "raw", "advisories", batch_id, RAW_ADVISORY_SCHEMA)
        _write_batch(advisories.quarantine(docs), lake, "raw", "advisory_rejects", batch_id, FEED_REJECT_SCHEMA)
        docs.unpersist()

    _run(read_landed(spark, source, FEED_SCHEMA, max_files), lake, "advisory_ingest", handle)
    return _read_batches(lake, "raw", "advisories", RAW_ADVISORY_SCHEMA)


def stream_price_ingest(spark: SparkSession, source: str, series: DataFrame, lake: Lake,
                        max_files: int | None = None) -> DataFrame:
    """Flatten each newly landed price response once into the raw price table
    (file sink: exactly once across restarts)."""
    rows = prices.price_rows(read_landed(spark, source, PAYLOAD_SCHEMA, max_files), series)
    _run(rows, lake, "price_ingest", sink_path=lake.path("raw", "prices"))
    return spark.read.schema(RAW_PRICE_SCHEMA).parquet(lake.path("raw", "prices"))


# -- price dedup --------------------------------------------------------------
PRICE_DEDUP_SCHEMA = flat_schema(
    "series string, period date, region string, grade string, price_usd double, ingested_at timestamp, "
    "payload_id bigint")


def stream_price_dedup(spark: SparkSession, source: str, series: DataFrame, lake: Lake,
                       max_files: int | None = None) -> DataFrame:
    """Each (series, week) once: the candidate with the earliest ingest time
    (ties to the smaller payload id), however late a repeat arrives.

    The stream holds no per-key state in memory.  Each micro-batch reduces
    its candidates to one per key, compares them with the stored rows of the
    same keys only, and writes just the rows that are new or earlier than the
    stored ones into its own folder (an insert-if-absent sink that also lets
    an earlier-ingested late row win).  Readers resolve the folders by the
    same order, so no batch rewrites the table.
    """
    rows = prices.price_rows(read_landed(spark, source, PAYLOAD_SCHEMA, max_files), series)
    order = [F.asc("ingested_at"), F.asc("payload_id"), F.asc("price_usd")]
    keys = ["series", "period"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = batch.select("series", as_date(F.col("period")).alias("period"), "region", "grade", "price_usd",
                             "ingested_at", "payload_id")
        valid = valid.where(F.col("period").isNotNull() & (F.col("price_usd") > 0) & ~F.isnan("price_usd"))
        best = keep_first(valid, keys, order).persist(StorageLevel.MEMORY_AND_DISK)
        stored = _read_batches(lake, "serving", "price_weeks", PRICE_DEDUP_SCHEMA, before=batch_id)
        stored = keep_first(stored.join(best.select(*keys), keys, "left_semi"), keys, order)
        both = best.withColumn("_new", F.lit(1)).unionByName(stored.withColumn("_new", F.lit(0)))
        winners = keep_first(both, keys, order + [F.desc("_new")]).where(F.col("_new") == 1).drop("_new")
        _write_batch(winners, lake, "serving", "price_weeks", batch_id, PRICE_DEDUP_SCHEMA)
        best.unpersist()

    _run(rows, lake, "price_dedup", handle)
    return keep_first(_read_batches(lake, "serving", "price_weeks", PRICE_DEDUP_SCHEMA), keys, order)


# -- snapshot -----------------------------------------------------------------
_SNAPSHOT_ORDER = ["recorded_at", "pub_date", "feed_id", "wind_speed_kt", "lat", "lon", "status", "storm_name"]
SNAPSHOT_STATE_SCHEMA = StructType(jobs.SNAPSHOT_SCHEMA.fields + flat_schema("feed_id bigint").fields)


def stream_snapshot_upsert(spark: SparkSession, source: str, lake: Lake, max_files: int | None = None) -> DataFrame:
    """Keep the storm snapshot current per poll: per storm the newest
    (ingested_at, pub_date, feed_id) wins whatever the arrival order; new
    track points are published per batch.  Replays change nothing, and no
    batch reads what earlier ones stored."""
    state, track = storm_state(lake), published_track(lake)

    def handle(batch: DataFrame, batch_id: int) -> None:
        adv = clean.clean_advisories(advisories.advisory_rows(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        incoming = adv.select(*[c for c in ("storm_id", "storm_name", "status", "lat", "lon", "wind_speed_kt")],
                              F.lit(True).alias("active"), F.col("ingested_at").alias("recorded_at"), "pub_date",
                              "feed_id")
        state.add(keep_first(incoming, ["storm_id"], state.order), batch_id)
        track.add(serving.track_points(adv), batch_id)
        adv.unpersist()

    _run(read_landed(spark, source, FEED_SCHEMA, max_files), lake, "snapshot_upsert", handle)
    return state.read().drop("feed_id")


def storm_state(lake: Lake) -> KeyedBatches:
    """The streamed snapshot: the newest advisory of each storm."""
    return KeyedBatches(lake, "storm_state", SNAPSHOT_STATE_SCHEMA, ["storm_id"], [F.desc(c) for c in _SNAPSHOT_ORDER])


def published_track(lake: Lake) -> KeyedBatches:
    """The streamed track points; the first published row of a storm and time stays."""
    return KeyedBatches(lake, "storm_track", jobs.TRACK_SCHEMA, ["storm_id", "pub_date"], [F.asc("added")])


# -- gated refresh ------------------------------------------------------------
def stream_gated_refresh(spark: SparkSession, source: str, inputs, lake: Lake, model_path: str | None = None,
                         as_of: dt.datetime | None = None, max_files: int | None = None) -> DataFrame:
    """Rebuild the feature table (and emit a signal) only when a polled batch
    holds a real advisory; batches of placeholders or rejects do nothing.

    ``inputs`` (:class:`~galecast.plans.stages.Inputs`) supplies the history,
    prices and facilities, read whole at each rebuild.  The signal of a batch
    has its own folder, so a replay replaces it, and a model that is saved
    later is used from then on.
    """
    as_of = as_of or inputs.as_of

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = advisories.advisory_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        _write_batch(rows, lake, "raw", "advisories", batch_id, RAW_ADVISORY_SCHEMA)
        triggered = not rows.isEmpty()
        rows.unpersist()
        if not triggered:
            return
        live = clean.clean_advisories(_read_batches(lake, "raw", "advisories", RAW_ADVISORY_SCHEMA))
        now = inputs.fresh()
        points = clean.union_live_history(live, now.silver_history())
        gold = features.build_gold(points, now.silver_prices(), now.silver_facilities())
        lake.overwrite(gold, "gold", "features")
        if model_path is not None:
            signal = jobs.new_signal(lake.read("gold", "features"), model_path, as_of)
            _write_batch(signal, lake, "serving", "signals", batch_id, jobs.SIGNAL_SCHEMA)

    _run(read_landed(spark, source, FEED_SCHEMA, max_files), lake, "gated_refresh", handle)
    if not lake.exists("gold", "features"):
        return spark.createDataFrame([], inputs.gold().schema)
    return lake.read("gold", "features")


# -- weekly summary -----------------------------------------------------------
POINT_STATE_SCHEMA = flat_schema(
    "storm_id string, storm_name string, status string, pub_date timestamp, lat double, lon double, "
    "wind_speed_kt int, ingested_at timestamp, feed_id bigint, week date")
SUMMARY_SCHEMA = flat_schema("week date, max_wind_kt int, active_storm_count bigint, "
                             "storm_centroid_lat double, storm_centroid_lon double")
_POINT_ORDER_COLUMNS = ["ingested_at", "feed_id", "wind_speed_kt", "lat", "lon", "status", "storm_name"]


def _latest_summary(lake: Lake) -> DataFrame:
    rows = _read_batches(lake, "gold", "weekly_summary", SUMMARY_SCHEMA, with_batch=True)
    return keep_first(rows, ["week"], [F.desc("batch")]).drop("batch")


def stream_weekly_storm_summary(spark: SparkSession, source: str, lake: Lake,
                                max_files: int | None = None) -> DataFrame:
    """Weekly storm summary over all live advisories seen so far.

    Each micro-batch writes the cleaned points that are new or newer than
    the stored ones (newest ingest wins per storm and time, so a revised wind
    replaces the earlier one) and re-summarises only the weeks it touched,
    reading the stored points of those weeks only.  Late and re-fetched
    documents are never dropped.  The storm count uses the sketch-based
    summary, exact for small weeks.
    """
    keys = ["storm_id", "pub_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        adv = clean.clean_advisories(advisories.advisory_rows(batch))
        fresh = adv.withColumn("week", week_start(F.col("pub_date"))).select(*POINT_STATE_SCHEMA.fieldNames())
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        touched = fresh.select("week").distinct()
        stored = _read_batches(lake, "silver", "live_points", POINT_STATE_SCHEMA, before=batch_id)
        stored_weeks = stored.join(touched, "week", "left_semi")
        both = fresh.withColumn("_new", F.lit(1)).unionByName(stored_weeks.withColumn("_new", F.lit(0)))
        order = [F.desc(c) for c in _POINT_ORDER_COLUMNS] + [F.desc("_new")]
        current = keep_first(both, keys, order).persist(StorageLevel.MEMORY_AND_DISK)
        _write_batch(current.where(F.col("_new") == 1), lake, "silver", "live_points", batch_id, POINT_STATE_SCHEMA)
        summary = features.weekly_storm_summary_approx(current.drop("_new", "week"))
        _write_batch(summary, lake, "gold", "weekly_summary", batch_id, SUMMARY_SCHEMA)
        current.unpersist()
        fresh.unpersist()

    _run(read_landed(spark, source, FEED_SCHEMA, max_files), lake, "weekly_summary", handle)
    return _latest_summary(lake)


# -- BUY alerts ---------------------------------------------------------------
ALERT_SCHEMA = flat_schema("signal_id bigint, created_at timestamp, probability double, confidence_pct int")


def stream_buy_alerts(spark: SparkSession, source: str, lake: Lake, max_files: int | None = None) -> DataFrame:
    """BUY alerts as signals stream in, possibly out of time order.

    Each batch is appended to the stored log; alerts are re-derived from the
    batch's earliest time onward (plus the one row before it), so a late row
    retracts or creates exactly the alerts it affects.
    """
    log_schema = flat_schema(SIGNAL_LOG_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, lake, "raw", "signal_log", batch_id, log_schema)
        log = _read_batches(lake, "raw", "signal_log", log_schema)
        first = batch.agg(F.min("created_at")).first()[0]
        if first is None:  # an empty file changes nothing
            return
        since = F.lit(first)
        old = lake.read_latest("serving", "buy_alerts", ALERT_SCHEMA)
        kept = old.where(F.col("created_at") < since)
        # Predecessors of the affected rows may lie before ``since``; derive
        # over rows from the newest earlier row onward.
        earlier = log.where(F.col("created_at") < since).agg(F.max("created_at")).scalar()
        window_rows = log.where(F.col("created_at") >= F.coalesce(earlier, since))
        fresh = serving.buy_signal_alerts(window_rows).where(F.col("created_at") >= since)
        lake.write_version(kept.unionByName(fresh), "serving", "buy_alerts", tag=batch_id)

    _run(read_landed(spark, source, SIGNAL_LOG_SCHEMA, max_files), lake, "buy_alerts", handle)
    return lake.read_latest("serving", "buy_alerts", ALERT_SCHEMA)


# -- storm watch --------------------------------------------------------------
WATCH_POINT_SCHEMA = StructType(POINT_STATE_SCHEMA.fields[:-1])
SPELL_SCHEMA = flat_schema("entered_at timestamp, last_seen_at timestamp, n_points bigint, peak_wind_kt int, "
                           "min_distance_km double, ongoing boolean")
SPELLS_SCHEMA = flat_schema("storm_id string, refinery_id string").add("spells", ArrayType(SPELL_SCHEMA))
FACILITY_ALERT_SCHEMA = StructType(SPELLS_SCHEMA.fields[:2] + SPELL_SCHEMA.fields[:-1])


def stream_facility_watch(spark: SparkSession, source: str, facilities: DataFrame, lake: Lake,
                          radius_km: float = DEFAULT_RADIUS_KM, max_files: int | None = None) -> DataFrame:
    """Keep every spell that storms spend within reach of facilities, and alert when one begins.

    A batch reads the stored points of its own storms only and derives their
    spells anew, so a late or corrected advisory may extend, join or split
    them.  A storm that is within reach at its last position, and was not
    before the batch, adds a row to ``facility_alerts``.  Replayed batches
    replace what they wrote.
    """
    points = KeyedBatches(lake, "watch_points", WATCH_POINT_SCHEMA, ["storm_id", "pub_date"], [F.desc(c) for c in clean.ADVISORY_ORDER])
    spells = KeyedBatches(lake, "facility_spells", SPELLS_SCHEMA, ["storm_id", "refinery_id"], [F.desc("added")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = clean.clean_advisories(advisories.advisory_rows(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        points.add(seen, batch_id)
        now = facility_spells(points.read_among(seen), facilities, radius_km).groupBy("storm_id", "refinery_id").agg(
            F.sort_array(F.collect_list(F.struct(*SPELL_SCHEMA.fieldNames()))).alias("now"))
        before = spells.read_among(seen, before=batch_id).withColumnRenamed("spells", "before")
        # a corrected position may leave a pair without spells
        none = F.array().cast(ArrayType(SPELL_SCHEMA))
        both = now.join(before, ["storm_id", "refinery_id"], "full").withColumn("spells", F.coalesce("now", none))
        both = both.persist(StorageLevel.MEMORY_AND_DISK)
        last = F.try_element_at("spells", F.lit(-1))
        was_near = F.coalesce(F.exists("before", lambda s: s["ongoing"]), F.lit(False))
        alerts = both.where(last["ongoing"] & ~was_near).select("storm_id", "refinery_id", last.alias("spell"))
        _write_batch(alerts.select("storm_id", "refinery_id", "spell.*"), lake, "serving", "facility_alerts", batch_id, FACILITY_ALERT_SCHEMA)
        spells.add(both, batch_id)
        both.unpersist()
        seen.unpersist()

    _run(read_landed(spark, source, FEED_SCHEMA, max_files), lake, "facility_watch", handle)
    return spells.read().select("storm_id", "refinery_id", F.inline("spells"))
