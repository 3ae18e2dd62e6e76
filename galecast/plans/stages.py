"""Stage builders over one folder of landed input tables.

``Inputs`` reads the landed tables of a folder and returns the DataFrame of
each pipeline stage.  Bronze stages are lazy plans.  Silver stages (and the
storm point set) are written once to a stage lake under the cluster's shared
folder and read back: the gold plan uses the storm points and the facilities
in several branches, and without a written stage every branch would parse
the XML and text payloads again.  Writing also cuts the lineage, so a lost
executor never forces a re-parse of the raw payloads.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.lake import Lake
from galecast.operators import clean, features
from galecast.session import apply_job_conf
from galecast.sources import advisories, best_track, facilities, prices, weather
from galecast.sources.tables import read_input

# Clock of the registered queries: a fixed instant so that runs repeat.
DEFAULT_AS_OF = dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)
# Tables of documents that take long to parse, with their keys.
DOCUMENT_KEYS = {"advisory_feeds": "feed_id", "price_payloads": "payload_id"}


class Inputs:
    """Landed input tables of one folder and the stages built from them."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 block_lines: int = best_track.DEFAULT_BLOCK_LINES, materialize: bool = True):
        apply_job_conf(spark)
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.block_lines = block_lines
        self.materialize = materialize
        self._written: dict[str, DataFrame] = {}

    def fresh(self) -> "Inputs":
        """The same folder with nothing built yet, to read tables as they are now."""
        return Inputs(self.spark, self.folder, self.as_of, self.block_lines, self.materialize)

    @cached_property
    def stage_lake(self) -> Lake:
        return Lake.for_run(self.spark, "stages")

    def _stage(self, name: str, build) -> DataFrame:
        """Build a stage once; with ``materialize`` write it and read it back."""
        if name not in self._written:
            df = build()
            if self.materialize:
                self.stage_lake.overwrite(df, "silver", name)
                df = self.stage_lake.read("silver", name)
            self._written[name] = df
        return self._written[name]

    def table(self, name: str) -> DataFrame:
        """A landed table; documents are dealt to all tasks, as a single row group of a file may hold them all."""
        rows = read_input(self.spark, self.folder, name)
        if name in DOCUMENT_KEYS:
            return rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), DOCUMENT_KEYS[name])
        return rows

    # -- bronze --------------------------------------------------------------
    def raw_advisories(self) -> DataFrame:
        return advisories.advisory_rows(self.table("advisory_feeds"))

    def raw_history(self) -> DataFrame:
        return best_track.track_rows(self.table("track_lines"), self.as_of, self.block_lines)

    def raw_prices(self) -> DataFrame:
        return prices.price_rows(self.table("price_payloads"), self.table("price_series"))

    def raw_facilities(self) -> DataFrame:
        return facilities.facility_rows(self.table("facilities"))

    def weather(self) -> DataFrame:
        return weather.weather_rows(self.table("weather_payloads"), self.table("weather_sites"))

    # -- silver --------------------------------------------------------------
    def silver_advisories(self) -> DataFrame:
        return self._stage("advisories", lambda: clean.clean_advisories(self.raw_advisories()))

    def silver_history(self) -> DataFrame:
        return self._stage("best_track", lambda: clean.clean_best_track(self.raw_history()))

    def silver_prices(self) -> DataFrame:
        return self._stage("prices", lambda: clean.clean_prices(self.raw_prices()))

    def silver_facilities(self) -> DataFrame:
        return self._stage("facilities", lambda: clean.clean_facilities(self.raw_facilities()))

    def storm_points(self) -> DataFrame:
        return self._stage("storm_points",
                           lambda: clean.union_live_history(self.silver_advisories(), self.silver_history()))

    # -- one storm -----------------------------------------------------------
    def advisories_of_storm(self, storm_id: str) -> DataFrame:
        """Cleaned advisories of one storm; only documents that may hold its id are parsed.

        An id may also be written with character references or comments, so
        documents with such a ``guid`` are parsed as well.
        """
        body = F.col("body")
        feeds = self.table("advisory_feeds").where(body.contains(storm_id) | body.rlike(r"<guid[^>]*>[^<]*(?:&|<!)"))
        return clean.clean_advisories(advisories.advisory_rows(feeds).where(F.col("storm_id") == storm_id))

    def points_of_storm(self, storm_id: str) -> DataFrame:
        """One storm's live and historical points, without cleaning those of others."""
        history = clean.clean_best_track(self.raw_history().where(F.col("storm_id") == storm_id))
        return clean.union_live_history(self.advisories_of_storm(storm_id), history)

    # -- gold ----------------------------------------------------------------
    def gold(self) -> DataFrame:
        return self._stage("gold", lambda: features.build_gold(self.storm_points(), self.silver_prices(),
                                                               self.silver_facilities()))

    @cached_property
    def published_prices(self) -> DataFrame:
        return self.table("published_prices")
