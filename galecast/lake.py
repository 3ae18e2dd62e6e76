"""Layered tables (raw, silver, gold, serving) stored as Parquet folders.

A :class:`Lake` is a root folder in shared storage.  Tables are addressed by
layer and name.  Overwrites replace a table, appends add files under a fixed
declared schema (so an empty batch still leaves a readable table), and keyed
tables that are merged with their own previous contents are written as new
numbered versions, never in place, so a failed or replayed merge never
corrupts the table it reads.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galecast.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


class Lake:
    """Root folder of the layered tables of one deployment (or one test run)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Lake":
        """A fresh lake under the cluster's shared folder, for one job run.

        It goes when the application ends; a lake to keep has a root of its own.
        """
        root = os.path.join(shared_dir(spark), "lake", f"{label}-{uuid.uuid4().hex[:12]}")
        fs, path = _fs(spark, root)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return cls(spark, root)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    # -- scans ---------------------------------------------------------------
    def read(self, layer: str, name: str, schema: StructType | None = None,
             optional: bool = False) -> DataFrame:
        """Read a table; an optional table that is absent reads as empty."""
        path = self.path(layer, name)
        if not path_exists(self.spark, path):
            if optional and schema is not None:
                return self.spark.createDataFrame([], schema)
            if optional:
                raise ValueError(f"optional table {path} needs a schema to read as empty")
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    # -- sinks ---------------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace a table and its schema; returns the number of rows written.

        The count is observed while writing, so the plan runs once.
        """
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").format(self.fmt).save(self.path(layer, name))
        return int(obs.get["rows"])

    def append(self, df: DataFrame, layer: str, name: str, schema: StructType | None = None) -> int:
        """Append rows under a declared schema; an empty batch still creates the table."""
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("append").format(self.fmt).save(self.path(layer, name))
        return int(obs.get["rows"])

    # -- versioned keyed tables ---------------------------------------------
    def versions(self, layer: str, name: str) -> list[str]:
        """Committed versions: a folder without its success marker was left by
        an interrupted write, is never read, and is written anew."""
        path = self.path(layer, name)
        return [c for c in list_children(self.spark, path)
                if c.startswith("v=") and path_exists(self.spark, f"{path}/{c}/_SUCCESS")]

    def latest_version(self, layer: str, name: str) -> str | None:
        found = self.versions(layer, name)
        return found[-1] if found else None

    def read_latest(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """Newest committed version of a versioned table, or an empty table."""
        version = self.latest_version(layer, name)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).schema(schema).load(f"{self.path(layer, name)}/{version}")

    def write_version(self, df: DataFrame, layer: str, name: str, tag: int | None = None) -> tuple[str, int]:
        """Write ``df`` as the next version (or as version ``tag``) of a table.

        Versions are zero-padded so that name order is commit order.  Writing
        a tag that already exists does nothing, which makes replays of the
        same batch idempotent.
        """
        existing = self.versions(layer, name)
        if tag is None:
            tag = (int(existing[-1][2:]) + 1) if existing else 0
        label = f"v={tag:012d}"
        if label in existing:
            return label, 0
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").format(self.fmt).save(f"{self.path(layer, name)}/{label}")
        return label, int(obs.get["rows"])
