"""Session settings shared by every job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for week buckets and parsing,
# adaptive execution for runtime re-planning (partition coalescing, skew
# splitting, broadcast conversion of small sides).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "galecast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with the job settings; for local use and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # delete checkpoint files once their data is garbage-collected
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC above all)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and written tables.

    Uses the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  When neither is set, a local session gets a fresh folder, which
    becomes its checkpoint folder; on a cluster that is an error, as executors
    would write to their own disks.
    """
    chosen = spark.conf.get("galecast.shared.dir", None)
    if chosen:
        return chosen
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        root = configured.rstrip("/")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    elif sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/")
    elif not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        root = tempfile.mkdtemp(prefix="galecast-")
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set("galecast.shared.dir", root)
    return root
