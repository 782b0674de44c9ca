"""Session settings and shared working folders.

All calendar logic in gaugeflow works on UTC clock time for station readings
and on the logger's own clock time for weir stage.  Both are handled as
zone-less values, but Spark functions such as ``date_trunc`` and casts from
instants still consult the session time zone, so jobs pin it to UTC.

Jobs that write intermediate or final tables put them under the shared folder
named by ``spark.checkpoint.dir``: on a cluster that is a distributed file
system every executor can reach.  Only when the setting is absent (a laptop
or a test) is a private temporary folder created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so buckets and dates are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, the
    checkpoint folder already registered with the Spark context is used, and
    failing that a new temporary folder is registered (the setting itself
    cannot change once the session runs).  On a cluster, where executors would
    not see such a folder, that is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    context = spark.sparkContext
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
    else:
        if context.getCheckpointDir() is None:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeflow-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared root for one job run."""
    return f"{shared_root(spark)}/gaugeflow/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "gaugeflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes (broadcasting only
    sides that turn out small), coalesces small shuffle partitions and splits
    skewed ones.  Streaming state (one row per station-day, one series per
    weir) lives in RocksDB, off the JVM heap.  On a cluster leave ``master``
    unset and size ``shuffle_partitions`` to the data (about 128 MB of shuffle
    per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return use_utc(builder.getOrCreate())
