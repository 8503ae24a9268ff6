"""Spark session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting) and no web UI. Owned tables are read
# from explicit folder lists (one per date of a log or fact); up to 512 of them are
# listed on the driver rather than by a Spark job. Their writes become visible only
# through a new pointer file, so the faster output committer (no second rename) is safe.
SESSION_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No broadcast from compile-time size estimates (compressed file sizes can hide a
    # side many times larger in memory). A join becomes a broadcast only when adaptive
    # execution has measured the side's real shuffle output below 32 MiB.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 << 20),
    # Streams remember ids for good, so their state belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cloudspend",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def use_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Name the checkpoint folder of a running session (tests and local runs only).

    spark.checkpoint.dir is fixed at session start; this sets the context's folder,
    which checkpoint() uses and checkpoint_dir() reports.
    """
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster an unset folder is an error: a machine-local folder would lose
    checkpoints and tables with the executor that wrote them. A local-mode session
    (one machine) without a setting gets a fresh folder of its own.
    """
    path = checkpoint_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store) "
                "that all executors can reach")
        path = use_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_id() -> str:
    """A sortable, unique id for one write: UTC time to the microsecond plus random bits."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def join_path(base: str, *parts: str) -> str:
    """Join folder names onto a base path or URI."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
