"""Spark session settings and the shared work folder used for checkpoints and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library assumes: ANSI arithmetic stays on, wall-clock
# timestamps are read without a zone shift, adaptive execution re-plans joins and
# coalesces small shuffles at run time, and skewed join partitions are split.
# Streams keep a row per top-up: RocksDB holds them on disk, not on the executors' heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def active_session() -> SparkSession:
    """The current session; also from worker threads, where the active session
    (a thread-local) is unset."""
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and job state.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  When the
    session has none and runs in local mode, a fresh temporary folder is used;
    on a cluster an unset checkpoint folder is an error, because a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="cohortlift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/cohortlift/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
