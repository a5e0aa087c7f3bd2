"""Session helpers: settings the jobs rely on and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution re-plans joins and partition counts from runtime
# sizes, splits skewed join partitions, and ANSI mode turns silent overflow into errors.
# Tasks get little packed input, as measurements take many times their packed size once unpivoted: a task
# then sorts its rows in memory, however large the tables are.
# Python gets its rows in batches of a bounded size, however long the files or texts in them are.
# Partitioned writes keep a file open for each of a few partitions instead of sorting all rows by partition.
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "8m",
    # Otherwise a task would take only one or two of many small files.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on; runtime-settable ones only."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "yieldspark") -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; this is read from the
    session. Only a local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="yieldspark-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def store_dir(spark: SparkSession, name: str) -> str:
    """A named folder for tables the jobs write (snapshots, summaries, exports, manifests).

    ``spark.yieldspark.store`` wins when set; otherwise the folder lies under the shared
    checkpoint folder, so every executor sees it.
    """
    root = spark.conf.get("spark.yieldspark.store", None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/yieldspark-store"
    return root.rstrip("/") + "/" + name


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that jobs write; empty if none was written yet. Other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def local_path(uri: str) -> str | None:
    """The local path of a ``file:`` URI or plain path, else None (remote storage)."""
    if uri.startswith("file:"):
        return uri[len("file:"):].replace("//", "/", 1) if uri.startswith("file://") else uri[5:]
    if "://" in uri:
        return None
    return os.path.abspath(uri)
