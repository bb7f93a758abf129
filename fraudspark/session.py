"""Spark session defaults and the shared work area for tables a job writes.

Jobs that persist intermediate or final tables (feature tables, fitted models,
stream sinks, quarantines) write them under the cluster's shared checkpoint
folder, read from the session's ``spark.checkpoint.dir``.  A private folder is
created only when no checkpoint folder is configured and Spark runs in local
mode, as in tests and on a laptop.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Large keyed state (stream dedup and running counts) lives off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "fraudspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses the context's checkpoint directory or the ``spark.checkpoint.dir``
    setting.  Only a local-mode session without either gets a fresh private
    folder, which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    private = tempfile.mkdtemp(prefix="fraudspark-")
    sc.setCheckpointDir(private)
    return (sc.getCheckpointDir() or private).rstrip("/")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the work area, e.g. for one job run."""
    return "/".join([checkpoint_root(spark), "fraudspark", *parts, uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A fixed location under the work area, for tables that a rerun replaces.

    Lies in the configured ``spark.checkpoint.dir`` itself, which all sessions
    share, and not in one session's folder of it.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([base.rstrip("/"), "fraudspark", *parts])


def job_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its output for one source folder; a rerun replaces it."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return stable_path(spark, job, source)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared work area and read it back.

    Cuts the lineage (a lost executor recomputes from the written table, not
    from the source) and lets several later jobs share one computation.
    Columnar Parquet is much cheaper to write and scan than a row checkpoint.
    """
    path = fresh_path(df.sparkSession, "materialized", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
