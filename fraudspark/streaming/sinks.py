"""An idempotent upsert log for streaming aggregates written with foreachBatch.

Aggregations and deduplication emit *updated* rows per micro-batch (update
output mode).  Each micro-batch is written to its own folder
``<path>/batch_id=<id>/attempt=<uuid>`` and committed by Spark's file commit
protocol (a ``_SUCCESS`` marker).  A batch replayed after a failure is
skipped when a committed attempt exists; nothing is ever deleted.

Readers take one committed attempt per batch and, per key, the row of the
latest batch, which is the key's current value.  So that reads do not grow
with the stream's age, every ``compact_every`` batches the writer also stores
a snapshot of the current rows (``<path>/snapshot/batch_id=<id>/...``);
readers start from the newest snapshot and add only the batches after it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "_batch_id"
COMPACT_EVERY = 50


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The completely written tables among the folders that a pattern names."""
    return [marker.rsplit("/", 1)[0] for marker in _glob(spark, f"{pattern}/_SUCCESS")]


def _committed_attempts(spark: SparkSession, path: str, batch: str = "*") -> dict[int, str]:
    """One committed attempt folder per batch id (the first by name)."""
    chosen: dict[int, str] = {}
    for marker in sorted(_glob(spark, f"{path}/batch_id={batch}/attempt=*/_SUCCESS")):
        folder = marker.rsplit("/", 1)[0]
        match = re.search(r"batch_id=(\d+)/attempt=", folder)
        if match:
            chosen.setdefault(int(match.group(1)), folder)
    return chosen


def _write_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the one committed attempt of ``batch_id`` under ``path``."""
    if _committed_attempts(df.sparkSession, path, str(batch_id)):
        return
    folder = f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")) \
        .write.mode("errorifexists").parquet(folder)


class UpsertLog:
    """``foreachBatch`` writer that appends each micro-batch exactly once and
    compacts the log every ``compact_every`` batches."""

    def __init__(self, path: str, schema: StructType, keys: Sequence[str],
                 compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_once(batch.select(*self.schema.fieldNames()), self.path, batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = batch.sparkSession
            current = read_current(spark, self.path, self.schema, self.keys)
            _write_once(current, f"{self.path}/snapshot", batch_id)


def read_current(spark: SparkSession, path: str, schema: StructType,
                 keys: Sequence[str]) -> DataFrame:
    """The current row of every key: the one written by the latest batch.

    ``schema`` is the schema of the rows the stream emitted.
    """
    path = path.rstrip("/")
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    snapshots = _committed_attempts(spark, f"{path}/snapshot")
    start = max(snapshots) if snapshots else -1
    folders = [f for b, f in _committed_attempts(spark, path).items() if b > start]
    if start >= 0:
        folders.append(snapshots[start])
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(*folders)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]) \
        .select(*schema.fieldNames())
