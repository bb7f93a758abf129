"""Repeatable stratified split with exact per-class sizes.

``sampleBy`` and ``randomSplit`` draw each row independently, so class sizes
only match in expectation.  Here each labelled row gets a seeded hash of its
key; within each class rows are ordered by (hash, key) and the first
``floor(n x fraction + 0.5)`` rows are the validation part.  The hash depends
only on the seed and the key, so the assignment is the same for any
partitioning and row order.  Counts per hash prefix tell where each class is
cut; only the few rows at the cut are shuffled and ranked, the others are just
compared with it where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudspark.operators.ordering import collapse_copies, expand_copies, running_before
from fraudspark.session import materialize

#: Classes are first cut at a prefix of the hash; only keys that share it are ranked.
PREFIX_BITS = 16
VALIDATION = "validation"
FIT = "fit"


def class_quota(rows: int, fraction: float) -> int:
    """floor(rows x fraction + 0.5), computed in exact decimal arithmetic."""
    exact = Decimal(rows) * Decimal(str(fraction)) + Decimal("0.5")
    return int(exact.to_integral_value(rounding=ROUND_FLOOR))


def _cuts(rows: DataFrame, label: str, fraction: float) -> DataFrame:
    """Per class, the hash prefix that its quota ends in and the rows left for it there."""
    by_prefix = rows.groupBy(label, "_prefix").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(label).orderBy("_prefix"))
    starts = materialize(by_prefix.select(label, "_prefix", "n", (up_to - F.col("n")).alias("start")),
                         "split_prefixes")
    quotas = [(r[label], class_quota(r["n"], fraction))
              for r in starts.groupBy(label).agg(F.sum("n").alias("n")).collect()]
    quota = rows.sparkSession.createDataFrame(
        quotas, StructType([rows.schema[label], StructField("quota", LongType())]))
    return starts.join(F.broadcast(quota), label).groupBy(label).agg(
        F.coalesce(F.max(F.when(F.col("start") < F.col("quota"), F.col("_prefix"))),
                   F.min("_prefix")).alias("_cut"),
        (F.max("quota") - F.coalesce(F.max(F.when(F.col("start") < F.col("quota"),
                                                  F.col("start"))), F.lit(0))).alias("_room"))


def stratified_split(df: DataFrame, label: str = "is_fraud", key: str = "txn_id",
                     fraction: float = 0.2, seed: int = 42,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Label every labelled row 'validation' or 'fit' in a ``subset`` column.

    Rows with a NULL label are left out.  Rows equal in ``key`` are copies;
    each copy is assigned separately, so a run of copies may straddle the cut.
    Returns ``key``, ``label``, the ``carry`` columns and ``subset``.
    """
    labelled = df.where(F.col(label).isNotNull()) \
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))) \
        .withColumn("_prefix", F.shiftright("_h", 64 - PREFIX_BITS))
    # Written once, so that every row is compared with the same cut.
    cuts = materialize(_cuts(labelled, label, fraction), "split_cuts")
    placed = labelled.join(F.broadcast(cuts), label)
    columns = [key, label, *carry]
    at_cut = F.col("_prefix") == F.col("_cut")
    compared = placed.where(~at_cut).select(
        *columns, F.when(F.col("_prefix") < F.col("_cut"), VALIDATION).otherwise(FIT)
        .alias("subset"))

    distinct = collapse_copies(placed.where(at_cut), [label, key, "_h", "_room"], carry)
    ranked = running_before(distinct, ["_h", key], "copies", partition=[label])
    room = F.greatest(F.col("_room") - F.col("before"), F.lit(0))
    split = ranked.withColumn("_valid", F.least(room, F.col("copies")))
    parts = F.array(
        F.struct(F.lit(VALIDATION).alias("subset"), F.col("_valid").alias("_n")),
        F.struct(F.lit(FIT).alias("subset"), (F.col("copies") - F.col("_valid")).alias("_n")))
    decided = split.select(*columns, F.inline(parts))
    return compared.unionByName(expand_copies(decided, "_n").drop("_n"))
