"""Exact positions in a global order, without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window, or a window per label,
moves every row into a single task.  The helpers here rank in two levels
instead: rows are cut into range buckets of bounded size (bucket bounds from
an approximate quantile sketch), each bucket's total is computed, a running
sum over the small table of bucket totals gives each bucket's offset, and the
position inside a bucket comes from a window partitioned by bucket.

Repeated rows (copies, equal in every column) are first collapsed to one row
with a ``copies`` count, so a key repeated a billion times costs one row in
every ranking step; ``expand_copies`` turns counts back into rows, spreading
very large counts over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudspark.operators.joins import attach_small
from fraudspark.session import materialize

# Rows one window task may sort when ranking inside a bucket.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 100_000
# Up to this many rows one task ranks them all; above it, buckets are cut
# for parallelism too, but no smaller than MIN_BUCKET_ROWS.
SINGLE_TASK_ROWS = 1_000_000
MIN_BUCKET_ROWS = 250_000
# Largest number of copies one output task generates for a single row.
EXPAND_CHUNK = 100_000


def collapse_copies(df: DataFrame, keys: Sequence[str], carry: Sequence[str] = (),
                    copies: str = "copies") -> DataFrame:
    """One row per key with its number of copies.

    ``carry`` columns are taken from any copy: rows equal in the key are
    copies, so every copy holds the same values.  Runs as a partial (map-side)
    aggregate, so even a hot key shuffles one row per task.
    """
    aggs = [F.count(F.lit(1)).alias(copies)] + [F.any_value(c).alias(c) for c in carry]
    return df.groupBy(*keys).agg(*aggs)


def running_before(df: DataFrame, order: Sequence[str], weight: str,
                   partition: Sequence[str] = (), output: str = "before",
                   rows_per_bucket: int | None = None,
                   materialized: bool = False) -> DataFrame:
    """Add ``output`` = total ``weight`` of the rows ordered before each row.

    Rows must be unique on ``partition`` + ``order`` (a NULL partition value
    is a group of its own).  The leading order column must be numeric; bucket
    bounds are taken on it, so equal leading values always share a bucket.
    Pass ``materialized=True`` when ``df`` is already a written table.
    """
    # The input is read by several small jobs below: compute it once.
    base = df if materialized else materialize(df, "ranking_input")
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    rows = base.count()
    buckets = math.ceil(rows / rows_per_bucket)
    if rows > SINGLE_TASK_ROWS:
        # Enough buckets to keep every core busy, each still a sizeable task.
        cores = df.sparkSession.sparkContext.defaultParallelism
        buckets = max(buckets, min(2 * cores, math.ceil(rows / MIN_BUCKET_ROWS)))
    buckets = max(1, min(MAX_BUCKETS, buckets))
    before_in_bucket = Window.partitionBy(*partition, "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    if buckets == 1:
        # Each partition fits one window task: rank it directly.
        within = Window.partitionBy(*partition).orderBy(*order) \
            .rowsBetween(Window.unboundedPreceding, -1)
        return base.withColumn(
            output, F.coalesce(F.sum(weight).over(within), F.lit(0)).cast("long"))
    lead = order[0]
    probs = [i / buckets for i in range(1, buckets)]
    bounds = base.approxQuantile(lead, probs, 1.0 / (4 * buckets))
    splits = [-math.inf] + sorted(set(float(b) for b in bounds)) + [math.inf]
    keyed = base.withColumn("_lead", F.col(lead).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket",
                          handleInvalid="keep").transform(keyed).drop("_lead")
    totals = bucketed.groupBy(*partition, "_bucket").agg(F.sum(weight).alias("_total"))
    earlier_buckets = Window.partitionBy(*partition).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "_bucket",
                            F.coalesce(F.sum("_total").over(earlier_buckets),
                                       F.lit(0)).alias("_offset"))
    ranked = attach_small(bucketed, offsets, on=[*partition, "_bucket"], how="inner",
                          null_safe=True)
    within = F.coalesce(F.sum(weight).over(before_in_bucket), F.lit(0))
    return ranked.withColumn(output, (F.col("_offset") + within).cast("long")) \
        .drop("_bucket", "_offset")


def expand_copies(df: DataFrame, count: str, chunk: int | None = None,
                  materialized: bool = False) -> DataFrame:
    """Repeat each row ``count`` times; rows with a count of 0 or NULL vanish.

    Counts above ``chunk`` are first cut into chunk-sized pieces that are
    spread over tasks, so no single task generates an unbounded number of rows.
    The input is read twice (ordinary and large counts), so it is written
    once first unless ``materialized`` says it already is a written table.
    """
    spark = df.sparkSession
    chunk = chunk or EXPAND_CHUNK
    columns = df.columns
    source = df if materialized else materialize(df, "expand_input")
    positive = source.where(F.col(count) > 0)
    small = positive.where(F.col(count) <= chunk).withColumn("_n", F.col(count))
    large = positive.where(F.col(count) > chunk)
    pieces = (large.withColumn("_piece", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.expr(f"(`{count}` - 1) div {chunk}"))))
              .withColumn("_n", F.least(F.col(count) - F.col("_piece") * chunk, F.lit(chunk)))
              .repartition(max(2, spark.sparkContext.defaultParallelism), columns[0], "_piece")
              .drop("_piece"))
    both = small.unionByName(pieces)
    return (both.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"),
                                                          F.col("_n").cast("long"))))
            .select(*columns))


def first_n(df: DataFrame, n: int, key: str = "txn_id",
            columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``key`` order (all rows when there are fewer).

    Copies of a key are identical, so which copies fall inside the cut does
    not matter; the cut itself is exact.  When ``n`` is a small share of the
    rows, a key cutoff from a quantile sketch first narrows the input (a
    filter Parquet can push down), so only about ``n`` rows are ranked.
    """
    columns = list(columns or df.columns)
    carry = [c for c in columns if c != key]
    source = df.select(key, *carry)
    total = source.count()
    if total <= n:
        return source
    if n <= 0:
        return source.limit(0)
    share = min(1.0, 1.05 * n / total + 1e-4)
    if share < 0.5:
        cutoff = source.approxQuantile(key, [share], share / 20)[0]
        narrowed = source.where(F.col(key) <= F.lit(cutoff))
        if narrowed.count() >= n:
            source = narrowed
    distinct = collapse_copies(source, [key], carry)
    placed = running_before(distinct, [key], "copies")
    kept = (placed.where(F.col("before") < n)
            .withColumn("_take", F.least(F.col("copies"), F.lit(n) - F.col("before"))))
    return expand_copies(kept, "_take").select(key, *carry)


def ordered(df: DataFrame, by: Sequence[str],
            descending: Sequence[bool] | None = None) -> DataFrame:
    """Sort a report; NULLs go last in either direction."""
    flags = descending or [False] * len(by)
    return df.orderBy(*[F.desc_nulls_last(c) if d else F.asc_nulls_last(c)
                        for c, d in zip(by, flags)])


# Expected results as DuckDB SQL: the first 300,000 training payments in txn_id order.
# Copies of a key are identical, so the order among them does not matter.
FIRST_N_TRANSACTIONS_SQL = """
SELECT txn_id, trans_date_trans_time, category, amt, dob, is_fraud
FROM card_txn_train ORDER BY txn_id LIMIT 300000
"""
