"""The spending-ratio feature: a payment's amount over its category's mean.

Three variants differ only in which rows the mean covers:

* ``spend_ratio_fitted`` - the historical mean of the training rows, fitted
  once and reused for every batch (what the model pipeline uses);
* ``spend_ratio_within_input`` - the mean over the input being scored;
* ``spend_ratio_by_batch`` - the mean within consecutive blocks of rows in
  key order, as a chunked feature build computes it.

Means ignore NULL amounts and count repeated rows each time.  The ratio is
NULL when the amount or category is NULL, the category has no mean, or the
mean is 0.  Per-category means are an aggregate with one row per category;
they reach the rows through a size-checked broadcast, never through a window
partitioned by category (one hot category would land in a single task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudspark.operators.joins import attach_small
from fraudspark.operators.ordering import collapse_copies, expand_copies, running_before


def ratio(amt: Column, mean: Column) -> Column:
    """``amt / mean``; NULL when either is NULL or the mean is 0."""
    return F.try_divide(amt, F.when(mean != 0, mean))


def category_means(df: DataFrame, category: str = "category", amt: str = "amt") -> DataFrame:
    """Mean of non-NULL amounts and their count, per non-NULL category."""
    return (df.where(F.col(category).isNotNull()).groupBy(category)
            .agg(F.avg(amt).alias("avg_amt"), F.count(amt).alias("amt_rows")))


def spend_ratio_fitted(df: DataFrame, means: DataFrame, category: str = "category",
                       amt: str = "amt", mean_col: str = "train_avg_amt",
                       output: str = "atm_to_cat_avg_ratio") -> DataFrame:
    """Ratio against means fitted elsewhere (e.g. on the training table)."""
    lookup = means.select(F.col(category), F.col("avg_amt").alias(mean_col))
    joined = attach_small(df, lookup, on=category, how="left")
    return joined.withColumn(output, ratio(F.col(amt), F.col(mean_col)))


def spend_ratio_within_input(df: DataFrame, category: str = "category", amt: str = "amt",
                             output: str = "atm_to_cat_avg_ratio") -> DataFrame:
    """Ratio against the category means of this same input."""
    return spend_ratio_fitted(df, category_means(df, category, amt), category, amt,
                              mean_col="_input_avg_amt", output=output).drop("_input_avg_amt")


def spend_ratio_by_batch(df: DataFrame, batch_rows: int = 200_000, key: str = "txn_id",
                         category: str = "category", amt: str = "amt",
                         output: str = "atm_to_cat_avg_ratio") -> DataFrame:
    """Ratio with the mean taken inside consecutive blocks of ``batch_rows``.

    Rows are numbered 1, 2, ... in ``key`` order and block
    ``(number - 1) div batch_rows`` holds each row.  Copies of a key are
    identical and collapsed first; a run of copies that straddles a block
    boundary is split into one piece per block.  Block means come from a
    window partitioned by (block, category), so every window task holds at
    most one block of rows.  Returns (key, batch_no, ratio), one row per input row.
    """
    distinct = collapse_copies(df, [key], [category, amt])
    placed = running_before(distinct, [key], "copies")
    first_block = F.expr(f"before div {batch_rows}")
    last_block = F.expr(f"(before + copies - 1) div {batch_rows}")
    pieces = (placed.withColumn("batch_no", F.explode(F.sequence(first_block, last_block)))
              .withColumn("_rows", F.least(F.col("before") + F.col("copies"),
                                           (F.col("batch_no") + 1) * batch_rows)
                          - F.greatest(F.col("before"), F.col("batch_no") * batch_rows)))
    block = Window.partitionBy("batch_no", category)
    with_amount = F.col(amt).isNotNull()
    amount_sum = F.sum(F.when(with_amount, F.col(amt) * F.col("_rows"))).over(block)
    amount_rows = F.sum(F.when(with_amount, F.col("_rows"))).over(block)
    mean = F.try_divide(amount_sum, amount_rows)
    scored = pieces.withColumn(
        output, F.when(F.col(category).isNotNull(), ratio(F.col(amt), mean)))
    return expand_copies(
        scored.select(key, F.col("batch_no").cast("int").alias("batch_no"), output, "_rows"),
        "_rows").drop("_rows")


# Expected results as DuckDB SQL over views named card_txn_train and card_txn_test.
CATEGORY_SPEND_MEANS_SQL = """
SELECT category, avg(amt) AS avg_amt, count(amt) AS amt_rows
FROM card_txn_train WHERE category IS NOT NULL GROUP BY category
"""

SPEND_RATIO_WITHIN_INPUT_SQL = """
SELECT txn_id, category, amt,
       amt / NULLIF(avg(amt) OVER (PARTITION BY category), 0)
         * CASE WHEN category IS NULL THEN NULL ELSE 1 END AS atm_to_cat_avg_ratio
FROM card_txn_test
"""

SPEND_RATIO_VS_TRAINING_MEANS_SQL = """
SELECT t.txn_id, t.category, t.amt, m.avg_amt AS train_avg_amt,
       t.amt / NULLIF(m.avg_amt, 0) AS atm_to_cat_avg_ratio
FROM card_txn_test t
LEFT JOIN (SELECT category, avg(amt) AS avg_amt FROM card_txn_train
           WHERE category IS NOT NULL GROUP BY category) m
  ON t.category = m.category
"""

SPEND_RATIO_BY_BATCH_SQL = """
SELECT txn_id, batch_no,
       amt / NULLIF(avg(amt) OVER (PARTITION BY batch_no, category), 0)
         * CASE WHEN category IS NULL THEN NULL ELSE 1 END AS atm_to_cat_avg_ratio
FROM (SELECT txn_id, category, amt,
             CAST((row_number() OVER (ORDER BY txn_id) - 1) // 200000 AS INTEGER) AS batch_no
      FROM card_txn_train)
"""
