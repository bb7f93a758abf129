"""Merge confirmed feed deliveries into a table of training payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYMENT_COLUMNS = ["trans_date_trans_time", "cc_num", "merchant", "category", "amt", "dob",
                   "state", "trans_num", "is_fraud"]
MERGED_COLUMNS = ["txn_id", "source", *PAYMENT_COLUMNS]


def as_training(train: DataFrame) -> DataFrame:
    """Raw training payments in the form of the merged table."""
    return train.select("txn_id", F.lit("train").alias("source"), *PAYMENT_COLUMNS,
                        F.lit(None).cast("timestamp_ntz").alias("arrival_ts"),
                        F.lit(None).cast("long").alias("seq_no"))


def merge_confirmed(merged: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``merged`` with the payments that ``deliveries`` confirm, one row per payment.

    A delivery with a label beats a training row, and a later one (by
    ``arrival_ts``, then ``seq_no``) an earlier one.  The merged table keeps
    both columns, so merging deliveries again, in parts or in another order
    leaves the same table.
    """
    confirmed = deliveries.where(F.col("is_fraud").isNotNull()).select(
        "txn_id", F.lit("feed").alias("source"), *PAYMENT_COLUMNS, "arrival_ts", "seq_no")
    columns = [c for c in confirmed.columns if c != "txn_id"]
    # NULL sorts first, so a training row gives way to any delivery.
    latest = F.max_by(F.struct(*columns), F.struct("arrival_ts", "seq_no"))
    return merged.unionByName(confirmed).groupBy("txn_id").agg(latest.alias("latest")) \
        .select("txn_id", "latest.*")


# Expected result as DuckDB SQL over views named card_txn_train and card_txn_feed.
MERGE_FEED_INTO_TRAINING_SQL = f"""
WITH confirmed AS (
  SELECT txn_id, 'feed' AS source, {', '.join(PAYMENT_COLUMNS)} FROM card_txn_feed
  WHERE is_fraud IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrival_ts DESC, seq_no DESC) = 1)
SELECT * FROM confirmed
UNION ALL
SELECT DISTINCT txn_id, 'train', {', '.join(PAYMENT_COLUMNS)} FROM card_txn_train
WHERE txn_id NOT IN (SELECT txn_id FROM confirmed)
"""
