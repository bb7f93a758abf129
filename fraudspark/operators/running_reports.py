"""Fraud reports that take in new payments without recounting the old ones.

Two tables are kept: the current row of each payment, in the parts it came in,
and the counts of the reports.  A new part looks up only its own payments.
Those that it confirms or corrects add their new entries to the counts and take
back their old ones.  Whatever a part repeats is no newer than what is known and
changes nothing, so a part can be taken in again after a failure.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.operators.merging import (MERGE_FEED_INTO_TRAINING_SQL, as_training,
                                          merge_confirmed)
from fraudspark.operators.reports import FRAUD_EDA_REPORT_SQL, eda_report
from fraudspark.session import materialize
from fraudspark.streaming.sinks import committed_folders

#: What the reports and the order of deliveries need of a payment.
KEPT = ["txn_id", "trans_date_trans_time", "category", "dob", "is_fraud", "arrival_ts", "seq_no"]


class RunningReports:
    """The five fraud reports over a training table and what the feed has confirmed since.

    The tables lie in ``folder``.  A part is complete once its counts are
    written, and one that was broken off is written again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _last_part(self) -> int | None:
        parts = [int(re.search(r"/counts/(\d+)$", f)[1])
                 for f in committed_folders(self.spark, f"{self.folder}/counts/*")]
        return max(parts, default=None)

    def _write(self, part: int, payments: DataFrame, counts: DataFrame) -> None:
        # Sorted, so that a later part reads only the row groups with its ids.
        payments.sortWithinPartitions("txn_id").write.mode("overwrite") \
            .parquet(f"{self.folder}/payments/{part}")
        counts.write.mode("overwrite").parquet(f"{self.folder}/counts/{part}")

    def start(self, train: DataFrame) -> None:
        """Count the training payments; copies of a row count once."""
        payments = materialize(merge_confirmed(as_training(train), as_training(train).limit(0))
                               .select(*KEPT), "report_payments")
        self._write(0, payments, eda_report(payments))

    def take_in(self, deliveries: DataFrame) -> None:
        """Add what a part of the feed confirms or corrects."""
        last = self._last_part()
        if last is None:
            raise ValueError(f"no reports in {self.folder}; start them first")
        nothing = as_training(deliveries.withColumn("source", F.lit("feed"))).limit(0)
        new = materialize(merge_confirmed(nothing, deliveries).select(*KEPT), "report_deliveries")
        ids = new.agg(F.min("txn_id").alias("first"), F.max("txn_id").alias("last")).first()
        known = self.spark.read.parquet(*[f"{self.folder}/payments/{i}" for i in range(last + 1)]) \
            .where(F.col("txn_id").between(ids["first"], ids["last"])) \
            .join(new.select("txn_id"), "txn_id", "left_semi")
        order = F.struct("arrival_ts", "seq_no")
        # NULL sorts first, so a delivery is newer than a training payment.
        both = new.withColumn("is_new", F.lit(True)).unionByName(
            known.withColumn("is_new", F.lit(False))).groupBy("txn_id").agg(
            F.max(F.when(F.col("is_new"), order)).alias("now"),
            F.max(F.when(~F.col("is_new"), order)).alias("then"),
            F.max_by(F.struct(*KEPT), F.when(F.col("is_new"), order)).alias("new"),
            F.max_by(F.struct(*KEPT), F.when(~F.col("is_new"), order)).alias("old"))
        changed = materialize(both.where(F.col("then").isNull() | (F.col("now") > F.col("then"))),
                              "report_changes")
        added = eda_report(changed.select("new.*"))
        gone = eda_report(changed.where("old IS NOT NULL").select("old.*"))
        counts = self.spark.read.parquet(f"{self.folder}/counts/{last}").unionByName(added) \
            .unionByName(gone.withColumn("cases", -F.col("cases"))) \
            .groupBy("report", "bucket").agg(F.sum("cases").alias("cases")).where("cases > 0")
        self._write(last + 1, changed.select("new.*"), counts)

    def read(self) -> DataFrame:
        """``report``, ``bucket`` and ``cases``, as of the last complete part."""
        return self.spark.read.parquet(f"{self.folder}/counts/{self._last_part()}")


# Expected result as DuckDB SQL over views named card_txn_train and card_txn_feed: the
# same reports over the merged table.
REFRESH_FRAUD_REPORTS_SQL = f"""
WITH merged AS ({MERGE_FEED_INTO_TRAINING_SQL})
{FRAUD_EDA_REPORT_SQL.replace("card_txn_train", "merged")}
"""
