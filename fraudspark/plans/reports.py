"""Report jobs over the training table.

Each job takes a session and the folder holding the payment tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.operators import reports
from fraudspark.operators.running_reports import RunningReports
from fraudspark.session import fresh_path
from fraudspark.sources.tables import feed_table, train_table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and legitimate payment counts with each label's share."""
    return reports.class_balance(train_table(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which spending categories fraudsters target, largest first."""
    return reports.fraud_by_category(train_table(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When fraud happens: fraud cases per hour of the day."""
    return reports.fraud_by_hour(train_table(spark, data_dir))


def fraud_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud cases per cardholder age band."""
    return reports.fraud_by_age_group(train_table(spark, data_dir))


def fraud_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud cases on weekends against weekdays."""
    return reports.fraud_by_day_type(train_table(spark, data_dir))


def fraud_hotspots_by_state(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Geographical hotspots: the cardholder states with the most fraud."""
    return reports.fraud_hotspots(train_table(spark, data_dir), region="state", top=top)


def fraud_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reports in one result, computed in a single pass."""
    return reports.eda_report(train_table(spark, data_dir))


def refresh_fraud_reports(spark: SparkSession, data_dir: str, parts: int = 3) -> DataFrame:
    """The five reports after the live feed was taken in, part by part as it arrived."""
    running = RunningReports(spark, fresh_path(spark, "running_reports"))
    running.start(train_table(spark, data_dir))
    feed = feed_table(spark, data_dir).withColumn(
        "_at", F.unix_micros(F.col("arrival_ts").cast("timestamp")).cast("double"))
    cuts = feed.approxQuantile("_at", [i / parts for i in range(1, parts)], 0.01)
    for start, end in zip([float("-inf"), *cuts], [*cuts, float("inf")]):
        running.take_in(feed.where((F.col("_at") > start) & (F.col("_at") <= end)).drop("_at"))
    return running.read()


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories are risky relative to their volume."""
    return reports.fraud_rate_by_category(train_table(spark, data_dir))


def top_fraud_merchants(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The merchants with the most fraud cases."""
    return reports.top_fraud_merchants(train_table(spark, data_dir), top=top)


def amount_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fraud amounts differ from legitimate ones."""
    return reports.amount_profile_by_class(train_table(spark, data_dir))
