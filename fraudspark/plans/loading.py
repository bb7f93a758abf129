"""Loading jobs: land the raw exports, validate them, parse CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.operators.merging import MERGED_COLUMNS, as_training, merge_confirmed
from fraudspark.operators.validation import bad_date_texts
from fraudspark.session import job_path
from fraudspark.sources.csv_lines import parse_export_lines
from fraudspark.sources.files import read_csv_exports, read_written, row_counts, write_table
from fraudspark.sources.tables import (TRANSACTION_SCHEMA, csv_lines_table, feed_table,
                                       holdout_table, train_table)

TRAIN_TARGET = "fraud_train"
TEST_TARGET = "fraud_test"


def load_exports(spark: SparkSession, train: DataFrame, test: DataFrame,
                 target_dir: str) -> DataFrame:
    """Write each export unchanged to its own table, replacing earlier loads.

    The training export goes to ``<target_dir>/fraud_train`` and the holdout
    export to ``<target_dir>/fraud_test``; they are never combined.  Returns
    (table, rows) counted on the tables read back.
    """
    targets = {TRAIN_TARGET: train, TEST_TARGET: test}
    for name, df in targets.items():
        write_table(df, f"{target_dir}/{name}")
    return row_counts(spark, {name: read_written(spark, f"{target_dir}/{name}")
                              for name in targets})


def load_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both raw exports, with every column, as separate tables."""
    target = job_path(spark, "raw_load", data_dir)
    return load_exports(spark, train_table(spark, data_dir), holdout_table(spark, data_dir), target)


def load_csv_exports(spark: SparkSession, train_folder: str, test_folder: str,
                     target_dir: str) -> DataFrame:
    """Load folders of CSV exports into two tables, and return the rows of both.

    ``table`` names the table of each row.  A rerun replaces both tables."""
    load_exports(spark, read_csv_exports(spark, train_folder, TRANSACTION_SCHEMA),
                 read_csv_exports(spark, test_folder, TRANSACTION_SCHEMA), target_dir)
    train, test = (read_written(spark, f"{target_dir}/{name}")
                   .select(F.lit(name).alias("table"), *TRANSACTION_SCHEMA.names)
                   for name in (TRAIN_TARGET, TEST_TARGET))
    return train.unionByName(test)


def merge_feed_into_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training payments with those that the live feed has confirmed since."""
    target = job_path(spark, "merged_training", data_dir)
    write_table(merge_confirmed(as_training(train_table(spark, data_dir)),
                                feed_table(spark, data_dir)), target)
    return read_written(spark, target).select(*MERGED_COLUMNS)


def quarantine_bad_dates(spark: SparkSession, train: DataFrame, test: DataFrame,
                         quarantine: str) -> DataFrame:
    """Write every bad time or birth-date text to a quarantine table."""
    bad = bad_date_texts(train, "train").unionByName(bad_date_texts(test, "test"))
    write_table(bad, quarantine)
    return read_written(spark, quarantine)


def validate_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw training and holdout rows with an unreadable time or birth date."""
    quarantine = job_path(spark, "bad_dates", data_dir)
    return quarantine_bad_dates(spark, train_table(spark, data_dir),
                                holdout_table(spark, data_dir), quarantine)


def parse_csv_files(spark: SparkSession, lines: DataFrame, quarantine: str) -> DataFrame:
    """Parse export lines; invalid lines go to ``quarantine`` with a reason."""
    valid, rejects = parse_export_lines(lines)
    write_table(rejects, quarantine)
    return valid


def csv_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined export lines with file, line number, reason and text."""
    quarantine = job_path(spark, "csv_rejects", data_dir)
    parse_csv_files(spark, csv_lines_table(spark, data_dir), quarantine)
    return read_written(spark, quarantine)


def parse_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payment rows from raw CSV export lines; bad lines set aside."""
    quarantine = job_path(spark, "csv_rejects", data_dir)
    return parse_csv_files(spark, csv_lines_table(spark, data_dir), quarantine)


# Expected results as DuckDB SQL: rows landed per target equal the source row counts.
LOAD_RAW_TRANSACTIONS_SQL = """
SELECT 'fraud_train' AS "table", count(*) AS rows FROM card_txn_train
UNION ALL
SELECT 'fraud_test', count(*) FROM card_txn_test
"""
