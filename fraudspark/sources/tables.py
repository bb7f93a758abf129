"""Declared schemas of the payment tables and readers for them.

Every table is read with a declared schema so that a change in the upstream
export fails loudly instead of silently shifting types.  Times and birth dates
stay text at this stage; parsing them is a separate, validated step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 23 columns of a raw payment export, in export order.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_lon", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])

# One delivery of the live payment feed.
FEED_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("dob", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
])

# Raw text lines of CSV export files.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Scores logged by deployed models.
MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

TRAIN_TABLE = "card_txn_train"
TEST_TABLE = "card_txn_test"
FEED_TABLE = "card_txn_feed"
CSV_LINES_TABLE = "txn_csv_lines"
MODEL_SCORES_TABLE = "model_scores"

SCHEMAS = {
    TRAIN_TABLE: TRANSACTION_SCHEMA,
    TEST_TABLE: TRANSACTION_SCHEMA,
    FEED_TABLE: FEED_SCHEMA,
    CSV_LINES_TABLE: CSV_LINES_SCHEMA,
    MODEL_SCORES_TABLE: MODEL_SCORES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the payment tables with its declared schema.

    Raises when the table lacks one of the declared columns, which would
    otherwise read as NULL.
    """
    path, schema = table_path(data_dir, name), SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN_TABLE)


def holdout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEST_TABLE)


def feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_TABLE)


def csv_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES_TABLE)


def model_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES_TABLE)
