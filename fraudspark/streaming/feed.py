"""Structured Streaming jobs over the live payment feed.

The feed is a folder of Parquet files that grows as deliveries land.  Every
job reads it with ``readStream`` in bounded micro-batches
(``maxFilesPerTrigger``), keeps its progress in a checkpoint folder and
writes to an exactly-once sink, so a job can be stopped and restarted at any
point without losing or repeating a delivery:

* stateless jobs (landing, featurizing, scoring) append to a file sink,
  whose commit log makes replays idempotent;
* stateful jobs (first delivery per payment, running counts per category)
  keep keyed state in the state store and emit updated rows to an upsert log.

No watermark is used: deliveries are merged however late they arrive, so
keyed state is kept for every payment (RocksDB holds it off-heap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudspark.functions.calendar import parse_date, parse_time
from fraudspark.operators import models
from fraudspark.operators.featurizer import PaymentFeaturesModel
from fraudspark.session import path_exists
from fraudspark.sources.tables import FEED_SCHEMA
from fraudspark.streaming.sinks import UpsertLog, read_current

LANDED_COLUMNS = ["seq_no", "arrival_ts", "txn_id", "trans_date_trans_time", "trans_time",
                  "cc_num", "merchant", "category", "amt", "dob", "birth_date", "state",
                  "trans_num", "is_fraud"]
FEED_FEATURE_COLUMNS = ["seq_no", "txn_id", "amt", "age", "is_night", "is_weekend",
                        "atm_to_cat_avg_ratio", "category_flags"]

FIRST_DELIVERY_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("seq_no", T.LongType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("amt", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()), T.StructField("deliveries", T.LongType()),
])
CATEGORY_COUNTS_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("payments", T.LongType()),
    T.StructField("fraud_cases", T.LongType()),
])


def read_feed(spark: SparkSession, source: str, files_per_batch: int = 1,
              file_glob: str | None = None) -> DataFrame:
    """The feed folder as a stream of bounded micro-batches."""
    reader = (spark.readStream.schema(FEED_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _start(writer, checkpoint: str, every: str | None = None):
    """Start a stream with its checkpoint.

    Without ``every`` it processes everything available now and stops, which
    suits scheduled incremental runs; with ``every`` (e.g. ``"1 minute"``) it
    keeps running on that trigger and the running query is returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _append_files(stream: DataFrame, target: str, checkpoint: str, every: str | None):
    return _start(stream.writeStream.format("parquet").outputMode("append")
                  .option("path", target), checkpoint, every)


def land_feed(stream: DataFrame, target: str, checkpoint: str, every: str | None = None):
    """Append every delivery, typed, to a folder table (one row per seq_no)."""
    landed = stream.withColumns({"trans_time": parse_time("trans_date_trans_time"),
                                 "birth_date": parse_date("dob")})
    return _append_files(landed.select(*LANDED_COLUMNS), target, checkpoint, every)


def featurize_feed(stream: DataFrame, features: PaymentFeaturesModel, target: str,
                   checkpoint: str, every: str | None = None):
    """Append model features of every delivery under fitted training state."""
    return _append_files(features.transform(stream).select(*FEED_FEATURE_COLUMNS), target,
                         checkpoint, every)


def score_feed(spark: SparkSession, stream: DataFrame, model_path: str, target: str,
               checkpoint: str, every: str | None = None):
    """Append the saved model's score and flag for every delivery.

    Trees take far longer than reading, so each micro-batch is spread over all
    cores, even if it is a single file.  Raises when no model is saved at
    ``model_path``.
    """
    if not path_exists(spark, model_path):
        raise FileNotFoundError(f"no saved model at {model_path}; train one first")
    spread = stream.repartition(spark.sparkContext.defaultParallelism)
    scored = models.score(models.load(model_path), spread, keep=("seq_no", "txn_id"))
    return _append_files(scored, target, checkpoint, every)


def first_deliveries(stream: DataFrame, target: str, checkpoint: str,
                     every: str | None = None):
    """Keep, per payment, its earliest delivery (ties to the smaller seq_no)
    and its delivery count, updated as redeliveries arrive."""
    first = F.min(F.struct("arrival_ts", "seq_no", "trans_date_trans_time", "category",
                           "amt", "is_fraud")).alias("_first")
    state = stream.groupBy("txn_id").agg(first, F.count(F.lit(1)).alias("deliveries"))
    rows = state.select("txn_id", "_first.seq_no", "_first.arrival_ts",
                        "_first.trans_date_trans_time", "_first.category", "_first.amt",
                        "_first.is_fraud", "deliveries")
    sink = UpsertLog(target, FIRST_DELIVERY_SCHEMA, ["txn_id"])
    return _start(rows.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every)


def read_first_deliveries(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, FIRST_DELIVERY_SCHEMA, ["txn_id"])


def category_counts(stream: DataFrame, target: str, checkpoint: str,
                    every: str | None = None):
    """Running distinct payments and confirmed fraud per category.

    A delivery stands for its payment and, once confirmed, for a fraud; each of
    the two counts once per category and payment, however often it is delivered.
    """
    confirmed = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    entries = stream.select("category", "txn_id", F.explode(
        F.when(confirmed, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
        .alias("fraud")).dropDuplicates(["category", "txn_id", "fraud"])
    counts = entries.groupBy("category").agg(F.count_if(~F.col("fraud")).alias("payments"),
                                             F.count_if("fraud").alias("fraud_cases"))
    sink = UpsertLog(target, CATEGORY_COUNTS_SCHEMA, ["category"])
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every)


def read_category_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, CATEGORY_COUNTS_SCHEMA, ["category"])


# Expected results as DuckDB SQL over a view named card_txn_feed: what each feed job
# holds once every delivery has been processed, however it was batched.
INGEST_FEED_INCREMENTALLY_SQL = """
SELECT seq_no, arrival_ts, txn_id, trans_date_trans_time,
       CASE WHEN regexp_full_match(trans_date_trans_time,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS trans_time,
       cc_num, merchant, category, amt, dob,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS birth_date,
       state, trans_num, is_fraud
FROM card_txn_feed
"""

DEDUPE_FEED_DELIVERIES_SQL = """
SELECT txn_id, seq_no, arrival_ts, trans_date_trans_time, category, amt, is_fraud, deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY txn_id) AS deliveries,
             row_number() OVER (PARTITION BY txn_id ORDER BY arrival_ts, seq_no) AS pick
      FROM card_txn_feed)
WHERE pick = 1
"""

STREAM_FRAUD_BY_CATEGORY_SQL = """
SELECT category, count(DISTINCT txn_id) AS payments,
       count(DISTINCT txn_id) FILTER (WHERE is_fraud = 1) AS fraud_cases
FROM card_txn_feed GROUP BY category
"""
