"""Feed jobs over a table folder: each streams the feed file to completion
into a fresh sink under the work area and returns the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudspark.operators.featurizer import fit_features
from fraudspark.plans.modeling import training_run
from fraudspark.session import fresh_path
from fraudspark.sources.tables import FEED_TABLE, train_table
from fraudspark.streaming import feed


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_feed(spark, data_dir, files_per_batch=1, file_glob=f"{FEED_TABLE}.parquet")


def _locations(spark: SparkSession, job: str) -> tuple[str, str]:
    run = fresh_path(spark, "streams", job)
    return f"{run}/table", f"{run}/checkpoint"


def ingest_feed_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the live feed as a typed table, one row per delivery."""
    target, checkpoint = _locations(spark, "landed_feed")
    feed.land_feed(_feed_stream(spark, data_dir), target, checkpoint)
    return spark.read.parquet(target)


def featurize_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of each feed delivery under the training state."""
    target, checkpoint = _locations(spark, "feed_features")
    state = fit_features(train_table(spark, data_dir))
    feed.featurize_feed(_feed_stream(spark, data_dir), state, target, checkpoint)
    return spark.read.parquet(target)


def score_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed deliveries scored on arrival by the saved winning model."""
    target, checkpoint = _locations(spark, "feed_scores")
    model_path = training_run(spark, data_dir).best_path
    feed.score_feed(spark, _feed_stream(spark, data_dir), model_path, target, checkpoint)
    return spark.read.parquet(target)


def dedupe_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment: its first delivery and how often it was delivered."""
    target, checkpoint = _locations(spark, "first_deliveries")
    feed.first_deliveries(_feed_stream(spark, data_dir), target, checkpoint)
    return feed.read_first_deliveries(spark, target)


def stream_fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct payments and confirmed fraud per category."""
    target, checkpoint = _locations(spark, "category_counts")
    feed.category_counts(_feed_stream(spark, data_dir), target, checkpoint)
    return feed.read_category_counts(spark, target)
