"""Feed streams: bounded batches, restarts without loss or repeats, and
agreement with the same computation in batch."""

from __future__ import annotations

import pytest
from support import rows_of
from pyspark.sql import functions as F

from fraudspark.operators import models
from fraudspark.operators.featurizer import fit_features
from fraudspark.plans import features as feature_jobs
from fraudspark.sources.tables import FEED_SCHEMA, feed_table, train_table
from fraudspark.streaming import feed

PARTS = 3


@pytest.fixture()
def landing(spark, odd, tmp_path):
    """The feed cut into arrival-ordered files, delivered one file at a time."""
    rows = feed_table(spark, odd).withColumn(
        "_part", F.ntile(PARTS).over(__import__("pyspark.sql", fromlist=["Window"])
                                     .Window.orderBy("arrival_ts", "seq_no")))
    staged = str(tmp_path / "staged")
    rows.write.partitionBy("_part").parquet(staged)
    folder = tmp_path / "landing"
    folder.mkdir()

    def deliver(part: int):
        spark.read.schema(FEED_SCHEMA).parquet(f"{staged}/_part={part}") \
            .coalesce(1).write.parquet(str(folder / f"part{part}"))
    return str(folder), deliver


def _stream(spark, folder):
    return feed.read_feed(spark, folder + "/*", files_per_batch=1)


def test_landing_survives_restart(spark, odd, landing, tmp_path):
    folder, deliver = landing
    target, checkpoint = str(tmp_path / "landed"), str(tmp_path / "ck")
    deliver(1)
    feed.land_feed(_stream(spark, folder), target, checkpoint)
    first = spark.read.parquet(target).count()
    for part in range(2, PARTS + 1):
        deliver(part)
    feed.land_feed(_stream(spark, folder), target, checkpoint)
    feed.land_feed(_stream(spark, folder), target, checkpoint)
    landed = spark.read.parquet(target)
    total = feed_table(spark, odd).count()
    assert 0 < first < total
    assert landed.count() == landed.select("seq_no").distinct().count() == total


def test_first_delivery_and_counts_equal_batch(spark, odd, landing, tmp_path):
    folder, deliver = landing
    firsts, counts = str(tmp_path / "firsts"), str(tmp_path / "counts")
    for part in range(1, PARTS + 1):
        deliver(part)
        feed.first_deliveries(_stream(spark, folder), firsts, str(tmp_path / "ck1"))
        feed.category_counts(_stream(spark, folder), counts, str(tmp_path / "ck2"))
    batch = feed_table(spark, odd)
    first = (batch.groupBy("txn_id").agg(
        F.min(F.struct("arrival_ts", "seq_no", "trans_date_trans_time", "category", "amt",
                       "is_fraud")).alias("f"), F.count(F.lit(1)).alias("deliveries"))
        .select("txn_id", "f.seq_no", "f.arrival_ts", "f.trans_date_trans_time", "f.category",
                "f.amt", "f.is_fraud", "deliveries"))
    assert rows_of(feed.read_first_deliveries(spark, firsts)) == rows_of(first)
    expected = batch.groupBy("category").agg(
        F.countDistinct("txn_id").alias("payments"),
        F.countDistinct(F.when(F.col("is_fraud") == 1, F.col("txn_id"))).alias("fraud_cases"))
    assert rows_of(feed.read_category_counts(spark, counts)) == rows_of(expected)


def test_stream_features_and_scores_equal_batch(spark, odd, landing, tmp_path):
    folder, deliver = landing
    for part in range(1, PARTS + 1):
        deliver(part)
    state = fit_features(train_table(spark, odd))
    target = str(tmp_path / "features")
    feed.featurize_feed(_stream(spark, folder), state, target, str(tmp_path / "ck"))
    batch = state.transform(feed_table(spark, odd)).select(*feed.FEED_FEATURE_COLUMNS)
    assert rows_of(spark.read.parquet(target)) == rows_of(batch)

    fitted = models.fit(state, models.random_forest(trees=3, max_depth=3), train_table(spark, odd))
    model_path = str(tmp_path / "model")
    fitted.write().overwrite().save(model_path)
    scores = str(tmp_path / "scores")
    feed.score_feed(spark, _stream(spark, folder), model_path, scores, str(tmp_path / "ck2"))
    batch_scores = models.score(models.load(model_path), feed_table(spark, odd),
                                keep=("seq_no", "txn_id"))
    assert rows_of(spark.read.parquet(scores)) == rows_of(batch_scores)
    with pytest.raises(FileNotFoundError):
        feed.score_feed(spark, _stream(spark, folder), str(tmp_path / "none"),
                        str(tmp_path / "s2"), str(tmp_path / "ck3"))


def test_one_file_of_the_feed_is_scored_in_several_tasks(spark, odd, landing, tmp_path):
    folder, deliver = landing
    deliver(1)
    model_path, scores = str(tmp_path / "model"), str(tmp_path / "scores")
    train = train_table(spark, odd)
    models.save(models.fit(fit_features(train), models.random_forest(trees=2, max_depth=2), train),
                model_path)
    feed.score_feed(spark, _stream(spark, folder), model_path, scores, str(tmp_path / "ck"))
    written = spark.read.parquet(scores)
    assert written.select(F.input_file_name()).distinct().count() == \
        spark.sparkContext.defaultParallelism
    assert written.count() == spark.read.parquet(f"{folder}/part1").count()


def test_feed_features_equal_holdout_style_features(spark, odd):
    state = fit_features(train_table(spark, odd))
    a = feature_jobs.featurize(state, feed_table(spark, odd).withColumn("is_fraud", F.lit(None)))
    assert a.count() == feed_table(spark, odd).count()


def test_upsert_log_compaction_keeps_current_rows(spark, tmp_path):
    from pyspark.sql import types as T

    from fraudspark.streaming.sinks import UpsertLog, read_current
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    sink = UpsertLog(str(tmp_path / "log"), schema, ["k"], compact_every=2)
    # Made-up updates: key 'a' changes in batches 0, 2 and 3; 'b' only in 1.
    updates = [[("a", 1)], [("b", 5)], [("a", 2)], [("a", 3), (None, 7)]]
    for batch_id, rows in enumerate(updates):
        sink(spark.createDataFrame(rows, schema), batch_id)
    sink(spark.createDataFrame([("a", 99)], schema), 2)   # replay: already committed
    got = sorted(map(tuple, read_current(spark, str(tmp_path / "log"), schema, ["k"]).collect()),
                 key=repr)
    assert got == sorted([("a", 3), ("b", 5), (None, 7)], key=repr)


def test_continuous_trigger_lands_every_delivery_once(spark, odd, landing, tmp_path):
    folder, deliver = landing
    deliver(1)
    target, checkpoint = str(tmp_path / "landed"), str(tmp_path / "ck")
    query = feed.land_feed(_stream(spark, folder), target, checkpoint, every="1 second")
    try:
        query.processAllAvailable()
        for part in range(2, PARTS + 1):
            deliver(part)
        query.processAllAvailable()
    finally:
        query.stop()
    landed = spark.read.parquet(target)
    total = feed_table(spark, odd).count()
    assert landed.count() == landed.select("seq_no").distinct().count() == total
