"""Exact metrics and uncapped vocabularies on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudspark.operators import encoding, metrics
from fraudspark.operators.featurizer import fit_features


def test_auc_keeps_all_digits(spark):
    rows = [("m", 1, 0.5), ("m", 0, 0.1), ("m", 0, 0.6), ("m", 0, 0.7)]
    scored = spark.createDataFrame(rows, "name string, is_fraud int, score double")
    auc = metrics.roc_auc(scored, ["name"]).first()["roc_auc"]
    assert auc == pytest.approx(1 / 3, rel=1e-12)


def test_leaderboard_separates_close_models(spark):
    """Two models whose AUCs differ by 1 in 4,000,000 pairs."""
    n = 2_000
    base = spark.range(n).select(
        F.explode(F.array(F.lit(0), F.lit(1))).alias("is_fraud"), F.col("id"))
    good = base.select(F.lit("z_better").alias("name"), "is_fraud",
                       (F.col("id") * 2 + F.col("is_fraud")).cast("double").alias("rank"))
    # The other model swaps one neighbouring pair, which loses one pair of n * n.
    bad = good.select(F.lit("a_worse").alias("name"), "is_fraud", F.when(
        F.col("rank") == 0, 1.0).when(F.col("rank") == 1, 0.0).otherwise(F.col("rank"))
        .alias("rank"))
    scored = good.unionByName(bad).withColumn("score", F.col("rank") / (4 * n)) \
        .withColumn("prediction", F.lit(0))
    board = metrics.leaderboard(scored, ["name"])
    assert metrics.best_of(board, "name").first()["Model"] == "z_better"


def test_more_than_ten_thousand_categories(spark):
    rows = spark.range(10_001).select(
        F.format_string("c%05d", "id").alias("category"), F.lit(2.0).alias("amt"),
        F.lit("2025-01-04 12:00:00").alias("trans_date_trans_time"),
        F.lit("1990-01-01").alias("dob"))
    values = encoding.vocabulary(rows)
    assert len(values) == 10_001 and values == sorted(values)
    assert encoding.vocabulary_table(rows).where("category = 'c10000'").first()["position"] == 10_001
    some = rows.where("category IN ('c00000', 'c00001', 'c10000')")
    flags = {r["category"]: r["category_flags"] for r in encoding.one_hot(some, values).collect()}
    assert sum(flags["c00000"]) == 0 and flags["c00001"][0] == 1 and flags["c10000"][-1] == 1
    features = fit_features(rows).transform(some).select("atm_to_cat_avg_ratio", "is_weekend")
    assert {tuple(r) for r in features.collect()} == {(1.0, 1)}
