"""Models fitted and applied on summed-up payments, against the payments one by one."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fraudspark.operators import models
from fraudspark.operators.explanations import explain_scores
from fraudspark.operators.featurizer import fit_features
from fraudspark.sources.tables import holdout_table, train_table


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    train = train_table(spark, sf001)
    return models.summarize(fit_features(train), train)


def test_learners_read_no_more_rows_when_payments_repeat(spark, sf001, profiles):
    train = train_table(spark, sf001)
    many = train.crossJoin(spark.range(5).select("id"))
    grown = models.summarize(fit_features(train), many)
    assert grown.payments == 5 * profiles.payments
    # The edges of a range may move by one payment's rank.
    assert grown.rows.count() == pytest.approx(profiles.rows.count(), rel=0.01)
    assert grown.rows.count() < profiles.payments


def test_a_summed_up_fit_is_that_of_single_payments(spark, sf001, profiles):
    boosted = models.boosted_trees(rounds=3, max_depth=4)
    single = profiles.rows.select("is_fraud", "features", F.explode(
        F.array_repeat(F.lit(True), F.col("_payments").cast("int"))))
    expected = PipelineModel([*profiles.stages, boosted.fit(single.repartition(4))])
    found = models.fit_profiles(profiles, boosted)
    holdout = holdout_table(spark, sf001)
    scores = {r["txn_id"]: r["score"] for r in models.score(expected, holdout).collect()}
    assert len(set(scores.values())) > 5
    for row in models.score(found, holdout).collect():
        assert row["score"] == pytest.approx(scores[row["txn_id"]], abs=1e-6)


def test_scores_by_profile_are_those_of_each_row(spark, odd):
    train, holdout = train_table(spark, odd), holdout_table(spark, odd)
    holdout = holdout.unionByName(holdout.limit(20).withColumn("category", F.lit(None).cast("string")))
    model = models.fit(fit_features(train), models.random_forest(trees=5, max_depth=5), train)
    keep = ("txn_id", "is_fraud")
    expected = sorted(models.score(model, holdout, keep).collect(), key=repr)
    assert sorted(models.score_table(model, holdout, keep).collect(), key=repr) == expected
    payments = holdout.dropDuplicates(["txn_id"])
    explained = explain_scores(model, payments)
    features = len(models.features_of(model).featureNames())
    assert explained.count() == payments.count() * features
