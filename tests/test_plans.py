"""Physical-plan properties that keep the jobs cheap on large inputs."""

from __future__ import annotations

import pytest

from fraudspark.operators import models
from fraudspark.operators.featurizer import fit_features
from fraudspark.plans import evaluation, features, reports
from fraudspark.sources.tables import holdout_table, train_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_auto_broadcast(spark):
    # Plan as for large tables: no side is small enough to broadcast blindly.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_report_prunes_columns_and_pushes_the_label_filter(spark, sf001):
    plan = _plan(reports.fraud_by_category(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_fraud), EqualTo(is_fraud,1)]" in plan
    assert "ReadSchema: struct<category:string,is_fraud:int>" in plan
    assert "partial_count" in plan


def test_one_pass_report_has_one_aggregation_shuffle(spark, sf001):
    plan = _plan(reports.fraud_eda_report(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_featurizing_and_scoring_need_no_shuffle(spark, sf001):
    holdout = holdout_table(spark, sf001)
    assert "Exchange" not in _plan(features.holdout_features(spark, sf001))
    state = fit_features(train_table(spark, sf001))
    fitted = models.fit(state, models.random_forest(trees=2, max_depth=2), train_table(spark, sf001))
    assert "Exchange" not in _plan(models.score(fitted, holdout))


def test_latest_scores_use_hash_aggregates_and_two_big_shuffles(spark, sf001, no_auto_broadcast):
    plan = _plan(evaluation.scored_set(spark, sf001))
    assert "SortAggregate" not in plan
    assert "ObjectHashAggregate" not in plan
    # Scores and labels are each shuffled once, by payment key, and nothing else.
    assert plan.count("Exchange hashpartitioning(txn_id") == 2
    assert plan.count("Exchange") == 2


def test_fitted_means_are_broadcast_not_shuffled(spark, sf001, no_auto_broadcast):
    plan = _plan(features.spend_ratio_vs_training_means(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
