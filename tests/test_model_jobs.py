"""The model jobs at full size on the smallest tables."""

from __future__ import annotations

import pytest

from fraudspark.operators import models
from fraudspark.operators.metrics import roc_auc
from fraudspark.plans import modeling
from fraudspark.sources.tables import holdout_table, train_table


def test_training_then_scoring_and_reports(spark, sf0001):
    board = modeling.train_and_select_model(spark, sf0001).collect()
    assert [r["Model"] for r in board] == [modeling.FOREST, modeling.BOOSTED]
    assert sum(r["selected"] for r in board) == 1
    top = modeling.forest_feature_importances(spark, sf0001).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert sorted((r["Importance"] for r in top), reverse=True) == [r["Importance"] for r in top]

    holdout = holdout_table(spark, sf0001)
    scored = modeling.score_holdout_batch(spark, sf0001)
    assert scored.count() == holdout.count()
    assert scored.distinct().count() == holdout.select("txn_id").distinct().count()
    result = modeling.evaluate_holdout(spark, sf0001).first()
    assert result["TN"] + result["FP"] + result["FN"] + result["TP"] == \
        holdout.where("is_fraud IS NOT NULL").count()


def test_training_parses_each_payment_once(spark, sf0001, tmp_path):
    few = [("Forest", models.random_forest(trees=2, max_depth=2))]
    modeling.train_and_select(spark, train_table(spark, sf0001), str(tmp_path), candidates=few)
    kinds = dict(spark.read.parquet(f"{tmp_path}/split").dtypes)
    assert (kinds["trans_date_trans_time"], kinds["dob"]) == ("timestamp_ntz", "date")


@pytest.mark.parametrize("job, kind", [
    (modeling.random_forest_holdout_scores, "random_forest"),
    (modeling.boosted_trees_holdout_scores, "boosted_trees")])
def test_each_learner_scores_every_holdout_row(spark, sf0001, monkeypatch, job, kind):
    # Few trees keep the test short; the job is the same.
    few = {"random_forest": models.random_forest(trees=5), "boosted_trees":
           models.boosted_trees(rounds=5)}[kind]
    monkeypatch.setattr(models, kind, lambda: few)
    scored = job(spark, sf0001)
    assert scored.count() == holdout_table(spark, sf0001).count()
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


@pytest.mark.parametrize("job", [modeling.random_forest_holdout_scores,
                                 modeling.boosted_trees_holdout_scores])
def test_learners_rank_later_fraud_well(spark, sf01, job):
    """Fitted on 100,000 training payments, judged on the months after them."""
    scored = job(spark, sf01)
    assert roc_auc(scored).first()["roc_auc"] >= 0.75
