"""Model pipelines: score properties, reload, importances and selection.

Small forests and few boosting rounds keep the tests quick; the properties
checked do not depend on model size.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudspark.operators import metrics, models
from fraudspark.operators.featurizer import fit_features
from fraudspark.plans import modeling
from fraudspark.sources.tables import holdout_table, train_table


@pytest.fixture(scope="module")
def small_run(spark, sf001, tmp_path_factory):
    candidates = [(modeling.FOREST, models.random_forest(trees=10, max_depth=6)),
                  (modeling.BOOSTED, models.boosted_trees(rounds=5, max_depth=3))]
    work = str(tmp_path_factory.mktemp("training"))
    return modeling.train_and_select(spark, train_table(spark, sf001), work, candidates)


def test_leaderboard_picks_highest_combo(small_run):
    board = small_run.leaderboard.collect()
    assert [r.Model for r in board] == [modeling.FOREST, modeling.BOOSTED]
    best = max(board, key=lambda r: (r.Combo_Score if r.Combo_Score is not None else -1, -r.position))
    assert small_run.best == best.Model
    for r in board:
        assert r.Combo_Score == pytest.approx((r["F1-Score"] + r["ROC-AUC"]) / 2)


def test_scores_are_probabilities_and_flags_follow(spark, sf001, small_run):
    scored = models.score(models.load(small_run.best_path), holdout_table(spark, sf001),
                          keep=("txn_id", "is_fraud"))
    rows = scored.collect()
    assert len(rows) == holdout_table(spark, sf001).count()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.prediction == (1 if r.score > 0.5 else 0) for r in rows)


def test_scores_do_not_depend_on_batch_or_reload(spark, sf001, small_run, tmp_path):
    model = models.load(small_run.best_path)
    test = holdout_table(spark, sf001)
    whole = {r.txn_id: r.score for r in models.score(model, test).collect()}
    part = test.where(F.col("txn_id") % 7 == 0).repartition(3)
    path = str(tmp_path / "again")
    model.write().overwrite().save(path)
    for r in models.score(models.load(path), part).collect():
        assert r.score == whole[r.txn_id]


def test_importances_sum_to_one(spark, small_run):
    forest = models.load(small_run.model_paths[modeling.FOREST])
    imp = models.importances(spark, forest).collect()
    assert sum(r.Importance for r in imp) == pytest.approx(1.0)
    assert all(r.Importance >= 0 for r in imp)
    names = [r.Feature for r in imp]
    assert names[:5] == ["amt", "age", "is_night", "is_weekend", "atm_to_cat_avg_ratio"]
    top = models.top_features(models.importances(spark, forest), k=3).collect()
    assert [r.rank for r in top] == [1, 2, 3]


def test_unseen_categories_score_without_error(spark, sf001):
    train = train_table(spark, sf001).where(F.col("category") != "gas_transport")
    state = fit_features(train)
    fitted = models.fit(state, models.random_forest(trees=3, max_depth=3), train)
    scored = models.score(fitted, holdout_table(spark, sf001)).collect()
    assert len(scored) == holdout_table(spark, sf001).count()


def test_missing_model_fails(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        modeling.score_saved(spark, str(tmp_path / "nothing"), holdout_table(spark, sf001),
                             str(tmp_path / "out"))


def test_holdout_metrics_of_saved_model(spark, sf001, small_run):
    scored = models.score(models.load(small_run.best_path), holdout_table(spark, sf001),
                          keep=("txn_id", "is_fraud")).where("is_fraud IS NOT NULL")
    board = metrics.leaderboard(scored.withColumn("m", F.lit("x")), ["m"]).first()
    assert board.TN + board.FP + board.FN + board.TP == scored.count()
