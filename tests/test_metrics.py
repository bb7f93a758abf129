"""Exact metrics: hand-made cases, the published confusion matrix, and the
deployed-model reports against DuckDB."""

from __future__ import annotations

import random

import pytest
from support import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from fraudspark.operators import metrics
from fraudspark.plans import evaluation

# Made-up (label, score) pairs and their expected metrics.
CASES = {
    "ties": ([(1, 0.9), (1, 0.6), (1, 0.5), (1, 0.2), (0, 0.6), (0, 0.5), (0, 0.1), (0, 0.05)],
             (3, 1, 2, 2), 0.625, 2 / 3, 0.5, 4 / 7, 0.75),
    "nothing_flagged": ([(1, 0.3), (0, 0.3)], (1, 0, 1, 0), 0.5, 0.0, 0.0, 0.0, 0.5),
    "one_class": ([(0, 0.1), (0, 0.2)], (2, 0, 0, 0), 1.0, 0.0, 0.0, 0.0, None),
}


def _scored(spark, pairs):
    return (spark.createDataFrame(pairs, "is_fraud int, score double")
            .withColumn("prediction", metrics.predict_flag("score"))
            .withColumn("model", F.lit("m")))


@pytest.mark.parametrize("case", list(CASES))
def test_metric_cases(spark, case):
    pairs, counts, acc, prec, rec, f1, auc = CASES[case]
    board = metrics.leaderboard(_scored(spark, pairs), ["model"]).first()
    assert (board.TN, board.FP, board.FN, board.TP) == counts
    assert (board.Accuracy, board.Precision, board.Recall, board["F1-Score"]) == \
        pytest.approx((acc, prec, rec, f1))
    assert board["ROC-AUC"] == (pytest.approx(auc) if auc is not None else None)


def test_published_confusion_matrix(spark):
    # Holdout counts of a 0.4%-positive evaluation, expanded back into rows.
    rows = [(0, 0.1)] * 99516 + [(0, 0.9)] * 82 + [(1, 0.1)] * 157 + [(1, 0.9)] * 245
    board = metrics.leaderboard(_scored(spark, rows), ["model"]).first()
    assert (board.TN, board.FP, board.FN, board.TP) == (99516, 82, 157, 245)
    assert round(board.Accuracy, 4) == 0.9976
    assert round(board.Precision, 4) == 0.7492
    assert round(board.Recall, 4) == 0.6095
    assert round(board["F1-Score"], 4) == 0.6722


def test_auc_matches_pairwise_count_and_is_rank_invariant(spark):
    rnd = random.Random(3)
    pairs = [(rnd.random() < 0.2 and 1 or 0, round(rnd.random(), 2)) for _ in range(600)]
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    df = _scored(spark, pairs)
    assert metrics.roc_auc(df, ["model"]).first().roc_auc == pytest.approx(brute)
    squashed = df.withColumn("score", F.col("score") * F.col("score") * 3 + 1)
    assert metrics.roc_auc(squashed, ["model"]).first().roc_auc == pytest.approx(brute)


def test_latest_score_rules(spark):
    # Made-up log: a re-score wins; a latest NULL score drops the payment;
    # a payment without a labelled holdout row is dropped; holdout copies count once.
    scores = spark.createDataFrame([
        ("m", 1, 0.2, "2025-01-01 00:00:00"), ("m", 1, 0.7, "2025-01-02 00:00:00"),
        ("m", 2, 0.9, "2025-01-01 00:00:00"), ("m", 2, None, "2025-01-03 00:00:00"),
        ("m", 3, 0.9, "2025-01-01 00:00:00"), ("m", 4, 0.4, "2025-01-01 00:00:00"),
    ], "model_name string, txn_id long, score double, scored_at string") \
        .withColumn("scored_at", F.col("scored_at").cast("timestamp_ntz"))
    holdout = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (4, 0)],
                                    "txn_id long, is_fraud int")
    got = sorted(tuple(r) for r in metrics.latest_scores(scores, holdout).collect())
    assert got == [("m", 1, 1, 0.7), ("m", 4, 0, 0.4)]


SQL_CASES = [
    (evaluation.confusion_matrix_by_model, metrics.CONFUSION_MATRIX_BY_MODEL_SQL),
    (evaluation.false_positive_rate_by_model, metrics.FALSE_POSITIVE_RATE_BY_MODEL_SQL),
    (evaluation.roc_auc_by_model, metrics.ROC_AUC_BY_MODEL_SQL),
    (evaluation.select_best_model, metrics.SELECT_BEST_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_reports_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert rows_of(job(spark, path)) == sql_rows(duck(path), sql)


def test_model_with_every_row_dropped_still_reported(spark, tmp_path):
    # Made-up log: model 'gone' only has a NULL latest score, 'kept' a real one.
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame([
        ("gone", 1, None, "2025-01-02 00:00:00"), ("gone", 1, 0.9, "2025-01-01 00:00:00"),
        ("kept", 1, 0.8, "2025-01-01 00:00:00"), ("kept", 2, 0.1, "2025-01-01 00:00:00"),
    ], "model_name string, txn_id long, score double, scored_at string") \
        .withColumn("scored_at", F.col("scored_at").cast("timestamp_ntz")) \
        .write.parquet(str(folder / "model_scores.parquet"))
    from fraudspark.sources.tables import TRANSACTION_SCHEMA
    rows = [tuple([k] + [None] * 21 + [y]) for k, y in ((1, 1), (2, 0))]
    spark.createDataFrame(rows, TRANSACTION_SCHEMA).write.parquet(str(folder / "card_txn_test.parquet"))
    path = str(folder)
    cm = {r.model_name: tuple(r)[1:] for r in evaluation.confusion_matrix_by_model(spark, path).collect()}
    assert cm == {"gone": (0, 0, 0, 0), "kept": (1, 0, 0, 1)}
    fpr = {r.model_name: tuple(r)[1:] for r in evaluation.false_positive_rate_by_model(spark, path).collect()}
    assert fpr == {"gone": (0, 0, None), "kept": (0, 1, 0.0)}
    auc = {r.model_name: tuple(r)[1:] for r in evaluation.roc_auc_by_model(spark, path).collect()}
    assert auc == {"gone": (0, 0, None), "kept": (1, 1, 1.0)}
    con = duck(path)
    assert rows_of(evaluation.roc_auc_by_model(spark, path)) == sql_rows(con, metrics.ROC_AUC_BY_MODEL_SQL)
    assert rows_of(evaluation.confusion_matrix_by_model(spark, path)) == \
        sql_rows(con, metrics.CONFUSION_MATRIX_BY_MODEL_SQL)


def test_auc_denominator_does_not_overflow(spark):
    # Made-up per-score counts as large as a very big table would give:
    # 3e9 positives and 4e12 negatives, so positives x negatives > 2^63.
    per_score = spark.createDataFrame([("m", 0.9, 2 * 10**9, 10**12), ("m", 0.1, 10**9, 3 * 10**12)],
                                      "model string, score double, _pos long, _neg long")
    auc = metrics.auc_from_score_counts(per_score, ["model"]).first()
    # High positives beat 3e12 lower negatives and tie 1e12; low positives tie 3e12.
    expected = (2e9 * (3e12 + 0.5e12) + 1e9 * (0.5 * 3e12)) / (3e9 * 4e12)
    assert (auc.positives, auc.negatives) == (3 * 10**9, 4 * 10**12)
    assert auc.roc_auc == pytest.approx(expected)


def test_a_longer_score_log_is_dealt_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(metrics, "ROWS_PER_PART", 50)
    scores = spark.range(1000).selectExpr("'m' AS model_name", "id AS txn_id", "0.5D AS score",
                                          "TIMESTAMP_NTZ'2025-01-01 00:00:00' AS scored_at")
    holdout = spark.range(1000).selectExpr("id AS txn_id", "CAST(id % 2 AS int) AS is_fraud")
    picked = metrics.latest_scores(scores, holdout)
    assert picked.rdd.getNumPartitions() == 20 and picked.count() == 1000
