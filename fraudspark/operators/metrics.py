"""Classification metrics for the fraud class, computed as Spark aggregates.

MLlib's evaluators are not used: their F1 is class-weighted and their ROC-AUC
is binned.  Here every metric is exact:

* one aggregation pass yields the confusion counts TN, FP, FN, TP, from which
  accuracy, precision, recall, F1 and the false-positive rate follow (0 on an
  empty denominator, except NULL for the false-positive rate and AUC when
  undefined);
* ROC-AUC groups rows by distinct score, takes a running count of negatives
  in score order (bucketed, see ``ordering``) and sums
  ``positives x (negatives below + negatives tied / 2)``, so ties count half.

All metrics accept grouping columns, e.g. one row per model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudspark.operators.ordering import running_before
from fraudspark.session import materialize

THRESHOLD = 0.5
#: About how many logged scores one task holds while it picks the latest.
ROWS_PER_PART = 250_000


def predict_flag(score: Column | str, threshold: float = THRESHOLD) -> Column:
    """1 when the score exceeds the threshold (a tie is 0), else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > threshold, 1).otherwise(0)


def latest_scores(scores: DataFrame, holdout: DataFrame, model: str = "model_name",
                  key: str = "txn_id", label: str = "is_fraud") -> DataFrame:
    """The scored set: each model's latest score per labelled payment.

    For each (model, payment) the row with the latest ``scored_at`` wins, ties
    going to the higher score; the payment is dropped when that score is NULL
    or it has no holdout row with a label.  Holdout copies count once.

    Plan: both sides are dealt by payment, into parts that grow in number and
    not in size with the log.  Labels collapse to one row per payment and are
    joined.  The pick is then two hash aggregates (highest score per timestamp,
    then the score of the latest timestamp), both within the same parts, so no
    further shuffle and no sort is needed.
    """
    least = scores.sparkSession.sparkContext.defaultParallelism
    parts = max(least, math.ceil(scores.count() / ROWS_PER_PART))
    labels = (holdout.where(F.col(label).isNotNull()).select(key, label)
              .repartition(parts, key).groupBy(key).agg(F.max(label).alias(label)))
    joined = scores.select(model, key, "scored_at", "score").repartition(parts, key) \
        .join(labels, on=key, how="inner")
    per_time = (joined.groupBy(model, key, "scored_at")
                .agg(F.max("score").alias("score"), F.max(label).alias(label)))
    picked = (per_time.groupBy(model, key)
              .agg(F.max_by("score", "scored_at").alias("score"), F.max(label).alias(label)))
    return picked.select(model, key, label, "score").where(F.col("score").isNotNull())


def confusion_counts(scored: DataFrame, by: Sequence[str] = (), label: str = "is_fraud",
                     prediction: str = "prediction") -> DataFrame:
    """TN, FP, FN, TP per group; all four always present."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("TN"),
        F.count_if((y == 0) & (p == 1)).alias("FP"),
        F.count_if((y == 1) & (p == 0)).alias("FN"),
        F.count_if((y == 1) & (p == 1)).alias("TP"),
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den)), F.lit(0.0))


def rates(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and false-positive rate from counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("TN", "FP", "FN", "TP"))
    return counts.withColumns({
        "Accuracy": _safe_ratio(tp + tn, tp + tn + fp + fn),
        "Precision": _safe_ratio(tp, tp + fp),
        "Recall": _safe_ratio(tp, tp + fn),
        "F1-Score": _safe_ratio(2 * tp, 2 * tp + fp + fn),
        "false_positive_rate": F.try_divide(fp.cast("double"), F.when(fp + tn != 0, fp + tn)),
    })


def roc_auc(scored: DataFrame, by: Sequence[str] = (), label: str = "is_fraud",
            score: str = "score") -> DataFrame:
    """Exact ROC-AUC per group with ties counting half; NULL for one class.

    Returns the group columns, ``positives``, ``negatives`` and ``roc_auc``.
    """
    per_score = (scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
                 .groupBy(*by, score)
                 .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                      F.count_if(F.col(label) == 0).alias("_neg")))
    return auc_from_score_counts(per_score, by, score)


def auc_from_score_counts(per_score: DataFrame, by: Sequence[str] = (),
                          score: str = "score") -> DataFrame:
    """ROC-AUC from one row per (group, distinct score) with ``_pos``/``_neg`` counts."""
    placed = running_before(per_score, [score], "_neg", partition=list(by), output="_neg_below")
    # Twice the pair credit, in exact decimal arithmetic.
    credit = (F.col("_pos").cast("decimal(38,0)")
              * (F.col("_neg_below") * 2 + F.col("_neg")).cast("decimal(38,0)"))
    totals = placed.groupBy(*by).agg(F.sum("_pos").alias("positives"),
                                     F.sum("_neg").alias("negatives"),
                                     F.sum(credit).alias("_credit2"))
    # Cast before multiplying: positives x negatives can pass 2^63 on big tables.
    pairs2 = (F.col("positives").cast("decimal(38,0)") * F.col("negatives").cast("decimal(38,0)")
              * 2)
    auc = F.when(pairs2 > 0, F.col("_credit2").cast("double") / pairs2.cast("double"))
    return totals.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def leaderboard(scored: DataFrame, by: Sequence[str], label: str = "is_fraud",
                score: str = "score", prediction: str = "prediction") -> DataFrame:
    """One row per group: the five metrics and Combo_Score = (F1 + AUC) / 2.

    The scored rows are read once, into counts per score; every metric follows
    from those.
    """
    per_score = materialize(scored.groupBy(*by, score, prediction).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg")), "score_counts")
    flagged = F.col(prediction) == 1

    def total(count: str, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(count))), F.lit(0)).cast("long")

    counts = rates(per_score.groupBy(*by).agg(
        total("_neg", ~flagged).alias("TN"), total("_neg", flagged).alias("FP"),
        total("_pos", ~flagged).alias("FN"), total("_pos", flagged).alias("TP")))
    auc = auc_from_score_counts(
        per_score.where(F.col(score).isNotNull()).groupBy(*by, score)
        .agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")), by, score)
    board = counts.join(auc, on=list(by), how="left")
    return board.select(*by, "Accuracy", "Precision", "Recall", "F1-Score",
                        F.col("roc_auc").alias("ROC-AUC"),
                        ((F.col("F1-Score") + F.col("roc_auc")) / 2).alias("Combo_Score"),
                        "TN", "FP", "FN", "TP")


def best_of(board: DataFrame, name: str, output_name: str = "Model") -> DataFrame:
    """The row with the highest non-NULL Combo_Score; ties to the first name."""
    return (board.where(F.col("Combo_Score").isNotNull())
            .orderBy(F.desc("Combo_Score"), F.asc(name)).limit(1)
            .select(F.col(name).alias(output_name), "Combo_Score"))


# Expected results as DuckDB SQL over views named model_scores and card_txn_test.
SCORED_SET_SQL = """
WITH labels AS (
  SELECT txn_id, max(is_fraud) AS is_fraud FROM card_txn_test
  WHERE is_fraud IS NOT NULL GROUP BY txn_id),
latest AS (
  SELECT model_name, txn_id, score FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY model_name, txn_id
                             ORDER BY scored_at DESC, score DESC NULLS LAST) = 1)
SELECT l.model_name, l.txn_id, b.is_fraud, l.score,
       CASE WHEN l.score > 0.5 THEN 1 ELSE 0 END AS prediction
FROM latest l JOIN labels b USING (txn_id)
WHERE l.score IS NOT NULL
"""

CONFUSION_MATRIX_BY_MODEL_SQL = f"""
SELECT m.model_name,
       count(s.txn_id) FILTER (WHERE is_fraud = 0 AND prediction = 0) AS TN,
       count(s.txn_id) FILTER (WHERE is_fraud = 0 AND prediction = 1) AS FP,
       count(s.txn_id) FILTER (WHERE is_fraud = 1 AND prediction = 0) AS FN,
       count(s.txn_id) FILTER (WHERE is_fraud = 1 AND prediction = 1) AS TP
FROM (SELECT DISTINCT model_name FROM model_scores) m
LEFT JOIN ({SCORED_SET_SQL}) s USING (model_name)
GROUP BY m.model_name
"""

FALSE_POSITIVE_RATE_BY_MODEL_SQL = f"""
SELECT m.model_name,
       count(s.txn_id) FILTER (WHERE is_fraud = 0 AND prediction = 1) AS FP,
       count(s.txn_id) FILTER (WHERE is_fraud = 0 AND prediction = 0) AS TN,
       count(s.txn_id) FILTER (WHERE is_fraud = 0 AND prediction = 1)
         / NULLIF(count(s.txn_id) FILTER (WHERE is_fraud = 0), 0) AS false_positive_rate
FROM (SELECT DISTINCT model_name FROM model_scores) m
LEFT JOIN ({SCORED_SET_SQL}) s USING (model_name)
GROUP BY m.model_name
"""

ROC_AUC_BY_MODEL_SQL = f"""
WITH s AS ({SCORED_SET_SQL}),
pos AS (SELECT model_name, score FROM s WHERE is_fraud = 1),
neg AS (SELECT model_name, score FROM s WHERE is_fraud = 0),
pairs AS (
  SELECT p.model_name,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
           AS credit
  FROM pos p JOIN neg n ON p.model_name = n.model_name GROUP BY p.model_name),
counts AS (
  SELECT m.model_name, count(s.txn_id) FILTER (WHERE is_fraud = 1) AS positives,
         count(s.txn_id) FILTER (WHERE is_fraud = 0) AS negatives
  FROM (SELECT DISTINCT model_name FROM model_scores) m
  LEFT JOIN s USING (model_name) GROUP BY m.model_name)
SELECT c.model_name, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0
            THEN p.credit / (c.positives * c.negatives) END AS roc_auc
FROM counts c LEFT JOIN pairs p USING (model_name)
"""

SELECT_BEST_MODEL_SQL = f"""
WITH s AS ({SCORED_SET_SQL}),
f1 AS (
  SELECT model_name,
         coalesce(2.0 * count(*) FILTER (WHERE is_fraud = 1 AND prediction = 1)
           / NULLIF(2 * count(*) FILTER (WHERE is_fraud = 1 AND prediction = 1)
                    + count(*) FILTER (WHERE is_fraud = 0 AND prediction = 1)
                    + count(*) FILTER (WHERE is_fraud = 1 AND prediction = 0), 0), 0) AS f1
  FROM s GROUP BY model_name),
auc AS ({ROC_AUC_BY_MODEL_SQL})
SELECT f1.model_name AS Model, (f1.f1 + auc.roc_auc) / 2 AS Combo_Score
FROM f1 JOIN auc USING (model_name)
WHERE auc.roc_auc IS NOT NULL
ORDER BY Combo_Score DESC, Model ASC LIMIT 1
"""

MODEL_LEADERBOARD_SQL = f"""
WITH s AS ({SCORED_SET_SQL}),
c AS (
  SELECT model_name,
         count(*) FILTER (WHERE is_fraud = 0 AND prediction = 0) AS TN,
         count(*) FILTER (WHERE is_fraud = 0 AND prediction = 1) AS FP,
         count(*) FILTER (WHERE is_fraud = 1 AND prediction = 0) AS FN,
         count(*) FILTER (WHERE is_fraud = 1 AND prediction = 1) AS TP
  FROM s GROUP BY model_name),
auc AS ({ROC_AUC_BY_MODEL_SQL})
SELECT model_name,
       coalesce((TP + TN) / NULLIF(TP + TN + FP + FN, 0), 0) AS Accuracy,
       coalesce(TP / NULLIF(TP + FP, 0), 0) AS Precision,
       coalesce(TP / NULLIF(TP + FN, 0), 0) AS Recall,
       coalesce(2 * TP / NULLIF(2 * TP + FP + FN, 0), 0) AS "F1-Score",
       auc.roc_auc AS "ROC-AUC",
       (coalesce(2 * TP / NULLIF(2 * TP + FP + FN, 0), 0) + auc.roc_auc) / 2 AS Combo_Score,
       TN, FP, FN, TP
FROM c JOIN auc USING (model_name)
"""
