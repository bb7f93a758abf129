"""Evaluation of deployed models from their logged holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.operators import metrics
from fraudspark.operators.intervals import confidence_intervals
from fraudspark.session import materialize
from fraudspark.sources.tables import model_scores_table, holdout_table


def scored_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest labelled score per (model, payment), with its 0/1 prediction."""
    latest = metrics.latest_scores(model_scores_table(spark, data_dir),
                                   holdout_table(spark, data_dir))
    return latest.withColumn("prediction", metrics.predict_flag("score"))


def logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model with at least one logged score row."""
    return model_scores_table(spark, data_dir).select("model_name").distinct()


def _every_model(spark: SparkSession, data_dir: str, per_model: DataFrame,
                 counts: list[str]) -> DataFrame:
    """Per-model results for every logged model; a model whose rows were all
    dropped gets zero counts."""
    joined = logged_models(spark, data_dir).join(per_model, "model_name", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in counts})


def confusion_matrix_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN and TP of each deployed model on the labelled holdout."""
    counts = metrics.confusion_counts(scored_set(spark, data_dir), ["model_name"])
    return _every_model(spark, data_dir, counts, ["TN", "FP", "FN", "TP"]) \
        .select("model_name", "TN", "FP", "FN", "TP")


def false_positive_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of legitimate holdout payments each model wrongly flags."""
    counts = metrics.confusion_counts(scored_set(spark, data_dir), ["model_name"])
    every = _every_model(spark, data_dir, counts, ["TN", "FP", "FN", "TP"])
    return metrics.rates(every).select("model_name", "FP", "TN", "false_positive_rate")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of each model's logged scores, ties counting half."""
    auc = metrics.roc_auc(scored_set(spark, data_dir), ["model_name"])
    return _every_model(spark, data_dir, auc, ["positives", "negatives"]) \
        .select("model_name", "positives", "negatives", "roc_auc")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, ROC-AUC and combined score per model."""
    return metrics.leaderboard(scored_set(spark, data_dir), ["model_name"])


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the highest (F1 + ROC-AUC) / 2 on the labelled holdout."""
    return metrics.best_of(model_leaderboard(spark, data_dir), "model_name")


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each deployed model's metrics could be off, given the holdout's few cases."""
    scored = materialize(scored_set(spark, data_dir), "scored_set")
    return confidence_intervals(scored, "model_name")
