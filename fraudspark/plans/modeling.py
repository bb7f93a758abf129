"""Training, model selection and scoring jobs.

``train_and_select`` is the end-to-end training job: fit the feature state on
every training row, split the labelled rows 80/20 (exact per class), fit each
candidate on the fitting part, rank the candidates on the validation part by
Combo_Score = (F1 + ROC-AUC) / 2, and save the winning pipeline without
refitting.  Scoring jobs load that saved pipeline and fail if it is missing.

Completed training runs are kept in a registry under the shared checkpoint
folder, keyed by the training table (location, size, modification time) and
the model settings, so every report over the same run (leaderboard, scores,
importances, stream scoring) trains once, across jobs and sessions.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.functions.calendar import parse_date, parse_time
from fraudspark.operators import models
from fraudspark.operators.calibration import calibrate, fit_calibration
from fraudspark.operators.explanations import explain_scores
from fraudspark.operators.featurizer import fit_features
from fraudspark.operators.metrics import leaderboard
from fraudspark.operators.sampling import FIT, VALIDATION, stratified_split
from fraudspark.session import fresh_path, job_path, materialize, path_exists, stable_path
from fraudspark.sources.files import read_written, write_table
from fraudspark.sources.tables import TRAIN_TABLE, holdout_table, table_path, train_table

RAW_INPUTS = ["trans_date_trans_time", "dob", "amt", "category"]
FOREST = "Random Forest"
BOOSTED = "Gradient-Boosted Trees"


def default_candidates():
    """The two candidates, in tie-break order."""
    return [(FOREST, models.random_forest()), (BOOSTED, models.boosted_trees())]


@dataclass
class TrainingRun:
    leaderboard: DataFrame
    best: str
    model_paths: dict[str, str]
    best_path: str

    @property
    def work_dir(self) -> str:
        """Where the run keeps its split, its models and what is fitted on them."""
        return self.best_path.rsplit("/", 1)[0]


def train_and_select(spark: SparkSession, train: DataFrame, work_dir: str,
                     candidates=None, fraction: float = 0.2, seed: int = 42,
                     parallelism: int = 2) -> TrainingRun:
    """Fit every candidate, rank them on validation rows, save the winner.

    Writes the split rows (``split``, with their times and birth dates parsed),
    each fitted candidate (``models/<i>``) and the winner (``best_model``) under
    ``work_dir``.
    """
    candidates = candidates or default_candidates()
    features = fit_features(train)
    parsed = train.select("txn_id", "is_fraud", "amt", "category",
                          parse_time("trans_date_trans_time").alias("trans_date_trans_time"),
                          parse_date("dob").alias("dob"))
    split = stratified_split(parsed, fraction=fraction, seed=seed, carry=RAW_INPUTS)
    write_table(split.hint("rebalance"), f"{work_dir}/split")
    rows = read_written(spark, f"{work_dir}/split")
    profiles = models.summarize(features, rows.where(F.col("subset") == FIT))
    validation = rows.where(F.col("subset") == VALIDATION)

    def fit_one(position: int, classifier) -> str:
        path = f"{work_dir}/models/{position}"
        models.fit_profiles(profiles, classifier).write().overwrite().save(path)
        return path

    # Candidates are independent: fit them as concurrent Spark jobs (as
    # MLlib's tuning estimators do with their parallelism setting).
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(candidates)))) as pool:
        futures = [pool.submit(fit_one, i, clf) for i, (_, clf) in enumerate(candidates)]
        saved = [f.result() for f in futures]
    paths, scored = {}, []
    for position, ((name, _), path) in enumerate(zip(candidates, saved)):
        paths[name] = path
        scored.append(models.score_table(models.load(path), validation,
                                         keep=("txn_id", "is_fraud"))
                      .withColumn("Model", F.lit(name)).withColumn("position", F.lit(position)))
    union = scored[0]
    for part in scored[1:]:
        union = union.unionByName(part)
    board = materialize(leaderboard(union, ["Model", "position"]), "leaderboard")
    best_row = (board.where(F.col("Combo_Score").isNotNull())
                .orderBy(F.desc("Combo_Score"), F.asc("position")).first())
    best = best_row["Model"] if best_row else candidates[0][0]
    write_table(board.withColumn("selected", F.col("Model") == F.lit(best)),
                f"{work_dir}/leaderboard")
    best_path = f"{work_dir}/best_model"
    PipelineModel.load(paths[best]).write().overwrite().save(best_path)
    return TrainingRun(board.orderBy("position"), best, paths, best_path)


# Changes with the features that models learn from, so that saved runs are not reused.
FEATURE_VERSION = 2


def _settings() -> str:
    """The candidates with every parameter that they are fitted with."""
    return repr([(name, type(c).__name__, sorted((p.name, str(v)) for p, v in
                                                 c.extractParamMap().items()
                                                 if not p.name.endswith("Col")))
                 for name, c in default_candidates()] + [FEATURE_VERSION])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _table_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Location, total size and latest modification time of the training table."""
    fs, path = _fs(spark, table_path(data_dir, TRAIN_TABLE))
    summary = fs.getContentSummary(path)
    latest = max((s.getModificationTime() for s in fs.listStatus(path)), default=0) \
        if fs.getFileStatus(path).isDirectory() else fs.getFileStatus(path).getModificationTime()
    qualified = str(fs.makeQualified(path).toString())
    return f"{qualified}|{summary.getLength()}|{latest}|{_settings()}"


def _registry(spark: SparkSession, data_dir: str) -> str:
    """Folder of saved training runs for this training table and settings.

    Lives under the configured ``spark.checkpoint.dir`` (shared by every
    session of the cluster) rather than under one context's checkpoint folder.
    """
    key = hashlib.sha1(_table_fingerprint(spark, data_dir).encode()).hexdigest()[:20]
    return stable_path(spark, "model_registry", key)


def _completed_run(spark: SparkSession, registry: str) -> TrainingRun | None:
    fs, path = _fs(spark, registry)
    if not fs.exists(path):
        return None
    markers = sorted((s.getModificationTime(), str(s.getPath().getName()))
                     for s in fs.listStatus(path)
                     if str(s.getPath().getName()).startswith("_COMPLETE_"))
    if not markers:
        return None
    work_dir = f"{registry}/{markers[-1][1][len('_COMPLETE_'):]}"
    board = read_written(spark, f"{work_dir}/leaderboard").orderBy("position")
    rows = board.select("Model", "position", "selected").collect()
    best = next(r["Model"] for r in rows if r["selected"])
    paths = {r["Model"]: f"{work_dir}/models/{r['position']}" for r in rows}
    return TrainingRun(board.drop("selected"), best, paths, f"{work_dir}/best_model")


def _publish_run(spark: SparkSession, data_dir: str, registry: str) -> TrainingRun:
    """Train, and mark the run complete once its winner is saved."""
    attempt = uuid.uuid4().hex
    run = train_and_select(spark, train_table(spark, data_dir), f"{registry}/{attempt}")
    fs, _ = _fs(spark, registry)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{registry}/_COMPLETE_{attempt}")
    fs.create(marker, False).close()
    return run


def training_run(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The latest saved run for this training table, trained on first use.

    Other jobs and sessions reuse it; a changed training table or changed
    settings need a new one.
    """
    registry = _registry(spark, data_dir)
    return _completed_run(spark, registry) or _publish_run(spark, data_dir, registry)


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the candidates anew, and save the winner for scoring.

    Returns the validation leaderboard."""
    run = _publish_run(spark, data_dir, _registry(spark, data_dir))
    return run.leaderboard.withColumn("selected", F.col("Model") == F.lit(run.best)) \
        .drop("position")


def forest_feature_importances(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k inputs the fitted random forest relies on most."""
    run = training_run(spark, data_dir)
    forest = models.load(run.model_paths[FOREST])
    return models.top_features(models.importances(spark, forest), k)


def score_saved(spark: SparkSession, model_path: str, rows: DataFrame, target: str,
                keep=("txn_id",)) -> DataFrame:
    """Score rows with a saved pipeline and write them to ``target``.

    Raises when no model is saved at ``model_path``.
    """
    if not path_exists(spark, model_path):
        raise FileNotFoundError(f"no saved model at {model_path}; train one first")
    scored = models.score_table(models.load(model_path), rows, keep=keep)
    write_table(scored, target)
    return read_written(spark, target)


def score_holdout_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout payment scored by the saved winning model."""
    run = training_run(spark, data_dir)
    return score_saved(spark, run.best_path, holdout_table(spark, data_dir),
                       job_path(spark, "holdout_scores", data_dir))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and confusion counts of the saved winner on the labelled holdout."""
    run = training_run(spark, data_dir)
    scored = score_saved(spark, run.best_path, holdout_table(spark, data_dir),
                         job_path(spark, "evaluated_scores", data_dir), keep=("txn_id", "is_fraud"))
    labelled = scored.where(F.col("is_fraud").isNotNull()).withColumn("Model", F.lit(run.best))
    return leaderboard(labelled, ["Model"])


def calibrated_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout payment's score and the probability of fraud that it stands for.

    The map is fitted on the winner's validation scores alone and saved beside
    the model, so that later payments are calibrated alike."""
    run = training_run(spark, data_dir)
    model, path = models.load(run.best_path), f"{run.work_dir}/calibration"
    if not path_exists(spark, path):
        validation = read_written(spark, f"{run.work_dir}/split") \
            .where(F.col("subset") == VALIDATION)
        fit_calibration(models.score_table(model, validation, keep=("txn_id", "is_fraud"))) \
            .write().overwrite().save(path)
    holdout = holdout_table(spark, data_dir).dropDuplicates(["txn_id"])
    return calibrate(models.score_table(model, holdout), IsotonicRegressionModel.load(path)) \
        .select("txn_id", "score", "probability")


def explain_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered each holdout payment's forest score."""
    forest = models.load(training_run(spark, data_dir).model_paths[FOREST])
    payments = holdout_table(spark, data_dir).select("txn_id", *RAW_INPUTS) \
        .dropDuplicates(["txn_id"])
    return explain_scores(forest, payments)


def backtest_by_month(history: DataFrame, parallelism: int = 4) -> DataFrame:
    """How a forest fitted on all earlier months does in each month but the first.

    ``history`` holds raw payments, each once.  A payment's month is that of
    ``unix_time`` in UTC; unlabelled payments take no part.  The feature state
    comes from the fitted payments alone.  Returns ``month``, the numbers of
    ``fitted`` and judged ``payments``, ``fraud_cases``, and the metrics of the
    fraud class, which are NULL when the fitted payments have only one label.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.col("unix_time") / 86400).cast("int"))
    # Every month's fit reads all earlier payments, so their texts are parsed once for all.
    labelled = materialize(
        history.where(F.col("is_fraud").isNotNull())
        .select(F.trunc(day, "month").alias("month"), "is_fraud", "amt", "category",
                parse_time("trans_date_trans_time").alias("trans_date_trans_time"),
                parse_date("dob").alias("dob")), "history")
    # One row per calendar month.
    months = labelled.groupBy("month").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("is_fraud").alias("fraud_cases")) \
        .orderBy("month").collect()
    totals, testable, fitted, fraud = [], [], 0, 0
    for row in months:
        if fitted:
            totals.append((row["month"], fitted, row["payments"], row["fraud_cases"]))
            if 0 < fraud < fitted:
                testable.append(row["month"])
        fitted, fraud = fitted + row["payments"], fraud + row["fraud_cases"]

    def judge(month) -> DataFrame:
        earlier = labelled.where(F.col("month") < F.lit(month))
        model = models.fit(fit_features(earlier), models.random_forest(), earlier)
        judged = labelled.where(F.col("month") == F.lit(month))
        return materialize(models.score_table(model, judged, keep=("month", "is_fraud")),
                           "backtest_scores")

    spark = history.sparkSession
    scored = spark.createDataFrame([], "month date, is_fraud int, score double, prediction int")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for part in pool.map(judge, testable):
            scored = scored.unionByName(part)
    board = leaderboard(scored, ["month"]).select(
        "month", F.col("Precision").alias("precision"), F.col("Recall").alias("recall"),
        F.col("F1-Score").alias("f1"), F.col("ROC-AUC").alias("roc_auc"))
    return spark.createDataFrame(
        totals, "month date, fitted long, payments long, fraud_cases long") \
        .join(board, "month", "left")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether models hold up over time: each month judged by a forest fitted before it."""
    columns = ["txn_id", "unix_time", "is_fraud", *RAW_INPUTS]
    train, holdout = (table(spark, data_dir).select(columns).dropDuplicates(["txn_id"])
                      for table in (train_table, holdout_table))
    return backtest_by_month(train.unionByName(holdout))


def _fit_all_and_score(spark: SparkSession, data_dir: str, classifier) -> DataFrame:
    train = train_table(spark, data_dir)
    features = fit_features(train)
    fitted = models.fit(features, classifier, train)
    path = fresh_path(spark, "models")
    fitted.write().overwrite().save(path)
    return models.score_table(models.load(path), holdout_table(spark, data_dir),
                              keep=("txn_id", "is_fraud"))


def random_forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree forest fitted on all labelled training rows scores the holdout."""
    return _fit_all_and_score(spark, data_dir, models.random_forest())


def boosted_trees_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosting rounds fitted on all labelled training rows score the holdout."""
    return _fit_all_and_score(spark, data_dir, models.boosted_trees())
