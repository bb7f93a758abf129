"""Model pipelines: fitted features, imputation, vector assembly, tree ensembles.

A fitted pipeline is one ``PipelineModel`` that scores raw payments directly:

1. ``PaymentFeaturesModel`` (training vocabulary and category means);
2. ``Imputer`` filling missing amount, age and spending ratio with training
   means, so no row is dropped from fitting or scoring;
3. ``Bucketizer`` putting these three into ranges that hold about equally many
   training rows, as tree learners do anyway before they look for splits;
4. ``VectorAssembler`` over amount, age, night and weekend flags, spending
   ratio and one flag per training category but the first;
5. a random forest or gradient-boosted tree classifier (MLlib's distributed
   learners; split statistics are aggregated on executors).

Payments with the same ranges, flags and category are alike to a tree.  The
learners therefore fit on one weighted row for each such profile and label.
How many profiles there are depends on the ranges and categories, hardly on the
number of payments, so fits take little longer on larger tables.

The fraud score is the positive-class probability; the 0/1 prediction is
``score > 0.5`` (so 0.5 itself is 0).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Imputer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudspark.operators.featurizer import FEATURE_COLUMNS, PaymentFeaturesModel
from fraudspark.operators.metrics import predict_flag
from fraudspark.session import materialize

LABEL = "is_fraud"
_IMPUTED = {"amt": "_amt_filled", "age": "_age_filled",
            "atm_to_cat_avg_ratio": "_ratio_filled"}
_RANGES = {"amt": "_amt_range", "age": "_age_range", "atm_to_cat_avg_ratio": "_ratio_range"}
#: Ranges of each measured feature, and the most values that a learner tells apart.
MAX_BINS = 64
#: A bootstrap draws the payments of one profile in at most so many equal parts.
MAX_DRAWS = 4


def random_forest(trees: int = 100, max_depth: int = 12, max_bins: int = MAX_BINS,
                  seed: int = 42) -> RandomForestClassifier:
    """Bagged trees without class weights; sqrt(p) features per split."""
    return RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", numTrees=trees, maxDepth=max_depth,
        maxBins=max_bins, featureSubsetStrategy="sqrt", impurity="gini", seed=seed,
        minInstancesPerNode=1, subsamplingRate=1.0, bootstrap=True, maxMemoryInMB=512,
        # Keep each row's current tree node with the rows instead of
        # re-descending every tree per level (checkpointed every 10 levels).
        cacheNodeIds=True, checkpointInterval=10)


def boosted_trees(rounds: int = 100, learning_rate: float = 0.1, max_depth: int = 5,
                  max_bins: int = MAX_BINS, seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees (logistic loss) without class weights."""
    return GBTClassifier(
        labelCol=LABEL, featuresCol="features", maxIter=rounds, stepSize=learning_rate,
        maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=20, seed=seed,
        lossType="logistic", featureSubsetStrategy="all", checkpointInterval=10)


@dataclass
class Profiles:
    """Labelled payments summed up for the learners, and the stages that lead there."""

    stages: list[Transformer]
    rows: DataFrame  # label, features and the number of payments (``_payments``)
    payments: int


def profile_columns(features: PaymentFeaturesModel) -> list[str]:
    """The columns that decide a payment's model inputs, once its values are in ranges."""
    return [features.getOrDefault(features.categoryCol),
            *[_RANGES.get(c, c) for c in FEATURE_COLUMNS]]


def summarize(features: PaymentFeaturesModel, rows: DataFrame) -> Profiles:
    """Count the labelled payments (a NULL label is left out) of each profile."""
    category = features.getOrDefault(features.categoryCol)
    derived = materialize(features.transform(rows.where(F.col(LABEL).isNotNull()))
                          .select(LABEL, category, *FEATURE_COLUMNS), "derived")
    imputer = Imputer(inputCols=list(_IMPUTED), outputCols=list(_IMPUTED.values()),
                      strategy="mean").fit(derived)
    filled = imputer.transform(derived)
    ranges = QuantileDiscretizer(
        inputCols=list(_IMPUTED.values()), outputCols=list(_RANGES.values()),
        numBuckets=MAX_BINS, relativeError=0.0001).fit(filled)
    counts = ranges.transform(filled).groupBy(LABEL, *profile_columns(features)) \
        .agg(F.count(F.lit(1)).alias("_payments"))
    for column in _RANGES.values():  # ranges are in order, which their metadata denies
        counts = counts.withMetadata(column, {})
    counts = materialize(counts, "profiles")
    inputs = [_RANGES.get(c, c) for c in FEATURE_COLUMNS] + features.flagColumnNames()
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")
    stages = [features.copy({features.flagColumns: True}), imputer, ranges, assembler]
    return Profiles(stages, assembler.transform(features.withFlagColumns(counts))
                    .select(LABEL, "features", "_payments"),
                    counts.agg(F.sum("_payments")).first()[0] or 0)


def fit_profiles(profiles: Profiles, classifier) -> PipelineModel:
    """Fit on summed-up payments, each of which counts as one row.

    A bootstrap draws a profile's payments one by one if they are few, else in
    ``MAX_DRAWS`` equal parts.  The least number of rows in a node is held by
    weight, since a row may stand for many payments.
    """
    bootstrap = classifier.hasParam("bootstrap") and classifier.getOrDefault("bootstrap")
    draws = F.least("_payments", F.lit(MAX_DRAWS if bootstrap else 1)).cast("int")
    cores = profiles.rows.sparkSession.sparkContext.defaultParallelism
    weighted = profiles.rows.repartition(cores).select(
        LABEL, "features", (F.col("_payments") / draws).alias("_weight"),
        F.explode(F.array_repeat(F.lit(True), draws)).alias("_draw"))
    settings = {classifier.weightCol: "_weight"}
    least = classifier.getMinInstancesPerNode()
    if 2 * least <= profiles.payments:  # else no node can be split
        settings |= {classifier.minInstancesPerNode: 1,
                     classifier.minWeightFractionPerNode: (least - 0.5) / profiles.payments}
    return PipelineModel([*profiles.stages, classifier.fit(weighted, settings)])


def fit(features: PaymentFeaturesModel, classifier, rows: DataFrame) -> PipelineModel:
    """Fit on labelled raw rows (a NULL label is left out)."""
    return fit_profiles(summarize(features, rows), classifier)


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """``keep`` columns plus ``score`` (fraud probability) and ``prediction``."""
    scored = model.transform(rows)
    prob = vector_to_array("probability").getItem(1)
    return scored.select(*keep, prob.alias("score")).withColumn(
        "prediction", predict_flag("score"))


def place(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``_profile``, which decides what the model says of a payment."""
    for stage in model.stages[:-2]:
        rows = stage.transform(rows)
    return rows.select(*keep, F.struct(*profile_columns(features_of(model))).alias("_profile"))


def score_profiles(model: PipelineModel, placed: DataFrame) -> DataFrame:
    """The model's output columns for each distinct ``_profile``."""
    # Trees take far longer than reading, so that even a small table is spread out.
    spark = placed.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    kinds = placed.select("_profile").distinct().repartition(tasks)
    rows = features_of(model).withFlagColumns(kinds.select("_profile", "_profile.*"))
    for stage in model.stages[-2:]:
        rows = stage.transform(rows)
    return rows


def score_table(model: PipelineModel, rows: DataFrame,
                keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """The same as ``score``, for large tables: each distinct profile is scored once."""
    placed = materialize(place(model, rows, keep), "placed")
    scores = score_profiles(model, placed).select(
        "_profile", vector_to_array("probability").getItem(1).alias("score"))
    return placed.join(scores, "_profile").select(
        *keep, "score", predict_flag("score").alias("prediction"))


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def features_of(model: PipelineModel) -> PaymentFeaturesModel:
    return model.stages[0]


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(Feature, Importance) of every model input; importances sum to 1."""
    names = features_of(model).featureNames()
    values = classifier_of(model).featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(names, [float(v) for v in values])),
                                 "Feature string, Importance double")


def top_features(importance: DataFrame, k: int = 10) -> DataFrame:
    """The k most important features, ties to the name first in code-point order."""
    ordering = [F.desc("Importance"), F.asc("Feature")]
    top = importance.orderBy(*ordering).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering))).orderBy("rank")


def save(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline (feature state included), replacing ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    """Load a saved pipeline; fails when nothing is saved at ``path``."""
    return PipelineModel.load(path)
