"""Feature jobs: calendar columns, category encoding, spending ratios, the
fitted training feature table, capped inputs and the validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.functions.calendar import with_calendar_features
from fraudspark.operators import drift, encoding, ordering, sampling, spend
from fraudspark.operators.card_history import card_history
from fraudspark.operators.featurizer import FEATURE_COLUMNS, PaymentFeaturesModel, fit_features
from fraudspark.session import job_path
from fraudspark.sources.files import write_table
from fraudspark.sources.tables import feed_table, holdout_table, train_table

FEATURE_OUTPUT = ["txn_id", "amt", "is_fraud", "age", "is_night", "is_weekend",
                  "atm_to_cat_avg_ratio", "category_flags"]


def transaction_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed time and birth date of every holdout payment, with age, hour,
    night and weekend flags, age band and day type."""
    columns = ["txn_id", "trans_time", "birth_date", "age", "hour", "is_night", "is_weekend",
               "age_group", "day_type"]
    return with_calendar_features(holdout_table(spark, data_dir)).select(*columns)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct training categories with 1-based positions; position 1
    is the value left without a flag."""
    return encoding.vocabulary_table(train_table(spark, data_dir))


def category_spend_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical mean amount per training category and the amounts behind it."""
    return spend.category_means(train_table(spark, data_dir))


def unseen_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout categories never seen in training, with their holdout row counts."""
    return encoding.unseen_categories(holdout_table(spark, data_dir), train_table(spark, data_dir))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout categories encoded against the fixed training vocabulary."""
    vocab = encoding.vocabulary(train_table(spark, data_dir))
    return encoding.one_hot(holdout_table(spark, data_dir).select("txn_id", "category"), vocab)


def one_hot_observed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout categories encoded over the values the holdout itself holds."""
    holdout = holdout_table(spark, data_dir).select("txn_id", "category")
    encoded, _ = encoding.one_hot_observed(holdout)
    return encoded


def align_observed_flags_to_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed holdout flags reordered to the training layout."""
    layout = encoding.vocabulary(train_table(spark, data_dir))[1:]
    encoded, observed = encoding.one_hot_observed(
        holdout_table(spark, data_dir).select("txn_id", "category"))
    return encoding.align_flags(encoded, observed, layout).select(
        "txn_id", "category", "category_flags")


def spend_ratio_within_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout amounts over the category means of the holdout itself."""
    holdout = holdout_table(spark, data_dir).select("txn_id", "category", "amt")
    return spend.spend_ratio_within_input(holdout).select(
        "txn_id", "category", "amt", "atm_to_cat_avg_ratio")


def spend_ratio_vs_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout amounts over the historical training category means."""
    means = spend.category_means(train_table(spark, data_dir))
    holdout = holdout_table(spark, data_dir).select("txn_id", "category", "amt")
    return spend.spend_ratio_fitted(holdout, means).select(
        "txn_id", "category", "amt", "train_avg_amt", "atm_to_cat_avg_ratio")


def spend_ratio_by_batch(spark: SparkSession, data_dir: str,
                         batch_rows: int = 200_000) -> DataFrame:
    """Training ratios with means taken in consecutive blocks of rows."""
    train = train_table(spark, data_dir).select("txn_id", "category", "amt")
    return spend.spend_ratio_by_batch(train, batch_rows)


def first_n_transactions(spark: SparkSession, data_dir: str, n: int = 300_000) -> DataFrame:
    """The first n training payments in txn_id order, with the model inputs."""
    columns = ["txn_id", "trans_date_trans_time", "category", "amt", "dob", "is_fraud"]
    return ordering.first_n(train_table(spark, data_dir).select(*columns), n, "txn_id")


def stratified_validation_split(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                                seed: int = 42) -> DataFrame:
    """Exact stratified 80/20 split of the labelled training rows."""
    train = train_table(spark, data_dir).select("txn_id", "is_fraud")
    return sampling.stratified_split(train, "is_fraud", "txn_id", fraction, seed)


def featurize(model: PaymentFeaturesModel, df: DataFrame) -> DataFrame:
    """The feature-table columns of ``df`` under fitted training state."""
    return model.transform(df).select(*FEATURE_OUTPUT)


def flatten_flags(df: DataFrame, flag_names: list[str],
                  flags_col: str = "category_flags") -> DataFrame:
    """One named 0/1 column per flag (``category_<value>``), for flat formats."""
    others = [c for c in df.columns if c != flags_col]
    return df.select(*others, *[F.col(flags_col)[i].alias(name)
                                for i, name in enumerate(flag_names)])


def write_features(df: DataFrame, path: str, model: PaymentFeaturesModel,
                   fmt: str = "parquet") -> None:
    """Replace the feature table at ``path``.

    Parquet keeps the flags as one array column; CSV (with a header and no
    index column) gets one ``category_<value>`` column per flag instead.
    """
    out = flatten_flags(df, model.flagNames()) if fmt == "csv" else df
    write_table(out, path, fmt=fmt)


def build_features_table(spark: SparkSession, train: DataFrame, target: str):
    """Fit the training state, write the feature table and the state.

    The feature table at ``target/features`` is replaced on every run; the
    fitted state is saved at ``target/state`` for scoring.  Returns the
    fitted model and the feature table read back.
    """
    model = fit_features(train)
    model.write().overwrite().save(f"{target}/state")
    write_features(featurize(model, train), f"{target}/features", model)
    return model, spark.read.parquet(f"{target}/features")


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw training payment as a numeric feature row, with the vocabulary
    and category means fitted and kept as state."""
    target = job_path(spark, "training_features", data_dir)
    _, features = build_features_table(spark, train_table(spark, data_dir), target)
    return features


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout payment featurized with the training state."""
    model = fit_features(train_table(spark, data_dir))
    return featurize(model, holdout_table(spark, data_dir))


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout payment compared with the same card's earlier payments."""
    return card_history(holdout_table(spark, data_dir), train_table(spark, data_dir))


def feature_drift_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each model feature in the live feed from its training values.

    Each payment of the feed counts once, by its first delivery."""
    train, feed = train_table(spark, data_dir), feed_table(spark, data_dir)
    model = fit_features(train)
    first = feed.groupBy("txn_id").agg(F.min(F.struct(
        "arrival_ts", "seq_no", "trans_date_trans_time", "dob", "amt", "category")).alias("first"))
    base, current = model.transform(train), model.transform(first.select("first.*"))
    names = spark.createDataFrame([(c,) for c in FEATURE_COLUMNS], "Feature string")
    values = names.join(drift.value_drift(base, current, FEATURE_COLUMNS), "Feature", "left")
    flags = drift.category_drift(base, current, model.getVocabulary()[1:])
    return values.unionByName(flags).select(
        "Feature", F.coalesce("base", F.lit(0)).alias("training_values"),
        F.coalesce("current", F.lit(0)).alias("feed_values"), "drift")


def profile_feature_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Filled values and mean of every column of a numeric CSV table.

    Columns are read by place, as their names may differ only in case."""
    schema = ", ".join(f"c{i} double" for i in range(len(names)))
    table = spark.read.schema(schema).option("header", True).csv(path)
    totals = table.agg(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                                  F.count(f"c{i}").alias("filled"), F.avg(f"c{i}").alias("mean"))
                         .alias(f"c{i}") for i, name in enumerate(names)])
    return totals.select(F.inline(F.array(*totals.columns)))


def export_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training features as flat CSV and profile what was written."""
    target = job_path(spark, "feature_csv", data_dir)
    train = train_table(spark, data_dir)
    model = fit_features(train)
    columns = ["amt", "is_fraud", *FEATURE_COLUMNS[1:], "category_flags"]
    write_features(model.transform(train).select(*columns), target, model, fmt="csv")
    return profile_feature_csv(spark, target, columns[:-1] + model.flagNames())
