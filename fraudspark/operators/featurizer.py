"""Turn raw payments into model features, with the training state kept fitted.

``PaymentFeatures`` is an MLlib ``Estimator``: fitting it on the training
table learns the category vocabulary and the per-category mean amount in one
aggregation.  The resulting ``PaymentFeaturesModel`` is a ``Transformer`` that
derives, row by row and without any shuffle:

* ``age`` (calendar-year difference), ``is_night`` and ``is_weekend``, from texts
  or from times and dates that are parsed already;
* ``atm_to_cat_avg_ratio`` = amount / fitted mean of its category;
* ``category_flags``: one 0/1 per vocabulary value except the first.

Because the state is fitted, a row's features never depend on which other
rows are transformed with it, so batch scoring, streaming and reloading all
agree.  The state is stored in JSON-safe params and saved with the model.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudspark.functions.calendar import age_in_years, is_night, is_weekend, parse_date, parse_time
from fraudspark.operators.encoding import flags_from_position, look_up
from fraudspark.operators.spend import category_means, ratio

FEATURE_COLUMNS = ["amt", "age", "is_night", "is_weekend", "atm_to_cat_avg_ratio"]
# The raw columns the features are derived from, plus the label.
MODEL_INPUTS = ["amt", "trans_date_trans_time", "category", "dob", "is_fraud"]
RAW_ONLY = ["trans_date_trans_time", "dob", "hour"]


def select_inputs(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project the model inputs and any key columns (the scan reads only these)."""
    return df.select(*keep, *[c for c in MODEL_INPUTS if c not in keep])


def drop_raw(df: DataFrame) -> DataFrame:
    """Drop the raw time and birth-date text (and an hour column, if any)."""
    return df.drop(*RAW_ONLY)


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1 integers."""
    return df.withColumns({f.name: F.col(f.name).cast("int") for f in df.schema.fields
                           if isinstance(f.dataType, T.BooleanType)})


def _floats_or_none(value):
    return [None if v is None else float(v) for v in value]


class _FeatureParams(Params):
    timeCol = Param(Params._dummy(), "timeCol", "payment time text column",
                    typeConverter=TypeConverters.toString)
    dobCol = Param(Params._dummy(), "dobCol", "birth date text column",
                   typeConverter=TypeConverters.toString)
    amountCol = Param(Params._dummy(), "amountCol", "amount column",
                      typeConverter=TypeConverters.toString)
    categoryCol = Param(Params._dummy(), "categoryCol", "category column",
                        typeConverter=TypeConverters.toString)
    flagColumns = Param(Params._dummy(), "flagColumns",
                        "also emit each flag as its own column (for vector assembly)",
                        typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(timeCol="trans_date_trans_time", dobCol="dob", amountCol="amt",
                         categoryCol="category", flagColumns=False)


class PaymentFeatures(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the category vocabulary and category mean amounts."""

    @keyword_only
    def __init__(self, *, timeCol=None, dobCol=None, amountCol=None, categoryCol=None,
                 flagColumns=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PaymentFeaturesModel:
        category = self.getOrDefault(self.categoryCol)
        means = category_means(dataset, category, self.getOrDefault(self.amountCol))
        rows = sorted(means.collect(), key=lambda r: r[category])
        model = PaymentFeaturesModel(vocabulary=[r[category] for r in rows],
                                     categoryMeans=[r["avg_amt"] for r in rows])
        return self._copyValues(model)


class PaymentFeaturesModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Derives the feature columns from raw payment columns."""

    vocabulary = Param(Params._dummy(), "vocabulary", "sorted training categories",
                       typeConverter=TypeConverters.toListString)
    categoryMeans = Param(Params._dummy(), "categoryMeans",
                          "mean training amount per vocabulary value (null if none)",
                          typeConverter=_floats_or_none)

    @keyword_only
    def __init__(self, *, vocabulary=None, categoryMeans=None, timeCol=None, dobCol=None,
                 amountCol=None, categoryCol=None, flagColumns=None):
        super().__init__()
        self._setDefault(vocabulary=[], categoryMeans=[])
        self._set(**self._input_kwargs)

    def getVocabulary(self) -> list[str]:
        return list(self.getOrDefault(self.vocabulary))

    def getCategoryMeans(self) -> list[float | None]:
        return list(self.getOrDefault(self.categoryMeans))

    def flagNames(self) -> list[str]:
        """Feature names of the flags: ``category_<value>``, first value left out."""
        return [f"category_{v}" for v in self.getVocabulary()[1:]]

    def featureNames(self) -> list[str]:
        return FEATURE_COLUMNS + self.flagNames()

    def flagColumnNames(self) -> list[str]:
        """Safe column names for the individual flags, in layout order."""
        return [f"_flag_{i:05d}" for i in range(1, len(self.getVocabulary()))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocab = self.getVocabulary()
        means = self.getCategoryMeans()
        amount = F.col(self.getOrDefault(self.amountCol))
        # Parse the texts and look the category up once, in their own
        # projection; the feature columns then read these intermediate values.
        time, dob = self.getOrDefault(self.timeCol), self.getOrDefault(self.dobCol)
        texts = {name for name, kind in dataset.dtypes if kind == "string"}
        staged = dataset.withColumns({
            "_ts": parse_time(time) if time in texts else F.col(time),
            "_birth": parse_date(dob) if dob in texts else F.col(dob),
        })
        staged = look_up(staged, vocab, self.getOrDefault(self.categoryCol),
                         {"_pos": (range(1, len(vocab) + 1), "int"), "_mean": (means, "double")})
        ts, birth, pos = F.col("_ts"), F.col("_birth"), F.col("_pos")
        out = staged.withColumns({
            "age": age_in_years(ts, birth),
            "is_night": is_night(ts),
            "is_weekend": is_weekend(ts),
            "atm_to_cat_avg_ratio": ratio(amount, F.col("_mean")),
            "category_flags": flags_from_position(pos, len(vocab), drop_first=True),
        })
        if self.getOrDefault(self.flagColumns):
            out = out.withColumns(self._flags(pos))
        return out.drop("_ts", "_birth", "_pos", "_mean")

    def _flags(self, pos: Column) -> dict[str, Column]:
        return {name: F.when(pos == i + 2, 1.0).otherwise(0.0)
                for i, name in enumerate(self.flagColumnNames())}

    def withFlagColumns(self, dataset: DataFrame) -> DataFrame:
        """Add each flag as its own column; ``dataset`` needs only the category."""
        vocab = self.getVocabulary()
        placed = look_up(dataset, vocab, self.getOrDefault(self.categoryCol),
                         {"_pos": (range(1, len(vocab) + 1), "int")})
        return placed.withColumns(self._flags(F.col("_pos"))).drop("_pos")


def fit_features(train: DataFrame, **params) -> PaymentFeaturesModel:
    """Fit the vocabulary and category means on raw training payments."""
    return PaymentFeatures(**params).fit(train)


# Expected results as DuckDB SQL: training features with training state, over views
# card_txn_train and card_txn_test.  {source} is the table being featurized.
_FEATURES_SQL_TEMPLATE = """
WITH vocab AS (
  SELECT list(category ORDER BY category)[2:] AS layout
  FROM (SELECT DISTINCT category FROM card_txn_train WHERE category IS NOT NULL)),
means AS (
  SELECT category, avg(amt) AS avg_amt FROM card_txn_train
  WHERE category IS NOT NULL GROUP BY category),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trans_date_trans_time,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS birth
  FROM {source})
SELECT p.txn_id, p.amt, p.is_fraud,
       CAST(year(p.ts) - year(p.birth) AS INTEGER) AS age,
       CASE WHEN hour(p.ts) >= 23 OR hour(p.ts) <= 3 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN isodow(p.ts) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       p.amt / NULLIF(m.avg_amt, 0) AS atm_to_cat_avg_ratio,
       CAST(list_transform((SELECT layout FROM vocab),
                           lambda x: CASE WHEN x = p.category THEN 1 ELSE 0 END)
            AS INTEGER[]) AS category_flags
FROM parsed p LEFT JOIN means m ON p.category = m.category
"""

BUILD_TRAINING_FEATURES_SQL = _FEATURES_SQL_TEMPLATE.format(source="card_txn_train")
HOLDOUT_FEATURES_SQL = _FEATURES_SQL_TEMPLATE.format(source="card_txn_test")
# Feed deliveries carry seq_no and no confirmed label in the feature output.
FEATURIZE_FEED_STREAM_SQL = (
    _FEATURES_SQL_TEMPLATE.format(source="card_txn_feed")
    .replace("SELECT p.txn_id, p.amt, p.is_fraud,", "SELECT p.seq_no, p.txn_id, p.amt,"))
