"""Turn model scores into probabilities that match how often cases occur.

The map from score to probability is the closest one to the labels, by squared
differences, among all that never decrease (isotonic regression).  Rows are
first summed up by score, so ties are one point and the fit works on distinct
scores, which Spark pools within each partition before it joins them.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, score: str = "score",
                    label: str = "is_fraud") -> IsotonicRegressionModel:
    """Fit on labelled scores; rows without a score or label are left out."""
    points = scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy(F.col(score).alias("score")).agg(F.avg(label).alias("share"),
                                                  F.count(F.lit(1)).cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows",
                              predictionCol="probability", isotonic=True).fit(points)


def calibrate(scored: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Add the ``probability`` of each ``score``.

    Between two fitted scores the map is a straight line, and beyond the lowest
    and highest it stays level.  A NULL score has no probability."""
    known = F.when(F.col("score").isNotNull(), F.least(
        F.greatest(F.col("probability"), F.lit(0.0)), F.lit(1.0)))
    filled = scored.withColumn("_score", F.coalesce("score", F.lit(0.0)))
    return model.copy({model.featuresCol: "_score"}).transform(filled) \
        .withColumn("probability", known).drop("_score")
