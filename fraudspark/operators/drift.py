"""How far a feature's distribution has moved between two tables.

Drift is the two-sample Kolmogorov-Smirnov distance: the largest difference,
over all numbers x, between the shares of values up to x.  Values are counted
first, so the running shares are taken over distinct values, and without bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudspark.operators.ordering import running_before
from fraudspark.session import materialize


def _share(part: str, whole: str):
    return F.try_divide(F.col(part).cast("double"), F.col(whole))


def _counted(df: DataFrame, columns: Sequence[str], side: str, other: str) -> DataFrame:
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("Feature"),
                                         F.col(c).cast("double").alias("value"))
                                for c in columns]))
    return df.select(values).where("value IS NOT NULL").groupBy("Feature", "value") \
        .agg(F.count(F.lit(1)).alias(side)).withColumn(other, F.lit(0).cast("long"))


def value_drift(base: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``Feature``, ``base``, ``current`` (non-NULL values of each table) and ``drift``.

    A column without values in either table has no row; one without values in
    a single table has a NULL drift.
    """
    counts = materialize(
        _counted(base, columns, "base", "current")
        .unionByName(_counted(current, columns, "current", "base"))
        .groupBy("Feature", "value").agg(F.sum("base").alias("n_base"),
                                         F.sum("current").alias("n_current")), "value_counts")
    totals = counts.groupBy("Feature").agg(F.sum("n_base").alias("base"),
                                           F.sum("n_current").alias("current"))
    placed = running_before(counts, ["value"], "n_base", ["Feature"], "base_below",
                            materialized=True)
    placed = running_before(placed, ["value"], "n_current", ["Feature"], "current_below")
    # There is one row of totals for each of ``columns``.
    up_to = placed.join(F.broadcast(totals), "Feature") \
        .withColumn("base_up_to", F.col("base_below") + F.col("n_base")) \
        .withColumn("current_up_to", F.col("current_below") + F.col("n_current"))
    return up_to.groupBy("Feature").agg(
        F.max("base").alias("base"), F.max("current").alias("current"),
        F.max(F.abs(_share("base_up_to", "base") - _share("current_up_to", "current")))
        .alias("drift"))


def category_drift(base: DataFrame, current: DataFrame, categories: Sequence[str],
                   column: str = "category") -> DataFrame:
    """The drift of each category's 0/1 flag: the difference between its shares.

    Every row has a flag, so ``base`` and ``current`` are the tables' rows.
    """
    rows = base.sparkSession.createDataFrame([(c,) for c in categories], "flagged string")
    for side, df in (("base", base), ("current", current)):
        counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(f"n_{side}")) \
            .withColumnRenamed(column, f"of_{side}")
        rows = rows.join(counts, F.col("flagged") == F.col(f"of_{side}"), "left") \
            .withColumn(side, F.lit(df.count()))
    change = (_share("n_base", "base"), _share("n_current", "current"))
    known = F.when((F.col("base") > 0) & (F.col("current") > 0),
                   F.abs(F.coalesce(change[0], F.lit(0.0)) - F.coalesce(change[1], F.lit(0.0))))
    return rows.select(F.concat(F.lit("category_"), "flagged").alias("Feature"), "base", "current",
                       known.alias("drift"))
