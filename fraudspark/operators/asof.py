"""As-of lookups: what was last known of a card before each of its rows.

A window per card would sort a busy card's whole history in one task.  Here
each card's time is cut into periods.  Within a period a window looks back to
its earlier rows.  What was known when the period began comes from a much
smaller table with one row per card and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudspark.session import materialize

#: Seconds of a period, within which one task sorts a card's rows.
PERIOD = 3_600


def last_before(rows: DataFrame, key: str, time: str, value: str, output: str,
                ties: Sequence[str] = (), period: int = PERIOD) -> DataFrame:
    """Add ``output``, the latest non-NULL ``value`` of the key's earlier rows.

    Rows are ordered by ``time`` (whole seconds, not NULL), equal times by
    ``ties``.  NULL is a key of its own.  Without an earlier value the output is
    NULL.
    """
    cut = materialize(rows.withColumn("_period", F.floor(F.col(time) / period)), "asof_rows")
    earlier = Window.partitionBy(key, "_period").orderBy(time, *ties) \
        .rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col(value).isNotNull(),
                          F.struct(time, *ties, F.col(value).alias("_value"))))
    before = F.last("_last", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1))
    known = cut.groupBy(key, "_period").agg(latest.getField("_value").alias("_last")).select(
        F.col(key).alias("_key"), F.col("_period").alias("_of"), before.alias("_known"))
    within = cut.withColumn("_within", F.last(value, ignorenulls=True).over(earlier))
    return within.join(known, F.col(key).eqNullSafe(F.col("_key"))
                       & (F.col("_period") == F.col("_of")), "left").select(
        *rows.columns, F.coalesce("_within", "_known").alias(output))
