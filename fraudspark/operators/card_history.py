"""How a payment compares with earlier payments of the same card.

Payments are first summed per card and second, so that a card's day has at
most 86,400 rows however busy the card is.  Each second also leaves the
24-hour balance again, one row later in time, which turns the sliding sums
into running ones.  A running sum is the total of the card's earlier days plus
the sum within the day, so no task ever holds a card's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudspark.session import materialize

DAY = 86_400
#: Amounts are summed exactly, in ten-thousandths.
_MONEY, _MONEY_SUM = "decimal(18,4)", "decimal(38,4)"


def _payments(df: DataFrame) -> DataFrame:
    return df.select("txn_id", "cc_num", "unix_time", "amt").dropDuplicates(["txn_id"])


def _moves(seconds: DataFrame) -> DataFrame:
    """What each second adds to a card's sums, and takes from its last 24 hours later."""
    none = F.lit(0).cast(_MONEY_SUM)
    arrives = F.struct(
        F.col("unix_time").alias("time"), F.lit(True).alias("arrives"), F.col("asked"),
        F.col("payments").alias("n_24h"), F.col("total").alias("amt_24h"),
        F.col("amounts").alias("n_amt"), F.col("total").alias("amt_sum"),
        F.col("unix_time").alias("last"))
    leaves = F.struct(
        (F.col("unix_time") + DAY + 1).alias("time"), F.lit(False).alias("arrives"),
        F.lit(False).alias("asked"), (-F.col("payments")).alias("n_24h"),
        (none - F.col("total")).cast(_MONEY_SUM).alias("amt_24h"),
        F.lit(0).cast("long").alias("n_amt"), none.alias("amt_sum"),
        F.lit(None).cast("long").alias("last"))
    return seconds.select("cc_num", F.inline(F.array(arrives, leaves))) \
        .withColumn("day", F.floor(F.col("time") / DAY))


def card_history(payments: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row per payment of ``payments`` with its card's recent and usual activity.

    History are both tables' payments with a strictly smaller ``unix_time``;
    rows that repeat a ``txn_id`` within a table count once.  Returns
    ``payments_24h`` and ``amt_24h`` of the 86,400 seconds before,
    ``seconds_since_last`` and ``amt_to_card_avg_ratio``, the last two NULL
    without a history to compare with.
    """
    asked = _payments(payments)
    both = asked.withColumn("asked", F.lit(True)).unionByName(
        _payments(earlier).withColumn("asked", F.lit(False)))
    seconds = materialize(both.groupBy("cc_num", "unix_time").agg(
        F.count(F.lit(1)).alias("payments"), F.count("amt").alias("amounts"),
        F.coalesce(F.sum(F.col("amt").cast(_MONEY)), F.lit(0)).cast(_MONEY_SUM).alias("total"),
        F.max("asked").alias("asked")), "card_seconds")
    moves = _moves(seconds)
    sums = ["n_24h", "amt_24h", "n_amt", "amt_sum"]

    days = moves.groupBy("cc_num", "day").agg(*[F.sum(c).alias(c) for c in sums],
                                              F.max("last").alias("last"))
    earlier_days = Window.partitionBy("cc_num").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    at_start = days.select(
        "cc_num", "day", *[F.sum(c).over(earlier_days).alias(f"{c}_start") for c in sums],
        F.max("last").over(earlier_days).alias("last_start"))
    # What leaves at a second is gone before that second's payments look back.
    same_day = Window.partitionBy("cc_num", "day").orderBy("time", "arrives") \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = moves.select(
        "cc_num", "day", "time", "asked", *[F.sum(c).over(same_day).alias(c) for c in sums],
        F.max("last").over(same_day).alias("last")).where("asked")

    def both_parts(name: str):
        return F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"{name}_start"), F.lit(0))

    history = within.join(at_start, ["cc_num", "day"]).select(
        "cc_num", F.col("time").alias("unix_time"), *[both_parts(c).alias(c) for c in sums],
        F.greatest("last", "last_start").alias("last"))
    mean = F.try_divide(F.col("amt_sum").cast("double"), F.col("n_amt"))
    return asked.join(history, ["cc_num", "unix_time"]).select(
        "txn_id", "cc_num", F.col("n_24h").cast("long").alias("payments_24h"),
        F.round(F.col("amt_24h").cast("double"), 2).alias("amt_24h"),
        (F.col("unix_time") - F.col("last")).alias("seconds_since_last"),
        F.when(mean != 0, F.col("amt") / mean).alias("amt_to_card_avg_ratio"))


# Expected result as DuckDB SQL over views named card_txn_train and card_txn_test.
CARD_HISTORY_FEATURES_SQL = """
WITH payments AS (
  SELECT DISTINCT txn_id, cc_num, unix_time, amt, true AS asked FROM card_txn_test
  UNION ALL
  SELECT DISTINCT txn_id, cc_num, unix_time, amt, false FROM card_txn_train),
compared AS (
  SELECT *, count(*) OVER recent AS payments_24h,
         round(coalesce(sum(amt) OVER recent, 0), 2) AS amt_24h,
         unix_time - max(unix_time) OVER earlier AS seconds_since_last,
         amt / nullif(avg(amt) OVER earlier, 0) AS amt_to_card_avg_ratio
  FROM payments
  WINDOW recent AS (PARTITION BY cc_num ORDER BY unix_time
                    RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
         earlier AS (PARTITION BY cc_num ORDER BY unix_time
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT txn_id, cc_num, payments_24h, amt_24h, seconds_since_last, amt_to_card_avg_ratio
FROM compared WHERE asked
"""
