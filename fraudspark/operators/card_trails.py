"""What the order of a card's payments gives away: impossible trips, stolen data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudspark.functions.geography import EARTH_RADIUS_KM, great_circle_km, is_position
from fraudspark.operators.asof import last_before

#: Faster than any airliner, whatever the time zones.
MAX_SPEED_KMH = 1_000.0
#: How long after a visit fraud still points to it, in seconds.
FRAUD_FOLLOWS_WITHIN = 30 * 86_400


def impossible_travel(exports: dict[str, DataFrame],
                      max_speed: float = MAX_SPEED_KMH) -> DataFrame:
    """Payments that were too far from the card's previous one for the time between.

    ``exports`` are tables of payments by name, in order: of payments at the
    same second, those of an earlier table come first, then smaller ids.
    Rows that repeat an id within a table count once.  Payments without a
    merchant position are ignored.  A payment in the same second as the
    previous one counts as a second later.
    """
    payments = None
    for place, (name, table) in enumerate(exports.items()):
        rows = table.where(is_position(F.col("merch_lat"), F.col("merch_lon"))).select(
            F.lit(name).alias("source"), F.lit(place).alias("place"), "txn_id", "cc_num",
            "unix_time", "merch_lat", "merch_lon").dropDuplicates(["txn_id"])
        payments = rows if payments is None else payments.unionByName(rows)
    here = F.struct("txn_id", "unix_time", "merch_lat", "merch_lon")
    trips = last_before(payments.withColumn("here", here), "cc_num", "unix_time", "here",
                        "previous", ties=["place", "txn_id"])
    trips = trips.where(F.col("previous").isNotNull()).select(
        "source", "txn_id", "cc_num", F.col("previous.txn_id").alias("previous_txn_id"),
        great_circle_km(F.col("previous.merch_lat"), F.col("previous.merch_lon"),
                        F.col("merch_lat"), F.col("merch_lon")).alias("km"),
        (F.col("unix_time") - F.col("previous.unix_time")).alias("seconds"))
    speed = 3_600 * F.col("km") / F.greatest(F.col("seconds"), F.lit(1))
    return trips.withColumn("speed_kmh", speed).where(F.col("speed_kmh") > max_speed)


def common_purchase_points(payments: DataFrame, within: int = FRAUD_FOLLOWS_WITHIN) -> DataFrame:
    """For each merchant, how many of its cards were used for fraud soon after a visit.

    A visit is a legitimate payment at a merchant.  It is followed by fraud if
    the card has a fraud case later, at most ``within`` seconds after it.  Time
    runs backwards here, so that the next case is the last one seen.  Payments
    without a label are ignored, and repeated rows change nothing.
    """
    case = F.col("is_fraud") == 1
    rows = payments.where(F.col("is_fraud").isin(0, 1) & (case | F.col("merchant").isNotNull())) \
        .select("cc_num", (-F.col("unix_time")).alias("time"), "is_fraud",
                F.when(~case, F.col("merchant")).alias("merchant"),
                F.when(case, F.col("unix_time")).alias("fraud_time")).distinct()
    # At the same second, a visit comes before the fraud in backward order.
    visits = last_before(rows, "cc_num", "time", "fraud_time", "next_fraud",
                         ties=["is_fraud"]).where("is_fraud = 0")
    followed = F.coalesce(F.col("next_fraud") + F.col("time") <= within, F.lit(False))
    # First by card and merchant, so that a merchant with most visits is spread out.
    cards = visits.groupBy("merchant", "cc_num").agg(F.max(followed).alias("defrauded"))
    counts = cards.groupBy("merchant").agg(F.count(F.lit(1)).alias("cards"),
                                           F.count_if("defrauded").alias("defrauded_cards"))
    return counts.withColumn("share", F.col("defrauded_cards") / F.col("cards"))


# Expected results as DuckDB SQL over views named card_txn_train and card_txn_test.
IMPOSSIBLE_TRAVEL_SQL = f"""
WITH payments AS (
  SELECT DISTINCT 'train' AS source, 0 AS place, txn_id, cc_num, unix_time, merch_lat, merch_lon
  FROM card_txn_train
  UNION ALL
  SELECT DISTINCT 'test', 1, txn_id, cc_num, unix_time, merch_lat, merch_lon FROM card_txn_test),
pairs AS (
  SELECT *, lag(txn_id) OVER trail AS previous_txn_id,
         unix_time - lag(unix_time) OVER trail AS seconds,
         radians(merch_lat) AS lat, radians(lag(merch_lat) OVER trail) AS lat0,
         radians(merch_lon - lag(merch_lon) OVER trail) AS turn
  FROM payments
  WHERE merch_lat BETWEEN -90 AND 90 AND merch_lon BETWEEN -180 AND 180
  WINDOW trail AS (PARTITION BY cc_num ORDER BY unix_time, place, txn_id)),
trips AS (
  SELECT *, 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(
           pow(sin((lat - lat0) / 2), 2) + cos(lat) * cos(lat0) * pow(sin(turn / 2), 2)))) AS km
  FROM pairs WHERE previous_txn_id IS NOT NULL)
SELECT source, txn_id, cc_num, previous_txn_id, km, seconds,
       3600 * km / greatest(seconds, 1) AS speed_kmh
FROM trips WHERE 3600 * km / greatest(seconds, 1) > {MAX_SPEED_KMH}
"""

COMMON_PURCHASE_POINTS_SQL = f"""
WITH fraud AS (SELECT DISTINCT cc_num, unix_time FROM card_txn_train WHERE is_fraud = 1),
visits AS (
  SELECT v.merchant, v.cc_num, max(CASE WHEN f.cc_num IS NULL THEN 0 ELSE 1 END) AS defrauded
  FROM card_txn_train v LEFT JOIN fraud f
    ON f.cc_num = v.cc_num AND f.unix_time > v.unix_time
       AND f.unix_time <= v.unix_time + {FRAUD_FOLLOWS_WITHIN}
  WHERE v.is_fraud = 0 AND v.merchant IS NOT NULL GROUP BY v.merchant, v.cc_num)
SELECT merchant, count(*) AS cards, sum(defrauded)::BIGINT AS defrauded_cards,
       sum(defrauded) / count(*) AS share
FROM visits GROUP BY merchant
"""
