"""The fraud reports: where, when and to whom fraud happens.

Each report is a filter on the label, one grouping key and a count, which
Spark runs as a pruned Parquet scan with the label filter pushed down, a
partial (map-side) count per task, one small shuffle and a final count.  A
group with no rows is absent, never zero.  Category and state values are
compared exactly as stored: case, spaces and accents make values distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudspark.functions.calendar import (age_group, age_in_years, day_type, hour_of_day,
                                           parse_date, parse_time)

LABEL = "is_fraud"


def fraud_only(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows labelled fraud; a NULL label is not fraud."""
    return df.where(F.col(label) == 1)


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value (NULL is its own row) and each label's share.

    ``Percent`` is 100 x Total / all rows, rounded half up to 2 decimals with
    exact integer arithmetic, and is tied to its own label value.
    """
    counts = df.groupBy(F.col(label).alias("is_fraud")).agg(F.count(F.lit(1)).alias("Total"))
    # At most three groups (0, 1, NULL): a global window over them is free.
    with_total = counts.withColumn("_rows", F.sum("Total").over(Window.partitionBy()))
    # Exact half-up rounding in decimals (no 64-bit overflow on huge counts).
    hundredths = F.expr("(CAST(Total AS DECIMAL(38,0)) * 20000 + _rows) div (_rows * 2)")
    return with_total.select("is_fraud", "Total", (hundredths / 100.0).alias("Percent"))


def fraud_by_category(df: DataFrame, category: str = "category") -> DataFrame:
    """Fraud rows per category, largest first, ties by category, NULL last."""
    return (fraud_only(df).groupBy(F.col(category).alias("category"))
            .agg(F.count(F.lit(1)).alias("Total_Fraud_Cases"))
            .orderBy(F.desc("Total_Fraud_Cases"), F.asc_nulls_last("category")))


def fraud_by_hour(df: DataFrame, time_text: str = "trans_date_trans_time") -> DataFrame:
    """Fraud rows per hour of day (NULL for unreadable times), in hour order."""
    return (fraud_only(df).groupBy(hour_of_day(parse_time(time_text)).alias("Hour"))
            .agg(F.count(F.lit(1)).alias("Total_Cases"))
            .orderBy(F.asc_nulls_last("Hour")))


def fraud_by_age_group(df: DataFrame, time_text: str = "trans_date_trans_time",
                       dob_text: str = "dob") -> DataFrame:
    """Fraud rows per cardholder age band."""
    age = age_in_years(parse_time(time_text), parse_date(dob_text))
    return (fraud_only(df).groupBy(age_group(age).alias("Age_Group"))
            .agg(F.count(F.lit(1)).alias("Total_Cases")))


def fraud_by_day_type(df: DataFrame, time_text: str = "trans_date_trans_time") -> DataFrame:
    """Fraud rows on weekends against weekdays."""
    return (fraud_only(df).groupBy(day_type(parse_time(time_text)).alias("Day_Type"))
            .agg(F.count(F.lit(1)).alias("Total_Cases")))


def fraud_hotspots(df: DataFrame, region: str = "state", top: int = 10) -> DataFrame:
    """The ``top`` regions with the most fraud, ranked without gaps.

    Ties go to the region first in code-point order, NULL last.  The ranking
    runs on the aggregated groups, and only the top-k reach one task.
    """
    counts = (fraud_only(df).groupBy(F.col(region).alias(region))
              .agg(F.count(F.lit(1)).alias("Total_Cases")))
    ordering = [F.desc("Total_Cases"), F.asc_nulls_last(region)]
    top_rows = counts.orderBy(*ordering).limit(top)
    return (top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
            .orderBy("rank"))


def eda_report(df: DataFrame, label: str = LABEL, category: str = "category",
               time_text: str = "trans_date_trans_time", dob_text: str = "dob") -> DataFrame:
    """All five reports from one scan and one shuffle, as (report, bucket, cases).

    Each row contributes one ``class_balance`` entry; a fraud row also one
    entry per fraud report.  The entries are counted together.
    """
    # Parse once in its own projection; the four fraud entries reuse it.
    df = df.withColumns({"_ts": parse_time(time_text), "_birth": parse_date(dob_text)})
    ts = F.col("_ts")
    age = age_in_years(ts, F.col("_birth"))
    balance = F.struct(F.lit("class_balance").alias("report"),
                       F.col(label).cast("string").alias("bucket"))
    fraud_entries = [
        F.struct(F.lit("by_category").alias("report"), F.col(category).alias("bucket")),
        F.struct(F.lit("by_hour").alias("report"), hour_of_day(ts).cast("string").alias("bucket")),
        F.struct(F.lit("by_age_group").alias("report"), age_group(age).alias("bucket")),
        F.struct(F.lit("by_day_type").alias("report"), day_type(ts).alias("bucket")),
    ]
    entries = F.when(F.col(label) == 1, F.array(balance, *fraud_entries)) \
        .otherwise(F.array(balance))
    return (df.select(F.inline(entries))
            .groupBy("report", "bucket").agg(F.count(F.lit(1)).alias("cases")))


def fraud_rate_by_category(df: DataFrame, category: str = "category",
                           label: str = LABEL) -> DataFrame:
    """Labelled payments, fraud cases and fraud rate per category.

    Unlike the fraud count, the rate shows which categories are risky
    relative to their volume.  Rows without a label are left out.
    """
    labelled = df.where(F.col(label).isNotNull())
    counts = labelled.groupBy(F.col(category).alias("category")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col(label) == 1).alias("fraud_cases"))
    return counts.withColumn("fraud_rate", F.col("fraud_cases") / F.col("payments"))


def top_fraud_merchants(df: DataFrame, top: int = 10, merchant: str = "merchant",
                        label: str = LABEL) -> DataFrame:
    """The merchants with the most fraud cases, with their payments and rate.

    Merchant volume follows a power law (one merchant can carry a large share
    of all rows); the counts are partial aggregates, so a hot merchant ships
    one row per task.  Ties go to the merchant first in code-point order,
    NULL last.
    """
    counts = (df.groupBy(F.col(merchant).alias("merchant"))
              .agg(F.count_if(F.col(label) == 1).alias("fraud_cases"),
                   F.count(F.lit(1)).alias("payments"))
              .where(F.col("fraud_cases") > 0))
    ordering = [F.desc("fraud_cases"), F.asc_nulls_last("merchant")]
    top_rows = counts.orderBy(*ordering).limit(top)
    return (top_rows.withColumn("fraud_rate", F.col("fraud_cases") / F.col("payments"))
            .withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
            .orderBy("rank"))


def amount_profile_by_class(df: DataFrame, amt: str = "amt", label: str = LABEL) -> DataFrame:
    """Amount statistics per label: how fraud amounts differ from legitimate ones.

    ``payments`` counts rows, ``with_amount`` rows with an amount; the mean,
    spread and range ignore missing amounts.  Reversals (negative amounts)
    are counted separately.
    """
    a = F.col(amt)
    return df.groupBy(F.col(label).alias("is_fraud")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(a).alias("with_amount"),
        F.avg(a).alias("avg_amt"),
        F.stddev_samp(a).alias("stddev_amt"),
        F.min(a).alias("min_amt"),
        F.max(a).alias("max_amt"),
        F.count_if(a < 0).alias("reversals"))


# Expected results as DuckDB SQL for the reports, over a view named card_txn_train.
_PARSED_TRAIN = """
    SELECT *,
           CASE WHEN regexp_full_match(trans_date_trans_time,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS birth
    FROM card_txn_train"""

CLASS_BALANCE_SQL = """
SELECT is_fraud, Total,
       ((Total * 20000 + n) // (2 * n)) / 100.0 AS Percent
FROM (SELECT is_fraud, count(*) AS Total, sum(count(*)) OVER () AS n
      FROM card_txn_train GROUP BY is_fraud)
"""

FRAUD_BY_CATEGORY_SQL = """
SELECT category, count(*) AS Total_Fraud_Cases
FROM card_txn_train WHERE is_fraud = 1
GROUP BY category
ORDER BY Total_Fraud_Cases DESC, category ASC NULLS LAST
"""

FRAUD_BY_HOUR_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS Hour, count(*) AS Total_Cases
FROM ({_PARSED_TRAIN}) t WHERE is_fraud = 1
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

FRAUD_BY_AGE_GROUP_SQL = f"""
SELECT CASE WHEN year(ts) - year(birth) < 30 THEN 'Under 30'
            WHEN year(ts) - year(birth) BETWEEN 30 AND 50 THEN '30 - 50'
            ELSE 'Over 50' END AS Age_Group,
       count(*) AS Total_Cases
FROM ({_PARSED_TRAIN}) t WHERE is_fraud = 1
GROUP BY 1
"""

FRAUD_BY_DAY_TYPE_SQL = f"""
SELECT CASE WHEN isodow(ts) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS Day_Type,
       count(*) AS Total_Cases
FROM ({_PARSED_TRAIN}) t WHERE is_fraud = 1
GROUP BY 1
"""

FRAUD_HOTSPOTS_BY_STATE_SQL = """
SELECT state, Total_Cases, CAST(rank AS INTEGER) AS rank FROM (
  SELECT state, count(*) AS Total_Cases,
         row_number() OVER (ORDER BY count(*) DESC, state ASC NULLS LAST) AS rank
  FROM card_txn_train WHERE is_fraud = 1 GROUP BY state)
WHERE rank <= 10 ORDER BY rank
"""

FRAUD_EDA_REPORT_SQL = f"""
SELECT 'class_balance' AS report, CAST(is_fraud AS VARCHAR) AS bucket, count(*) AS cases
FROM card_txn_train GROUP BY 2
UNION ALL
SELECT 'by_category', category, count(*) FROM card_txn_train WHERE is_fraud = 1 GROUP BY 2
UNION ALL
SELECT 'by_hour', CAST(hour(ts) AS VARCHAR), count(*)
FROM ({_PARSED_TRAIN}) t WHERE is_fraud = 1 GROUP BY 2
UNION ALL
SELECT 'by_age_group',
       CASE WHEN year(ts) - year(birth) < 30 THEN 'Under 30'
            WHEN year(ts) - year(birth) BETWEEN 30 AND 50 THEN '30 - 50'
            ELSE 'Over 50' END, count(*)
FROM ({_PARSED_TRAIN}) t WHERE is_fraud = 1 GROUP BY 2
UNION ALL
SELECT 'by_day_type', CASE WHEN isodow(ts) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END,
       count(*)
FROM ({_PARSED_TRAIN}) t WHERE is_fraud = 1 GROUP BY 2
"""

FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS payments, count(*) FILTER (WHERE is_fraud = 1) AS fraud_cases,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM card_txn_train WHERE is_fraud IS NOT NULL GROUP BY category
"""

TOP_FRAUD_MERCHANTS_SQL = """
SELECT merchant, fraud_cases, payments, fraud_cases / payments AS fraud_rate,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT merchant, count(*) FILTER (WHERE is_fraud = 1) AS fraud_cases,
             count(*) AS payments,
             row_number() OVER (ORDER BY count(*) FILTER (WHERE is_fraud = 1) DESC,
                                merchant ASC NULLS LAST) AS rank
      FROM card_txn_train GROUP BY merchant
      HAVING count(*) FILTER (WHERE is_fraud = 1) > 0)
WHERE rank <= 10
"""

AMOUNT_PROFILE_BY_CLASS_SQL = """
SELECT is_fraud, count(*) AS payments, count(amt) AS with_amount, avg(amt) AS avg_amt,
       stddev_samp(amt) AS stddev_amt, min(amt) AS min_amt, max(amt) AS max_amt,
       count(*) FILTER (WHERE amt < 0) AS reversals
FROM card_txn_train GROUP BY is_fraud
"""
