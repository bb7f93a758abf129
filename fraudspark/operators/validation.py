"""Find raw payment rows whose time or birth-date text cannot be read.

A text is *bad* when it is present (not NULL, empty or blank) and is not a
real calendar value written exactly in its format.  Missing texts are not
bad: they are simply unknown.  One output row per input row and bad field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudspark.functions.calendar import is_bad_text, parse_date, parse_time

CHECKED_FIELDS = {"trans_date_trans_time": parse_time, "dob": parse_date}


def bad_date_texts(df: DataFrame, source: str, key: str = "txn_id") -> DataFrame:
    """(source, key, field, value) for every bad time or birth-date text."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("value"),
                 is_bad_text(F.col(name), parse(F.col(name))).alias("bad"))
        for name, parse in CHECKED_FIELDS.items()])
    return (df.select(F.lit(source).alias("source"), F.col(key), F.inline(entries))
            .where("bad").drop("bad"))


def parse_times(df: DataFrame, strict: bool = False, time_text: str = "trans_date_trans_time",
                dob_text: str = "dob") -> DataFrame:
    """Add ``trans_time`` and ``birth_date`` parsed from their texts.

    Unreadable texts become NULL.  With ``strict`` a present but unreadable
    text is an error instead: one counting pass checks the input first and
    the error names up to five offending values.
    """
    if strict:
        bad = bad_date_texts(df.withColumnRenamed(time_text, "trans_date_trans_time")
                             .withColumnRenamed(dob_text, "dob")
                             .withColumn("_row", F.lit(None).cast("long")),
                             "input", key="_row")
        examples = [(r.field, r.value) for r in bad.limit(5).collect()]
        if examples:
            raise ValueError(f"unreadable date texts, for example {examples}")
    return df.withColumns({"trans_time": CHECKED_FIELDS["trans_date_trans_time"](F.col(time_text)),
                           "birth_date": CHECKED_FIELDS["dob"](F.col(dob_text))})


# Expected results as DuckDB SQL over views card_txn_train and card_txn_test.
VALIDATE_RAW_TRANSACTIONS_SQL = """
WITH raw AS (
  SELECT 'train' AS source, txn_id, trans_date_trans_time, dob FROM card_txn_train
  UNION ALL
  SELECT 'test', txn_id, trans_date_trans_time, dob FROM card_txn_test)
SELECT source, txn_id, 'trans_date_trans_time' AS field, trans_date_trans_time AS value
FROM raw
WHERE trim(trans_date_trans_time) <> ''
  AND NOT coalesce(regexp_full_match(trans_date_trans_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
UNION ALL
SELECT source, txn_id, 'dob', dob FROM raw
WHERE trim(dob) <> ''
  AND NOT coalesce(regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL, false)
"""
