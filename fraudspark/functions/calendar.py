"""Calendar parsing and the time- and age-derived columns.

All functions return Spark ``Column`` expressions, so they stay inside
whole-stage code generation.  Times are wall-clock without a zone and are kept
as ``TIMESTAMP_NTZ``: the session time zone can never move an hour.

A text is read as a time only when it is written exactly as
``yyyy-MM-dd HH:mm:ss`` and names a real calendar instant (no 30 February, no
second 60); a birth date only when written exactly as ``yyyy-MM-dd`` and real.
Anything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# There is no year 0, and \z, unlike $, allows no line break at the end.
TIME_TEXT_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Night runs from 23:00:00 through 03:59:59: hours 23, 0, 1, 2 and 3.
NIGHT_START_HOUR = 23
NIGHT_END_HOUR = 3

# Age bands of the fraud reports; both ends of the middle band are included.
UNDER_30 = "Under 30"
FROM_30_TO_50 = "30 - 50"
OVER_50 = "Over 50"
WEEKEND = "Weekend"
WEEKDAY = "Weekday"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; NULL unless real."""
    s = _col(text)
    well_formed = s.rlike(TIME_TEXT_PATTERN) & (_part(s, 18, 2) < 60)
    return F.when(
        well_formed,
        F.try_make_timestamp_ntz(_part(s, 1, 4), _part(s, 6, 2), _part(s, 9, 2),
                                 _part(s, 12, 2), _part(s, 15, 2), _part(s, 18, 2)))


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to ``DATE``; NULL unless a real calendar day."""
    s = _col(text)
    return F.when(
        s.rlike(DATE_TEXT_PATTERN),
        F.to_date(F.try_make_timestamp_ntz(_part(s, 1, 4), _part(s, 6, 2), _part(s, 9, 2),
                                           F.lit(0), F.lit(0), F.lit(0))))


def is_bad_text(text: Column | str, parsed: Column) -> Column:
    """Text that is present (not NULL, empty or blank) but does not parse."""
    s = _col(text)
    return s.isNotNull() & ~s.rlike(r"^\s*$") & parsed.isNull()


def age_in_years(ts: Column | str, birth: Column | str) -> Column:
    """Calendar-year difference, ignoring the birthday; NULL if either is NULL."""
    return (F.year(_col(ts)) - F.year(_col(birth))).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("int")


def is_night(ts: Column | str) -> Column:
    """1 for hours 23 through 3, else 0 (also 0 for a NULL time)."""
    h = F.hour(_col(ts))
    return F.when((h >= NIGHT_START_HOUR) | (h <= NIGHT_END_HOUR), 1).otherwise(0)


def is_weekend(ts: Column | str) -> Column:
    """1 on Saturday or Sunday, else 0 (also 0 for a NULL time)."""
    return F.when(F.weekday(_col(ts)) >= 5, 1).otherwise(0)


def age_group(age: Column | str) -> Column:
    """'Under 30', '30 - 50' (both ends included) or 'Over 50' (NULL included)."""
    a = _col(age)
    return (F.when(a < 30, F.lit(UNDER_30))
            .when(a.between(30, 50), F.lit(FROM_30_TO_50))
            .otherwise(F.lit(OVER_50)))


def day_type(ts: Column | str) -> Column:
    """'Weekend' on Saturday or Sunday, else 'Weekday' (NULL time included)."""
    return F.when(is_weekend(ts) == 1, F.lit(WEEKEND)).otherwise(F.lit(WEEKDAY))


def derived_from_parsed(ts: Column | str, birth: Column | str) -> dict[str, Column]:
    """Age, hour, flags, band and day type from an already parsed time and
    birth date (parse once in an earlier projection, derive many times)."""
    ts, birth = _col(ts), _col(birth)
    age = age_in_years(ts, birth)
    return {
        "age": age,
        "hour": hour_of_day(ts),
        "is_night": is_night(ts),
        "is_weekend": is_weekend(ts),
        "age_group": age_group(age),
        "day_type": day_type(ts),
    }


def with_calendar_features(df: DataFrame, time_text: str = "trans_date_trans_time",
                           dob_text: str = "dob") -> DataFrame:
    """Add ``trans_time``, ``birth_date`` and every derived calendar column.

    The texts are parsed once, in their own projection.
    """
    parsed = df.withColumns({"trans_time": parse_time(time_text),
                             "birth_date": parse_date(dob_text)})
    return parsed.withColumns(derived_from_parsed("trans_time", "birth_date"))


def calendar_features(time_text: Column | str = "trans_date_trans_time",
                      dob_text: Column | str = "dob") -> dict[str, Column]:
    """Every calendar-derived column of a payment as standalone expressions."""
    ts = parse_time(time_text)
    birth = parse_date(dob_text)
    return {"trans_time": ts, "birth_date": birth, **derived_from_parsed(ts, birth)}


# Expected results as DuckDB SQL: calendar columns of every holdout payment, over a
# view named card_txn_test.
TRANSACTION_CALENDAR_FEATURES_SQL = """
SELECT txn_id, ts AS trans_time, birth AS birth_date,
       CAST(year(ts) - year(birth) AS INTEGER) AS age, CAST(hour(ts) AS INTEGER) AS hour,
       CASE WHEN hour(ts) >= 23 OR hour(ts) <= 3 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN isodow(ts) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN year(ts) - year(birth) < 30 THEN 'Under 30'
            WHEN year(ts) - year(birth) BETWEEN 30 AND 50 THEN '30 - 50'
            ELSE 'Over 50' END AS age_group,
       CASE WHEN isodow(ts) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM (SELECT txn_id,
        CASE WHEN regexp_full_match(trans_date_trans_time,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS birth
      FROM card_txn_test)
"""
