"""Calendar parsing and derived columns on hand-made edge rows."""

from __future__ import annotations

import datetime as dt

from fraudspark.functions.calendar import calendar_features, is_bad_text, parse_date, parse_time

# Made-up payments at the edges of every rule: night starts at 23:00:00 and
# ends at 03:59:59, ages 29/30/50/51, weekend days, NULL and malformed texts.
EDGE_ROWS = [
    (1, "2024-01-05 22:59:59", "1995-12-31", 29, 22, 0, 0, "Under 30", "Weekday"),
    (2, "2024-01-05 23:00:00", "1994-12-31", 30, 23, 1, 0, "30 - 50", "Weekday"),
    (3, "2024-01-06 00:00:00", "1974-06-15", 50, 0, 1, 1, "30 - 50", "Weekend"),
    (4, "2024-01-07 03:59:59", "1973-06-15", 51, 3, 1, 1, "Over 50", "Weekend"),
    (5, "2024-01-08 04:00:00", None, None, 4, 0, 0, "Over 50", "Weekday"),
    (6, None, "1980-01-01", None, None, 0, 0, "Over 50", "Weekday"),
    (7, "2025-02-30 11:15:00", "1987-02-30", None, None, 0, 0, "Over 50", "Weekday"),
    (8, "2025/03/04 10:11:12", "0000-00-00", None, None, 0, 0, "Over 50", "Weekday"),
    (9, "2025-03-04 10:11", "19xx-01-01", None, None, 0, 0, "Over 50", "Weekday"),
    (10, "31-05-2025 08:00:00", "", None, None, 0, 0, "Over 50", "Weekday"),
    (11, "2025-03-04 10:11:60", " 1980-01-01", None, None, 0, 0, "Over 50", "Weekday"),
    (12, "unknown", "1980-01-01", None, None, 0, 0, "Over 50", "Weekday"),
]


def _frame(spark):
    return spark.createDataFrame([r[:3] for r in EDGE_ROWS],
                                 "txn_id long, trans_date_trans_time string, dob string")


def test_derived_columns_on_edges(spark):
    cols = calendar_features()
    out = _frame(spark).select("txn_id", *[c.alias(n) for n, c in cols.items()])
    got = {r.txn_id: r for r in out.collect()}
    for txn_id, _, _, age, hour, night, weekend, band, day in EDGE_ROWS:
        row = got[txn_id]
        assert (row.age, row.hour, row.is_night, row.is_weekend, row.age_group, row.day_type) \
            == (age, hour, night, weekend, band, day), txn_id


def test_parse_is_strict(spark):
    out = _frame(spark).select("txn_id", parse_time("trans_date_trans_time").alias("ts"),
                               parse_date("dob").alias("birth"))
    got = {r.txn_id: (r.ts, r.birth) for r in out.collect()}
    assert got[1] == (dt.datetime(2024, 1, 5, 22, 59, 59), dt.date(1995, 12, 31))
    for txn_id in (7, 8, 9, 10, 11, 12):
        assert got[txn_id][0] is None
    for txn_id in (5, 7, 8, 9, 10, 11):
        assert got[txn_id][1] is None


def test_bad_text_ignores_missing(spark):
    df = spark.createDataFrame([("",), ("   ",), (None,), ("2025-02-30",), ("2025-02-28",)], "s string")
    flagged = [r.s for r in df.where(is_bad_text("s", parse_date("s"))).collect()]
    assert flagged == ["2025-02-30"]


def test_timestamps_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-03-09 02:30:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hour = df.select(calendar_features("s", "s")["hour"].alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hour == 2


def test_strict_parsing_rejects_unreadable_text(spark):
    import pytest

    from fraudspark.operators.validation import parse_times
    good = spark.createDataFrame([("2024-01-05 22:59:59", "1995-12-31"), (None, "")],
                                 "trans_date_trans_time string, dob string")
    assert parse_times(good, strict=True).where("trans_time IS NOT NULL").count() == 1
    # Made-up impossible date.
    bad = spark.createDataFrame([("2025-02-30 11:15:00", "1980-01-01")],
                                "trans_date_trans_time string, dob string")
    assert parse_times(bad).first().trans_time is None
    with pytest.raises(ValueError, match="2025-02-30"):
        parse_times(bad, strict=True)


def _python_time(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _python_date(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def test_parsers_agree_with_python_on_generated_texts(spark):
    import random
    rnd = random.Random(5)
    # Made-up texts around the format: real and impossible calendar values,
    # wrong widths and separators, padding and junk.
    texts = []
    for _ in range(3000):
        y, m, d = rnd.randint(1900, 2100), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        base = f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
        choice = rnd.random()
        if choice < 0.15:
            base = base.replace("-", "/", 1)
        elif choice < 0.25:
            base = " " + base
        elif choice < 0.3:
            base = base[:-3]
        elif choice < 0.35:
            base = f"{y}-{m}-{d} {h}:{mi}:{s}"
        texts.append(base)
    dates = [t[:10] for t in texts] + ["0000-00-00", "19xx-01-01", "", None]
    times = texts + ["unknown", "", None]
    tdf = spark.createDataFrame([(t,) for t in times], "s string")
    got_t = [r.v for r in tdf.select(parse_time("s").alias("v")).collect()]
    assert got_t == [_python_time(t) for t in times]
    ddf = spark.createDataFrame([(t,) for t in dates], "s string")
    got_d = [r.v for r in ddf.select(parse_date("s").alias("v")).collect()]
    assert got_d == [_python_date(t) for t in dates]
