"""Loading the exports, quarantining bad dates, parsing CSV export lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

from support import duck, rows_of, sql_rows

from fraudspark.operators.validation import VALIDATE_RAW_TRANSACTIONS_SQL
from fraudspark.plans import loading
from fraudspark.sources.csv_lines import EXPECTED_HEADER, parse_export_lines
from fraudspark.sources.files import read_csv
from fraudspark.sources.tables import TRANSACTION_SCHEMA, holdout_table, train_table


def test_load_replaces_on_rerun(spark, sf0001, tmp_path):
    train, test = train_table(spark, sf0001), holdout_table(spark, sf0001)
    target = str(tmp_path / "load")
    first = rows_of(loading.load_exports(spark, train, test, target))
    second = rows_of(loading.load_exports(spark, train, test, target))
    assert first == second == sorted([("fraud_test", test.count()), ("fraud_train", train.count())])
    landed = spark.read.parquet(f"{target}/fraud_train")
    assert landed.schema == TRANSACTION_SCHEMA
    assert rows_of(landed) == rows_of(train)


def test_validation_matches_sql(spark, odd):
    assert rows_of(loading.validate_raw_transactions(spark, odd)) == \
        sql_rows(duck(odd), VALIDATE_RAW_TRANSACTIONS_SQL)


def _line(values):
    out = []
    for v in values:
        v = "" if v is None else str(v)
        if any(ch in v for ch in ',"') or v != v.strip():
            v = '"' + v.replace('"', '""') + '"'
        out.append(v)
    return ",".join(out)


def test_parse_made_up_export(spark):
    # Made-up export file: quoted commas and quotes, a carriage return, a
    # blank line, a repeated header, a short line, N/A, and impossible dates.
    good = [0, 11, "2025-06-01 02:48:27", 4900000000004188, 'Shop, "Best" & Co', "pharmacy ",
            50.07, "Ann", "Lee", "F", "1 Main St", "Town", "RI", 86411, 27.3, -94.0, 2351,
            "Clerk", "1962-02-25", "ab" * 16, 1748746107, 27.7, -93.3, 0]
    lines = [EXPECTED_HEADER, _line(good) + "\r", "", EXPECTED_HEADER,
             _line(good[:10]),
             _line([1, 12] + good[2:6] + ["N/A"] + good[7:]),
             _line([2, 13, "2025-02-30 11:15:00"] + good[3:]),
             _line([3, 14] + good[2:18] + ["1987-02-30"] + good[19:]),
             _line([4, None] + good[2:]),
             '5,15,"2025-06-01 02:48:27,' + _line(good[3:])]
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no int, line string")
    valid, rejects = parse_export_lines(df)
    got = valid.collect()
    assert [r.line_no for r in sorted(got, key=lambda r: r.line_no)] == [2, 9]
    first = next(r for r in got if r.line_no == 2)
    assert first.merchant == 'Shop, "Best" & Co' and first.category == "pharmacy "
    assert first.trans_date_trans_time == dt.datetime(2025, 6, 1, 2, 48, 27)
    assert first.source_index == 0 and first.amt == 50.07
    assert next(r for r in got if r.line_no == 9).txn_id is None
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert set(reasons) == {5, 6, 7, 8, 10}
    assert reasons[5].startswith("expected 24 fields") and reasons[6] == "bad amt"


def test_parse_matches_python_csv(spark, sf001):
    con = duck(sf001)
    rows = con.execute("SELECT file_name, line_no, line FROM txn_csv_lines").fetchall()
    first = {}
    for f, n, line in sorted(rows, key=lambda r: (r[0], r[1])):
        first.setdefault(f, line[:-1] if line.endswith("\r") else line)
    ints, decs = {0, 1, 3, 13, 16, 20, 23}, {6, 14, 15, 21, 22}
    expected = {}
    for f, n, line in rows:
        line = line[:-1] if line.endswith("\r") else line
        if not line.strip() or line == first[f]:
            continue
        fields = next(csv.reader([line], strict=True))
        ok = len(fields) == 24
        for i, v in enumerate(fields if ok else []):
            if v == "":
                continue
            if i in ints and not re.fullmatch(r"[+-]?[0-9]+", v):
                ok = False
            if i in decs and not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", v):
                ok = False
            for idx, fmt, pat in ((2, "%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
                                  (18, "%Y-%m-%d", r"\d{4}-\d{2}-\d{2}")):
                if i == idx:
                    try:
                        assert re.fullmatch(pat, v)
                        dt.datetime.strptime(v, fmt)
                    except (AssertionError, ValueError):
                        ok = False
        if ok:
            expected[(f, n)] = fields
    valid, _ = parse_export_lines(spark.read.parquet(f"{sf001}/txn_csv_lines.parquet"))
    got = {(r.file_name, r.line_no): r for r in valid.collect()}
    assert set(got) == set(expected)
    for key, fields in expected.items():
        row = got[key]
        assert (row.merchant, row.job, row.street) == tuple(v or None for v in
                                                            (fields[4], fields[17], fields[10]))


def test_read_csv_round_trip(spark, tmp_path):
    # Made-up CSV with an unnamed index column, a quoted comma and doubled quotes.
    path = tmp_path / "export.csv"
    path.write_text(',txn_id,merchant,amt\n0,1,"a, ""b"" c",1.5\n1,2,,\n', encoding="utf-8")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("_c0", T.LongType()), T.StructField("txn_id", T.LongType()),
                           T.StructField("merchant", T.StringType()),
                           T.StructField("amt", T.DoubleType())])
    got = [tuple(r) for r in read_csv(spark, str(path), schema).orderBy("txn_id").collect()]
    assert got == [(0, 1, 'a, "b" c', 1.5), (1, 2, None, None)]


def test_every_data_line_is_parsed_or_quarantined(spark, odd):
    valid = loading.parse_csv_export(spark, odd)
    rejects = loading.csv_export_rejects(spark, odd)
    con = duck(odd)
    data_lines = con.execute("""
        SELECT count(*) FROM (
          SELECT file_name, rtrim(line, chr(13)) AS text,
                 first_value(rtrim(line, chr(13))) OVER (PARTITION BY file_name ORDER BY line_no) AS head
          FROM txn_csv_lines)
        WHERE trim(text) <> '' AND text <> head""").fetchone()[0]
    assert valid.count() + rejects.count() == data_lines
    keys = valid.select("file_name", "line_no").intersect(rejects.select("file_name", "line_no"))
    assert keys.count() == 0
    assert rejects.where("reason IS NULL").count() == 0


def test_jdbc_reader_needs_exactly_one_of_table_or_query(spark):
    import pytest

    from fraudspark.sources.jdbc import read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none:example")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none:example", table="t", query="SELECT 1")


def test_commas_within_quoted_stretches_do_not_split(spark):
    """Made-up merchants: a quoted stretch inside, one that nothing closes, and both."""
    names = ['Joe "X, Y" Co', 'Pipes 5" wide', 'A "b, c" and "d, e" f']
    rest = "," * (len(EXPECTED_HEADER.split(",")) - 5)
    rows = [("made_up.csv", 1, EXPECTED_HEADER)] + [
        ("made_up.csv", i + 2, f"{i},{i},,{i},{name}{rest}") for i, name in enumerate(names)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    valid, rejects = parse_export_lines(lines)
    assert [r["merchant"] for r in valid.orderBy("line_no").collect()] == names
    assert rejects.count() == 0
