"""Fraud reports against their DuckDB SQL, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest
from support import duck, rows_of, sql_rows

from fraudspark.operators import reports as ops
from fraudspark.plans import reports

CASES = [
    (reports.class_balance, ops.CLASS_BALANCE_SQL),
    (reports.fraud_by_category, ops.FRAUD_BY_CATEGORY_SQL),
    (reports.fraud_by_hour, ops.FRAUD_BY_HOUR_SQL),
    (reports.fraud_by_age_group, ops.FRAUD_BY_AGE_GROUP_SQL),
    (reports.fraud_by_day_type, ops.FRAUD_BY_DAY_TYPE_SQL),
    (reports.fraud_hotspots_by_state, ops.FRAUD_HOTSPOTS_BY_STATE_SQL),
    (reports.fraud_eda_report, ops.FRAUD_EDA_REPORT_SQL),
    (reports.fraud_rate_by_category, ops.FRAUD_RATE_BY_CATEGORY_SQL),
    (reports.top_fraud_merchants, ops.TOP_FRAUD_MERCHANTS_SQL),
    (reports.amount_profile_by_class, ops.AMOUNT_PROFILE_BY_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert rows_of(job(spark, path)) == sql_rows(duck(path), sql)


def test_ordered_reports_keep_their_order(spark, sf001):
    con = duck(sf001)
    got = [tuple(r) for r in reports.fraud_by_category(spark, sf001).collect()]
    assert got == [tuple(r) for r in con.execute(ops.FRAUD_BY_CATEGORY_SQL).fetchall()]
    ranks = [r.rank for r in reports.fraud_hotspots_by_state(spark, sf001).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_class_balance_shares(spark):
    # Made-up labels: 1 fraud, 2 legitimate, 1 unlabelled.
    df = spark.createDataFrame([(1,), (0,), (0,), (None,)], "is_fraud int")
    got = {r.is_fraud: (r.Total, r.Percent) for r in ops.class_balance(df).collect()}
    assert got == {1: (1, 25.0), 0: (2, 50.0), None: (1, 25.0)}
    # 1 of 3 rows: 33.333... rounds to 33.33; 2 of 3: 66.666... rounds up.
    df3 = spark.createDataFrame([(1,), (0,), (0,)], "is_fraud int")
    got3 = {r.is_fraud: r.Percent for r in ops.class_balance(df3).collect()}
    assert got3 == {1: 33.33, 0: 66.67}
    # Exactly half a hundredth rounds up: 1 of 8 rows is 12.5%.
    df8 = spark.createDataFrame([(1,)] + [(0,)] * 7, "is_fraud int")
    assert {r.is_fraud: r.Percent for r in ops.class_balance(df8).collect()}[1] == 12.5


def test_hotspot_ties_and_nulls(spark):
    # Made-up fraud rows: ties between 'B' and 'A', and a NULL state tied too.
    rows = [("B", 1)] * 2 + [("A", 1)] * 2 + [(None, 1)] * 2 + [("C", 1)] + [("Z", 0)] * 5
    df = spark.createDataFrame(rows, "state string, is_fraud int")
    got = [tuple(r) for r in ops.fraud_hotspots(df, top=3).collect()]
    assert got == [("A", 2, 1), ("B", 2, 2), (None, 2, 3)]
