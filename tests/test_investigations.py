"""Impossible trips, purchase points and hotspots against SQL and plain loops."""

from __future__ import annotations

import math
import random

import pytest

from fraudspark.operators.asof import last_before
from fraudspark.operators.card_trails import (COMMON_PURCHASE_POINTS_SQL, IMPOSSIBLE_TRAVEL_SQL,
                                              impossible_travel)
from fraudspark.operators.hotspots import FRAUD_HOTSPOTS_BY_PLACE_SQL, fraud_hotspots_by_place
from fraudspark.plans import investigations
from support import duck, rows_of, sql_rows


@pytest.mark.parametrize("job, sql", [
    (investigations.impossible_travel, IMPOSSIBLE_TRAVEL_SQL),
    (investigations.common_purchase_points, COMMON_PURCHASE_POINTS_SQL),
    (investigations.fraud_hotspots_by_place, FRAUD_HOTSPOTS_BY_PLACE_SQL)])
def test_jobs_agree_with_sql_on_odd_rows(spark, odd, job, sql):
    assert rows_of(job(spark, odd)) == sql_rows(duck(odd), sql)


def test_last_value_is_found_across_periods(spark):
    """Values are sparse, so many periods hold none; NULL is a key of its own."""
    rng = random.Random(4)
    rows = [(rng.choice(["busy", "busy", "quiet", None]), rng.randrange(400), i,
             i if rng.random() < 0.1 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "card string, time long, id long, seen long").repartition(4)
    found = last_before(df, "card", "time", "seen", "last", ties=["id"], period=7)
    expected, last = set(), {}
    for card, time, i, seen in sorted(rows, key=lambda r: r[1:3]):
        expected.add((card, time, i, seen, last.get(card)))
        last[card] = last.get(card) if seen is None else seen
    assert {tuple(r) for r in found.collect()} == expected


def test_travel_ties_and_missing_positions(spark):
    schema = "txn_id long, cc_num long, unix_time long, merch_lat double, merch_lon double"
    train = spark.createDataFrame([(5, 1, 100, 0.0, 0.0), (5, 1, 100, 0.0, 0.0),
                                   (6, 1, 150, None, 0.0), (7, 1, 160, 95.0, 0.0)], schema)
    test = spark.createDataFrame([(2, 1, 100, 0.0, 180.0), (3, 1, 100 + 72_000, 0.0, 0.0)], schema)
    found = {r["txn_id"]: r for r in impossible_travel({"train": train, "test": test}).collect()}
    assert sorted(found) == [2, 3] and found[2]["previous_txn_id"] == 5
    assert found[2]["seconds"] == 0 and found[3]["seconds"] == 72_000
    assert math.isclose(found[2]["km"], math.pi * 6_371) and found[2]["speed_kmh"] > 7e7


def near(a: tuple, b: tuple) -> bool:
    (lat1, lon1), (lat2, lon2) = [[math.radians(v) for v in p[2:]] for p in (a, b)]
    half = math.sin((lat2 - lat1) / 2) ** 2 \
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371 * math.asin(min(1, math.sqrt(half))) <= 25


def clusters(rows: list[tuple]) -> set[tuple]:
    cases = [r for r in rows if r[1] == 1]
    dense = [c for c in cases if sum(near(c, o) for o in cases) >= 3]
    found, left = set(), set(dense)
    while left:
        group, queue = set(), [left.pop()]
        while queue:
            at = queue.pop()
            group.add(at)
            more = {o for o in left if near(at, o)}
            left -= more
            queue += more
        members = [r for r in rows if any(near(r, c) for c in group)]
        n = sum(r[1] for r in members)
        found.add((min(c[0] for c in group), n, len(members), n / len(members)))
    return found


def test_hotspots_across_the_meridian_and_at_a_pole(spark):
    """Places are dense enough for partly near cells, and some straddle a cell or the meridian."""
    rng = random.Random(8)
    rows = []
    for lat, lon, spread, n in [(10, 179.9, 0.35, 300), (89.9, 0, 0.2, 60), (45, 7, 0.02, 200),
                                (45.3, 7, 0.1, 40), (-30, -60, 2, 200)]:
        for _ in range(n):
            at = lon + rng.uniform(-spread, spread) * (100 if lat > 80 else 1)
            up = min(90.0, lat + rng.uniform(-1, 1) * spread)
            rows.append((len(rows), int(rng.random() < 0.4), up,
                         (at + 180) % 360 - 180))
    df = spark.createDataFrame(rows, "txn_id long, is_fraud int, merch_lat double, merch_lon double")
    assert {tuple(r) for r in fraud_hotspots_by_place(df).collect()} == clusters(rows)
