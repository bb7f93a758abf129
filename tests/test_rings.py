"""Ring risk against the solved system of equations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from fraudspark.operators.rings import fraud_ring_risk

SCHEMA = "txn_id long, cc_num long, merchant string, is_fraud int"


def solved(rows: list[tuple]) -> dict[tuple, float]:
    rows = [r for r in set(rows) if r[2] is not None]
    pairs = [(("card", str(r[1])), ("merchant", r[2])) for r in rows]
    at = {party: i for i, party in enumerate(sorted({p for pair in pairs for p in pair}))}
    n = Counter(p for pair in pairs for p in pair)
    cases = Counter(p for pair, r in zip(pairs, rows) for p in pair if r[3] == 1)
    overall = sum(r[3] == 1 for r in rows) / len(rows)
    matrix, own = np.eye(len(at)), np.zeros(len(at))
    for a, b in pairs:
        matrix[at[a], at[b]] -= 0.85 / n[a]
        matrix[at[b], at[a]] -= 0.85 / n[b]
    for party, i in at.items():
        own[i] = 0.15 * cases[party] / n[party] / overall
    risks = np.linalg.solve(matrix, own)
    return {party: risks[i] for party, i in at.items()}


def test_risks_solve_the_equations(spark):
    """Two separate groups, one without any fraud, and a merchant that most cards visit."""
    rng = random.Random(12)
    rows = []
    for i in range(900):
        group = rng.random() < 0.2
        shop = "big" if rng.random() < 0.4 else f"m{rng.randrange(40)}"
        rows.append((i, rng.randrange(60) + 1_000 * group, f"{shop} {group}",
                     None if i % 50 == 0 else int(not group and rng.random() < 0.05)))
    rows += [(5_000, 1, None, 1), *rows[:20]]
    found = {(r["kind"], r["name"]): r["risk"]
             for r in fraud_ring_risk(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = solved(rows)
    assert found.keys() == expected.keys()
    for party, risk in expected.items():
        assert abs(found[party] - risk) <= 1e-4 * risk + 1e-12
        assert (found[party] == 0) == party[1].endswith("True") or party[0] == "card"


def test_no_fraud_no_risk(spark):
    rows = spark.createDataFrame([(1, 1, "a", 0), (2, 1, "b", None)], SCHEMA)
    assert [r["risk"] for r in fraud_ring_risk(rows).collect()] == [None] * 3
    assert fraud_ring_risk(rows.limit(0)).count() == 0
