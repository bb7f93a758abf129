"""The calibration map against pooling one violation after the other."""

from __future__ import annotations

import random
from collections import defaultdict

from fraudspark.operators.calibration import calibrate, fit_calibration


def pooled(rows: list[tuple]) -> dict[float, float]:
    """The closest never-decreasing probability of each score."""
    by_score = defaultdict(list)
    for score, label in rows:
        by_score[score].append(label)
    blocks: list[list] = []
    for score in sorted(by_score):
        blocks.append([sum(by_score[score]), len(by_score[score]), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {score: cases / n for cases, n, scores in blocks for score in scores}


def test_map_is_the_closest_that_never_decreases(spark):
    rng = random.Random(9)
    rows = [(s, int(rng.random() < s * s)) for s in (round(rng.random(), 2) for _ in range(3_000))]
    df = spark.createDataFrame([*rows, (None, 1), (0.5, None)], "score double, is_fraud int")
    model = fit_calibration(df.repartition(6))
    asked = spark.createDataFrame([(s / 400,) for s in range(-40, 480)] + [(None,)], "score double")
    found = {r["score"]: r["probability"] for r in calibrate(asked, model).collect()}
    assert found.pop(None) is None
    expected = pooled(rows)
    assert all(abs(found[s] - p) < 1e-12 for s, p in expected.items() if s in found)
    in_order = [found[s] for s in sorted(found)]
    assert in_order == sorted(in_order)
    assert found[-0.1] == found[0.0] and 0 <= in_order[0] and in_order[-1] <= 1
