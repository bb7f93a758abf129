"""Metric intervals against draws of whole payments."""

from __future__ import annotations

import numpy as np

from fraudspark.operators.intervals import METRICS, confidence_intervals


def metrics_of(labels: np.ndarray, scores: np.ndarray) -> list[float]:
    flagged, cases = scores > 0.5, labels == 1
    hits = (flagged & cases).sum()
    f1 = 2 * hits / max(1, flagged.sum() + cases.sum())
    pairs = scores[cases][:, None] - scores[~cases][None]
    auc = ((pairs > 0) + (pairs == 0) / 2).mean()
    return [(flagged == cases).mean(), hits / max(1, flagged.sum()), hits / max(1, cases.sum()),
            f1, auc, (f1 + auc) / 2]


def test_bounds_enclose_the_middle_of_redrawn_metrics(spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(600) < 0.15).astype(int)
    scores = np.round(np.clip(0.35 * labels + rng.normal(0.3, 0.2, 600), 0, 1), 2)
    rows = [("ties", int(y), float(s), int(s > 0.5)) for y, s in zip(labels, scores)]
    rows += [("one label", 0, 0.1, 0), ("one label", 0, 0.9, 1)]
    scored = spark.createDataFrame(rows, "model string, is_fraud int, score double, prediction int")
    found = {(r["model"], r["metric"]): tuple(r)[2:]
             for r in confidence_intervals(scored.repartition(5), "model").collect()}

    picks = rng.integers(0, 600, (2_000, 600))
    drawn = np.array([metrics_of(labels[p], scores[p]) for p in picks])
    for i, (metric, exact) in enumerate(zip(METRICS, metrics_of(labels, scores))):
        estimate, lower, upper = found["ties", metric]
        assert abs(estimate - exact) < 1e-12
        assert 0.005 <= (drawn[:, i] <= lower).mean() <= 0.05
        assert 0.95 <= (drawn[:, i] <= upper).mean() <= 0.995
    assert found["one label", "ROC-AUC"] == found["one label", "Combo_Score"] == (None,) * 3
    assert found["one label", "Accuracy"][0] == 0.5

    again = confidence_intervals(scored.repartition(2).orderBy("score"), "model").collect()
    assert {(r["model"], r["metric"]): tuple(r)[2:] for r in again} == found
    assert confidence_intervals(scored.limit(0), "model").count() == 0
