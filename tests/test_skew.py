"""Hot keys: one key holding a third of all rows.

Bucket and piece sizes are shrunk so that small made-up inputs take the same
multi-bucket, multi-piece paths that large inputs take; results must equal a
brute-force computation.
"""

from __future__ import annotations

import random

import pytest

from fraudspark.operators import ordering, sampling, spend


@pytest.fixture()
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 7)
    monkeypatch.setattr(ordering, "EXPAND_CHUNK", 4)


def _hot_rows(n=300, seed=11):
    # Made-up payments: key 500 is repeated for a third of all rows.
    rnd = random.Random(seed)
    rows = [(k, rnd.choice(["a", "b", "B", "b "]), float(rnd.randint(1, 90)), rnd.random() < 0.1)
            for k in rnd.sample(range(1000), n)]
    rows = [r for r in rows if r[0] != 500]
    rows += [(500, "a", 42.0, False)] * (len(rows) // 2)
    rnd.shuffle(rows)
    return rows


def test_first_n_with_hot_key(spark, tiny_buckets):
    rows = _hot_rows()
    df = spark.createDataFrame([r[:3] for r in rows], "txn_id long, category string, amt double")
    for n in (5, 150, 320):
        got = sorted(tuple(r) for r in ordering.first_n(df, n).collect())
        assert got == sorted(r[:3] for r in rows)[:n]


def test_split_with_hot_key(spark, tiny_buckets):
    rows = _hot_rows()
    df = spark.createDataFrame([(r[0], int(r[3])) for r in rows], "txn_id long, is_fraud int")
    got = sampling.stratified_split(df).collect()
    assert sorted((r.txn_id, r.is_fraud) for r in got) == sorted((r[0], int(r[3])) for r in rows)
    for label in (0, 1):
        n = sum(1 for r in rows if int(r[3]) == label)
        assert sum(1 for r in got if r.is_fraud == label and r.subset == "validation") == \
            int(n * 0.2 + 0.5)


def test_batch_ratio_with_hot_key(spark, tiny_buckets):
    rows = _hot_rows()
    df = spark.createDataFrame([r[:3] for r in rows], "txn_id long, category string, amt double")
    batch_rows = 37
    ordered = sorted(r[:3] for r in rows)
    expected = []
    for i, (k, cat, amt) in enumerate(ordered):
        block = i // batch_rows
        same = [a for j, (_, c, a) in enumerate(ordered) if j // batch_rows == block and c == cat]
        expected.append((k, block, round(amt / (sum(same) / len(same)), 6)))
    got = sorted((r.txn_id, r.batch_no, round(r.atm_to_cat_avg_ratio, 6))
                 for r in spend.spend_ratio_by_batch(df, batch_rows).collect())
    assert got == sorted(expected)


def test_within_input_ratio_with_hot_category(spark):
    rows = _hot_rows()
    df = spark.createDataFrame([r[:3] for r in rows], "txn_id long, category string, amt double")
    means = {}
    for _, cat, amt in (r[:3] for r in rows):
        means.setdefault(cat, []).append(amt)
    got = sorted((r.txn_id, round(r.atm_to_cat_avg_ratio, 6))
                 for r in spend.spend_ratio_within_input(df).collect())
    expected = sorted((k, round(a / (sum(means[c]) / len(means[c])), 6)) for k, c, a, _ in rows)
    assert got == expected


def test_ranking_keeps_null_groups(spark, tiny_buckets):
    # Made-up scores where one group's name is NULL.
    from fraudspark.operators import metrics
    rows = [(g, s / 10, y) for g in ("a", None) for s, y in ((9, 1), (8, 0), (7, 1), (2, 0), (1, 0))]
    df = spark.createDataFrame(rows, "model string, score double, is_fraud int")
    got = {r.model: (r.positives, r.negatives, r.roc_auc)
           for r in metrics.roc_auc(df, ["model"]).collect()}
    assert got == {"a": (2, 3, pytest.approx(5 / 6)), None: (2, 3, pytest.approx(5 / 6))}
