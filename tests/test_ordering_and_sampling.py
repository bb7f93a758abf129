"""Exact global positions, first-n cuts and the stratified split."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fraudspark.operators import ordering, sampling
from fraudspark.plans import features


def _made_up_keys(spark, n=400, seed=7):
    # Made-up keys with copies: some keys repeat up to 5 times.
    rnd = random.Random(seed)
    rows = []
    for key in rnd.sample(range(10_000), n):
        rows += [(key, key % 3)] * rnd.choice([1, 1, 1, 2, 5])
    rnd.shuffle(rows)
    return rows


def test_running_before_matches_brute_force_across_buckets(spark):
    rows = _made_up_keys(spark)
    df = spark.createDataFrame(rows, "k long, g long").repartition(7)
    distinct = ordering.collapse_copies(df, ["g", "k"])
    # A tiny bucket size forces the multi-bucket path.
    got = {(r.g, r.k): r.before for r in
           ordering.running_before(distinct, ["k"], "copies", partition=["g"],
                                   rows_per_bucket=13).collect()}
    counts = {}
    for k, g in rows:
        counts[(g, k)] = counts.get((g, k), 0) + 1
    for (g, k), before in got.items():
        assert before == sum(c for (g2, k2), c in counts.items() if g2 == g and k2 < k)


def test_first_n_cuts_exactly_through_copies(spark):
    rows = _made_up_keys(spark)
    df = spark.createDataFrame(rows, "k long, g long")
    for n in (0, 1, 37, len(rows), len(rows) + 5):
        got = sorted(tuple(r) for r in ordering.first_n(df, n, key="k").collect())
        assert got == sorted(rows)[:n]


def test_expand_copies_spreads_large_counts(spark):
    df = spark.createDataFrame([(1, 7), (2, 0), (3, 1), (4, None)], "k long, c long")
    got = sorted(r.k for r in ordering.expand_copies(df, "c", chunk=3).collect())
    assert got == [1] * 7 + [3]


def test_split_sizes_are_exact_and_repeatable(spark):
    # Made-up labelled rows with copies and a few unlabelled ones.
    rows = [(k, 1 if k % 17 == 0 else 0) for k in range(1000)] + [(5, 0)] * 4 + [(2000, None)]
    df = spark.createDataFrame(rows, "txn_id long, is_fraud int")
    split = sampling.stratified_split(df)
    got = split.collect()
    assert len(got) == len(rows) - 1
    for label in (0, 1):
        n = sum(1 for r in rows if r[1] == label)
        valid = sum(1 for r in got if r.is_fraud == label and r.subset == "validation")
        assert valid == int(n * 0.2 + 0.5)
    again = sampling.stratified_split(df.repartition(5).orderBy(F.rand(3)))
    assert sorted(map(tuple, got)) == sorted(map(tuple, again.collect()))
    other_seed = sampling.stratified_split(df, seed=7)
    assert sorted(map(tuple, got)) != sorted(map(tuple, other_seed.collect()))


def test_split_ranks_only_rows_at_the_cut(spark, monkeypatch):
    ranked = []

    def collapse(df, *args, **settings):
        ranked.append(df.count())
        return ordering.collapse_copies(df, *args, **settings)

    monkeypatch.setattr(sampling, "collapse_copies", collapse)
    rows = spark.range(100_000).selectExpr("id AS txn_id", "CAST(id % 50 = 0 AS int) AS is_fraud")
    split = sampling.stratified_split(rows)
    assert split.where("subset = 'validation'").count() == 20_000
    assert 0 < sum(ranked) < 100


def test_split_of_training_table(spark, odd):
    split = features.stratified_validation_split(spark, odd)
    counts = {(r.is_fraud, r.subset): r["count"] for r in
              split.groupBy("is_fraud", "subset").count().collect()}
    labelled = spark.read.parquet(f"{odd}/card_txn_train.parquet").where("is_fraud IS NOT NULL")
    for r in labelled.groupBy("is_fraud").count().collect():
        assert counts[(r.is_fraud, "validation")] == int(r["count"] * 0.2 + 0.5)
        assert counts[(r.is_fraud, "validation")] + counts[(r.is_fraud, "fit")] == r["count"]


def test_first_n_transactions_job(spark, odd):
    got = features.first_n_transactions(spark, odd, n=500).collect()
    table = spark.read.parquet(f"{odd}/card_txn_train.parquet")
    cols = ["txn_id", "trans_date_trans_time", "category", "amt", "dob", "is_fraud"]
    expected = sorted((tuple(r) for r in table.select(*cols).collect()), key=lambda r: r[0])[:500]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
