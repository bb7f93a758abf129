"""The neighbour search against exact distances, on random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudspark.llm import neighbours
from fraudspark.llm.neighbours import collisions_needed, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    far = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i)
                 for i, v in vectors.items() if i != query and len(v) == len(vectors[query]))
    return [(i, d) for d, i in far[:k]]


def search(spark, rows: list[tuple], k: int, **settings) -> dict[int, list[tuple[int, float]]]:
    found: dict[int, list] = {}
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k, **settings) \
            .orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_most_neighbours_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_BLOCK", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((8, 24))
    vectors = {i: np.float32(centres[i % 8] + rng.standard_normal(24)).astype(float)
               for i in range(2_000)}
    found = search(spark, [(i, v.tolist(), None) for i, v in vectors.items()], 10)
    assert sorted(found) == list(range(0, 2_000, 20))
    hits = sum(len(set(exact(vectors, q, 10)) & set(near)) for q, near in found.items())
    assert hits >= 0.95 * 10 * len(found)


def test_odd_vectors_and_copies(spark):
    """A third of the rows are copies of one vector; others can't be compared."""
    rng = np.random.default_rng(6)
    vectors = {i: np.ones(4) if i % 3 == 0 else np.float32(rng.standard_normal(4)).astype(float)
               for i in range(90)}
    vectors |= {200: np.array([1.0, 2.0]), 201: np.array([1.0, 4.0])}
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    odd = [(100, None, None), (120, [], None), (140, [0.0] * 4, None),
           (101, [1.0, None, 1.0], None), (160, [math.nan, 1.0], None), (102, [math.inf, 1.0], None),
           (None, [1.0] * 4, None)]
    found = search(spark, rows + odd + rows[:30], 5)
    assert sorted(found) == [0, 20, 40, 60, 80, 200]
    assert found[0] == [(3, 0.0), (6, 0.0), (9, 0.0), (12, 0.0), (15, 0.0)]
    assert found[200] == [(201, 2.0)]
    hits = sum(len(set(exact(vectors, q, 5)) & set(near)) for q, near in found.items())
    assert hits >= 24


def test_few_and_no_vectors(spark):
    found = search(spark, [(0, [1.0, 1.0], None), (1, [1.0, 3.0], None), (2, [4.0, 1.0], None)], 10)
    assert found == {0: [(1, 2.0), (2, 3.0)]}
    assert search(spark, [(0, [1.0], None)], 10) == {}
    assert search(spark, [], 10) == {}


@pytest.mark.parametrize("recall", [0.5, 0.98])
def test_threshold_lets_the_wanted_share_pass(recall):
    needed = collisions_needed(48, 2.0, recall)
    inside = np.abs(np.random.default_rng(7).standard_normal((20_000, 48))) <= 1
    hits = inside.sum(1)
    assert (hits >= needed).mean() >= recall - 0.01 > (hits >= needed + 1).mean() - 0.02
