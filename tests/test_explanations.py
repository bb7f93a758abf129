"""Contributions to a forest's score against plain sums over all subsets of features."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from fraudspark.operators import models
from fraudspark.operators.explanations import explain_scores, read_trees, tree_contributions
from fraudspark.operators.featurizer import fit_features
from fraudspark.sources.tables import holdout_table, train_table


@pytest.fixture(scope="module")
def forest(spark, sf001):
    train = train_table(spark, sf001)
    return models.fit(fit_features(train), models.random_forest(trees=6, max_depth=7), train)


def expected_value(tree, row, known, node=0):
    """The tree's value for a payment of which only some features are known."""
    if tree.left[node] < 0:
        return tree.value[node]
    left, right = tree.left[node], tree.right[node]
    if tree.feature[node] in known:
        below = left if row[tree.feature[node]] <= tree.threshold[node] else right
        return expected_value(tree, row, known, below)
    return sum(tree.rows[child] * expected_value(tree, row, known, child)
               for child in (left, right)) / tree.rows[node]


def plain_shapley(tree, row):
    used = sorted({int(f) for f, left in zip(tree.feature, tree.left) if left >= 0})
    found = np.zeros(len(row))
    for feature in used:
        others = [f for f in used if f != feature]
        for size in range(len(others) + 1):
            weight = factorial(size) * factorial(len(others) - size) / factorial(len(used))
            for known in combinations(others, size):
                found[feature] += weight * (expected_value(tree, row, {*known, feature})
                                            - expected_value(tree, row, set(known)))
    return found


def test_contributions_equal_sums_over_all_subsets(spark, forest):
    rng = np.random.default_rng(4)
    trees = sorted(read_trees(spark, models.classifier_of(forest)),
                   key=lambda t: len(set(t.feature[t.left >= 0])))[:3]
    for tree in trees:
        features = int(tree.feature.max()) + 1
        # Values around the tree's own thresholds, so that payments take many ways.
        inputs = rng.choice(tree.threshold[tree.left >= 0], (12, features)) \
            + rng.choice([-0.01, 0, 0.01], (12, features))
        found = tree_contributions(tree, inputs)
        for row, values in zip(inputs, found.T):
            assert values == pytest.approx(plain_shapley(tree, row), abs=1e-12)


def test_contributions_add_up_to_the_score(spark, sf001, forest):
    payments = holdout_table(spark, sf001).dropDuplicates(["txn_id"])
    found = explain_scores(forest, payments).toPandas()
    names = models.features_of(forest).featureNames()
    assert len(found) == payments.count() * len(names)
    assert set(found["Feature"]) == set(names) and found["base"].nunique() == 1
    sums = found.groupby("txn_id").agg({"contribution": "sum", "score": "first", "base": "first"})
    assert np.allclose(sums["base"] + sums["contribution"], sums["score"], atol=1e-9)
    importance = {r["Feature"]: r["Importance"] for r in models.importances(spark, forest).collect()}
    unused = found[found["Feature"].map(importance) == 0]
    assert (unused["contribution"] == 0).all()


def test_no_payments_have_no_explanations(spark, sf001, forest):
    assert explain_scores(forest, holdout_table(spark, sf001).limit(0)).count() == 0
