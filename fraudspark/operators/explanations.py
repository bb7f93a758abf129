"""How much each feature raised or lowered a forest's fraud score.

A feature's contribution is its Shapley value: the change in the expected score
when the feature becomes known, averaged over all orders in which the features
can become known.  With some features known, a tree follows its splits on those
and, at other splits, averages both branches, weighted by the training rows
that took each.

One leaf adds its value times one factor for each feature on its path: whether
the payment meets the splits on a known feature, or the share of training rows
that did on an unknown one.  The average over all orders is then an integral of
a polynomial, which Gauss-Legendre points give exactly, so no order or subset is
ever listed.  Payments that meet the same features of a leaf are worked out once,
and so are those that are alike in all that the model looks at.

The trees go to the tasks along with the function.  Their size depends on the
forest's settings, not on the payments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudspark.operators.models import classifier_of, features_of, place, score_profiles
from fraudspark.session import fresh_path, materialize


@dataclass
class Tree:
    """A fitted tree as arrays over its nodes, parents before children."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray  # -1 at a leaf
    right: np.ndarray
    rows: np.ndarray  # training rows that reached the node
    value: np.ndarray  # their share of fraud


def read_trees(spark: SparkSession, forest) -> list[Tree]:
    """The trees of a fitted binary forest, from its saved form."""
    path = fresh_path(spark, "forest")
    forest.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("threshold"),
        F.col("nodeData.split.numCategories").alias("categories")).toPandas()
    if ((nodes["leftChild"] >= 0) & (nodes["categories"] >= 0)).any():
        raise ValueError("splits on categories cannot be explained; use numeric features")
    trees = []
    for _, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        stats = np.stack(tree["impurityStats"].to_list())
        rows = stats.sum(axis=1)
        trees.append(Tree(
            tree["feature"].to_numpy(),
            np.array([t[0] if len(t) else np.nan for t in tree["threshold"]]),
            tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy(), rows,
            stats[:, 1] / rows))
    return trees


@cache
def _points(features: int) -> tuple[np.ndarray, np.ndarray]:
    """Places between 0 and 1, and their weights, that integrate a leaf's factors exactly."""
    places, weights = np.polynomial.legendre.leggauss(features // 2 + 1)
    return (places + 1) / 2, weights / 2


def _leaf_effects(met: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shapley values in a leaf of value 1, by the features that a payment meets.

    ``met`` has a row for each kind of payment and a column for each feature of
    the path; ``shares`` are the training rows that met the feature's splits.
    """
    known, weights = _points(len(shares))
    factors = met[:, :, None] * known + shares[None, :, None] * (1 - known)
    others = factors.prod(axis=1, keepdims=True) / factors
    return (met - shares) * (others * weights).sum(axis=2)


def tree_contributions(tree: Tree, inputs: np.ndarray) -> np.ndarray:
    """Contribution of each feature (row) to the tree's value for each payment (column)."""
    total = np.zeros(inputs.shape[::-1])
    # Each entry: a node, the share of training rows by feature on the way to
    # it, and for each payment the features whose splits it misses, as bits.
    ahead = [(0, {}, np.zeros(len(inputs), np.int64))]
    while ahead:
        node, shares, missed = ahead.pop()
        if tree.value[node] == 0:  # no fraud in any leaf from here on
            continue
        if tree.left[node] < 0:
            if shares:
                kinds, kind = np.unique(missed, return_inverse=True)
                met = 1.0 - ((kinds[:, None] >> np.arange(len(shares))) & 1)
                effects = tree.value[node] * _leaf_effects(met, np.array(list(shares.values())))
                total[list(shares)] += effects.T[:, kind]
            continue
        feature = int(tree.feature[node])
        right = inputs[:, feature] > tree.threshold[node]
        for child, misses in ((tree.left[node], right), (tree.right[node], ~right)):
            share = shares.get(feature, 1.0) * tree.rows[child] / tree.rows[node]
            below = {**shares, feature: share}
            bit = list(below).index(feature)
            ahead.append((child, below, missed | (misses.astype(np.int64) << bit)))
    return total


def _explainer(trees: Sequence[Tree], kept: T.StructType,
               ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [*kept.names, "contributions"]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            *columns, inputs = batch.columns
            inputs = inputs.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            found = sum(tree_contributions(tree, inputs) for tree in trees) / len(trees)
            ends = np.arange(0, found.size + 1, len(found), dtype=np.int32)
            yield pa.record_batch(
                [*columns, pa.ListArray.from_arrays(ends, pa.array(found.T.ravel()))], names=names)

    return explain


def explain_scores(model: PipelineModel, payments: DataFrame,
                   keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """One row per payment and model feature.

    Returns the ``keep`` columns, ``Feature``, its ``contribution``, the
    payment's ``score`` and ``base``, the expected score with no feature known.
    ``base`` and a payment's contributions add up to its score.
    """
    spark = payments.sparkSession
    trees = read_trees(spark, classifier_of(model))
    placed = materialize(place(model, payments, keep), "placed")
    scored = score_profiles(model, placed).select(
        "_profile", vector_to_array("probability")[1].alias("score"),
        vector_to_array("features").alias("features"))
    kept = T.StructType(scored.schema.fields[:-1])
    explained = placed.join(materialize(scored.mapInArrow(_explainer(trees, kept), T.StructType(
        [*kept.fields, T.StructField("contributions", T.ArrayType(T.DoubleType()))])),
        "contributions"), "_profile")
    names = F.array(*[F.lit(name) for name in features_of(model).featureNames()])
    base = float(np.mean([tree.value[0] for tree in trees]))
    return explained.select(*keep, "score", F.posexplode("contributions").alias("at", "contribution")) \
        .select(*keep, names[F.col("at")].alias("Feature"), "contribution", "score",
                F.lit(base).alias("base"))
