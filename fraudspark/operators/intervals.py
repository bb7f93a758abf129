"""How certain classification metrics are, by drawing the payments anew.

Every draw gives each payment a Poisson number of copies.  That needs no second
pass and no joint draw: all draws are made in one pass over the counts per
score, each from a seed of its own score.  ROC-AUC needs the scores in order,
so they are dealt out by ranges; a range reports its sums for each draw, and
these are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudspark.operators.metrics import THRESHOLD, leaderboard, rates

METRICS = ["Accuracy", "Precision", "Recall", "F1-Score", "ROC-AUC", "Combo_Score"]
DRAWS = 1_000
SEED = 42

_SUMS = ["TN", "FP", "FN", "TP", "credit2"]
_DRAWN = pa.schema([("name", pa.string()), ("range", pa.int32()), ("draw", pa.int32()),
                    *[(c, pa.int64()) for c in _SUMS]])


def _draw(draws: int, seed: int):
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of one range of scores, which come in ascending order by name."""
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, score, place, pos, neg in zip(*[c.to_pylist() for c in batch.columns]):
                rng = np.random.default_rng([seed, place & (2 ** 64 - 1)])
                cases, others = rng.poisson(pos, draws), rng.poisson(neg, draws)
                of = sums.setdefault(name, np.zeros((5, draws), np.int64))
                # Twice the pairs in order: ties count half.
                of[4] += cases * (2 * (of[0] + of[1]) + others)
                of[int(score > THRESHOLD)] += others
                of[2 + int(score > THRESHOLD)] += cases
        place = TaskContext.get().partitionId()
        for name, of in sums.items():
            yield pa.record_batch([pa.array([name] * draws, pa.string()),
                                   pa.array(np.full(draws, place, np.int32)),
                                   pa.array(np.arange(draws, dtype=np.int32)), *map(pa.array, of)],
                                  schema=_DRAWN)

    return draw


def drawn_metrics(scored: DataFrame, by: str, draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """The six metrics of each of ``draws`` draws, for each value of ``by``."""
    counts = scored.groupBy(F.col(by).alias("name"), "score").agg(
        F.count_if(F.col("is_fraud") == 1).alias("pos"),
        F.count_if(F.col("is_fraud") == 0).alias("neg"))
    ranged = counts.select("name", "score", F.xxhash64("name", "score").alias("place"), "pos",
                           "neg").repartitionByRange("name", "score") \
        .sortWithinPartitions("name", "score")
    parts = ranged.mapInArrow(_draw(draws, seed), "name string, range int, draw int, "
                              + ", ".join(f"{c} long" for c in _SUMS))

    def exact(column: Column) -> Column:
        return column.cast("decimal(38,0)")

    below = Window.partitionBy("name", "draw").orderBy("range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("TN") + F.col("FP")).over(below), F.lit(0))
    # Every case of a range beats all negatives of earlier ranges.
    credit = exact(F.col("credit2")) + exact(F.col("TP") + F.col("FN")) * exact(2 * before)
    totals = parts.withColumn("credit2", credit).groupBy("name", "draw").agg(
        *[F.sum(c).alias(c) for c in _SUMS])
    pairs2 = exact(2 * (F.col("TP") + F.col("FN"))) * exact(F.col("TN") + F.col("FP"))
    auc = F.when(pairs2 > 0, F.col("credit2").cast("double") / pairs2.cast("double"))
    return rates(totals).withColumn("ROC-AUC", auc).select(
        "name", "draw", *METRICS[:5], ((F.col("F1-Score") + F.col("ROC-AUC")) / 2)
        .alias("Combo_Score"))


def confidence_intervals(scored: DataFrame, by: str = "model_name", share: float = 0.95,
                         draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """``estimate``, ``lower`` and ``upper`` of each metric for each value of ``by``.

    ``scored`` has labels, scores and predictions.  The bounds enclose the
    middle ``share`` of what the metric takes over the draws; draws without a
    value are ignored.  A seed gives the same rows for any order or partitioning.
    """
    def long(board: DataFrame, name: str, value: str) -> DataFrame:
        return board.select(F.col(name).alias("name"), F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").alias(value)) for m in METRICS])))

    ends = [(1 - share) / 2, (1 + share) / 2]
    bounds = long(drawn_metrics(scored, by, draws, seed), "name", "value") \
        .groupBy("name", "metric").agg(F.percentile("value", F.array(*map(F.lit, ends))).alias("b"))
    return long(leaderboard(scored, [by]), by, "estimate").join(bounds, ["name", "metric"]).select(
        F.col("name").alias(by), "metric", "estimate", F.col("b")[0].alias("lower"),
        F.col("b")[1].alias("upper"))
