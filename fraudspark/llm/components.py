"""Connected components of a graph that lives in a table.

Alternates two steps until nothing changes.  Large star: a node's larger
neighbours move to its smallest neighbour.  Small star: its smaller neighbours
do, and so does the node itself.  Components end as stars around their
smallest node after a number of rounds that grows with the logarithm of the
graph.  A node's neighbours are never gathered: each step takes a minimum per
node and joins it back, and a node with very many neighbours is split over
tasks by the skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudspark.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy(F.col("node").alias("of")).agg(F.min("to").alias("least")),
                       "smallest_neighbours")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component.

    ``edges`` has the columns ``node`` and ``to``, in either direction and
    with repeats.  Roots themselves and nodes without edges are left out.
    """
    ordered = edges.where(F.col("node") != F.col("to")).select(
        F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct()
    ordered = materialize(ordered, "component_edges")
    before, now = None, _fingerprint(ordered)
    while now != before:
        least = _smallest(ordered)
        large = materialize(
            ordered.join(least, F.col("to") == F.col("of"), "left")
            .select("node", F.coalesce("least", "to").alias("to")).distinct(), "component_edges")
        small = large.join(_smallest(large), F.col("node") == F.col("of"))
        ordered = materialize(
            small.select("least", F.explode(F.array("node", "to")).alias("node"))
            .where("node <> least").select("node", F.col("least").alias("to")).distinct(),
            "component_edges")
        before, now = now, _fingerprint(ordered)
    return ordered.select("node", F.col("to").alias("root"))
