"""A Merkle manifest of a dataset, with the proof that ties each row to its root.

Every row has a leaf digest.  The leaves of a source form a tree in which three
neighbours become one node, and the tops of all sources form another, up to
one root.  Whoever knows the root can check a received row with the digests
that stand beside its way up, without the other rows.

Trees are worked on in superblocks, aligned runs of leaves that one task
can hold.  First each superblock sends only its top node.  The few top
nodes are treated as leaves again until single ones remain, which gives every
superblock the outer nodes beside its way to the root.  Then leaves and outer
nodes meet by superblock, where one call rebuilds the local subtree, joins the
two parts of each proof and folds the received rows up to a root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudspark.llm.columns import col
from fraudspark.operators.joins import attach_small
from fraudspark.session import materialize

#: Neighbours that become one node.
ARITY = 3
#: Levels of a superblock, which has 19,683 leaves.
LEVELS = 9


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and its text,
    or as ``-`` if NULL, so that no two different rows are written alike."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                          F.lit("-"))

    return F.sha2(F.concat(*[written(v) for v in values]), 256)


def subtree(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of one superblock, level by level, of a tree with ``size`` leaves.

    In a tree of several superblocks each climbs ``height`` levels, also where
    the last one has few leaves."""
    levels = [digests]
    while len(levels[-1]) > 1 or (size > ARITY ** height and len(levels) <= height):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def siblings(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """The digests left and right of a leaf's way up, for each level."""
    for below in levels[:-1]:
        start = place - place % ARITY
        yield "".join(below[start:place]), "".join(below[place + 1:start + ARITY])
        place //= ARITY


def number_nodes(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 in ``order`` within each ``tree``, and the tree's ``size``.

    Rows are dealt out by ranges of the whole order, so a tree with most rows
    is spread over many tasks; each range then starts where those before end."""
    ranges = materialize(nodes.repartitionByRange("tree", *order)
                         .withColumn("range", F.spark_partition_id()), "manifest_ranges")
    tree = Window.partitionBy("tree")
    starts = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("range")) - F.col("n")).alias("start"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    placed = attach_small(ranges.withColumn("within", within), starts, on=["tree", "range"],
                          how="inner")
    return placed.select(*nodes.columns, (F.col("start") + F.col("within")).alias("place"), "size")


def block_tops(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each superblock of ``nodes``, in the same form."""
    block = ARITY ** height

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        size = int(rows["size"].iloc[0])
        node = subtree(list(rows["node"]), size, height)[-1][0]
        return pd.DataFrame({
            "tree": [rows["tree"].iloc[0]], "place": [rows["place"].iloc[0] // block],
            "size": [-(-size // block)], "node": [node]})

    blocks = nodes.select("tree", "place", "size", "node",
                          F.expr(f"place div {block}").alias("block"))
    return materialize(blocks.groupBy("tree", "block").applyInPandas(
        top, "tree string, place long, size long, node string"), "manifest_tops")


def _by_block(nodes: DataFrame, outer: DataFrame, height: int):
    """``nodes`` and the ``outer`` way up of their superblocks, cogrouped."""
    blocks = nodes.withColumn("block", F.expr(f"place div {ARITY ** height}"))
    return blocks.groupBy("tree", "block").cogroup(
        outer.withColumnRenamed("place", "block").groupBy("tree", "block"))


def ways_up(nodes: DataFrame, height: int) -> DataFrame:
    """For each node (``tree``, ``place``) the ``top`` of its tree and the digests
    ``left`` and ``right`` of its way there, level by level."""
    if nodes.where("size > 1").isEmpty():
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", F.col("node").alias("top"), none.alias("left"),
                            none.alias("right"))

    def climb(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = subtree(list(rows["node"]), int(rows["size"].iloc[0]), height)
        above = outer.iloc[0]
        ways = [[*siblings(levels, i), *zip(above["left"], above["right"])]
                for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "top": above["top"],
                             "left": [[side[0] for side in way] for way in ways],
                             "right": [[side[1] for side in way] for way in ways]})

    above = ways_up(block_tops(nodes, height), height)
    return materialize(_by_block(nodes, above, height).applyInPandas(
        climb, "tree string, place long, top string, left array<string>, right array<string>"),
        "manifest_ways")


def merkle_proofs(rows: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                  leaf_col: str = "leaf", received_col: str = "received",
                  proofs: bool = False, height: int = LEVELS) -> DataFrame:
    """The manifest of all rows, and whether each received row belongs to it.

    ``leaf_col`` and ``received_col`` hold the digests of a row as it was
    recorded and as it was received.  Returns the id, ``leaf``, ``subroot``
    (the top of the row's source), ``root``, ``proof_sha256`` (of the digests
    beside its way up), ``folded_root`` (what the received row leads to) and
    ``verified``; with ``proofs`` also those digests, as ``left`` and ``right``
    of each level.  Superblocks are ``height`` levels high, which changes no digest.

    Leaves ascend by id, NULL first, and rows with equal ids by their digest.
    Sources ascend by their bytes; NULL is a source of its own and comes first.
    A repeated row is a leaf each time.  An empty table has no root and no rows.
    """
    leaves = materialize(rows.select(
        # NULL sorts before any text, also before an empty one.
        F.coalesce(F.concat(F.lit("="), col(source_col).cast("string")), F.lit("")).alias("tree"),
        col(id_col).alias("id"), col(leaf_col).alias("node"),
        col(received_col).alias("received")), "manifest_leaves")
    leaves = materialize(number_nodes(leaves, ["id", "node", "received"]), "manifest_placed")

    in_source = ways_up(block_tops(leaves, height), height)
    subroots = in_source.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node"))
    subroots = materialize(number_nodes(subroots, ["source"]), "manifest_subroots")
    to_root = ways_up(subroots, height).select("place", F.col("top").alias("root"),
                                       F.col("left").alias("left_of_source"),
                                       F.col("right").alias("right_of_source"))
    to_root = subroots.select(F.col("source").alias("tree"), "place").join(to_root, "place")
    outer = in_source.join(to_root.drop("place"), "tree").select(
        "tree", "place", F.col("top").alias("subroot"), "root",
        F.concat("left", "left_of_source").alias("left"),
        F.concat("right", "right_of_source").alias("right"))

    def prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("place")
        levels = subtree(list(leaves["node"]), int(leaves["size"].iloc[0]), height)
        above = outer.iloc[0]
        outer_way = list(zip(above["left"], above["right"]))
        found = []
        for i, received in enumerate(leaves["received"]):
            way = [*siblings(levels, i), *outer_way]
            beside = digest("".join([left + right for left, right in way]))
            for left, right in way:
                received = digest(left + received + right)
            found.append((beside, received, *(([side[0] for side in way],
                                               [side[1] for side in way]) if proofs else ())))
        proven = pd.DataFrame(found, columns=["proof_sha256", "folded_root",
                                              *(["left", "right"] if proofs else [])])
        proven.insert(0, "id", leaves["id"].array)
        proven.insert(1, "leaf", leaves["node"].array)
        proven.insert(2, "subroot", above["subroot"])
        proven.insert(3, "root", above["root"])
        return proven

    # As text, since pandas would turn numbers beside a NULL into floats.
    named = leaves.withColumn("id", F.col("id").cast("string"))
    proven = _by_block(named, outer, height).applyInPandas(
        prove, "id string, leaf string, subroot string, root string, proof_sha256 string, "
        "folded_root string" + ", left array<string>, right array<string>" * proofs)
    return proven.select(F.col("id").cast(leaves.schema["id"].dataType).alias(id_col),
                         *proven.columns[1:],
                         (F.col("folded_root") == F.col("root")).alias("verified"))
