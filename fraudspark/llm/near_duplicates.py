"""Near duplicates: all pairs of texts whose word 5-grams overlap by 80%.

MinHash signatures are cut into bands, as many and as long as the wanted
recall needs.  Texts that agree in a band meet in the shuffle on the band's
hash.  What meets, directly or through others, forms a candidate cluster, and
within a cluster pairs are verified on their full n-gram sets.  Each text's
set travels to its cluster once, not once per band, and a cluster too large
for one task is compared block by block.

Copies of a text are one node throughout, so a text that a third of all
documents repeat costs as much as any other.  Pairs are verified and counted
where they are found; a group of many alike texts never becomes rows of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.llm.columns import col, pack_row, read, text_or_empty, unpack_row
from fraudspark.llm.components import connected_components
from fraudspark.llm.words import Words, in_portions, runs
from fraudspark.session import materialize

NGRAM = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly the threshold that must meet in a band.
RECALL = 0.999
ROWS_PER_BAND = 5
#: N-grams of the texts that one task compares with each other.
NGRAMS_PER_TASK = 2_000_000


def bands_for(similarity: float, recall: float, rows: int = ROWS_PER_BAND) -> int:
    """Bands of ``rows`` hashes for pairs of a similarity to meet in one."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def _ngrams(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts, and where each text's begin.

    A text shorter than an n-gram has one, the whole text; an empty one none."""
    words = Words(texts)
    hashes = words.hashes()
    found, valid = runs(hashes, size), words.in_text(size)
    counts = np.diff(words.first)
    for short in range(1, size):
        at = words.first[:-1][counts == short]
        found[at] = runs(hashes, short)[at]
        valid[at] = True
    kept = np.concatenate([[0], np.cumsum(valid)])
    return found[valid], kept[words.first]


def band_hashes(docs: DataFrame, bands: int, rows: int, ngram: int) -> DataFrame:
    """``node`` and ``bands``, a hash per band, of each text with any words."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    mix = rng.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_portions(batch.column(1).to_pylist()):
                grams, starts = _ngrams(texts, ngram)
                some = np.flatnonzero(np.diff(starts))
                if not len(some):
                    continue
                signed = np.zeros((len(some), bands), np.uint64)
                for i, (factor, spread) in enumerate(zip(factors, mix)):
                    least = np.minimum.reduceat(grams * factor, starts[some])
                    band = signed[:, i // rows]
                    band ^= (least ^ (least >> np.uint64(29))) * spread
                signed += np.arange(bands, dtype=np.uint64)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(first + some)),
                     pa.FixedSizeListArray.from_arrays(
                         pa.array(signed.ravel().view(np.int64)), bands).cast(
                         pa.list_(pa.int64()))], names=["node", "bands"])

    return docs.select("node", "text").mapInArrow(sign, "node binary, bands array<long>")


def _links(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which n-gram sets of two lists are similar, as a matrix."""
    sets = left + right
    grams, of_set = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, of_set = grams[order], of_set[order]
    column = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
    shared = np.bincount(column)[column] > 1
    column = np.unique(column[shared], return_inverse=True)[1]
    of_set = of_set[shared]
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(64, (4 << 20) // len(sets))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 if len(column) else 0, width))
    for start, end in zip(cuts, [*cuts[1:], len(column)]):
        holds = np.zeros((len(sets), width), np.float32)
        holds[of_set[start:end], column[start:end] % width] = 1
        common += holds[:len(left)] @ holds[len(left):].T
    sizes = np.array([len(s) for s in sets], np.float32)
    either = sizes[:len(left), None] + sizes[None, len(left):] - common
    return common >= similarity * either - 1e-4


def _join_linked(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first text, left ones counted before right ones, that each left and
    each right text is connected to."""
    left = np.arange(linked.shape[0])
    right = len(left) + np.arange(linked.shape[1])
    nobody = len(left) + len(right)
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], nobody).min(0))
        new_left = np.minimum(left, np.where(linked, new_right[None], nobody).min(1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _verify(similarity: float):
    def verify(key: tuple, members: pa.Table) -> pa.Table:
        """Links of each text within one block of a cluster, or between two."""
        first, second = key[1].as_py(), key[2].as_py()
        clusters: dict[bytes, dict[bytes, tuple[int, int, np.ndarray]]] = {}
        for row in members.select(["cluster", "node", "block", "copies", "ngrams"]).to_batches():
            for cluster, node, *rest, ngrams in zip(*[c.to_pylist() for c in row.columns]):
                clusters.setdefault(cluster, {})[node] = (*rest, np.frombuffer(ngrams, np.uint64))
        found: list[tuple[bytes, int, bytes]] = []
        for texts in clusters.values():
            sides = [[n for n, text in texts.items() if text[0] == block]
                     for block in (first, second)]
            if not all(sides):
                continue
            linked = _links(*[[texts[n][2] for n in side] for side in sides], similarity)
            if first == second:
                np.fill_diagonal(linked, False)
            both = sides[0] + sides[1]
            copies = [np.array([texts[n][1] for n in side], np.int64) for side in sides]
            joined = np.concatenate(_join_linked(linked)).tolist()
            links = np.concatenate([linked @ copies[1], (linked.T @ copies[0]) *
                                    (first != second)]).tolist()
            found += [(node, n, both[to]) for node, n, to in zip(both, links, joined)
                      if n or both[to] != node]
        nodes, links, to = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(nodes, pa.binary()), pa.array(links, pa.int64()),
                         pa.array(to, pa.binary())], names=["node", "links", "to"])

    return verify


def _ngram_sets(ngram: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_portions(batch.column("text").to_pylist()):
                grams, starts = _ngrams(texts, ngram)
                each = [np.unique(grams[a:b]) for a, b in zip(starts, starts[1:])]
                same = batch.slice(first, len(texts))
                yield pa.record_batch(
                    [same.column("node"), same.column("cluster"), same.column("copies"),
                     pa.array([s.tobytes() for s in each], pa.binary()),
                     pa.array([len(s) for s in each], pa.int64())],
                    names=["node", "cluster", "copies", "ngrams", "size"])

    return sets


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY, recall: float = RECALL,
                         ngram: int = NGRAM, ngrams_per_task: int = NGRAMS_PER_TASK) -> DataFrame:
    """Each row's class of near duplicates: ``id``, ``class_id`` and ``n_links``.

    Two texts are linked if their sets of word n-grams have a Jaccard
    similarity of at least ``similarity``.  ``n_links`` counts the other rows
    that a row is linked to, its copies included; ``class_id`` is the smallest
    id that links lead to.  Words are runs of other characters than ASCII
    white space, unchanged.  A text shorter than an n-gram is one n-gram; texts
    without words, NULL included, are linked only to identical ones.  Rows
    with a NULL id are compared like any other.
    """
    nodes = docs.select(col(id_col).alias("id"), text_or_empty(text_col).cast("binary")
                        .alias("text")).withColumn("node", F.unhex(F.md5("text")))
    of_rows = materialize(nodes.select("id", "node"), "text_nodes")
    texts = materialize(of_rows.groupBy("node").agg(F.count(F.lit(1)).alias("copies"),
                                                    F.min("id").alias("first_id")), "texts")
    signed = materialize(band_hashes(nodes, bands_for(similarity, recall), ROWS_PER_BAND, ngram),
                         "band_hashes").select("node", F.explode("bands").alias("band"))
    met = materialize(signed.groupBy("band").agg(F.min("node").alias("to"),
                                                 F.max("node").alias("last"))
                      .where(F.col("to") != F.col("last")).drop("last"), "shared_bands")
    candidates = connected_components(signed.join(met, "band").select("node", "to"))
    clusters = candidates.select("node", F.col("root").alias("cluster")).unionByName(
        candidates.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct())
    clusters = clusters.join(texts, "node")

    # One row of each text brings its n-grams to the text's cluster.
    of_text = clusters.withColumnRenamed("node", "wanted")
    members = materialize(
        nodes.join(of_text, (F.col("node") == F.col("wanted"))
                   & F.col("id").eqNullSafe(F.col("first_id")))
        .select("node", "cluster", "copies", "text")
        .mapInArrow(_ngram_sets(ngram), "node binary, cluster binary, copies long, "
                                        "ngrams binary, size long"), "ngram_sets")
    tasks = (members.agg(F.sum("size")).first()[0] or 0) // ngrams_per_task + 1
    large = members.groupBy("cluster").agg(F.sum("size").alias("total")) \
        .where(F.col("total") > ngrams_per_task) \
        .select("cluster", F.ceil(F.col("total") / ngrams_per_task).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = members.join(large, "cluster", "left") \
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    found = materialize(
        dealt.groupBy(F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("task"),
                      F.least("block", "other").alias("first"),
                      F.greatest("block", "other").alias("second"))
        .applyInArrow(_verify(similarity), "node binary, links long, to binary"), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "to"))
    classes = texts.join(links, "node", "left").join(roots, "node", "left") \
        .select("node", "copies", "links", "first_id", F.coalesce("root", "node").alias("root"))
    classes = materialize(classes, "text_classes")
    smallest = materialize(classes.groupBy("root").agg(F.min("first_id").alias("class_id")),
                           "class_ids")
    named = materialize(classes.join(smallest, "root").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .alias("n_links")), "named_classes")
    return of_rows.join(named, "node").select("id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    Rows are told apart by id and text, so another text with a dropped row's id
    stays, and rows that are equal in both stay or go together.  A NULL id
    counts as the smallest."""
    tag = F.struct(col(id_col).alias("id"), F.unhex(F.md5(text_or_empty(text_col).cast("binary")))
                   .alias("digest"))
    tagged = docs.select(tag.alias("tag"), col(text_col).alias("text"))
    dropped = find_near_duplicates(tagged, "tag", "text").where("id <> class_id").select("id")
    rows = docs.select(pack_row(docs).alias("row"), tag.alias("tag"))
    return rows.join(dropped, F.col("tag") == F.col("id"), "left_anti") \
        .select(*unpack_row("row", docs.columns, {}))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return find_near_duplicates(read(spark, data_dir, "documents")) \
        .withColumnRenamed("id", "doc_id")
