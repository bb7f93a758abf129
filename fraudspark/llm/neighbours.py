"""Nearest neighbours of vectors, found by counting collisions.

Each vector is projected onto random directions, and every projection is kept
as a sorted array.  Around a query's own projections stand windows, which grow
step by step (a virtual rehashing: no table is built again).  The closer a
vector, the more of the windows it falls into; only vectors in enough of them
are compared exactly.  How many are enough follows from the share of neighbours
to be found, whatever the data look like.

Vectors are dealt out in blocks, each with sorted arrays of its own, and the
queries visit every block.  The nearest of a bounded sample tell how far a
query has to look at most, so no block looks further on its own account.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudspark.llm.columns import col, read
from fraudspark.session import materialize

#: Random directions, and the width of a window for neighbours at distance 1.
PROJECTIONS, WIDTH = 48, 2.0
#: Share of the vectors within the looked-for distance that must be compared.
RECALL = 0.98
#: Growth of the windows from one step to the next, and steps up to the bound.
GROWTH, STEPS = 1.15, 2
#: Vectors whose distances bound how far queries look.
SAMPLE = 1_000
#: Most vectors of a block, and most queries that visit it together.
BLOCK_VECTORS, BLOCK_QUERIES = 65_536, 8_192
#: A table is cut into up to so many blocks of fewer vectors, to use more tasks.
BLOCKS, LEAST_BLOCK = 12, 1_024


def collisions_needed(projections: int, width: float, recall: float) -> int:
    """The most windows that a vector at exactly the looked-for distance falls
    into with probability ``recall``.

    A projection of two vectors at distance r differs by r times a standard
    normal number, so each window of ``width`` times r holds it independently."""
    p = math.erf(width / 2 / math.sqrt(2))
    missed = 0.0
    for hits in range(projections + 1):
        missed += math.comb(projections, hits) * p ** hits * (1 - p) ** (projections - hits)
        if missed > 1 - recall:
            return hits
    return projections


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    apart = vectors - query
    return np.sqrt((apart * apart).sum(1))


class Block:
    """Vectors with a sorted array for each projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.ids, self.vectors, self.directions = ids, vectors, directions
        projected = (vectors @ directions).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def _windows(self, queries: np.ndarray, radii: np.ndarray, width: float) -> np.ndarray:
        """Start and end of each query's window, by projection and radius."""
        centres = queries @ self.directions
        # Equal vectors may project a rounding error apart.
        slack = 1e-9 * (1 + np.abs(centres).max(1, initial=0))
        half = radii * width / 2 + slack[:, None]
        ends = np.empty((2, len(queries), len(self.sorted), radii.shape[1]), np.int64)
        for i, values in enumerate(self.sorted):
            ends[0, :, i] = np.searchsorted(values, centres[:, i, None] - half, "left")
            ends[1, :, i] = np.searchsorted(values, centres[:, i, None] + half, "right")
        return ends

    def search(self, own: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int,
               width: float, needed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its place, and the rows and distances of its ``k`` nearest.

        Windows grow until ``k`` vectors lie within the radius reached, or to
        the query's bound if at least ``k`` have been compared by then."""
        radii = bounds[:, None] * GROWTH ** np.arange(1 - STEPS, 1)
        starts, ends = self._windows(queries, np.where(np.isfinite(radii), radii, 0), width)
        for i, query in enumerate(queries):
            hits = np.zeros(len(self.ids), np.int64)
            rows, far = np.zeros(0, np.int64), np.zeros(0)
            left = right = starts[i, :, 0]
            for step, radius in enumerate(radii[i]):
                if not np.isfinite(radius):
                    break
                more = [part for order, a, b, c, d in zip(
                            self.order, starts[i, :, step], left, right, ends[i, :, step])
                        for part in (order[a:b], order[c:d])]
                left, right = starts[i, :, step], ends[i, :, step]
                before = hits
                hits = hits + np.bincount(np.concatenate(more), minlength=len(hits))
                new = np.flatnonzero((hits >= needed) & (before < needed)
                                     & (self.ids != own[i]))
                rows = np.append(rows, new)
                far = np.append(far, distances(self.vectors[new], query))
                if np.count_nonzero(far <= radius) >= k:
                    break
            if len(rows) < k:  # the windows would have to grow over the whole block
                rows = np.flatnonzero(self.ids != own[i])
                far = distances(self.vectors[rows], query)
            nearest = np.lexsort((self.ids[rows], far))[:k]
            yield i, rows[nearest], far[nearest]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _with_bounds(queries: DataFrame, sample: dict[int, tuple[np.ndarray, np.ndarray]],
                 k: int) -> DataFrame:
    """Add the distance within which a query has ``k`` neighbours for certain."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, vector in zip(batch.column("id").to_pylist(),
                                   batch.column("vector").to_pylist()):
                ids, vectors = sample.get(len(vector), (np.zeros(0, int), np.zeros((0, 1))))
                far = np.sort(distances(vectors[ids != own], np.array(vector))) \
                    if len(ids) else vectors
                found.append(float(far[k - 1]) if len(far) >= k else math.inf)
            yield batch.append_column("bound", pa.array(found, pa.float64()))

    return queries.mapInArrow(bound, "id long, vector array<double>, bound double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of each vector for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance; ties go to the smaller id.  Queries with fewer than
    ``k`` others get them all.  Left out are rows without an id and vectors
    that are NULL, empty, all zeros or hold a NULL or non-finite component.
    Vectors are compared with those of the same length.  Rows that repeat an id
    count once, with the smallest of their vectors.
    """
    vector = F.transform(col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(col(id_col).cast("long").alias("id"), vector.alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = materialize(rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
                       .groupBy("id").agg(F.min("vector").alias("vector"),
                                          F.max("asks").alias("asks")), "vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = max(1, math.ceil(total / BLOCK_VECTORS), min(BLOCKS, total // LEAST_BLOCK))
    parts = max(1, math.ceil(asked / BLOCK_QUERIES))

    # Twice as many by hash as wanted, so that few travel to the driver.
    chosen = F.pmod(F.xxhash64("id"), F.lit(max(1, total // (2 * SAMPLE)))) == 0
    by_length: dict[int, list] = {}
    for row in rows.where(chosen).orderBy(F.xxhash64("id", F.lit(1))).limit(SAMPLE).collect():
        by_length.setdefault(len(row["vector"]), []).append(row)
    sample = {length: (np.array([r["id"] for r in of]), np.array([r["vector"] for r in of]))
              for length, of in by_length.items()}

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    placed = rows.select(
        F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
        every(parts).alias("part"), "id", "vector")
    asking = _with_bounds(rows.where("asks").select("id", "vector"), sample, k).select(
        F.size("vector").alias("length"), every(blocks).alias("block"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), "id", "vector", "bound")
    needed = collisions_needed(PROJECTIONS, WIDTH, recall)

    def search(found: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(found) and len(queries):
            own, asked = queries["id"].to_numpy(), _matrix(queries["vector"])
            directions = np.random.default_rng(17).standard_normal((asked.shape[1], PROJECTIONS))
            block = Block(found["id"].to_numpy(), _matrix(found["vector"]), directions)
            for i, near, far in block.search(own, asked, queries["bound"].to_numpy(), k, WIDTH,
                                             needed):
                for column, values in zip(out, (np.full(len(near), own[i]), block.ids[near], far)):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], ["query_id", "vec_id", "score"])

    keys = ["length", "block", "part"]
    near = placed.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of each hundredth embedding."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
