"""Remove passages that repeat across documents, by super-k-mer partitioning.

A window is 13 consecutive words.  A word goes if a window that covers it also
starts in a document with a smaller id.  Comparing all windows directly would
move each word 13 times.  Instead, every window is known by its minimiser, the
five-word run in it with the smallest hash.  Consecutive windows mostly share
theirs and travel together as one packed string.  Equal windows have equal
minimisers, so they meet in the same bucket, where windows are cut out again
and sorted.

Most minimisers occur in one document only, and then none of their windows
repeats.  A first pass therefore finds the minimisers of more than one text
and marks them in a Bloom filter, and only strings with a marked minimiser
travel at all.  The filter has at most ``MOST_FILTER_BITS``; for corpora that
fill it up more strings travel, and the result stays the same.

Copies of a string within one portion of documents, a few megabytes, are
settled on the spot, so a passage that a third of all documents share costs
its bucket one string per portion, not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.llm.columns import col, read, text_or_empty
from fraudspark.llm.words import Words, in_portions, runs, sliding_minimum
from fraudspark.session import fresh_path

WINDOW = 13
#: Words of a minimiser.
SEED = 5
#: Minimisers that one task of the first pass compares, the bits in which it
#: marks those that repeat, and the bits of the whole filter (64 MB).
MINIMISERS_PER_PART = 100_000
PART_BITS = 1 << 18
MOST_FILTER_BITS = 1 << 29
#: Places that each minimiser is marked at.
MARKS = 4
#: Packed strings for one task to sort.
STRINGS_PER_BUCKET = 150_000

_NO_ID = (1 << 63) - 1
_SPREAD = [pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(MARKS)]


def _minimisers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimiser of the window at each word, and which words start one."""
    seeds = runs(words.hashes(), min(SEED, window))
    return sliding_minimum(seeds, window - min(SEED, window) + 1), words.in_text(window)


def _text_of_words(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


class MinimiserFilter:
    """Minimisers that may occur in more than one text, as a Bloom filter
    with a part for each task that fills it."""

    def __init__(self, parts: int):
        self.parts = parts
        self.part_bits = max(8, min(PART_BITS, MOST_FILTER_BITS // parts) // 8 * 8)
        self.bits = np.zeros(parts * self.part_bits // 8, np.uint8)

    def places(self, marks: np.ndarray) -> Iterator[np.ndarray]:
        """Where in their part minimisers are marked, by their upper 32 bits."""
        for i in range(MARKS):
            spread = marks * np.uint64(_SPREAD[i])
            yield ((spread >> np.uint64(24)) % np.uint64(self.part_bits)).astype(np.int64)

    def filled(self, repeated: np.ndarray) -> bytes:
        """The part in which these minimisers are marked."""
        part = np.zeros(self.part_bits, bool)
        for places in self.places(repeated):
            part[places] = True
        return np.packbits(part).tobytes()

    def may_hold(self, minimisers: np.ndarray) -> np.ndarray:
        first_bit = (minimisers % np.uint64(self.parts)).astype(np.int64) * self.part_bits
        held = np.ones(len(minimisers), bool)
        for places in self.places(minimisers >> np.uint64(32)):
            at = first_bit + places
            held &= (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0
        return held


def _window_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Consecutive windows of a text with one minimiser: first and last start
    (exclusive), the text and the minimiser."""
    found, valid = _minimisers(words, window)
    of_text = _text_of_words(words)
    goes_on = np.zeros(len(found) + 1, bool)
    goes_on[1:-1] = (valid[1:] & valid[:-1] & (found[1:] == found[:-1])
                     & (of_text[1:] == of_text[:-1]))
    starts = np.flatnonzero(valid & ~goes_on[:-1])
    return starts, np.flatnonzero(valid & ~goes_on[1:]) + 1, of_text[starts], found[starts]


def repeated_minimisers(docs: DataFrame, text_col: str, window: int,
                        parts: int) -> MinimiserFilter:
    """The filter of the minimisers that more than one text has."""
    marked = MinimiserFilter(parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.zeros(0, np.uint64)]
            for _, texts in in_portions(batch.column(0).to_pylist()):
                _, _, of_text, found = _window_runs(Words(texts), window)
                order = np.lexsort((of_text, found))
                found, of_text = found[order], of_text[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (of_text[1:] != of_text[:-1])
                hits.append(found[new])
            # Two hits by this batch say as much as any number of them.
            found, counts = np.unique(np.concatenate(hits), return_counts=True)
            found = np.concatenate([found, found[counts > 1]])
            of_part = (found % np.uint64(parts)).astype(np.int32)
            order = np.argsort(of_part, kind="stable")
            part, first = np.unique(of_part[order], return_index=True)
            marks = np.split((found[order] >> np.uint64(32)).astype("<u4"), first[1:])
            yield pa.record_batch(
                [pa.array(part), pa.array([m.tobytes() for m in marks[:len(part)]], pa.binary())],
                names=["part", "marks"])

    def compare(part: tuple, hits: pa.Table) -> pa.Table:
        marks, counts = np.unique(np.frombuffer(b"".join(hits["marks"].to_pylist()), "<u4"),
                                  return_counts=True)
        repeated = marks[counts > 1].astype(np.uint64)
        return pa.table({"part": pa.array([part[0].as_py()], pa.int32()),
                         "bits": [marked.filled(repeated)]})

    sent = docs.select(text_or_empty(text_col).cast("binary").alias("text")) \
        .mapInArrow(send, "part int, marks binary")
    size = marked.part_bits // 8
    for row in sent.groupBy("part").applyInArrow(compare, "part int, bits binary").collect():
        marked.bits[row["part"] * size:(row["part"] + 1) * size] = \
            np.frombuffer(row["bits"], np.uint8)
    return marked


def _packed_strings(docs: DataFrame, id_col: str, text_col: str, window: int,
                    marked: MinimiserFilter, buckets: int, with_text: bool) -> DataFrame:
    """Every document with its digest and the strings that may repeat.

    ``settled`` are runs of windows that a document of the same portion with a
    smaller id also has; ``strings`` are left to compare with other portions.
    ``text`` is kept, compressed, only where words may go, or for all ``with_text``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, texts in in_portions(batch.column(1).to_pylist()):
                yield pack_texts(batch.column(0).slice(before, len(texts)), texts)

    def pack_texts(id_column: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        words, ids = Words(texts), id_column.fill_null(_NO_ID).to_pylist()
        starts, ends, of_text, found = _window_runs(words, window)
        maybe = marked.may_hold(found)
        starts, ends, of_text, found = starts[maybe], ends[maybe], of_text[maybe], found[maybe]
        packed = [words.text(start, end + window - 1)
                  for start, end in zip(starts.tolist(), ends.tolist())]
        owners = of_text.tolist()
        least_id: dict[bytes, int] = {}
        for string, text in zip(packed, owners):
            least_id[string] = min(ids[text], least_id.get(string, _NO_ID))
        strings: list[list[dict]] = [[] for _ in ids]
        settled: list[list[dict]] = [[] for _ in ids]
        for string, text, start, length, bucket in zip(
                packed, owners, (starts - words.first[of_text]).tolist(),
                (ends - starts).tolist(), (found % np.uint64(buckets)).tolist()):
            if ids[text] > least_id[string]:
                settled[text].append({"start": start, "windows": length})
            else:
                strings[text].append({"start": start, "windows": length, "bucket": bucket,
                                      "string": string})
        whole = [words.text(a, b) for a, b in zip(words.first.tolist(), words.first[1:].tolist())]
        return pa.record_batch(
            [id_column, pa.array(np.diff(words.first)),
             pa.array([hashlib.sha256(text).hexdigest() for text in whole], pa.string()),
             pa.array([zstandard.compress(text) if with_text or runs_of or gone else None
                       for text, runs_of, gone in zip(whole, strings, settled)], pa.binary()),
             pa.array(strings, _RUNS), pa.array(settled, _SETTLED)],
            names=["id", "n_words", "sha256", "text", "strings", "settled"])

    return docs.select(col(id_col).cast("long").alias("id"),
                       text_or_empty(text_col).cast("binary").alias("text")).mapInArrow(
        pack, "id long, n_words long, sha256 string, text binary, strings array<struct<"
              "start: int, windows: int, bucket: int, string: binary>>, "
              "settled array<struct<start: int, windows: int>>")


_SETTLED = pa.list_(pa.struct([("start", pa.int32()), ("windows", pa.int32())]))
_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("windows", pa.int32()),
                            ("bucket", pa.int32()), ("string", pa.binary())]))


def _repeats_in_bucket(window: int):
    def repeats(strings: pa.Table) -> pa.Table:
        """Runs of windows that a smaller id also has, among one bucket's strings."""
        rows, ids, starts = (strings[c].to_numpy() for c in ("row", "id", "start"))
        words = Words(strings["string"].to_pylist())
        hashes, valid = runs(words.hashes(), window), words.in_text(window)
        at = np.flatnonzero(valid)
        of_string = _text_of_words(words)[at]
        order = np.argsort(hashes[at], kind="stable")
        sorted_hashes = hashes[at][order]
        groups = np.flatnonzero(np.append(True, sorted_hashes[1:] != sorted_hashes[:-1]))
        least = np.minimum.reduceat(ids[of_string[order]], groups) if len(at) else ids[:0]
        owner = np.empty(len(at), np.int64)
        owner[order] = np.repeat(least, np.diff(np.append(groups, len(at))))
        gone = owner < ids[of_string]
        of_string, at = of_string[gone], at[gone]
        first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(of_string) != 0))) \
            if len(at) else at
        of_first = of_string[first]
        place = starts[of_first] + at[first] - words.first[of_first]
        return pa.table({"row": rows[of_first], "start": place.astype(np.int32),
                         "windows": np.diff(np.append(first, len(at))).astype(np.int32)})

    return repeats


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Each document without the words of windows that an earlier one has.

    Returns ``id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, unless
    ``with_text`` is false, ``kept_text``: the words that stay, joined by one
    space, in UTF-8.  Windows are judged on the input.  Ids are integers and a
    NULL id comes last; rows with the same id take nothing from each other.  A
    text of fewer words than a window, like an empty or NULL one, stays whole.
    """
    size = docs.agg(F.sum(F.octet_length(text_or_empty(text_col)))).first()[0] or 0
    words = size // 6
    marked = repeated_minimisers(docs, text_col, window, words // (5 * MINIMISERS_PER_PART) + 1)
    buckets = words // (5 * STRINGS_PER_BUCKET) + 1
    path = fresh_path(docs.sparkSession, "packed_strings")
    _packed_strings(docs, id_col, text_col, window, marked, buckets, with_text) \
        .withColumn("row", F.monotonically_increasing_id()) \
        .write.option("compression", "zstd").parquet(path)
    packed = docs.sparkSession.read.parquet(path)
    strings = packed.select("row", F.coalesce("id", F.lit(_NO_ID)).alias("id"),
                            F.inline("strings"))
    repeats = strings.groupBy("bucket").applyInArrow(
        _repeats_in_bucket(window), "row long, start int, windows int")
    repeats = repeats.unionByName(packed.select("row", F.inline("settled")))
    gone = repeats.groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("gone"))

    def cut(text: bytes, runs_gone: np.ndarray) -> tuple[int, bytes]:
        parts_of_text = zstandard.decompress(text).split(b" ") if text else []
        kept = np.ones(len(parts_of_text), bool)
        for run in runs_gone or ():
            kept[run["start"]:run["start"] + run["windows"] + window - 1] = False
        return int((~kept).sum()), b" ".join([parts_of_text[i] for i in np.flatnonzero(kept)])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [cut(t, g) for t, g in zip(batch.column("text").to_pylist(),
                                                 batch.column("gone").to_pylist())]
            yield pa.record_batch(
                [batch.column("id"), batch.column("n_words"),
                 pa.array([n for n, _ in results], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for _, t in results], pa.string()),
                 pa.array([t if with_text else None for _, t in results], pa.binary())],
                names=["id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    touched = F.lit(with_text) | (F.size("strings") > 0) | (F.size("settled") > 0)
    maybe_cut = packed.where(touched).select("row", "id", "n_words", "text").join(gone, "row", "left")
    cut_docs = maybe_cut.select("id", "n_words", "text", "gone").mapInArrow(
        remove, "id long, n_words long, n_removed long, kept_sha256 string, kept_text binary")
    if with_text:
        return cut_docs.withColumn("kept_text", F.col("kept_text").cast("string"))
    whole = packed.where(~touched).select("id", "n_words", F.lit(0).cast("long").alias("n_removed"),
                                          F.col("sha256").alias("kept_sha256"))
    return whole.unionByName(cut_docs.drop("kept_text"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once repeated passages are gone."""
    kept = remove_repeated_passages(read(spark, data_dir, "documents"), with_text=False)
    return kept.withColumnRenamed("id", "doc_id")
