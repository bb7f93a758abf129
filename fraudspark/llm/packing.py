"""Pack tokenised documents into training sequences by hierarchical best fit.

Documents longer than a sequence are cut; everything shorter is an item that
must stay whole.  Each task packs its items best-fit, longest first, and the
sequences that are nearly full are done.  The underfull rest are few; they
become items of the next round, dealt to fewer tasks, until one task packs
what is left.  No task ever sees all items, and the last one sees only the
leftovers of leftovers.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.llm.columns import col, read, text_or_empty
from fraudspark.llm.tokens import TextEncoder
from fraudspark.session import materialize

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
#: Sequences with at most this many free places are done after any round.
NEARLY_FULL = 4
#: Items that one task packs at once.
ITEMS_PER_TASK = 25_000

PIECES = "doc_id {id_type}, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = SEQUENCE_LENGTH,
                 end_of_text: int = END_OF_TEXT) -> DataFrame:
    """The token runs to be packed: one row per piece of each document.

    A document's ids end with ``end_of_text``, so an empty or NULL text has
    one.  Longer documents are cut so that only the first piece is shorter
    than ``capacity``.  ``ids_crc32`` is over little-endian 32-bit ids.
    """
    id_type = docs.select(col(id_col)).schema[0].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_dir)
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_of_text))
                first = len(ids) % capacity or capacity
                ends = range(first, len(ids) + 1, capacity)
                rows += [(i, piece, max(end - capacity, 0), end - max(end - capacity, 0),
                          crc32(ids[max(end - capacity, 0):end].astype("<u4").tobytes()))
                         for piece, end in enumerate(ends)]
            of, piece, start, length, crc = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch(
                [batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text")) \
        .mapInArrow(cut, PIECES.format(id_type=id_type.simpleString()))


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Groups of places in ``lengths`` with sums up to ``capacity``.

    Takes items longest first and puts each where it leaves the least room."""
    free: list[int] = []  # distinct amounts of room, ascending
    bins_with: dict[int, list[list[int]]] = {}
    bins: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(free, length)
        if at == len(free):
            room, members = capacity, []
            bins.append(members)
        else:
            room = free[at]
            members = bins_with[room].pop()
            if not bins_with[room]:
                del bins_with[room], free[at]
        members.append(i)
        room -= length
        if room:
            if room not in bins_with:
                insort(free, room)
                bins_with[room] = []
            bins_with[room].append(members)
    return bins


def _pack_task(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge one task's sequences; their members follow each other."""
        items = pa.Table.from_batches(task) if (task := list(batches)) else None
        if not items:
            return
        bins = best_fit(items["size"].to_numpy(), capacity)
        members = items["members"].combine_chunks().take(
            pa.array(np.fromiter((i for b in bins for i in b), np.int64, len(items))))
        last_of_bin = np.cumsum([len(b) for b in bins])
        starts = np.append(0, np.cumsum(members.value_lengths().to_numpy())[last_of_bin - 1])
        flat = members.flatten()
        ends = np.cumsum(flat.field("length").to_numpy())
        bin_starts = np.append(0, ends)[starts]
        offsets = ends - flat.field("length").to_numpy() - \
            np.repeat(bin_starts[:-1], np.diff(starts))
        names = [field.name for field in flat.type]
        fields = [pa.array(offsets) if n == "offset" else flat.field(n) for n in names]
        packed = pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                          pa.StructArray.from_arrays(fields, names))
        yield pa.record_batch([pa.array(np.diff(bin_starts)), packed], names=["size", "members"])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH,
                items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    ``length`` must lie between 1 and ``capacity``.  Equal pieces are packed
    as often as they occur; an empty table gives an empty result.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("offset", "sequence_id")]
    member = F.struct(*[col(c) for c in columns], F.lit(0).cast("long").alias("offset"))
    items = pieces.select(F.col("length").cast("long").alias("size"),
                          F.array(member).alias("members"))
    done = [items.where(F.col("size") >= capacity)]
    rest = items.where(F.col("size") < capacity)
    count = rest.count()
    while count:
        tasks = -(-count // items_per_task)
        packed = materialize(rest.repartition(tasks).mapInArrow(_pack_task(capacity), rest.schema),
                             "packed_sequences")
        underfull = F.col("size") < capacity - NEARLY_FULL
        rest, before = packed.where(underfull), count
        count = rest.count()
        # Another round helps only if this one could still merge sequences.
        if tasks == 1 or count > 0.9 * before:
            done.append(packed)
            break
        done.append(packed.where(~underfull))
    sequences = reduce(DataFrame.unionByName, done)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return numbered.select("sequence_id", F.inline("members")) \
        .select(*[col(c) for c in columns], "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` with their places in training sequences.

    The vocabulary's folder defaults to the TOKENIZER_DIR environment variable.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(materialize(token_pieces(docs, folder), "token_pieces"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024."""
    return pack_documents(read(spark, data_dir, "documents"))
