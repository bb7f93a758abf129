"""Exact duplicates by a two-pass Bloom filter.

Texts are equal when they are identical after every run of white space is
replaced by one space.  Most texts of a corpus occur once, so sending every
row through a shuffle to find that out is wasted work.

Pass one hashes each text to a block and two positions in that block, counts
the hits of every position, and keeps the positions hit more than once as
bitmaps.  Pass two looks every row up in those bitmaps.  A row with a position
that only it has hit is certainly unique and passes straight through; only the
others are shuffled by their SHA-256 and compared exactly.

The bitmaps are broadcast.  Their size follows the number of rows up to
``max_filter_bits``; beyond that more unique rows join the shuffle, and the
result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.llm.columns import SPACES, col, pack_row, read, text_or_empty, unpack_row
from fraudspark.session import materialize

#: Positions in one bitmap of Spark's bitmap functions (4,096 bytes).
BLOCK_BITS = 32_768
BITS_PER_ROW = 16
#: 64 MB of bitmaps at most are sent to each executor.
MAX_FILTER_BITS = 1 << 29


def _positions(digest: str, blocks: int) -> dict:
    value = F.xxhash64(F.col(digest))
    return {"block": F.pmod(value, F.lit(blocks)),
            "first": F.pmod(F.xxhash64(F.col(digest), F.lit(1)), F.lit(BLOCK_BITS)),
            "second": F.pmod(F.xxhash64(F.col(digest), F.lit(2)), F.lit(BLOCK_BITS))}


def repeated_positions(digests: DataFrame, digest: str, blocks: int) -> DataFrame:
    """One bitmap per block of the positions that more than one row hits."""
    at = _positions(digest, blocks)
    hits = digests.select(at["block"].alias("block"),
                          F.explode(F.array_distinct(F.array(at["first"], at["second"])))
                          .alias("position"))
    repeated = hits.groupBy("block", "position").count().where("count > 1")
    return repeated.groupBy("block").agg(F.expr("bitmap_construct_agg(position)").alias("bits"))


def _is_set(bits: str, position) -> F.Column:
    byte = F.conv(F.hex(F.substring(F.col(bits), (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.shiftright(byte.cast("int"), 0).bitwiseAND(
        F.element_at(F.lit([1, 2, 4, 8, 16, 32, 64, 128]), (position % 8).cast("int") + 1)) > 0,
        F.lit(False))


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Adds ``keep_id`` (the smallest id of the group), ``group_size``, ``kept``
    (true for one row of each group) and ``text_sha256`` of the normalised
    text.  A NULL text counts as empty.  A NULL id comes after all others;
    among rows with the same id and text any one is kept, and only one.  An
    empty table gives an empty result.
    """
    digested = docs.select(
        pack_row(docs).alias("row"), col(id_col).alias("id"),
        F.sha2(F.regexp_replace(text_or_empty(text_col), SPACES, " "), 256).alias("digest"))
    wanted = min(max(docs.count(), 1) * BITS_PER_ROW, max_filter_bits)
    blocks = max(1, -(-wanted // BLOCK_BITS))
    repeated = materialize(repeated_positions(digested.select("digest"), "digest", blocks),
                           "repeated_positions")
    at = _positions("digest", blocks)
    looked_up = (digested.withColumn("block", at["block"])
                 .join(F.broadcast(repeated), "block", "left"))
    maybe_repeated = _is_set("bits", at["first"]) & _is_set("bits", at["second"])
    added = {"keep_id": F.col("id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True),
             "text_sha256": F.col("digest")}
    straight = looked_up.where(~maybe_repeated).select(*unpack_row("row", docs.columns, added))

    suspects = materialize(
        looked_up.where(maybe_repeated).select("row", "id", "digest")
        .withColumn("tag", F.monotonically_increasing_id()), "possible_duplicates")
    # Written before the join, so that a digest with very many copies can be
    # split over tasks on the side of the copies.
    groups = materialize(
        suspects.groupBy("digest").agg(
            F.min(F.struct(F.col("id").isNull(), "id", "tag")).alias("first"),
            F.count(F.lit(1)).alias("copies")), "duplicate_groups")
    added |= {"keep_id": F.col("first.id"), "group_size": F.col("copies"),
              "kept": F.col("tag") == F.col("first.tag")}
    compared = suspects.join(groups, "digest").select(*unpack_row("row", docs.columns, added))
    return straight.unionByName(compared)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    names = {"keep_id", "group_size", "kept", "text_sha256"}
    inner = docs.select(pack_row(docs).alias("_document"), col(id_col).alias("_id"),
                        col(text_col).alias("_text"))
    marked = mark_exact_duplicates(inner, "_id", "_text").where("kept").drop(*names)
    return marked.select(*unpack_row("_document", docs.columns, {}))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


# Expected results as DuckDB SQL.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g'))
                  AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
