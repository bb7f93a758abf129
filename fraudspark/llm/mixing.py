"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Each source has a target number of words.  A target of 1.3 times the source
takes one complete epoch of it and then 30% of its words once more.  The part
beyond the complete epochs is a weighted sample without replacement: each
document gets an exponential key divided by its quality weight, and documents
are taken in key order until their words fill the rest of the target.

Prefix sums over a source never run in one task.  Keys are cut into slices;
the totals of a source's slices give each slice its offset, and rows are
summed only within their slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudspark.llm.columns import NON_SPACES, col, pack_row, read, text_or_empty, unpack_row
from fraudspark.session import materialize

#: Weights of the sources in name order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most epochs of one source.
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
#: Sampling weight of a document labelled good, bad or not at all.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}
ROWS_PER_SLICE = 20_000


def source_targets(sizes: DataFrame, share: float = MIX_SHARE, max_epochs: float = MAX_EPOCHS,
                   weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source, size``.

    Sources are ordered by code point, a NULL source last.  The total is
    shared by weight; a source whose share exceeds ``max_epochs`` times its
    size stops there and the excess is shared again.  That fixed point is a
    single level: sources fill up in order of size per weight, and the rest
    share what the full ones leave.  Empty sources get a target of 0.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    ranked = sources.withColumn("place", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ranked.select(
        "source", "source_size", (F.col("source_size") * max_epochs).alias("cap"),
        F.element_at(F.lit(list(weights)), (F.col("place") % len(weights)).cast("int") + 1)
        .alias("weight"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    # If all sources before this one are full, the level of the rest is this.
    level = ((total - (F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, 0))
                       - F.col("cap")))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    levels = weighted.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))) \
        .over(everything)
    return levels.select("source", "source_size", F.coalesce(
        F.least("cap", F.col("weight") * reached), F.col("cap")).alias("target"))


def word_count(text_col: str) -> Column:
    """Words of a text; 0 for NULL."""
    return F.regexp_count(text_or_empty(text_col), F.lit(NON_SPACES)).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                size_col: str = "size", weight_col: str | None = None,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document of a table of sizes.

    Returns ``id``, ``source``, ``size``, ``source_size`` and ``target`` of
    the source, ``epochs`` (times the whole document is taken) and ``taken``
    (words taken, repeats counted).

    Documents are taken whole; the one at the end of the sample is taken when
    at least half of it fits.  A missing or non-positive quality weight counts
    as 1, a missing size as 0.  Keys come from a seeded hash of the id, so
    reruns agree.  Rows that share an id and a source count as one document of
    their summed size; a NULL id or source is a value like any other.
    """
    weight = F.coalesce(col(weight_col).cast("double"), F.lit(1.0)) if weight_col else F.lit(1.0)
    keyed = materialize(
        docs.select(col(id_col).alias("id"), col(source_col).cast("string").alias("source"),
                    F.coalesce(col(size_col), F.lit(0)).cast("long").alias("size"),
                    F.when(weight > 0, weight).otherwise(1.0).alias("weight"))
        .groupBy("id", "source").agg(F.sum("size").alias("size"), F.max("weight").alias("weight")),
        "mixing_sizes")
    targets = materialize(source_targets(keyed), "mixing_targets")
    slices = max(1, -(-keyed.count() // ROWS_PER_SLICE))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    key = -F.log(uniform) / F.col("weight")
    # exp(-key) lies between 0 and 1 and falls as the key grows, so even parts
    # of that range are runs of keys.
    ordered = keyed.select("id", "source", "size", key.alias("key")).withColumn(
        "slice", F.floor((1 - F.exp(-F.col("key"))) * slices))
    totals = ordered.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("source").alias("of"), F.col("slice").alias("at"),
        F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "slice").orderBy("key", "id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, F.col("source").eqNullSafe(F.col("of"))
                         & (F.col("slice") == F.col("at"))).drop("of", "at")
    aimed = placed.join(targets.withColumnRenamed("source", "of"),
                        F.col("source").eqNullSafe(F.col("of"))).drop("of")
    complete = F.when(F.col("source_size") > 0,
                      F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - complete * F.col("source_size")
    sampled = (rest > 0) & (F.col("offset") + F.col("within") + F.col("size") / 2 <= rest)
    epochs = (complete + F.when(sampled, 1).otherwise(0)).cast("int")
    return aimed.select("id", "source", "size", "source_size", "target", epochs.alias("epochs"),
                        (epochs * F.col("size")).cast("long").alias("taken"))


def with_quality_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_weight`` from the ``quality`` of ``labels``."""
    weights = F.create_map(*[F.lit(x) for pair in QUALITY_WEIGHTS.items() for x in pair])
    rated = labels.select("doc_id", F.coalesce(weights[F.col("quality").cast("int")], F.lit(1.0))
                          .alias("quality_weight")).dropDuplicates(["doc_id"])
    return docs.join(rated, "doc_id", "left")


def mix_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``mix_sources`` over a table of documents and their quality labels."""
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(with_quality_weights(sizes, labels), weight_col="quality_weight")


def take_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    mix = mix_documents(docs, labels).where("epochs > 0").select("id", "source", "epochs")
    taken = docs.select(pack_row(docs).alias("row")).join(
        mix, F.col("row.doc_id").eqNullSafe(F.col("id"))
        & F.col("row.source").eqNullSafe(F.col("source")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("epochs")))) \
        .select(*unpack_row("row", docs.columns, {}))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    mix = mix_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken",
                      "epochs")
