"""Turn a table of raw documents into packed training sequences.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result as a table under the session's shared checkpoint folder, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudspark.llm.columns import read
from fraudspark.llm.exact_duplicates import drop_exact_duplicates
from fraudspark.llm.mixing import take_mix
from fraudspark.llm.near_duplicates import drop_near_duplicates
from fraudspark.llm.packing import pack_documents
from fraudspark.llm.toxicity import drop_toxic, fit_on_labels
from fraudspark.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return drop_toxic(docs, fit_on_labels(spark, data_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target takes them."""
    return take_mix(docs, read(spark, data_dir, "labels"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
