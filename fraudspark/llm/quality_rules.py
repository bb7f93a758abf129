"""Quality rules recorded once in a ledger of failure bits.

Every rule is evaluated once per text.  The ledger row keeps the measurements
and one integer whose bit ``i`` says that rule ``i`` failed.  A policy is a
named, versioned set of rules: applying it, comparing versions or asking what
one rule alone removes needs only bitwise operations on the ledger, never the
texts again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.llm.columns import (NON_SPACES, SPACES, pack_row, read, text_or_empty,
                                    unpack_row)

#: Rules by name, in the order of their bits: SQL conditions for failing.
#: New rules are appended, so that the bits of stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "n_lines >= 10 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

#: The rules that each policy version enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "duplicate_lines", "word_length"),
}


def policy_mask(policy: str | tuple[str, ...]) -> int:
    """The bits of a policy's rules."""
    order = list(RULES)
    return sum(1 << order.index(rule)
               for rule in (POLICIES[policy] if isinstance(policy, str) else policy))


def _repeat_words(windows: str) -> Column:
    """Words covered by three-word windows that occur twice or more.

    ``windows`` holds each window's hash and place, sorted by hash, so equal
    windows are neighbours.  In text order, each repeated window then adds the
    words that the repeated window before it does not cover.
    """
    return F.expr(f"""
        aggregate(
          sort_array(filter(
            transform({windows}, (w, i) -> if(
              w.h = get({windows}, i - 1).h OR w.h = get({windows}, i + 1).h, w.i, -1)),
            p -> p >= 0)),
          named_struct('n', 0L, 'end', 0),
          (a, p) -> named_struct('n', a.n + p + 3 - greatest(p, a.end), 'end', p + 3),
          a -> a.n)""")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` packed in ``row``, with the measurements the rules need.

    Words are runs of other characters than ASCII white space.  A NULL or
    empty text has none, and every measurement is 0.
    """
    text = F.col("_text")
    words = docs.select(pack_row(docs).alias("row"), text_or_empty(text_col).alias("_text")) \
        .withColumn("_words", F.filter(F.split(text, SPACES), lambda w: w != ""))
    windows = words.withColumn("_windows", F.expr("""
        sort_array(transform(
          slice(_words, 1, greatest(size(_words) - 2, 0)),
          (w, i) -> named_struct('h', xxhash64(w, get(_words, i + 1), get(_words, i + 2)),
                                 'i', i)))"""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACES))
    measured = windows.select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")))
        .cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeat_words("_windows").cast("long").alias("n_repeat_words"))
    return measured


MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def rule_ledger(docs: DataFrame, text_col: str = "text",
                rules: Mapping[str, str] = RULES) -> DataFrame:
    """``docs`` with its measurements and ``failed_rules``, the failure bits."""
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0))
                              .cast("long"))
    flagged = measure(docs, text_col).withColumn("failed_rules", bits)
    return flagged.select(*unpack_row(
        "row", docs.columns, {c: F.col(c) for c in (*MEASUREMENTS, "failed_rules")}))


def passes(policy: str | tuple[str, ...], ledger_col: str = "failed_rules") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(ledger_col).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str, ledger_col: str = "failed_rules") -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that would be
    kept if only this rule were left out.

    The ledger is first summed by its distinct bit patterns, of which there
    are at most 2 to the number of rules."""
    mask = policy_mask(policy)
    patterns = ledger.groupBy(
        F.col(ledger_col).bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long")
                               .alias("bit")) for r in POLICIES[policy]])
    each = patterns.select("bits", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0))
        .alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0))
        .alias("n_failed_alone"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict per document."""
    ledger = rule_ledger(read(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed_rules")
