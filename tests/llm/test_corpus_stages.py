"""Stages that filter or repeat documents, on made-up rows with repeated and NULL
ids and with columns named like those that operators use inside."""

from __future__ import annotations

from fraudspark.llm.mixing import take_mix
from fraudspark.llm.near_duplicates import drop_near_duplicates

CLASHING = "_dropped string, epochs string, _id string, _source string, row string, tag string, id string"
TEXT = " ".join(f"w{i}" for i in range(60))


def documents(spark, rows):
    return spark.createDataFrame([(*row, *"abcdefg") for row in rows],
                                 f"doc_id long, text string, source string, {CLASHING}")


def test_only_near_copies_are_dropped(spark):
    docs = documents(spark, [
        (1, TEXT, "s"), (2, TEXT + " end", "s"), (2, "another text with the same id", "s"),
        (None, "start " + TEXT.replace("w", "v"), "s"), (None, TEXT.replace("w", "v"), "s"),
        (5, None, "s"), (6, "short", None)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(tuple(r)[3:] == tuple("abcdefg") for r in rows)
    ids = [r["doc_id"] for r in rows]
    assert sorted(i for i in ids if i is not None) == [1, 2, 5, 6] and ids.count(None) == 1
    assert next(r["text"] for r in rows if r["doc_id"] == 2).startswith("another")
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_the_mix_keeps_every_column(spark):
    docs = documents(spark, [(i, TEXT, "ab"[i % 2] if i % 7 else None) for i in range(40)])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    taken = take_mix(docs, labels)
    assert taken.columns == docs.columns
    rows = taken.collect()
    # 150% of all words, in whole documents of equal size.
    assert abs(len(rows) - 60) <= 3 and all(tuple(r)[3:] == tuple("abcdefg") for r in rows)
    assert take_mix(docs.limit(0), labels).count() == 0
