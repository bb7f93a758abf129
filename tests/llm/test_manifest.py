"""The Merkle manifest against a tree built in one piece, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fraudspark.llm.manifest import merkle_proofs, row_digest

SCHEMA = "doc_id long, source string, text string, root string"
FIELDS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and what stands beside each leaf's way up."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for place, leaves in enumerate(below):
            run, own = runs[place // 3], place % 3
            for i in leaves:
                ways[i].append(("".join(run[:own]), "".join(run[own + 1:])))
        below = [sum(below[i:i + 3], []) for i in range(0, len(below), 3)]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    """What the manifest says of rows that arrived without their line breaks."""
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {name: climb([leaf(r) for r in sources[name]]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    found = []
    for name, outer in zip(names, above):
        for row, way in zip(sources[name], trees[name][1]):
            way, folded = way + outer, leaf((*row[:2], row[2] and row[2].replace("\n", "")))
            for left, right in way:
                folded = digest(left + folded + right)
            found.append((row[0], leaf(row), trees[name][0], root,
                          digest("".join(a + b for a, b in way)), folded, folded == root))
    return sorted(found, key=repr)


def check(spark, rows: list[tuple], height: int) -> None:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    columns = [F.col(c) for c in FIELDS]
    received = [*columns[:2], F.translate("text", "\n", "")]
    proofs = merkle_proofs(docs.withColumns({"leaf": row_digest(columns),
                                             "received": row_digest(received)}), height=height)
    assert sorted((tuple(r) for r in proofs.collect()), key=repr) == expected(rows)


@pytest.mark.parametrize("height", [2, 9])
def test_proofs_equal_those_of_a_whole_tree(spark, height):
    """Superblocks of 9 leaves make several tiers, of 19,683 only one."""
    rows = [(i, ["big", "big", "", None][i % 4], f"text {i}\n" if i % 3 else None, "x")
            for i in range(130)]
    odd = [(None, "big", "no id", None), (2 ** 60 + 1, "big", "large id\n", None),
           (5, "single", "größer\n" * 5_000, None), (6, "twice", "same", None),
           (6, "twice", "same", None), (7, "é", "", None)]
    check(spark, rows + odd, height)


def test_single_and_no_rows(spark):
    check(spark, [(1, None, None, None)], 9)
    docs = spark.createDataFrame([], SCHEMA).withColumns({"leaf": F.lit(""), "received": F.lit("")})
    assert merkle_proofs(docs).count() == 0
