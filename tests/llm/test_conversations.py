"""Conversation repair against a full table of edits, on made-up turns."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from fraudspark.llm.conversations import Repair, cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
WELL_FORMED = re.compile(r"(s?(ua)+)?")


def every_repair(initials: str, faults: str) -> tuple[int, str]:
    """The least (cost, audit) for each role sequence that the repaired turns can have so far."""
    longest = 2 * len(initials) + 2

    def offer(table: dict, roles: str, value: tuple[int, str]) -> bool:
        possible = len(roles) <= longest and any(WELL_FORMED.fullmatch(roles + rest)
                                                 for rest in ("", "a", "ua"))
        if possible and (roles not in table or value < table[roles]):
            table[roles] = value
            return True
        return False

    def insert(table: dict) -> dict:
        while any([offer(table, roles + r, (cost + 2, audit + "I"))
                   for roles, (cost, audit) in list(table.items()) for r in "ua"]):
            pass
        return table

    best: dict = {"": (0, "")}
    for initial, fault in zip(initials, faults):
        after: dict = {}
        for roles, (cost, audit) in insert(best).items():
            offer(after, roles, (cost + 3, audit + "D"))
            if fault in "t-":
                more = cost + (fault == "t")
                offer(after, roles + initial, (more, audit + "K"))
                for r in "ua":
                    offer(after, roles + r, (more + 2, audit + "R"))
        best = after
    return min(v for k, v in insert(best).items() if WELL_FORMED.fullmatch(k))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(2)
    for _ in range(1_000):
        n = rng.randint(0, 7)
        initials = "".join(rng.choices("suat ", [2, 6, 6, 1, 1], k=n))
        faults = "".join(rng.choices("-tdb", [6, 2, 1, 1], k=n))
        assert cheapest_edits(initials, faults) == every_repair(initials, faults)


def digest(*lines: str) -> str:
    return sha256("\n".join(lines).encode()).hexdigest()


def test_reports_and_repaired_turns(spark):
    turns = [  # made up for this test
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day! "),
        (2, 4, "assistant", "Surely."), *[(2, 1, "user", "Will it rain")] * 2,
        (3, None, "user", None), (3, 3, None, "No role."),
        (None, 0, "system", "Be brief."), (None, 1, "user", "Why?"), (None, 2, "user", "Why not?"),
    ]
    repair = Repair(spark.createDataFrame([(*t, "x") for t in turns], SCHEMA).repartition(2))
    asked = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, None)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.reports(asked, digests=True).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello there.", "assistant:Good day! ")),
        2: (2, 0, 1, 1, 1, 4, "KDK", digest("user:Will it rain", "assistant:Surely.")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 1, 2, "KKR", digest("system:Be brief.", "user:Why?",
                                               "assistant:Why not?"))}
    repaired = sorted(tuple(r) for r in repair.turns().where("conv_id = 2").collect())
    assert repaired == [(2, 0, "user", "Will it rain", "K"), (2, 1, "assistant", "Surely.", "K")]
    assert repair.reports().count() == 4


def test_long_and_no_conversations(spark):
    n = 30_000
    rows = [(7, i, "assistant" if i % 2 else "user", f"Turn {i}.", None) for i in range(n)]
    report = Repair(spark.createDataFrame(rows, SCHEMA)).reports().first()
    assert report["audit"] == "K" * n and report["cost"] == 0
    empty = Repair(spark.createDataFrame([], SCHEMA))
    assert empty.reports(digests=True).count() == empty.turns().count() == 0
