"""Repair conversations whose turns are missing, damaged or out of order.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn.  Each conversation is turned into one by the cheapest
edits: keep a turn, give it another role, delete it, or insert an empty one.

The edits form a lattice of positions and expected roles.  Dijkstra's search
runs through it from both ends.  Once the two meet, all crossings of equal cost
are finished, and of the paths through them the one with the least audit (the
initials of its edits) is taken.

The search sees two signs for each turn, never the texts, and sorted turns
stream through it, so a long conversation needs memory for its signs alone.
The edits are rows again and find their texts by place, wherever those are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudspark.llm.columns import col
from fraudspark.session import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What an undeleted turn costs besides if its text breaks off.
TRUNCATED_COST = 1
#: Signs of a turn's fault.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: What a repaired conversation has so far: nothing, a system turn, or whole
#: pairs, all of which a user turn follows, or an open pair.
EMPTY, SYSTEM, OPEN, PAIRED = range(4)
#: The state that a turn of some role leads to.
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): OPEN, (SYSTEM, "u"): OPEN, (OPEN, "a"): PAIRED,
        (PAIRED, "u"): OPEN}
BEFORE = {state: [key for key, to in NEXT.items() if to == state] for state in range(4)}

#: Turns of a conversation up to which results are remembered, and how many.
SHORT, REMEMBERED = 64, 50_000
#: Rows that are handed back at a time.
ROWS_PER_BATCH = 10_000

Node = tuple[int, int]


def _turn_costs(initial: str, fault: str, role: str) -> Iterator[tuple[str, int]]:
    """The edits that make a turn one of ``role``, with their costs."""
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST * (fault == TRUNCATED)
        if initial == role:
            yield KEEP, COSTS[KEEP] + more
        elif role != "s":
            yield REROLE, COSTS[REROLE] + more


def _after(node: Node, initials: str, faults: str) -> Iterator[tuple[str, Node, int]]:
    """The edits possible at a node, where they lead and what they cost."""
    at, state = node
    if at < len(initials):
        yield DELETE, (at + 1, state), COSTS[DELETE]
    for role in "sua":
        if (state, role) in NEXT:
            if role != "s":
                yield INSERT, (at, NEXT[state, role]), COSTS[INSERT]
            if at < len(initials):
                for edit, cost in _turn_costs(initials[at], faults[at], role):
                    yield edit, (at + 1, NEXT[state, role]), cost


def _earlier(node: Node, initials: str, faults: str) -> Iterator[tuple[Node, int]]:
    """The nodes that an edit leads from to this one, and what it costs."""
    at, state = node
    if at:
        yield (at - 1, state), COSTS[DELETE]
    for earlier, role in BEFORE[state]:
        if role != "s":
            yield (at, earlier), COSTS[INSERT]
        if at:
            for _, cost in _turn_costs(initials[at - 1], faults[at - 1], role):
                yield (at - 1, earlier), cost


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, the audit
    that comes first in ASCII order.

    ``initials`` and ``faults`` have one sign for each turn."""
    n = len(initials)
    ends: list[dict[Node, int]] = [{(0, EMPTY): 0}, {(n, EMPTY): 0, (n, PAIRED): 0}]
    heaps = [[(0, 0, node) for node in costs] for costs in ends]
    settled: list[set[Node]] = [set(), set()]
    best = 0 if n == 0 else float("inf")
    # Equal-cost crossings are complete once both sides together cost more.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        steps = _earlier(node, initials, faults) if side else \
            ((to, more) for _, to, more in _after(node, initials, faults))
        for to, more in steps:
            if cost + more < ends[side].get(to, float("inf")):
                ends[side][to] = cost + more
                # Nearer to the other end first, where the sides can meet.
                heappush(heaps[side], (cost + more, to[0] if side else -to[0], to))
                best = min(best, cost + more + ends[1 - side].get(to, float("inf")))

    # What remains to be paid at each node of a cheapest path: behind the
    # crossings that is known, before them it follows backwards.
    forward, rest = ends[0], dict(ends[1])
    open_nodes = [node for node, cost in forward.items() if cost + rest.get(node, best + 1) == best]
    seen = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        rest[node] = best - forward[node]
        for earlier, more in _earlier(node, initials, faults):
            if earlier not in seen and forward.get(earlier, best + 1) + more == forward[node]:
                seen.add(earlier)
                open_nodes.append(earlier)

    audit, node, left = [], (0, EMPTY), best
    while left or node[0] < n or node[1] not in (EMPTY, PAIRED):
        edit, node, cost = min(step for step in _after(node, initials, faults)
                               if rest.get(step[1]) == left - step[2])
        audit.append(edit)
        left -= cost
    return int(best), "".join(audit)


#: For short conversations, many of which look alike.
_remembered_edits = lru_cache(REMEMBERED)(cheapest_edits)


def _illegal(initials: str) -> int:
    return sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def _edits(initials: str, faults: str) -> tuple[int, str, Iterator[tuple[str, int | None, str]]]:
    """Cost, audit, and for each edit its initial, the place of its turn and the role it gives."""
    search = cheapest_edits if len(initials) > SHORT else _remembered_edits
    cost, audit = search(initials, faults)

    def steps() -> Iterator[tuple[str, int | None, str]]:
        at, state = 0, EMPTY
        for edit in audit:
            role = None
            if edit != DELETE:
                role = initials[at] if edit == KEEP else "a" if state == OPEN else "u"
                state = NEXT[state, role]
            yield edit, None if edit == INSERT else at, role
            at += edit != INSERT

    return cost, audit, steps()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a bounded number."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                  schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                              schema=schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[tuple]]]:
    """The rows of each key (the first column) of a sorted stream, without the key."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return ((key, (row[1:] for row in run)) for key, run in groupby(rows, lambda row: row[0]))


_EDITS = "conv string, step long, edit string, place long, role string, cost long, illegal long"
_EDITS_ARROW = pa.schema([("conv", pa.string()), ("step", pa.int64()), ("edit", pa.string()),
                          ("place", pa.int64()), ("role", pa.string()), ("cost", pa.int64()),
                          ("illegal", pa.int64())])


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation (step 0, with its audit) and for each of its edits."""
    def found() -> Iterator[tuple]:
        for conv, turns in _runs(batches):
            signs = "".join(sign for turn in turns for sign in turn)
            initials = signs[::2]
            cost, audit, steps = _edits(initials, signs[1::2])
            yield conv, 0, audit, None, None, cost, _illegal(initials)
            for step, (edit, place, role) in enumerate(steps, 1):
                yield conv, step, edit, place, role, None, None

    return _batches(found(), _EDITS_ARROW)


def _in_order(rows: DataFrame, order: str) -> DataFrame:
    """Each conversation's rows one after the other in one task, as a stream."""
    return rows.repartition("conv").sortWithinPartitions("conv", order)


class Repair:
    """The cheapest repair of every conversation in a table of turns.

    ``reports()`` has a row for each conversation and ``turns()`` the repaired
    turns.  Turns are taken by ``turn_col``, NULL first, ties by role and text.
    A NULL role or text counts as one space, so such a turn can't be kept as it
    is.  NULL is a conversation like any other.  Repeated rows are duplicates.
    """

    def __init__(self, turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text"):
        self.conv_col, self.conv_type = conv_col, turns.schema[conv_col].dataType
        text = [F.coalesce(col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col)]
        rows = turns.select(self._key(), col(turn_col).alias("turn"), text[0].alias("role"),
                            text[1].alias("text"))
        in_conversation = Window.partitionBy("conv").orderBy("turn", "role", "text")
        rows = rows.withColumn("place", F.row_number().over(in_conversation) - 1)
        # Sorted once more, but not shuffled: equal turns are in one conversation.
        repeats = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("place"))
        end = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
        fault = (F.when(end == "", BLANK).when(repeats > 1, DUPLICATE)
                 .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
        self._turns = materialize(rows.withColumn("fault", fault), "conversation_turns")
        initial = F.rpad(F.left("role", F.lit(1)), 1, " ")
        signs = _in_order(self._turns.select("conv", "place", initial.alias("initial"), "fault"),
                          "place").select("conv", "initial", "fault")
        self._edits = materialize(signs.mapInArrow(_find_edits, _EDITS), "conversation_edits")

    def _key(self) -> Column:
        """The conversation as text that is never NULL, so that it can be joined on."""
        return F.coalesce(F.concat(F.lit("="), col(self.conv_col).cast("string")), F.lit("")) \
            .alias("conv")

    def _named(self, rows: DataFrame) -> DataFrame:
        name = F.when(F.col("conv") != "", F.expr("substring(conv, 2)")).cast(self.conv_type)
        return rows.select(name.alias(self.conv_col), *[c for c in rows.columns if c != "conv"])

    def reports(self, conversations: DataFrame | None = None,
                digests: bool = False) -> DataFrame:
        """Faults, ``cost`` and ``audit`` of each conversation.

        ``gaps`` counts the missing turn numbers between the first and the last,
        ``illegal`` the neighbours whose roles can't follow each other.  With
        ``conversations``, each of its conversations has a row, also one without
        any turn left; with ``digests``, ``repaired_sha256`` is that of the
        repaired turns as lines of ``role:text``.
        """
        def faulty(sign: str):
            return F.count_if(F.col("fault") == sign)

        counted = self._turns.groupBy("conv").agg(
            (F.max("turn") - F.min("turn") + 1).alias("span"), faulty(BLANK).alias("blank"),
            faulty(DUPLICATE).alias("duplicate"), faulty(TRUNCATED).alias("truncated"))
        numbers = self._turns.where("turn IS NOT NULL").select("conv", "turn").distinct() \
            .groupBy("conv").agg(F.count(F.lit(1)).alias("numbers"))
        found = self._edits.where("step = 0").select("conv", "illegal", "cost",
                                                     F.col("edit").alias("audit"))
        all_ = found.join(counted, "conv").join(numbers, "conv", "left")
        if digests:
            all_ = all_.join(self._digests(), "conv", "left")
        if conversations is not None:
            all_ = conversations.select(self._key()).distinct().join(
                all_, "conv", "left")

        def or_zero(value: Column) -> Column:
            return F.coalesce(value, F.lit(0)).cast("long")

        columns = {"gaps": or_zero(F.col("span") - F.col("numbers")),
                   **{c: or_zero(F.col(c)) for c in ("blank", "duplicate", "truncated", "illegal",
                                                     "cost")},
                   "audit": F.coalesce("audit", F.lit(""))}
        if digests:
            columns["repaired_sha256"] = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
        return self._named(all_.select("conv", *[v.alias(k) for k, v in columns.items()]))

    def _repaired(self) -> DataFrame:
        kept = self._edits.where(f"step > 0 AND edit <> '{DELETE}'").select(
            "conv", "step", "edit", "place", F.col("role").alias("initial"))
        texts = self._turns.select("conv", "place", "role", "text")
        given = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("initial")]
        return kept.join(texts, ["conv", "place"], "left").select(
            "conv", "step", "edit",
            F.when(F.col("edit") == KEEP, F.col("role")).otherwise(given).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"))

    def turns(self) -> DataFrame:
        """The repaired turns: conversation, ``turn`` from 0, ``role``, ``text`` and ``edit``."""
        number = F.row_number().over(Window.partitionBy("conv").orderBy("step")) - 1
        return self._named(self._repaired().select("conv", number.alias("turn"), "role", "text",
                                                   "edit"))

    def _digests(self) -> DataFrame:
        def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def found() -> Iterator[tuple[str, str]]:
                for conv, lines in _runs(batches):
                    state, between = sha256(), b""
                    for line, in lines:
                        state.update(between + line.encode())
                        between = b"\n"
                    yield conv, state.hexdigest()

            return _batches(found(), pa.schema([("conv", pa.string()),
                                                ("repaired_sha256", pa.string())]))

        lines = _in_order(self._repaired().select(
            "conv", "step", F.concat("role", F.lit(":"), "text").alias("line")), "step")
        return lines.select("conv", "line").mapInArrow(
            digest, "conv string, repaired_sha256 string")
