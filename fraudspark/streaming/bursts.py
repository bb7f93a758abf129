"""Follow each card's activity in the live feed as bursts of payments.

The stream keeps, for each card, the payments of bursts that may still change.
A delivery that joins, extends or starts a burst emits the bursts it changed;
one that disappears because it grew at the front or merged is emitted with no
payments.  The upsert log then holds the current bursts by card and start.

Cards are kept in groups, since Spark calls Python once for each group that a
micro-batch touches.  With a group for each card, such calls would take far
longer than the payments themselves.

A payment counts only if its first delivery arrives within ``LATEST_ARRIVAL``
of its time.  So once the feed has moved on by more than that, nothing can reach
a burst any more, not even a repeated delivery, and its payments are forgotten.
Groups whose cards no longer pay are forgotten by a timer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fraudspark.functions.calendar import parse_time
from fraudspark.streaming.feed import _start
from fraudspark.streaming.sinks import UpsertLog, read_current

#: Most seconds from one payment of a burst to the next.
GAP = 30 * 60
#: Seconds after its time at which a payment's first delivery still counts.
LATEST_ARRIVAL = 14 * 86_400
#: How far behind the newest arrival a file of the feed may be picked up.
DISORDER = "30 days"
#: Groups that the cards are dealt into; fixed once a stream has a checkpoint.
CARD_GROUPS = 256

BURST_SCHEMA = T.StructType([
    T.StructField("cc_num", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("payments", T.LongType()),
    T.StructField("amt_total", T.DoubleType())])

#: Time of a payment whose first delivery doesn't count; later ones don't revive it.
NEVER = -2 ** 62

#: First delivery of a payment, as the state keeps it: arrival in microseconds, time in seconds.
DELIVERY = np.dtype([("cc_num", "i8"), ("txn_id", "i8"), ("arrived", "i8"), ("seq_no", "i8"),
                     ("time", "i8"), ("amt", "f8")])
_STATE = "deliveries binary"
#: ``first`` is the position of a burst's first payment.
_BURST = np.dtype([("cc_num", "i8"), ("start", "i8"), ("end", "i8"), ("payments", "i8"),
                   ("amt_total", "f8"), ("first", "i8")])


def _differs(rows: np.ndarray, *names: str) -> np.ndarray:
    """Whether each row differs from the one before it in any of these fields."""
    differs = np.ones(len(rows), dtype=bool)
    differs[1:] = np.any([rows[n][1:] != rows[n][:-1] for n in names], axis=0)
    return differs


def _sorted(rows: np.ndarray, *names: str) -> np.ndarray:
    return rows[np.lexsort([rows[n] for n in reversed(names)])]


def _first_deliveries(held: np.ndarray, batches: Iterator[pd.DataFrame]) -> np.ndarray:
    parts = [held]
    for batch in batches:
        part = np.empty(len(batch), DELIVERY)
        for name in DELIVERY.names:
            part[name] = batch[name].astype(DELIVERY[name])
        parts.append(part)
    deliveries = _sorted(np.concatenate(parts), "cc_num", "txn_id", "arrived", "seq_no")
    return deliveries[_differs(deliveries, "cc_num", "txn_id")]


def bursts_of(payments: np.ndarray, gap: int = GAP) -> np.ndarray:
    """The bursts of payments that are in order of card and time."""
    opens = _differs(payments, "cc_num")
    opens[1:] |= np.diff(payments["time"]) > gap
    first = np.flatnonzero(opens)
    bursts = np.empty(len(first), _BURST)
    bursts["first"], bursts["payments"] = first, np.diff(first, append=len(payments))
    bursts["cc_num"], bursts["start"] = payments["cc_num"][first], payments["time"][first]
    bursts["end"] = payments["time"][first + bursts["payments"] - 1]
    bursts["amt_total"] = np.add.reduceat(payments["amt"], first)
    return bursts


def changed_bursts(before: np.ndarray, now: np.ndarray, payments: np.ndarray) -> pd.DataFrame:
    """New and changed bursts of ``payments``, and those that are gone with no payments."""
    bursts = np.concatenate([before, now])
    order = np.lexsort([bursts["start"], bursts["cc_num"]])  # earlier state first
    bursts, current = bursts[order], order >= len(before)
    replaced = np.zeros(len(bursts), dtype=bool)
    replaced[:-1] = ~_differs(bursts, "cc_num", "start")[1:]
    gone = bursts[~current & ~replaced]
    gone["end"], gone["payments"], gone["amt_total"] = gone["start"], 0, 0.0
    changed = bursts[current & _differs(bursts, "cc_num", "start", "end", "payments", "amt_total")]
    amounts = payments["amt"].tolist()
    changed["amt_total"] = [round(math.fsum(amounts[at:at + count]), 2) for at, count
                            in zip(changed["first"].tolist(), changed["payments"].tolist())]
    return pd.DataFrame(np.concatenate([changed, gone])[BURST_SCHEMA.names])


def _follow(gap: int, latest: int):
    def counting(deliveries: np.ndarray) -> np.ndarray:
        return _sorted(deliveries[deliveries["time"] != NEVER], "cc_num", "time", "txn_id")

    def follow(key: tuple, batches: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(state.get[0] if state.exists else b"", DELIVERY)
        before = bursts_of(counting(held), gap)
        held = _first_deliveries(held, batches)
        payments = counting(held)
        now = bursts_of(payments, gap)
        changed = changed_bursts(before, now, payments)

        # What comes now arrived after the watermark.
        settled = state.getCurrentWatermarkMs() // 1000 - latest - gap
        payments = payments[np.repeat(now["end"] >= settled, now["payments"])]
        void = held[held["time"] == NEVER]
        void = void[void["arrived"] // 1_000_000 >= settled]
        if len(payments) or len(void):
            state.update((np.concatenate([payments, void]).tobytes(),))
            last = np.concatenate([payments["time"], void["arrived"] // 1_000_000]).max()
            state.setTimeoutTimestamp(max((int(last) + latest + gap + 1) * 1000,
                                          state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        if len(changed):
            yield changed

    return follow


def follow_bursts(stream: DataFrame, target: str, checkpoint: str, every: str | None = None,
                  gap: int = GAP, latest: int = LATEST_ARRIVAL, disorder: str = DISORDER,
                  card_groups: int = CARD_GROUPS):
    """Keep every card's bursts up to date in ``target`` as deliveries arrive.

    A payment stands at the time and with the amount of its first delivery,
    however the feed repeats or delays it.  It is left out if that delivery has
    no readable time or comes too late.  All deliveries of a payment name the
    same card.  ``disorder`` is how far
    behind the newest arrival deliveries may still be read.  ``card_groups`` is
    how many groups the cards are kept in; a restart must name the same number."""
    def seconds(time: Column) -> Column:
        return time.cast("timestamp").cast("long")

    time = seconds(parse_time("trans_date_trans_time"))
    arrived = F.unix_micros(F.col("arrival_ts").cast("timestamp"))
    counts = arrived - time * 1_000_000 <= latest * 1_000_000
    deliveries = stream.withColumn("arrival", F.col("arrival_ts").cast("timestamp")) \
        .withWatermark("arrival", disorder).select(
            "arrival", F.pmod(F.xxhash64("cc_num"), F.lit(card_groups)).alias("card_group"),
            "cc_num", "txn_id", arrived.alias("arrived"), "seq_no",
            F.when(counts, time).otherwise(NEVER).alias("time"),
            F.coalesce(F.nanvl("amt", F.lit(0.0)), F.lit(0.0)).alias("amt"))
    bursts = deliveries.groupBy("card_group").applyInPandasWithState(
        _follow(gap, latest), BURST_SCHEMA, _STATE, "update", GroupStateTimeout.EventTimeTimeout)
    sink = UpsertLog(target, BURST_SCHEMA, ["cc_num", "start"])
    return _start(bursts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every)


def read_bursts(spark: SparkSession, target: str) -> DataFrame:
    """The bursts found so far, one row for each card and start."""
    def moment(name: str) -> Column:
        return F.timestamp_seconds(name).cast("timestamp_ntz")

    current = read_current(spark, target, BURST_SCHEMA, ["cc_num", "start"])
    return current.where("payments > 0").select(
        "cc_num", moment("start").alias("burst_start"), moment("end").alias("burst_end"),
        "payments", "amt_total")


# Expected result as DuckDB SQL over a view named card_txn_feed.
CARD_BURSTS_IN_FEED_SQL = f"""
WITH first AS (
  SELECT *, CASE WHEN regexp_full_match(trans_date_trans_time,
                      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM card_txn_feed
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrival_ts, seq_no) = 1),
payments AS (
  SELECT * FROM first
  WHERE ts IS NOT NULL AND arrival_ts <= ts + to_seconds({LATEST_ARRIVAL})),
marked AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER trail + to_seconds({GAP}) THEN 0 ELSE 1 END AS opens
  FROM payments WINDOW trail AS (PARTITION BY cc_num ORDER BY ts, txn_id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY cc_num ORDER BY ts, txn_id) AS burst FROM marked)
SELECT cc_num, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS payments,
       round(coalesce(sum(amt), 0), 2) AS amt_total
FROM numbered GROUP BY cc_num, burst
"""
