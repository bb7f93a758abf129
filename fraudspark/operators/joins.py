"""Joins against small derived tables, broadcast only behind a size check.

A per-category or per-bucket aggregate is usually tiny, but nothing in the
data guarantees it.  ``attach_small`` fetches the candidate side only up to a
row cap and measures the fetched rows against a byte budget; within both it
ships those rows to every task as a broadcast local relation, beyond either it
falls back to a shuffle join (where adaptive execution splits skewed keys).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_CAP = 200_000
BROADCAST_BYTE_CAP = 32 * 1024 * 1024


def bounded_rows(df: DataFrame, cap: int):
    """Collect ``df`` if it has at most ``cap`` rows, else return None."""
    rows = df.limit(cap + 1).collect()
    return rows if len(rows) <= cap else None


def _approx_bytes(rows) -> int:
    return sum(len(repr(tuple(r))) for r in rows)


def _join(big: DataFrame, side: DataFrame, on: str | Sequence[str], how: str,
          null_safe: bool) -> DataFrame:
    if not null_safe:
        return big.join(side, on=on, how=how)
    names = [on] if isinstance(on, str) else list(on)
    renamed = side.select(*[F.col(c).alias(f"_key_{c}") for c in names],
                          *[c for c in side.columns if c not in names])
    condition = reduce(lambda a, b: a & b,
                       [big[c].eqNullSafe(renamed[f"_key_{c}"]) for c in names])
    return big.join(renamed, condition, how).drop(*[f"_key_{c}" for c in names])


def attach_small(big: DataFrame, small: DataFrame, on: str | Sequence[str],
                 how: str = "left", cap: int = BROADCAST_ROW_CAP,
                 byte_cap: int = BROADCAST_BYTE_CAP, null_safe: bool = False) -> DataFrame:
    """Join ``big`` with a derived ``small`` table, broadcasting it when it is
    proven small, and shuffling both sides otherwise.  With ``null_safe`` a
    NULL key matches a NULL key."""
    rows = bounded_rows(small, cap)
    if rows is None or _approx_bytes(rows) > byte_cap:
        return _join(big, small, on, how, null_safe)
    spark = big.sparkSession
    local = spark.createDataFrame(rows, schema=small.schema)
    return _join(big, F.broadcast(local), on, how, null_safe)
