"""Helpers shared by the tests: DuckDB views over a table folder and
order-free, rounding-tolerant row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["card_txn_train", "card_txn_test", "card_txn_feed", "txn_csv_lines", "model_scores"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """Comparable form: floats rounded to 6 places, NaN as None, lists as tuples."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df) -> list:
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list:
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
