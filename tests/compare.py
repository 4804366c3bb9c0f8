"""Helpers that run a query's SQL statement in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["protein_entries", "tsv_lines", "part_lines", "node_rows", "link_rows"]
SQL_DIR = Path(__file__).resolve().parent.parent / "simgraph" / "plans" / "sql"


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(value, digits: int):
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True), digits)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v, digits)) for k, v in value.items())
    if value == "":
        return None if _EMPTY_AS_NULL[0] else value
    return value


_EMPTY_AS_NULL = [False]


def bag(rows, digits: int = 9, empty_as_null: bool = False) -> Counter:
    """A multiset of rows with floats rounded and lists made hashable."""
    _EMPTY_AS_NULL[0] = empty_as_null
    try:
        return Counter(tuple(_norm(v, digits) for v in row) for row in rows)
    finally:
        _EMPTY_AS_NULL[0] = False


def difference(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing {sum((expected - actual).values())}: {missing}\nextra {sum((actual - expected).values())}: {extra}"
