"""SQL statements of what each ready-made query returns, in DuckDB's dialect.

Each ``sql/<query>.sql`` file reads the tables as views named after them
(``protein_entries``, ``tsv_lines``, ``node_rows`` ...).  The SQL uses plain
joins and no prefix filtering, so it checks the distributed plans
independently of how they are built.
"""

from __future__ import annotations

from importlib import resources


def query_sql() -> dict[str, str]:
    """Query name → SQL text, for every query that has a SQL statement."""
    folder = resources.files("simgraph.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
