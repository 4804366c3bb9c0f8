"""Plan checks beyond those made with every query's SQL comparison: column pruning at the scan."""

from __future__ import annotations

from simgraph.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, data_dir):
    df = queries.domain_buckets(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    assert "protein_names" not in plan.split("ReadSchema:")[1].split("\n")[0]

