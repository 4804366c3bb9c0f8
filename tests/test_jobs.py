"""End-to-end jobs write every output, replace them on a rerun, and refuse where asked."""

from __future__ import annotations

from pathlib import Path

import pytest
from hand_rows import HAND_ROWS

from simgraph.operators.records import RECORD_COLUMNS
from simgraph.plans import jobs, presets

HEADER = "Entry\tEntry Name\tProtein names\tGene Names\tOrganism\tSequence\tEC number\tInterPro"


def _export(spark, hand_rows):
    lines = [("x/a.tsv", 1, HEADER)]
    for i, (name, entry, org, seq, ec, ipr) in enumerate(hand_rows, start=2):
        fields = [entry, name, f"protein {entry}", "g", org, seq or "", ec or "", ipr or ""]
        lines.append(("x/a.tsv", i, "\t".join(fields)))
    lines.append(("x/a.tsv", len(lines) + 1, HEADER))
    return spark.createDataFrame(lines, "path string, line_no bigint, line string")


def _count_json(spark, path):
    return spark.read.json(path).count()


def test_annotation_job_writes_and_replaces(spark, tmp_path: Path):
    lines = _export(spark, HAND_ROWS)
    root = str(tmp_path / "annotation")
    first = {(r.source, r.target, r.weight) for r in jobs.annotation_graph_job(lines, root).collect()}
    again = jobs.annotation_graph_job(lines, root)
    assert {(r.source, r.target, r.weight) for r in again.collect()} == first == {("U1", "K1", 1.0), ("U1", "K2", 0.75)}
    assert again.count() == 3
    assert _count_json(spark, f"{root}/nodes") == 8
    for folder in ["edges", "nodes_csv", "edges_csv", "status_counts", "sample_nodes", "sample_edges"]:
        assert (tmp_path / "annotation" / folder).is_dir(), folder
    header = next(p for p in (tmp_path / "annotation" / "edges_csv").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "source,target,weight"


def test_curated_job_profiles_and_replaces_first_pass(spark, tmp_path: Path):
    root = str(tmp_path / "curated")
    edges = jobs.curated_graph_job(_export(spark, HAND_ROWS), root)
    assert edges.count() == 14
    stages = {r["stage"]: r["records"] for r in spark.read.json(f"{root}/stage_counts").collect()}
    assert stages["complete"] == 8 and stages["deduplicated"] == 7 and stages["validated"] == 6
    summary = spark.read.json(f"{root}/summary").first()
    assert (summary["nodes"], summary["edges"]) == (6, 14)


def test_cluster_job_refuses_to_overwrite(spark, hand_table, tmp_path: Path):
    root = str(tmp_path / "cluster")
    result = {r.id: r for r in jobs.cluster_analysis_job(hand_table, root).collect()}
    assert len(result) == 8
    assert result["U4"].degree == 0 and result["U4"].component == "U4"
    assert sum(r.pagerank for r in result.values()) == pytest.approx(8.0)
    with pytest.raises(Exception):
        jobs.cluster_analysis_job(hand_table, root)


def test_update_job_links_once_and_gives_both_graphs(spark, tmp_path: Path, monkeypatch):
    linked = []
    edges_between = presets.edges_between
    monkeypatch.setattr(presets, "edges_between", lambda *a, **b: linked.append(1) or edges_between(*a, **b))
    rows = [*HAND_ROWS, ("e11", None, "Mouse", "AC", None, "IPR1;IPR2;"), ("e12", "", "Mouse", "AC", "1.1.1.1", "IPR1;IPR2;")]
    records = spark.createDataFrame(
        [(entry, name, None, None, org, seq, ec, ipr) for name, entry, org, seq, ec, ipr in rows], ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    )
    # K1 has its domains in another order, K2 loses its number, U1 and U4 other domains, U3 has no sequence, K4 is new and comes twice.
    news = _export(spark, [
        ("e01", "K1", "Mouse", "ACDE", "1.1.1.2", "IPR4;IPR3;IPR2;IPR1;"), ("e02", "K2", "Mouse", "ACDEF", None, "IPR1;IPR2;IPR3;"),
        ("e03", "U1", "Mouse", "ACD", None, "IPR1;IPR2;IPR3;IPR4;IPR5;"), ("e05", "U3", "Human", None, "1.1.1.1", "IPR7;"),
        ("e07", "U4", "Yeast", "MM", None, "IPR8;IPR9;PF1;"), ("e13", "K4", "Human", "MK", "1.1.1.1", "IPR1;IPR2;"), ("e13", "K4", "Human", "MK", "1.1.1.1", "IPR1;IPR2;"),
    ])
    root = str(tmp_path / "update")
    changes = {tuple(r) for r in jobs.graph_update_job(records, news, root).collect()}
    assert len(linked) == 1
    assert changes == {
        ("U1", "K1", "changed", 1.0, 0.8), ("U1", "K2", "removed", 0.75, None), ("K2", "K1", "added", None, 0.75),
        ("U4", "K3", "added", None, 1.0), ("U2", "K4", "added", None, 1.0),
    }
    updated = spark.read.parquet(f"{root}/records")
    assert updated.columns == RECORD_COLUMNS
    assert sorted(r["entry"] for r in updated.collect()) == ["K1", "K2", "K3", "K4", "U1", "U2", "U3", "U4"]
    written = sorted(tuple(r) for r in spark.read.parquet(f"{root}/edges").collect())
    assert written == sorted(tuple(r) for r in presets.annotation_edges(updated).collect()) and len(written) == 4
    # The same export changes nothing in records that it was applied to.
    assert jobs.graph_update_job(updated, news, str(tmp_path / "again")).count() == 0
