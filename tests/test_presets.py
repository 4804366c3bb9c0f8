"""The three graph presets on a hand-sized table with known answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from simgraph.operators import graph as g
from simgraph.operators import records as rec
from simgraph.plans import presets


def _edges(df, a="source", b="target"):
    return Counter((r[a], r[b], round(r["weight"], 9)) for r in df.collect())


def test_annotation_preset(hand_table):
    nodes = presets.annotation_nodes(hand_table)
    assert nodes.count() == 8
    edges = presets.annotation_edges(hand_table)
    assert _edges(edges) == Counter({("U1", "K1", 1.0): 2, ("U1", "K2", 0.75): 1})


def test_annotation_preset_keep_empty(hand_table):
    edges = presets.annotation_edges(hand_table, keep_empty=True)
    assert _edges(edges) == Counter(
        {("U1", "K1", 1.0): 2, ("U1", "K2", 0.8): 1, ("U2", "K2", 0.75): 1, ("U3", "K3", 0.75): 1}
    )


def test_capped_edges_keep_best_per_source(spark):
    rows = [("U", "1", "IPR1;IPR2;IPR3;IPR4;IPR5;IPR6;IPR7;IPR8;IPR9;IPR10")]
    # Known proteins at falling similarity to U, plus two exact copies.
    for i, drop in enumerate([0, 0, 0, 1, 1, 2, 2], start=1):
        tokens = [f"IPR{j}" for j in range(1, 11 - drop)]
        rows.append((f"K{i}", "1.1.1.1", ";".join(tokens)))
    table = spark.createDataFrame(
        [(e, "n", "p", "g", "o", "ACD", ec if ec != "1" else None, ipr) for e, ec, ipr in rows],
        "entry string, entry_name string, protein_names string, gene_names string, organism string, "
        "sequence string, ec_number string, interpro string",
    )
    kept = presets.capped_annotation_edges(table, k=5).collect()
    assert sorted((r.target, r.weight) for r in kept) == [
        ("K1", 1.0), ("K2", 1.0), ("K3", 1.0), ("K4", 0.9), ("K5", 0.9)
    ]


def test_curated_preset(hand_table):
    curated = rec.curate_records(hand_table)
    assert curated.count() == 6
    assert dict(curated.select("entry", "domains").collect())["K3"] == ["IPR8", "IPR9"]
    loose = presets.curated_edges(curated, presets.CURATED_FIRST_PASS_THRESHOLD)
    strict = presets.curated_edges(curated)
    assert loose.count() == 18
    assert strict.count() == 14
    assert strict.where(F.col("src") == F.col("dst")).count() == 6
    pairs = {(r.src, r.dst) for r in strict.collect()}
    assert all((b, a) in pairs for a, b in pairs)


def test_clustering_preset(hand_table):
    vertices = presets.clustering_vertices(hand_table)
    edges = presets.clustering_edges(hand_table)
    assert presets.clustering_records(hand_table).count() == 9
    assert vertices.count() == 8
    assert edges.count() == 15
    assert g.duplicate_edges(edges).count() == 4
    assert all(r.src < r.dst for r in edges.collect())
    comps = dict(g.connected_components(vertices, edges).collect())
    groups = {}
    for vid, comp in comps.items():
        groups.setdefault(comp, set()).add(vid)
    assert sorted(map(sorted, groups.values())) == [["K1", "K2", "U1", "U2", "U5"], ["K3", "U3"], ["U4"]]


def test_threshold_is_exclusive_for_annotation(spark):
    # 7 shared of 10 scores exactly 0.7 and must be left out.
    known = ";".join(f"IPR{j}" for j in range(1, 11))
    unknown = ";".join(f"IPR{j}" for j in range(1, 8))
    table = spark.createDataFrame(
        [("U", "n", "p", "g", "o", "AC", None, unknown), ("K", "n", "p", "g", "o", "AC", "1.1.1.1", known)],
        "entry string, entry_name string, protein_names string, gene_names string, organism string, "
        "sequence string, ec_number string, interpro string",
    )
    assert presets.annotation_edges(table).count() == 0


def test_min_overlap_and_inclusive_threshold(spark):
    table = spark.createDataFrame(
        [
            ("A", "IPR1;IPR2;IPR3;IPR4;IPR5;IPR6;IPR7;IPR8;IPR9;IPR10"),
            ("B", "IPR1;IPR2"),                 # 2 of 10: exactly 0.2, kept
            ("C", "IPR1;IPR11;IPR12;IPR13;IPR14"),  # one shared domain: out
        ],
        "entry string, interpro string",
    )
    full = table.select("entry", *[F.lit(None).cast("string").alias(c) for c in
                                   ["entry_name", "protein_names", "gene_names", "organism", "sequence", "ec_number"]],
                        "interpro")
    got = {(r.src, r.dst, r.weight) for r in presets.clustering_edges(full).collect()}
    assert got == {("A", "B", 0.2)}


def test_threshold_report_sums_links_per_weight(spark, monkeypatch):
    written = []
    checkpointed = presets.checkpointed
    monkeypatch.setattr(presets, "checkpointed", lambda df: written.append(checkpointed(df)) or written[-1])
    sets, numbers = ["AB", "AB", "AB", "ABC", "ABC", "ABCD", "E", "AB", "E"], ["1;2", "2; 1", "3;1", None, "1", " ;3;", "", "1;2", None]
    rows = [(f"P{i}", list(s), n) for i, (s, n) in enumerate(zip(sets, numbers, strict=True))]
    report = presets.threshold_report(spark.createDataFrame(rows, "entry string, domains array<string>, ec_number string"), (0.4, 0.7))
    found = {r["threshold"]: (r["links"], r["annotated_links"], r["agreeing_links"]) for r in report.collect()}

    own = [{x.strip() for x in (n or "").split(";")} - {""} for n in numbers]
    pairs = [(i, j) for j in range(len(rows)) for i in range(j)]
    for threshold, counts in found.items():
        near = [(i, j) for i, j in pairs if len({*sets[i]} & {*sets[j]}) / len({*sets[i]} | {*sets[j]}) > threshold]
        assert counts == (len(near), sum(bool(own[i] and own[j]) for i, j in near), sum(bool(own[i] & own[j]) for i, j in near))
    counts = [t for t in written if "agreeing_links" in t.columns]
    assert [t.count() for t in counts] == [t.select("weight").distinct().count() for t in counts] == [4]
