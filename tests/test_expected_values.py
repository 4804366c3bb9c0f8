"""Ready-made queries over tables small enough to work out every result by hand."""

from __future__ import annotations

import hashlib

import pytest
from hand_rows import HAND_ROWS
from simgraph.operators import enzyme_class
from simgraph.operators.records import RECORD_COLUMNS
from simgraph.plans import presets, queries

# Made-up export lines: a record with a bad letter, one without a valid domain, a good one, a short row and a repeated entry.
LINES = [
    "Entry\tEntry Name\tProtein names\tGene Names\tOrganism\tSequence\tEC number\tInterPro",
    "L1\tA\tn\tg\tMouse\tACX\t\tIPR1;",
    "L2\tB\tn\tg\tMouse\tACD\t\tPF1;",
    "L3\tC\tn\tg\tMouse\tACD\t1.1.1.1\tIPR1;",
    "short\trow",
    "L3\tD\tn\tg\tMouse\tACD\t\tIPR1;",
]
NODES = [
    ("K1", "a", "g", "Mouse", "IPR1|IPR2", "Known"),
    ("U1", "b", "g", "Mouse", "IPR1|IPR2|IPR3|IPR4|IPR5|IPR6|IPR7|IPR8", "Unknown"),
    ("K9", "c", "g", "Human", "IPR1", "known"),
]
LINKS = [("U1", "K1", "1.0"), ("K1", "K9", "0.5"), ("U1", "gone", "1.0")]


def _h32(seed: int, text: str) -> int:
    return int(hashlib.md5(f"{seed}:{text}".encode()).hexdigest()[:8], 16)


def _bucket(*domains: str) -> int:
    return _h32(42, ";".join(sorted(domains))) % 100


FOUR, THREE = ["IPR1", "IPR2", "IPR3", "IPR4"], ["IPR1", "IPR2", "IPR3"]
ANNOTATION_EDGES = [("U1", "K1", 1.0), ("U1", "K1", 1.0), ("U1", "K2", 0.75)]
SAMPLED = int(_h32(42, "L3") < 0.05 * 2**32)
# Counts of the bins that hold a value.
HISTOGRAMS = {
    "sequence_length_histogram": {0: 3, 16: 1, 33: 1, 49: 1},
    "degree_histogram": {0: 2, 28: 4, 49: 1},
    "edge_weight_histogram": {0: 1, 49: 2},
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    proteins = [(entry, name, "protein " + entry, "gene" + entry, org, seq, ec, ipr) for name, entry, org, seq, ec, ipr in HAND_ROWS]
    lines = [("x.tsv", i, line) for i, line in enumerate(LINES, 1)]
    for name, table in {
        "protein_entries": spark.createDataFrame(proteins, ", ".join(f"{c} string" for c in RECORD_COLUMNS)),
        "tsv_lines": spark.createDataFrame(lines, "path string, line_no bigint, line string"),
        "node_rows": spark.createDataFrame(NODES, "id string, name string, gene string, organism string, domains string, status string"),
        "link_rows": spark.createDataFrame(LINKS, "source string, target string, weight string"),
    }.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", HISTOGRAMS)
def test_histogram(spark, tables, name):
    rows = getattr(queries, name)(spark, tables).collect()
    assert len(rows) == 50
    assert {r["bin"]: r["count"] for r in rows if r["count"]} == HISTOGRAMS[name]


def test_records_and_labels(spark, tables):
    assert queries.filter_sequence_length(spark, tables).count() == 9
    kept = {r.entry: r.entry_name for r in queries.dedupe_entries(spark, tables).collect()}
    assert len(kept) == 7 and kept["K1"] == "e01"
    assert [r.id for r in queries.preview_rows(spark, tables).orderBy("rank").collect()] == ["K1", "K1", "K2", "K3", "U1"]
    vertex = queries.graph_tables(spark, tables).where("id = 'K2'").first()
    assert tuple(vertex.attributes) == ("protein K2", "geneK2", "Mouse", THREE, "Known")
    label = queries.display_labels(spark, tables).where("id = 'K2'").first()
    assert label.title == "Gene: geneK2\nOrganism: Mouse\nDomains: IPR1, IPR2, IPR3\nStatus: Known"
    assert _h32(42, "P000001") == 480536912
    want = sorted(e for e in ("K1", "K2", "U1", "U2", "U3", "K3", "U4", "U5", "U6", "K1") if _h32(42, e) < 0.05 * 2**32)
    assert sorted(r.entry for r in queries.sample_records(spark, tables).collect()) == want


def test_transfer_accuracy_hides_the_held_out_protein(spark, tables):
    held = lambda seed: {e for e in ("K1", "K2", "K3") if _h32(seed, e) < 2**31}
    proteins = spark.read.parquet(f"{tables}/protein_entries.parquet")
    # K1 resembles K2 alone, whose number is not its own.
    seed = next(s for s in range(1000) if held(s) == {"K1"})
    assert tuple(presets.ec_transfer_accuracy(proteins, fraction=0.5, seed=seed).first()) == (1, 1, 0, 0.0)


def test_enzyme_class_is_learned_from_other_records(spark):
    # Domain A means class 1 and B class 2, but for one record that only its own number could explain.
    proteins = [(f"a{i}", ["A"], "1.1.1.1") for i in range(5)] + [(f"b{i}", ["B"], " 2.7.1.1") for i in range(5)]
    proteins += [("odd", ["A"], "3.1.1.1"), ("new", ["B"], None), ("bare", [], "8.1.1.1")]
    table = spark.createDataFrame(proteins, "entry string, domains array<string>, ec_number string")
    got = {r.entry: r for r in enzyme_class.predict(table, enzyme_class.train(table)).collect()}
    assert len(got) == len(proteins)
    assert [got[e].predicted_class for e in ("a0", "b4", "odd", "new")] == [1, 2, 1, 2]
    assert got["odd"].true_class == 3 and got["new"].true_class is None and got["bare"].true_class is None
    assert all(0 < r.probability <= 1 for r in got.values())
    assert {r.true_class: r.correct for r in enzyme_class.accuracy_per_class(spark.createDataFrame(list(got.values()))).collect()} == {1: 5, 2: 5, 3: 0}
