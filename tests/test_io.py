"""Sources and sinks: TSV scanning, CSV and JSON round trips, part merging, number parsing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from simgraph.functions import parse_number
from simgraph.plans import jobs

HEADER = "Entry\tEntry Name\tProtein names\tGene Names\tOrganism\tSequence\tEC number\tInterPro"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def test_parse_number(spark):
    texts = ["0.75", " 1.0", "1e0", "n/a", "0,75", None, "NaN", "-2.5E-1", "Infinity", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(parse_number(F.col("t")).alias("w")).collect()]
    assert got[:6] == [0.75, 1.0, 1.0, None, None, None]
    assert got[6] != got[6]  # NaN
    assert got[7:] == [-0.25, float("inf"), 0.5, 5.0]


def test_compact_parts_skips_bad_files(spark, out_dir):
    rows = [
        ("x/nodes_csv/part-00000", 1, 'P1,"a, b",g,o,IPR1|IPR2,Known'),
        ("x/nodes_csv/part-00000", 2, "P2,n,,o,,Unknown"),
        ("x/nodes_csv/part-00000", 3, 'P5,"n ""q"""x,g,o,IPR1,Known'),
        ("x/nodes_csv/part-00001", 1, 'P3,"unclosed,g,o,IPR1,Known'),
        ("x/nodes_csv/part-00002", 1, "P4,n,o,IPR1,Known"),
        ("x/nodes_csv/_SUCCESS", 1, "junk"),
        ("x/edges_json/part-00000", 1, '{"source": "P1", "target": "P2", "weight": 0.8}'),
        ("x/edges_json/part-00000", 2, "{'source': 'P1', 'target': 'P3', 'weight': 0.9}"),
        ("x/edges_json/part-00000", 3, '{"source": "P1", "tar'),
    ]
    merged, report = jobs.merge_node_parts(_lines(spark, rows), out_dir)
    got = sorted((r.id, r.name, r.gene, r.domains) for r in merged.collect())
    assert got == [("P1", "a, b", "g", "IPR1|IPR2"), ("P2", "n", None, None), ("P5", 'n "q"x', "g", "IPR1")]
    skipped = {r.path for r in report.where(~F.col("good")).collect()}
    assert skipped == {"x/nodes_csv/part-00001", "x/nodes_csv/part-00002"}
    records, quarantine = jobs.merge_edge_parts(_lines(spark, rows), out_dir)
    assert [(r.source, r.target, r.weight) for r in records.collect()] == [("P1", "P2", 0.8)]
    assert sorted(r.line_no for r in quarantine.collect()) == [2, 3]
    back = jobs.read_json_arrays(spark, f"{out_dir}/edges_json").collect()
    assert [(r.source, r.target) for r in back] == [("P1", "P2")]


def test_merge_fails_without_good_files(spark, out_dir):
    rows = [("y/nodes_csv/part-00000", 1, "P4,n,o,IPR1,Known")]
    with pytest.raises(jobs.NoGoodPartFile):
        jobs.merge_node_parts(_lines(spark, rows), out_dir)
    with pytest.raises(jobs.NoGoodPartFile):
        jobs.merge_edge_parts(_lines(spark, rows), out_dir)


def test_merge_fails_on_folder_without_part_file(spark, out_dir):
    rows = [("a/nodes_csv/part-00000", 1, "P1,n,g,o,IPR1,Known"), ("b/nodes_csv/_SUCCESS", 1, "")]
    with pytest.raises(jobs.NoGoodPartFile, match="b/nodes_csv"):
        jobs.merge_node_parts(_lines(spark, rows), out_dir)
