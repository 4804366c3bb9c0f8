"""Tables that queries write beside their result, in a folder the caller names."""

from __future__ import annotations

from pyspark.sql import functions as F

from simgraph.plans import queries


def test_written_vertices_are_the_ends_of_the_dense_subgraph(spark, data_dir, out_dir):
    tables = str(data_dir / "sf0.01")
    edges = queries.high_degree_subgraph(spark, tables, f"{out_dir}/vertices")
    ends = {i for r in edges.select("src", "dst").distinct().collect() for i in r}
    degrees = dict(queries.node_degrees(spark, tables).collect())
    written = dict(spark.read.parquet(f"{out_dir}/vertices").select("id", "degree").collect())
    assert ends and ends <= set(written) and written == {i: n for i, n in degrees.items() if n > 10}


def test_edge_labels_are_written_for_every_capped_edge(spark, data_dir, out_dir):
    tables = str(data_dir / "sf0.001")
    queries.display_labels(spark, tables, f"{out_dir}/labels")
    labels = spark.read.parquet(f"{out_dir}/labels")
    edges = queries.cap_edges_per_source(spark, tables)
    assert labels.count() == edges.count() > 0
    assert labels.where(F.col("title").isNull()).count() == 0
