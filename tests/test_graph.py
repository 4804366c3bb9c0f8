"""Graph algorithms: components, PageRank, degrees and neighbourhoods on small shapes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from simgraph.operators import graph as g


def _graph(spark, edges, extra_vertices=()):
    e = spark.createDataFrame(edges or [], "src string, dst string")
    ids = {v for pair in edges for v in pair} | set(extra_vertices)
    v = spark.createDataFrame([(i,) for i in sorted(ids)], "id string")
    return v, e


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in ids if find(j) == find(i)) for i in ids}


def test_long_chain_converges(spark):
    n = 200
    edges = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n)]
    random.Random(7).shuffle(edges)
    v, e = _graph(spark, edges)
    comps = dict(g.connected_components(v, e).collect())
    assert set(comps.values()) == {"v0000"}
    assert len(comps) == n + 1


def test_components_match_union_find(spark):
    rng = random.Random(3)
    ids = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(90)]
    v, e = _graph(spark, edges, ids)
    got = dict(g.connected_components(v, e).collect())
    assert got == _union_find(ids, edges)


def test_cycle_star_and_isolated(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("h", "s1"), ("h", "s2"), ("h", "s3")]
    v, e = _graph(spark, edges, ["z"])
    comps = dict(g.connected_components(v, e).collect())
    assert comps == {"a": "a", "b": "a", "c": "a", "h": "h", "s1": "h", "s2": "h", "s3": "h", "z": "z"}
    assert [r.id for r in g.isolated_nodes(v, g.node_degrees(e)).collect()] == ["z"]
    sizes = {r.component: (r.vertices, r.edges) for r in g.component_sizes(g.connected_components(v, e), g.node_degrees(e)).collect()}
    assert sizes == {"a": (3, 3), "h": (4, 3), "z": (1, 0)}


def test_no_edges(spark):
    v, e = _graph(spark, [], ["x", "y"])
    assert dict(g.connected_components(v, e).collect()) == {"x": "x", "y": "y"}
    ranks = dict(g.pagerank(v, e).collect())
    assert ranks == pytest.approx({"x": 1.0, "y": 1.0})
    assert g.node_degrees(e).count() == 0


def _pagerank_python(ids, edges, rounds=10, undirected=False):
    links = list(edges) + ([(b, a) for a, b in edges] if undirected else [])
    out = {i: 0 for i in ids}
    for a, _ in links:
        out[a] += 1
    r = {i: 1.0 for i in ids}
    for _ in range(rounds):
        nxt = {i: 0.0 for i in ids}
        for a, b in links:
            nxt[b] += r[a] / out[a]
        r = {i: 0.15 + 0.85 * nxt[i] for i in ids}
    total = sum(r.values())
    return {i: x * len(ids) / total for i, x in r.items()}


@pytest.mark.parametrize("undirected", [False, True])
def test_pagerank_matches_plain_python(spark, undirected):
    rng = random.Random(11)
    ids = [f"p{i:02d}" for i in range(30)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(70)]
    edges += edges[:5]  # repeated edges count
    v, e = _graph(spark, edges, ids)
    got = dict(g.pagerank(v, e, undirected=undirected).collect())
    assert got == pytest.approx(_pagerank_python(ids, edges, undirected=undirected), rel=1e-9)
    assert sum(got.values()) == pytest.approx(len(ids))


def test_degrees_sum_to_twice_the_edges(spark):
    edges = [("a", "b"), ("a", "b"), ("b", "b"), ("c", "a")]
    _, e = _graph(spark, edges)
    deg = dict(g.node_degrees(e).collect())
    assert deg == {"a": 3, "b": 4, "c": 1}
    assert sum(deg.values()) == 2 * len(edges)
    assert dict(g.out_degrees(e).collect()) == {"a": 2, "b": 1, "c": 1}


def test_neighbourhood_hops(spark):
    edges = [("a", "b"), ("c", "b"), ("c", "d"), ("d", "e")]
    v, e = _graph(spark, edges)
    seeds = spark.createDataFrame([("a",), ("missing",)], "id string")
    got = {(r.seed, r.id, r.hops) for r in g.neighbourhood(seeds, v, e, hops=2).collect()}
    assert got == {("a", "a", 0), ("a", "b", 1), ("a", "c", 2)}


def test_high_degree_subgraph_is_one_pass(spark):
    hub_edges = [("h", f"x{i}") for i in range(11)] + [("k", f"y{i}") for i in range(11)] + [("h", "k")]
    _, e = _graph(spark, hub_edges)
    kept = g.high_degree_subgraph(e).select("src", "dst").collect()
    assert [(r.src, r.dst) for r in kept] == [("h", "k")]


def test_induced_subgraph_keeps_both_ends(spark):
    e = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 0.5), ("d", "a", 0.9)], "source string, target string, weight double")
    kept = spark.createDataFrame([("a",), ("b",), ("d",)], "id string")
    got = {(r.source, r.target) for r in g.induced_subgraph(e, kept, "source", "target").collect()}
    assert got == {("a", "b"), ("d", "a")}
    assert e.where(F.col("weight") > 2).count() == 0


def test_resolve_endpoints_multiplies_repeated_ids_through_the_grid(spark, monkeypatch):
    from simgraph.operators import similarity as sim

    monkeypatch.setattr(sim, "EXPANSION_GROUP_ROWS", 2)
    nodes = spark.createDataFrame(
        [("a", "Known")] * 5 + [("b", "Unknown")] * 3 + [("c", "Known"), (None, "Known")], "id string, status string"
    )
    edges = spark.createDataFrame(
        [("a", "b", "1.0"), ("a", "b", "1.0"), ("b", "c", "0.5"), ("a", "x", "0.7"), (None, "a", "0.9")],
        "source string, target string, weight string",
    )
    got = g.resolve_edge_endpoints(edges, nodes)
    assert got.columns == ["source", "target", "weight", "source_status", "target_status"]
    counts = {}
    for r in got.collect():
        counts[(r.source, r.target)] = counts.get((r.source, r.target), 0) + 1
    assert counts == {("a", "b"): 2 * 5 * 3, ("b", "c"): 3}
