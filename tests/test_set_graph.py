"""Counts, degrees and components taken from linked sets equal those of the edges themselves."""

from __future__ import annotations

import random

import pytest

from simgraph.operators import graph as g
from simgraph.operators import set_graph
from simgraph.operators import similarity as sim


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id string, set array<string>").repartition(3)


def _mixed_rows():
    # Repeated ids with equal and with different sets, a family of equal sets,
    # a token in every set, single-token and empty sets, and a null set.
    rng = random.Random(5)
    rows = [(f"f{i}", ["A", "B", "C"]) for i in range(9)]
    rows += [(f"r{rng.randrange(25):02d}", sorted({"A", *rng.choices("BCDEFGH", k=rng.randrange(4))})) for _ in range(60)]
    return rows + [("f1", ["A", "B"]), ("only", ["Z", "Y"]), ("only", ["Z", "Y"]), ("e", []), ("n", None)]


def test_degrees_and_components_equal_those_of_the_edges(spark, monkeypatch):
    # Blocks of three sets cut the token that every set holds into many cells.
    monkeypatch.setattr(sim, "TOKEN_BLOCK_SETS", 3)
    rows = _mixed_rows()
    table = _rows(spark, rows)
    links = sim.link_sets(table, threshold=0.4, inclusive=True, min_overlap=2)
    want = {}
    edges = []
    for ia, a in rows:
        for ib, b in rows:
            if a and b and ia != ib and len(set(a) & set(b)) >= 2 and 10 * len(set(a) & set(b)) >= 4 * len(set(a) | set(b)):
                want[ia] = want.get(ia, 0) + 1
                if ia < ib:
                    edges.append((ia, ib))
    assert dict(set_graph.link_degrees(links).collect()) == want
    assert sorted((r.src, r.dst) for r in sim.pair_edges(links).collect()) == sorted(edges)

    vertices = table.select("id").distinct()
    all_edges = spark.createDataFrame(edges, "src string, dst string")
    few = set_graph.spanning_edges(links)
    assert dict(g.connected_components(vertices, few).collect()) == dict(
        g.connected_components(vertices, all_edges).collect())


def test_weight_counts_of_two_tables(spark):
    left = _rows(spark, [("u1", ["A", "B"]), ("u2", ["A", "B"]), ("u3", ["C"])])
    right = _rows(spark, [("k1", ["A", "B"]), ("k1", ["A", "B"]), ("k2", ["A", "B", "C", "D"]), ("k3", ["C"])])
    links = sim.link_sets(left, right, threshold=0.4)
    assert dict(set_graph.weight_counts(links).collect()) == {1.0: 5, 0.5: 2}


def test_a_family_costs_its_rows_not_its_edges(spark):
    links = sim.link_sets(_rows(spark, [(f"m{i:04d}", ["A", "B"]) for i in range(2000)]), threshold=0.5)
    assert links.pairs.count() == 1
    assert set_graph.spanning_edges(links).count() <= 2 * 2000 + 1
    assert {r.degree for r in set_graph.link_degrees(links).collect()} == {1999}


@pytest.mark.parametrize("undirected", [False, True])
def test_ranks_from_sets_equal_those_over_edges(spark, monkeypatch, undirected):
    # Stretches of seven ids cut every running sum into many parts.
    monkeypatch.setattr(set_graph, "STRETCH_IDS", 7)
    table = _rows(spark, _mixed_rows())
    vertices = table.select("id").distinct()
    links = sim.link_sets(table, threshold=0.4, inclusive=True, min_overlap=2)
    want = dict(g.pagerank(vertices, sim.pair_edges(links), undirected=undirected).collect())
    assert dict(set_graph.pagerank(vertices, links, undirected=undirected).collect()) == pytest.approx(want, rel=1e-12)


def test_ranks_of_an_empty_table(spark):
    table = _rows(spark, [])
    assert set_graph.pagerank(table.select("id"), sim.link_sets(table, threshold=0.4)).count() == 0


def _neighbours(rows):
    near = {ia: set() for ia, _ in rows}
    for ia, a in rows:
        for ib, b in rows:
            if a and b and ia != ib and len(set(a) & set(b)) >= 2 and 10 * len(set(a) & set(b)) >= 4 * len(set(a) | set(b)):
                near[ia].add(ib)
    return near


def test_cores_and_triangles_equal_a_plain_count(spark):
    rows = _mixed_rows()
    table, near = _rows(spark, rows), _neighbours(rows)
    vertices, links = table.select("id").distinct(), sim.link_sets(table, threshold=0.4, inclusive=True, min_overlap=2)

    cores, left, k = {}, set(near), 0
    while left:
        out = {i for i in left if len(near[i] & left) <= k}
        cores |= dict.fromkeys(out, k)
        left -= out
        k += not out
    assert dict(set_graph.core_numbers(vertices, links).collect()) == cores and max(cores.values()) > 5

    for i, neighbours, triangles, coefficient in set_graph.clustering_coefficients(vertices, links).collect():
        closed = sum(b in near[a] for a in near[i] for b in near[i] if a < b)
        pairs = len(near[i]) * (len(near[i]) - 1) // 2
        assert (neighbours, triangles) == (len(near[i]), closed)
        assert coefficient == (pytest.approx(closed / pairs) if pairs else None)


def test_reach_is_close_to_the_number_of_ids_within_two_links(spark):
    rows = _mixed_rows() + [(f"m{i:05d}", ["A", "B", "M"]) for i in range(3000)]
    table = _rows(spark, rows)
    vertices, links = table.select("id").distinct(), sim.link_sets(table, threshold=0.4, inclusive=True, min_overlap=2)
    got = dict(set_graph.reach(vertices, links).collect())
    near = _neighbours(_mixed_rows() + rows[-1:])
    # All of the large family stand for one id here.
    size = lambda ids: len(ids) + 2999 * (rows[-1][0] in ids)
    for i in near:
        assert got[i] == pytest.approx(size({i} | near[i] | {b for a in near[i] for b in near[a]}), rel=0.05)
    assert got["e"] == got["n"] == 1
