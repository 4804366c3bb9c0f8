"""The prefix-filtered similarity joins equal brute force at any threshold."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from simgraph.operators import similarity as sim
from simgraph.session import shared_dir

TOKENS = [f"IPR{i}" for i in range(8)] + ["", " IPR1"]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f", "g"]), st.lists(st.sampled_from(TOKENS), max_size=6)),
    min_size=0, max_size=14,
)
thresholds = st.sampled_from([0.1, 0.2, 0.3, 0.5, 2 / 3, 0.7, 0.75, 1.0])


def _table(spark, rows):
    data = [(i, sorted(set(toks))) for i, toks in rows]
    return spark.createDataFrame(data, "id string, set array<string>").repartition(3)


def _score(a, b):
    a, b = set(a), set(b)
    return len(a & b), len(a | b)


def _passes(i, u, t, inclusive, k):
    if u == 0 or i < k:
        return False
    ratio, bound = Fraction(i, u), Fraction(str(t))
    return ratio >= bound if inclusive else ratio > bound


@SETTINGS
@given(rows=rows_strategy, t=thresholds, inclusive=st.booleans(), k=st.sampled_from([1, 2]))
def test_ordered_pairs_equal_brute_force(spark, rows, t, inclusive, k):
    got = Counter((r.src, r.dst, round(r.weight, 12)) for r in
                  sim.ordered_pair_edges(_table(spark, rows), threshold=t, inclusive=inclusive, min_overlap=k).collect())
    want = Counter()
    for ia, a in rows:
        for ib, b in rows:
            if ia < ib:
                i, u = _score(a, b)
                if _passes(i, u, t, inclusive, k):
                    want[(ia, ib, round(i / u, 12))] += 1
    assert got == want


@SETTINGS
@given(left=rows_strategy, right=rows_strategy, t=thresholds)
def test_bipartite_edges_equal_brute_force(spark, left, right, t):
    got = Counter((r.source, r.target, round(r.weight, 12)) for r in
                  sim.bipartite_edges(_table(spark, left), _table(spark, right), threshold=t).collect())
    want = Counter()
    for ia, a in left:
        for ib, b in right:
            i, u = _score(a, b)
            if _passes(i, u, t, False, 1):
                want[(ia, ib, round(i / u, 12))] += 1
    assert got == want


@SETTINGS
@given(rows=rows_strategy, t=st.sampled_from([0.3, 0.5]), tol=st.sampled_from([None, 0, 1, 5]))
def test_symmetric_edges_equal_brute_force(spark, rows, t, tol):
    unique = list({i: toks for i, toks in rows}.items())
    got = Counter((r.src, r.dst, round(r.weight, 12)) for r in
                  sim.symmetric_edges(_table(spark, unique), threshold=t, size_tolerance=tol).collect())
    want = Counter()
    for ia, a in unique:
        want[(ia, ia, 1.0)] += 1
        for ib, b in unique:
            if ia == ib:
                continue
            sa, sb = set(a), set(b)
            if tol is not None and abs(len(sa) - len(sb)) > tol:
                continue
            i, u = _score(a, b)
            if _passes(i, u, t, False, 1):
                want[(ia, ib, round(i / u, 12))] += 1
    assert got == want


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"r{i}", [f"IPR{(i * 7 + j) % 13}" for j in range(i % 5 + 1)]) for i in range(60)]
    one = _table(spark, rows).coalesce(1)
    many = _table(spark, rows).repartition(7)
    a = sim.ordered_pair_edges(one, threshold=0.2, min_overlap=2).collect()
    b = sim.ordered_pair_edges(many, threshold=0.2, min_overlap=2).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_jaccard_of_two_empty_sets_is_zero(spark):
    pairs = spark.createDataFrame([([], []), (["a"], ["a", "b"])], "x array<string>, y array<string>")
    got = [(r.intersection_size, r.union_size, r.jaccard) for r in sim.jaccard_scores(pairs, "x", "y").collect()]
    assert got == [(0, 0, 0.0), (1, 2, 0.5)]


def test_hot_signature_and_hot_token_keep_every_edge(spark, monkeypatch):
    # A third of the rows share one domain set, and one token is in every set;
    # cells of 16 rows split the family of 120 into an 8 x 8 grid.
    monkeypatch.setattr(sim, "EXPANSION_GROUP_ROWS", 16)
    rows = [(f"h{i:03d}", ["IPR0", "IPR1", "IPR2"]) for i in range(120)]
    rows += [(f"r{i:03d}", ["IPR0", f"IPR{10 + i % 40}", f"IPR{60 + i % 7}"]) for i in range(240)]
    table = _table(spark, rows)
    got = Counter((r.src, r.dst) for r in sim.ordered_pair_edges(table, threshold=0.2, min_overlap=2).collect())
    want = Counter()
    for ia, a in rows:
        for ib, b in rows:
            if ia < ib:
                i, u = _score(a, b)
                if _passes(i, u, 0.2, True, 2):
                    want[(ia, ib)] += 1
    assert got == want
    assert sum(1 for a, b in got if a.startswith("h") and b.startswith("h")) == 120 * 119 // 2


def test_capped_join_keeps_k_per_source_inside_a_hot_family(spark):
    family = [(f"k{i:03d}", ["IPR1", "IPR2", "IPR3"]) for i in range(200)]
    sources = [(f"u{i}", ["IPR1", "IPR2", "IPR3"]) for i in range(3)] + [("u9", ["IPR7"])]
    capped = sim.capped_bipartite_edges(_table(spark, sources), _table(spark, family), threshold=0.7, k=5)
    got = {}
    for r in capped.collect():
        got.setdefault(r.source, []).append(r.target)
    assert sorted(got) == ["u0", "u1", "u2"]
    assert all(sorted(v) == [f"k{i:03d}" for i in range(5)] for v in got.values())


@SETTINGS
@given(rows=rows_strategy, right=rows_strategy, t=st.sampled_from([0.2, 0.5, 0.7]))
def test_grid_expansion_equals_brute_force(spark, monkeypatch, rows, right, t):
    # Cells of two rows per side force every repeated set through the salted grid.
    monkeypatch.setattr(sim, "EXPANSION_GROUP_ROWS", 2)
    rows = rows + [("h", ["IPR1", "IPR2"])] * 5
    right = right + [("k", ["IPR1", "IPR2"])] * 3
    got = Counter((r.src, r.dst, round(r.weight, 12)) for r in
                  sim.ordered_pair_edges(_table(spark, rows), threshold=t, min_overlap=1).collect())
    want = Counter()
    for ia, a in rows:
        for ib, b in rows:
            if ia < ib:
                i, u = _score(a, b)
                if _passes(i, u, t, True, 1):
                    want[(ia, ib, round(i / u, 12))] += 1
    assert got == want
    got_b = Counter((r.source, r.target, round(r.weight, 12)) for r in
                    sim.bipartite_edges(_table(spark, rows), _table(spark, right), threshold=t).collect())
    want_b = Counter()
    for ia, a in rows:
        for ib, b in right:
            i, u = _score(a, b)
            if _passes(i, u, t, False, 1):
                want_b[(ia, ib, round(i / u, 12))] += 1
    assert got_b == want_b


def test_links_of_a_frequent_token_are_not_written_on_the_way(spark):
    # 1,200 different sets share two tokens: 719,400 edges from 1,200 rows.
    table = _table(spark, [(f"r{i:04d}", ["H0", "H1", f"T{i}"]) for i in range(1200)]).localCheckpoint()

    def written() -> int:
        folder = Path(shared_dir(spark).removeprefix("file:"))
        return sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())

    before = written()
    assert sim.ordered_pair_edges(table, threshold=0.2, min_overlap=2).count() == 1200 * 1199 // 2
    assert written() - before < 1_000_000
