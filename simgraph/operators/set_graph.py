"""Counts, degrees and components of a similarity graph, without building its edges.

A family of ``m`` records with one domain set holds about ``m * m / 2`` edges.
What is only counted follows from the linked pairs of distinct sets and the
number of rows holding each (:class:`~simgraph.operators.similarity.SetLinks`),
so such a family costs ``m`` rows here.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simgraph.operators.graph import PAGERANK_ROUNDS, RESET_PROBABILITY
from simgraph.operators.similarity import SetLinks, pair_edges
from simgraph.session import checkpointed

#: Consecutive ids that one task adds up at most when values are summed in the order of ids.
STRETCH_IDS = 100_000


def weight_counts(links: SetLinks) -> DataFrame:
    """Edges per weight between two tables, one for every pair of rows: ``weight, times``."""
    return links.pairs.groupBy("weight").agg(F.sum(F.col("rows_a") * F.col("rows_b")).alias("times"))


def link_degrees(links: SetLinks) -> DataFrame:
    """Linked rows of other ids, summed over the rows of each id: ``id, degree``.

    For a table linked with itself.  Rows of one id never link, so their share
    is taken off again.  Ids without a link are absent.
    """
    pairs = links.pairs.select("set_a", "set_b", "rows_a", "rows_b")
    same = F.col("set_a") == F.col("set_b")
    per_set = (
        pairs.select(F.col("set_a").alias("key"), F.col("rows_b").alias("n"), same.cast("int").alias("_self"))
        .unionByName(pairs.where(~same).select(
            F.col("set_b").alias("key"), F.col("rows_a").alias("n"), F.lit(0).alias("_self")))
        .groupBy("key").agg(F.sum("n").alias("linked"), F.max("_self").alias("_self"))
    )
    held = links.left.groupBy("id", "key").agg(F.count(F.lit(1)).alias("times"))
    others = held.join(per_set, "key").select(
        "id", (F.col("times") * (F.col("linked") - F.col("_self") * F.col("times"))).alias("n")
    )
    # Ids whose rows hold different sets: take off the links between those sets.
    several = held.groupBy("id").agg(F.count(F.lit(1)).alias("_sets")).where(F.col("_sets") > 1)
    mixed = held.join(several, "id", "left_semi")
    a = mixed.select("id", F.col("key").alias("set_a"), F.col("times").alias("_ta"))
    b = mixed.select("id", F.col("key").alias("set_b"), F.col("times").alias("_tb"))
    own = pairs.where(~same).join(a, "set_a").join(b, ["id", "set_b"]).select(
        "id", (F.lit(-2) * F.col("_ta") * F.col("_tb")).alias("n")
    )
    degrees = others.unionByName(own).groupBy("id").agg(F.sum("n").alias("degree"))
    return degrees.where(F.col("degree") > 0)


def spanning_edges(links: SetLinks) -> DataFrame:
    """Few edges with the same connected components as all edges: ``src, dst``.

    Every id that holds a linked set joins the smallest id holding it, and the
    smallest ids of two linked sets join each other.  All rows of two linked
    sets are connected: across the pair, or because a set that links with
    another one also links with itself.
    """
    pairs = links.pairs.select("set_a", "set_b")
    a = links.left.select("id", F.col("key").alias("set_a"))
    b = links.right.select("id", F.col("key").alias("set_b"))
    first_a = a.groupBy("set_a").agg(F.min("id").alias("src"))
    first_b = b.groupBy("set_b").agg(F.min("id").alias("dst"))
    members = [
        side.join(pairs.select(key), key, "left_semi").join(first, key).select(
            F.col("id").alias("src"), F.col(name).alias("dst"))
        for side, first, key, name in ((a, first_a, "set_a", "src"), (b, first_b, "set_b", "dst"))
    ]
    across = pairs.join(first_a, "set_a").join(first_b, "set_b").select("src", "dst")
    return across.unionByName(members[0]).unionByName(members[1])


def duplicate_edges(links: SetLinks) -> DataFrame:
    """Ordered pairs of ids in more than one edge of a table linked with itself: ``src, dst, count``.

    Only ids with several rows can repeat an edge, so only their edges are built.
    """
    often = links.left.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    repeated, single = links.left.join(often, "id", "left_semi"), links.left.join(often, "id", "left_anti")
    edges = pair_edges(links._replace(left=repeated)).unionByName(pair_edges(links._replace(left=single, right=repeated)))
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def group_links(links: SetLinks, group: str) -> DataFrame:
    """Edges per unordered pair of the groups of their two rows: ``group_1, group_2, edges``.

    For a table linked with itself whose rows carry the column ``group``, never
    null.  Counted from the rows per set and group; pairs of rows with equal
    ids are no edges and are taken off again.
    """
    often = links.left.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    repeated = links.left.join(often, "id", "left_semi")
    same_set, n_a, n_b = F.col("set_a") == F.col("set_b"), F.col("n_a"), F.col("n_b")

    def row_pairs(rows: DataFrame, within: list[str], sign: int) -> DataFrame:
        sizes = rows.groupBy("key", group, *within).agg(F.count(F.lit(1)).alias("n"))
        a = sizes.select(F.col("key").alias("set_a"), F.col(group).alias("g_a"), F.col("n").alias("n_a"), *within)
        b = sizes.select(F.col("key").alias("set_b"), F.col(group).alias("g_b"), F.col("n").alias("n_b"), *within)
        met = links.pairs.select("set_a", "set_b").join(a, "set_a").join(b, ["set_b", *within])
        times = (
            F.when(~same_set | (F.col("g_a") < F.col("g_b")), n_a * n_b)
            .when(F.col("g_a") == F.col("g_b"), F.floor(n_a * (n_a - 1) / 2)).otherwise(0)
        )
        return met.select(F.least("g_a", "g_b").alias("group_1"), F.greatest("g_a", "g_b").alias("group_2"), (times * sign).alias("n"))

    counted = row_pairs(links.left, [], 1).unionByName(row_pairs(repeated, ["id"], -1))
    return counted.groupBy("group_1", "group_2").agg(F.sum("n").cast("bigint").alias("edges")).where("edges > 0")


def neighbourhood(seeds: DataFrame, vertices: DataFrame, links: SetLinks, hops: int = 2) -> DataFrame:
    """Ids within ``hops`` edges of each seed, direction ignored: ``seed, id, hops``.

    For a table linked with itself.  Each hop goes from the ids reached last to
    their sets, on to the sets linked with those, and to the ids holding them,
    so it touches rows near the seeds and never the edges between them.  A seed
    that is not among the vertices gives no rows.
    """
    held = links.left.select("id", "key").distinct()
    pairs = links.pairs.select(F.col("set_a").alias("key"), F.col("set_b").alias("other"))
    start = seeds.select("id").distinct().join(vertices.select("id"), "id", "left_semi")
    reached = last = checkpointed(start.select(F.col("id").alias("seed"), "id", F.lit(0).alias("hops")))
    for hop in range(1, hops + 1):
        at = checkpointed(last.join(held, "id").select("seed", "key").distinct())
        linked = at.join(pairs, "key").select("seed", F.col("other").alias("key")).unionByName(
            at.withColumnRenamed("key", "other").join(pairs, "other").select("seed", "key")
        ).distinct()
        near = linked.join(held, "key").select("seed", "id").distinct()
        last = checkpointed(near.join(reached, ["seed", "id"], "left_anti").withColumn("hops", F.lit(hop)))
        reached = reached.unionByName(last)
    return reached


def _near_ids(ids: DataFrame, links: SetLinks, runs: int) -> DataFrame:
    """The ids around every linked set: ``key, id, takes, sends, stretch``.

    ``takes`` counts the id's rows that hold the set and ``sends`` those that
    hold a set linked with it, so an id has ``takes * sends`` edges with another
    one, added up over the sets.  ``stretch`` numbers the runs of consecutive ids.
    """
    held = links.left.groupBy("id", "key").agg(F.count(F.lit(1)).alias("times"))
    selves = links.pairs.where("set_a = set_b").select(F.col("set_a").alias("key"), F.col("set_b").alias("other"))
    ways = _both_ways(links.pairs).select("key", "other").unionByName(selves)
    sends = ways.join(held.withColumnRenamed("key", "other"), "other").select("key", "id", F.lit(0).alias("takes"), F.col("times").alias("sends"))
    takes = held.join(ways, "key", "left_semi").select("key", "id", F.col("times").alias("takes"), F.lit(0).alias("sends"))
    near = sends.unionByName(takes).groupBy("key", "id").agg(F.sum("takes").alias("takes"), F.sum("sends").alias("sends"))
    if runs <= 1:
        return near.withColumn("stretch", F.lit(0))
    places = ids.repartitionByRange(runs, "id").withColumn("stretch", F.spark_partition_id())
    return near.join(checkpointed(places), "id")


def _received(near: DataFrame, value: Column, earlier_only: bool, runs: int) -> DataFrame:
    """``value`` summed over the edges of each id to smaller ids, or to all others: ``id, received``, a row per set."""
    near = near.select("key", "id", "takes", "stretch", value.alias("value"))
    taking, takes = F.col("takes") > 0, F.col("takes")
    if not earlier_only:
        sums = near.groupBy("key").agg(F.sum("value").alias("all"))
        return near.where(taking).join(sums, "key").select("id", (takes * (F.col("all") - F.col("value"))).alias("received"))
    # Summed within stretches of ids and then over them, so a set near very many ids is no single task.
    before = (Window.unboundedPreceding, -1)
    inside = F.sum("value").over(Window.partitionBy("key", "stretch").orderBy("id").rowsBetween(*before))
    within = near.withColumn("inside", inside).where(taking & F.col("inside").isNotNull()).select("id", (takes * F.col("inside")).alias("received"))
    if runs <= 1:
        return within
    outside = F.sum("sum").over(Window.partitionBy("key").orderBy("stretch").rowsBetween(*before))
    sums = near.groupBy("key", "stretch").agg(F.sum("value").alias("sum")).select("key", "stretch", outside.alias("outside"))
    across = near.where(taking).join(sums.where("outside is not null"), ["key", "stretch"]).select("id", (takes * F.col("outside")).alias("received"))
    return within.unionByName(across)

def pagerank(vertices: DataFrame, links: SetLinks, undirected: bool = False, rounds: int = PAGERANK_ROUNDS,
             reset_probability: float = RESET_PROBABILITY) -> DataFrame:
    """Fixed-round PageRank of a table linked with itself, each edge leading from the smaller to the larger id.

    The same ranks as :func:`simgraph.operators.graph.pagerank` over all edges:
    an id receives from the smaller ids near its sets, so sums running along
    the ids take the place of edges.  ``vertices`` holds distinct ids.  With
    ``undirected`` every edge is followed both ways.  Returns ``id, pagerank``.
    """
    ids = checkpointed(vertices.select("id"))
    runs = -(-ids.count() // STRETCH_IDS)
    near = checkpointed(_near_ids(ids, links, runs))
    leaving = _received(near, F.col("sends"), False, runs)
    if not undirected:
        entering = _received(near, F.col("sends"), True, runs)
        leaving = leaving.unionByName(entering.select("id", (-F.col("received")).alias("received")))
    leaving = leaving.groupBy("id").agg(F.sum("received").alias("n")).where("n > 0")
    shares = near.join(leaving, "id", "left").withColumn("share", F.coalesce(F.col("sends") / F.col("n"), F.lit(0.0)))
    shares = checkpointed(shares.select("key", "id", "takes", "stretch", "share"))
    ranks, nothing = ids.withColumn("rank", F.lit(1.0)), ids.withColumn("received", F.lit(0.0))
    for _ in range(rounds):
        received = _received(shares.join(ranks, "id"), F.col("share") * F.col("rank"), not undirected, runs).unionByName(nothing)
        rank = reset_probability + (1 - reset_probability) * F.sum("received")
        ranks = checkpointed(received.groupBy("id").agg(rank.alias("rank")))
    total, n = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
    return ranks.select("id", (F.col("rank") * (n / (total or 1))).alias("pagerank"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every link between two different sets in both directions: ``key, other, weight``."""
    apart = pairs.where("set_a != set_b")
    return apart.select(F.col("set_a").alias("key"), F.col("set_b").alias("other"), "weight").unionByName(
        apart.select(F.col("set_b").alias("key"), F.col("set_a").alias("other"), "weight"))


class Profiles(NamedTuple):
    """The graph of a table linked with itself, with ids of the same sets drawn together.

    Such ids have the same neighbours.  ``members``: ``id, profile``.  ``near``:
    ``profile, neighbour, n``, the ``n`` ids of one profile that are neighbours of
    each id of the other; ids of one profile that are neighbours are listed too.
    """

    members: DataFrame
    near: DataFrame


def linked_profiles(links: SetLinks) -> Profiles:
    """The :class:`Profiles` of linked sets, written once."""
    held = links.left.groupBy("id").agg(F.array_sort(F.collect_set("key")).alias("sets"))
    profiles = checkpointed(held.groupBy("sets").agg(F.count(F.lit(1)).alias("n")).withColumn("profile", F.monotonically_increasing_id()))
    keys = profiles.select("profile", "n", F.explode("sets").alias("key"))
    selves = links.pairs.where("set_a = set_b").select(F.col("set_a").alias("key"), F.col("set_b").alias("other"))
    ways = _both_ways(links.pairs).select("key", "other").unionByName(selves)
    near = keys.select("profile", "key").join(ways, "key").select("profile", "other").distinct()
    near = near.join(keys.select(F.col("profile").alias("neighbour"), "n", F.col("key").alias("other")), "other")
    # An id is no neighbour of its own.
    others = F.col("n") - (F.col("profile") == F.col("neighbour")).cast("int")
    near = checkpointed(near.select("profile", "neighbour", others.alias("n")).distinct().where("n > 0"))
    return Profiles(held.join(profiles.select("sets", "profile"), "sets").select("id", "profile"), near)


def core_numbers(vertices: DataFrame, links: SetLinks) -> DataFrame:
    """How deep each id sits in its family: ``id, core``, for a table linked with itself.

    The core number is the largest ``k`` for which the id belongs to a group whose
    members each have ``k`` neighbours inside it.  Every id starts with its number
    of neighbours and then, round by round, takes the largest ``k`` for which ``k``
    of them have at least ``k``, until nothing changes (Lü et al., 2016).  Rounds
    run over :class:`Profiles`, so a family of equal sets is one row.
    """
    members, near = linked_profiles(links)
    cores = checkpointed(near.groupBy("profile").agg(F.sum("n").alias("core")))
    total, last = cores.agg(F.sum("core")).first()[0], None
    downwards = Window.partitionBy("profile").orderBy(F.desc("core"))
    while total != last:
        heard = near.join(cores.withColumnRenamed("profile", "neighbour"), "neighbour").groupBy("profile", "core").agg(F.sum("n").alias("n"))
        reached = heard.select("profile", F.least("core", F.sum("n").over(downwards)).alias("core"))
        cores = checkpointed(reached.groupBy("profile").agg(F.max("core").alias("core")))
        total, last = cores.agg(F.sum("core")).first()[0], total
    return vertices.join(members.join(cores, "profile"), "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))


#: Precision of the distinct-count sketches: 2^12 registers, a standard error of 1.6 %.
SKETCH_PRECISION = 12


def reach(vertices: DataFrame, links: SetLinks, hops: int = 2) -> DataFrame:
    """About how many ids lie within ``hops`` edges of each id, itself included: ``id, reach``.

    For a table linked with itself.  Every one of the :class:`Profiles` starts
    with a distinct-count sketch of its ids and takes over those of its
    neighbours in each hop, so no neighbourhood is ever listed.  Small numbers
    are exact; the standard error of large ones is 1.6 %.
    """
    members, near = linked_profiles(links)
    linked = near.select("profile").distinct()
    known = checkpointed(members.join(linked, "profile", "left_semi").groupBy("profile").agg(F.hll_sketch_agg("id", SKETCH_PRECISION).alias("ids")))
    ways = near.select("profile", "neighbour").unionByName(linked.withColumn("neighbour", F.col("profile"))).distinct()
    for _ in range(hops):
        heard = ways.join(known.withColumnRenamed("profile", "neighbour"), "neighbour")
        known = checkpointed(heard.groupBy("profile").agg(F.hll_union_agg("ids").alias("ids")))
    counted = members.join(known.select("profile", F.hll_sketch_estimate("ids").cast("double").alias("reach")), "profile")
    return vertices.join(counted, "id", "left").select("id", F.coalesce("reach", F.lit(1.0)).alias("reach"))


def clustering_coefficients(vertices: DataFrame, links: SetLinks) -> DataFrame:
    """How closely each id's neighbours are linked: ``id, neighbours, triangles, coefficient``.

    For a table linked with itself.  ``triangles`` counts the pairs of neighbours
    that are neighbours of each other, and ``coefficient`` is their share of all
    pairs, null with fewer than two neighbours.  Triangles of three
    :class:`Profiles` are found once each, from the corner with the fewest
    neighbouring profiles, so a hub never pairs all of its neighbours; those
    with two or three corners in one profile follow from its size.
    """
    members, near = linked_profiles(links)
    inside = near.where("profile = neighbour").select("profile", F.col("n").alias("own"))
    apart = near.where("profile != neighbour")
    # Neighbours in both profiles of an edge: two in the other one, or one in each.
    edges = apart.join(inside, "profile", "left").join(inside.select(F.col("profile").alias("neighbour"), F.lit(1).alias("linked")), "neighbour", "left")
    pairs_there = F.when(F.col("linked").isNotNull(), F.col("n") * (F.col("n") - 1) / 2).otherwise(0)
    counts = edges.select("profile", (pairs_there + F.coalesce(F.col("own") * F.col("n"), F.lit(0))).cast("bigint").alias("t"))
    counts = counts.unionByName(inside.select("profile", (F.col("own") * (F.col("own") - 1) / 2).cast("bigint").alias("t")))

    place = apart.groupBy("profile").agg(F.count(F.lit(1)).alias("_d")).select("profile", F.struct("_d", "profile").alias("place"))
    placed = apart.join(place, "profile").join(place.select(F.col("profile").alias("neighbour"), F.col("place").alias("then")), "neighbour")
    # The size of each end comes from the row that leads to it.
    sizes = apart.select(F.col("neighbour").alias("profile"), "n").distinct()
    up = checkpointed(placed.where("place < then").join(sizes.withColumnRenamed("n", "m"), "profile").select("profile", "neighbour", "m", "n", "then"))
    b = up.select("profile", F.col("neighbour").alias("b"), "m", F.col("n").alias("n_b"), F.col("then").alias("then_b"))
    c = up.select("profile", F.col("neighbour").alias("c"), F.col("n").alias("n_c"), F.col("then").alias("then_c"))
    closing = up.select(F.col("profile").alias("b"), F.col("neighbour").alias("c"))
    found = b.join(c, "profile").where("then_b < then_c").join(closing, ["b", "c"])
    corners = F.array(
        F.struct("profile", (F.col("n_b") * F.col("n_c")).alias("t")),
        F.struct(F.col("b").alias("profile"), (F.col("m") * F.col("n_c")).alias("t")),
        F.struct(F.col("c").alias("profile"), (F.col("m") * F.col("n_b")).alias("t")),
    )
    triangles = counts.unionByName(found.select(F.explode(corners).alias("x")).select("x.*")).groupBy("profile").agg(F.sum("t").alias("triangles"))
    known = near.groupBy("profile").agg(F.sum("n").alias("neighbours")).join(triangles, "profile")
    rows = vertices.join(members.join(known, "profile"), "id", "left").fillna(0, ["neighbours", "triangles"])
    all_pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return rows.select("id", "neighbours", "triangles", F.try_divide(F.col("triangles").cast("double"), all_pairs).alias("coefficient"))


def communities(links: SetLinks, rounds: int = 10) -> DataFrame:
    """Label propagation over a table of unique ids linked with itself: ``id, community, size``.

    Every id starts with itself as label.  In each round all ids take the most
    frequent label among themselves and their neighbours, ties by the smaller
    one.  The ids of one set have the same neighbours, so after the first round,
    when every label is still unique and the smallest wins, they share a label
    and rounds run over sets.
    """
    sets = checkpointed(links.left.groupBy("key").agg(F.min("id").alias("label"), F.count(F.lit(1)).alias("n")))
    own = sets.select("key", F.col("key").alias("other"))
    ways = checkpointed(_both_ways(links.pairs).select("key", "other").unionByName(own))
    sizes = sets.select(F.col("key").alias("other"), "n")
    labels = sets.select(F.col("key").alias("other"), "label")
    labels = checkpointed(ways.join(labels, "other").groupBy("key").agg(F.min("label").alias("label")))
    for _ in range(rounds - 1):
        heard = ways.join(labels.withColumnRenamed("key", "other").join(sizes, "other"), "other")
        counted = heard.groupBy("key", "label").agg(F.sum("n").alias("n"))
        best = counted.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("less"), "label")).alias("best"))
        labels = checkpointed(best.select("key", F.col("best.label").alias("label")))
    held = labels.join(sets.select("key", "n"), "key").groupBy("label").agg(F.sum("n").alias("size"))
    named = labels.join(held, "label").select("key", F.col("label").alias("community"), "size")
    return links.left.join(named, "key").select("id", "community", "size")


def representatives(links: SetLinks, place: Column) -> DataFrame:
    """A set of ids that no link joins, and one of them for every id: ``id, representative, weight``.

    For a table of unique ids linked with itself.  Ids are taken in the order of
    ``place``, a unique value of each row.  An id linked with no representative
    before it becomes one; every other id goes to the one before it of highest
    weight, ties by the earlier one.

    Only the first id of a set can become a representative, so the choice runs
    over sets: in each round those with no undecided set before them among
    their neighbours are chosen, and their neighbours are out.
    """
    rows = checkpointed(links.left.select("id", "key", place.alias("place")))
    first = checkpointed(rows.groupBy("key").agg(F.min("place").alias("place"), F.min_by("id", "place").alias("representative")))
    ways = _both_ways(links.pairs).join(first.select("key", "place"), "key").join(
        first.select(F.col("key").alias("other"), F.col("place").alias("before")), "other")
    # Candidates of each set, of which some come before its first id.
    ways = checkpointed(ways.select("key", "other", "weight", (F.col("before") < F.col("place")).alias("earlier")))
    left = first.select("key")
    open_ways = ways.where("earlier").select("key", "other")
    chosen = None
    while not left.isEmpty():
        now = checkpointed(left.join(open_ways.select("key"), "key", "left_anti"))
        chosen = now if chosen is None else chosen.unionByName(now)
        out = open_ways.join(now.withColumnRenamed("key", "other"), "other", "left_semi").select("key")
        left = checkpointed(left.join(now.unionByName(out), "key", "left_anti"))
        open_ways = checkpointed(
            open_ways.join(left, "key", "left_semi").join(left.withColumnRenamed("key", "other"), "other", "left_semi")
            .select("key", "other"))
    if chosen is None:
        return rows.select("id", F.col("id").alias("representative"), F.lit(1.0).alias("weight"))
    heads = checkpointed(first.join(chosen, "key"))
    inside = rows.select("id", "key").join(heads.select("key", "representative"), "key").select("id", "representative", F.lit(1.0).alias("weight"))

    # Of the representatives near a set, one that is no better than an earlier one is never taken.
    near = ways.join(heads.select("key"), "key", "left_anti").join(heads.withColumnRenamed("key", "other"), "other")
    earlier = Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("best", F.max("weight").over(earlier)).where("best is null or weight > best")
    met = rows.join(near.select("key", F.col("place").alias("before"), "representative", "weight"), "key").where("before < place")
    outside = met.groupBy("id").agg(F.max_by("representative", "weight").alias("representative"), F.max("weight").alias("weight"))
    return inside.unionByName(outside)
