"""Graph operators over an edge DataFrame ``(src, dst[, weight])`` and vertex ids.

Iterative algorithms run as loops of joins and aggregations.  Each round's
result is checkpointed to the shared folder, so lineage stays short and a
lost executor recomputes one round at most; only single numbers (a count of
unconverged vertices, a sum of ranks) ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.operators.similarity import expand_pairs
from simgraph.session import checkpointed

# PageRank constants: probability of a random jump and the number of rounds.
RESET_PROBABILITY = 0.15
PAGERANK_ROUNDS = 10


def node_degrees(edges: DataFrame) -> DataFrame:
    """Edges in plus edges out per vertex; a self-loop counts twice, repeats count.

    Vertices without edges are absent.  Returns ``id, degree``.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edges per source: ``id, out_degree``."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def isolated_nodes(vertices: DataFrame, degrees: DataFrame) -> DataFrame:
    """Vertices that are neither source nor destination of any edge: those without a degree."""
    return vertices.join(degrees, "id", "left_anti")


def induced_subgraph(edges: DataFrame, kept: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges whose two ends are both in ``kept`` (a DataFrame with column ``id``)."""
    ids = kept.select("id").distinct()
    by_src = edges.join(ids.withColumnRenamed("id", src), src, "left_semi")
    return by_src.join(ids.withColumnRenamed("id", dst), dst, "left_semi").select(*edges.columns)


def high_degree_vertices(degrees: DataFrame, min_degree_exclusive: int = 10) -> DataFrame:
    """Vertices whose degree in the whole graph is above the bound: ``id, degree``."""
    return degrees.where(F.col("degree") > min_degree_exclusive)


def high_degree_subgraph(edges: DataFrame, min_degree_exclusive: int = 10) -> DataFrame:
    """Edges between vertices of degree above the bound, degrees taken once on the full graph."""
    return induced_subgraph(edges, high_degree_vertices(node_degrees(edges), min_degree_exclusive))


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Ordered pairs that occur in more than one edge row: ``src, dst, count``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct pairs ``(hi, lo)`` with ``hi > lo``; self-loops drop."""
    a, b = F.col("src"), F.col("dst")
    return (
        edges.where(a != b)
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    # Link every larger neighbour of u to the smallest vertex of u's closed neighbourhood.
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    return larger.join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    # Link u and its smaller neighbours to the smallest of them.
    smallest = pairs.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    joined = pairs.join(smallest, pairs.hi == smallest.u)
    relinked = joined.where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    own = smallest.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return relinked.unionByName(own).distinct()


def _unsettled(pairs: DataFrame) -> int:
    """Vertices that break the star shape: more than one smaller neighbour, or a parent with a parent."""
    roles = pairs.select(F.col("hi").alias("id"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        pairs.select(F.col("lo").alias("id"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_vertex = roles.groupBy("id").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    bad = (F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1))
    return per_vertex.where(bad).count()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest id of its connected component.

    Direction is ignored and an isolated vertex is its own component.  Runs
    the large-star / small-star rounds of Kiveris et al. (SoCC 2014), which
    converge in a number of rounds logarithmic in the graph size, until every
    component is a star around its smallest vertex.  Every round is
    checkpointed.  Returns ``id, component``.
    """
    pairs = checkpointed(_undirected(edges))
    while _unsettled(pairs):
        pairs = checkpointed(_small_star(_large_star(pairs)))
    parents = pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return vertices.select("id").distinct().join(parents, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def component_sizes(components: DataFrame, degrees: DataFrame) -> DataFrame:
    """Vertices and edge rows per component: ``component, vertices, edges``.

    ``degrees`` holds the ``degree`` of every vertex with edges.  Both ends of
    an edge lie in one component, so its degrees add up to twice its edges.
    """
    counted = components.join(degrees, "id", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("vertices"), F.sum("degree").alias("_ends")
    )
    return counted.select(
        "component", "vertices", F.floor(F.coalesce("_ends", F.lit(0)) / 2).cast("bigint").alias("edges")
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    rounds: int = PAGERANK_ROUNDS,
    reset_probability: float = RESET_PROBABILITY,
    undirected: bool = False,
    checkpoint_every: int = 3,
) -> DataFrame:
    """Fixed-round PageRank, unweighted, repeated edges counted.

    Every vertex starts at 1.0; each round ``r(v) = reset + (1 - reset) *
    sum over u -> v of r(u) / outdeg(u)``, and a vertex without out-edges
    passes nothing on.  Ranks are finally scaled to sum to the vertex count.
    With ``undirected`` every edge is followed both ways.  The edge table is
    reduced once to ``(src, dst, share)`` and checkpointed.  Every round joins it
    with the ranks; adaptive execution splits the edges of a hub.  Ranks are checkpointed every
    ``checkpoint_every`` rounds and after the last, so a lost executor
    recomputes at most that many rounds.  Returns ``id, pagerank``.
    """
    links = edges.select("src", "dst")
    if undirected:
        links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    counted = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"))
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    shares = counted.join(outdeg, "src").select(
        "src", "dst", (F.col("times") / F.col("outdeg")).alias("share")
    )
    shares = checkpointed(shares)
    ids = checkpointed(vertices.select("id").distinct().repartition("id"))
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    damping = 1.0 - reset_probability
    for done in range(1, rounds + 1):
        sent = shares.join(ranks.withColumnRenamed("id", "src"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
        ranks = ids.join(sent, "id", "left").select(
            "id", (F.lit(reset_probability) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("rank")
        )
        if done % checkpoint_every == 0 or done == rounds:
            ranks = checkpointed(ranks)
    totals = ranks.agg(F.sum("rank").alias("total"), F.count(F.lit(1)).alias("n")).first()
    if not totals["n"]:
        return ranks.select("id", F.col("rank").alias("pagerank"))
    factor = totals["n"] / totals["total"]
    return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("pagerank"))


def neighbourhood(seeds: DataFrame, vertices: DataFrame, edges: DataFrame, hops: int = 2) -> DataFrame:
    """Vertices within ``hops`` of each seed, direction ignored: ``seed, id, hops``.

    Breadth-first, one join per hop: the frontier joins the two-way edge
    list and a left-anti join removes vertices already reached from the same
    seed.  A seed that is not a vertex gives no rows.
    """
    links = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    start = seeds.select(F.col("id").alias("seed")).distinct().join(
        vertices.select(F.col("id").alias("seed")).distinct(), "seed"
    )
    reached = start.select("seed", F.col("seed").alias("id"), F.lit(0).alias("hops"))
    frontier = reached
    for hop in range(1, hops + 1):
        step = frontier.join(both, frontier.id == both.a).select("seed", F.col("b").alias("id")).distinct()
        new = step.join(reached, ["seed", "id"], "left_anti").withColumn("hops", F.lit(hop))
        new = checkpointed(new)
        reached = reached.unionByName(new)
        frontier = new
    return reached


def resolve_edge_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Match both ends of each edge to node rows; dangling edges drop, repeated ids multiply.

    ``edges`` has ``source, target`` and ``nodes`` has ``id`` plus any
    columns; node columns come back prefixed ``source_`` and ``target_``, after
    the edge's own columns.
    """
    extra = [c for c in nodes.columns if c != "id"]
    src = nodes.select(F.col("id").alias("set_a"), *[F.col(c).alias(f"source_{c}") for c in extra])
    dst = nodes.select(F.col("id").alias("set_b"), *[F.col(c).alias(f"target_{c}") for c in extra])
    keyed = edges.withColumn("set_a", F.col("source")).withColumn("set_b", F.col("target"))
    # An id repeated in many node rows multiplies every edge that names it; the
    # expansion splits such ids into cells so no task emits an unbounded share.
    return expand_pairs(keyed, src, dst).drop("set_a", "set_b")


def nodes_by_edge_attribute(
    nodes: DataFrame, edges: DataFrame, prop: str = "weight", values: Sequence[str] = ("1.0",)
) -> DataFrame:
    """Node rows at either end of every edge whose property text is one of ``values``."""
    chosen = edges.where(F.col(prop).cast("string").isin(list(values)))
    ids = chosen.select(F.explode(F.array("source", "target")).alias("id")).where(F.col("id").isNotNull())
    return nodes.join(ids.distinct(), "id", "left_semi")
