"""Near-duplicate embeddings within each label, found by search in robust-pruned neighbour graphs.

Vectors of a label are dealt into blocks around centres, each vector to the two
nearest, so close vectors share a block.  In a block, overlapping shards get a
robust-pruned neighbour list each, and the lists of a vector are united into one
flat graph.  From the medoid and from its own place every vector searches the
graph greedily and then widens the search along all neighbours within range.
The recall of each block is audited by brute force on some of its vectors, and a
block that falls short is built again with longer lists.  Every link is verified
by its cosine in double precision.  Equal vectors are one node, and a crowded
block is split into parts that are searched pair by pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.operators.graph import connected_components
from simgraph.session import checkpointed

#: Vectors in a part of a block; a task holds at most two parts.
PART_ROWS = 1000
#: Vectors that the centres are fitted on, at most; all vectors are indexed.
CENTRE_SAMPLE = 10_000
SHARD_ROWS = 250
DEGREE = 12
PRUNE_FACTOR = 1.2
#: The search goes on along vectors whose cosine is this much below the threshold.
RANGE_SLACK = 0.05
AUDITED = 32
MIN_RECALL = 0.98


def prune(x: np.ndarray, degree: int, factor: float = PRUNE_FACTOR) -> np.ndarray:
    """Robust-pruned neighbours of each unit vector in ``x``, ``degree`` columns; -1 fills up.

    The nearest candidate becomes a neighbour and removes all candidates that
    are nearer to it, by ``factor``, than to the vector itself; and so on.
    """
    apart = np.sqrt(np.maximum(0, 2 - 2 * x @ x.T))
    open_to = np.where(np.eye(len(x), dtype=bool), np.inf, apart)
    chosen = np.full((len(x), degree), -1)
    rows = np.arange(len(x))
    for k in range(min(degree, len(x) - 1)):
        nearest = open_to.argmin(1)
        found = np.isfinite(open_to[rows, nearest])
        chosen[found, k] = nearest[found]
        open_to[(factor * apart[nearest] <= apart) & found[:, None]] = np.inf
        open_to[rows, nearest] = np.inf
    return chosen


def build(x: np.ndarray, degree: int, draw: np.random.Generator) -> list[np.ndarray]:
    """One flat graph from the pruned lists of overlapping shards; every edge leads both ways."""
    shards = max(1, -(-2 * len(x) // SHARD_ROWS))
    near = x @ x[draw.choice(len(x), shards, replace=False)].T
    homes = np.argsort(-near, axis=1)[:, :2]
    edges = []
    for shard in range(shards):
        members = np.flatnonzero((homes == shard).any(1))
        for part in np.array_split(draw.permutation(members), max(1, len(members) // (4 * SHARD_ROWS))):
            if len(part) > 1:
                lists = prune(x[part], degree)
                at = np.nonzero(lists >= 0)
                edges.append(np.stack([part[at[0]], part[lists[at]]]))
    if not edges:
        return [np.empty(0, int)] * len(x)
    pairs = np.concatenate(edges, axis=1)
    both = np.unique(np.concatenate([pairs, pairs[::-1]], axis=1), axis=1)
    return np.split(both[1], np.searchsorted(both[0], np.arange(1, len(x))))


def _onward(graph: list[np.ndarray], query: np.ndarray, node: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a neighbour of its node that the query has not seen; marks them as seen."""
    counts = np.array([len(g) for g in graph])[node]
    flat = np.concatenate(graph)
    starts = np.concatenate([[0], np.cumsum([len(g) for g in graph])])[node]
    at = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    pair = np.unique(np.repeat(query, counts) * len(graph) + flat[at])
    pair = pair[~seen.ravel()[pair]]
    seen.ravel()[pair] = True
    return pair // len(graph), pair % len(graph)


def search(x: np.ndarray, graph: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which vectors each one finds at ``threshold`` or more, as a matrix that is true both ways."""
    n = len(x)
    rows = np.arange(n)
    seen = np.eye(n, dtype=bool)
    close = np.zeros((n, n), dtype=bool)
    cosine = lambda q, v: np.concatenate([np.einsum("ij,ij->i", x[q[i : i + 100_000]], x[v[i : i + 100_000]]) for i in range(0, len(q) or 1, 100_000)])
    # Greedy descent from the medoid: each query moves on while a neighbour is closer to it.
    at = np.full(n, int(np.argmax(x @ x.mean(0))))
    best, moving = cosine(rows, at), rows
    while len(moving):
        query, node = _onward(graph, moving, at[moving], seen)
        near = cosine(query, node)
        order = np.lexsort((near, query))
        last = order[np.flatnonzero(np.diff(query[order], append=-1))]
        closer = last[near[last] > best[query[last]]]
        close[query, node] = near >= threshold
        moving = query[closer]
        at[moving], best[moving] = node[closer], near[closer]
    # From there and from its own place, along everything within range.
    query, node = np.concatenate([rows, rows]), np.concatenate([rows, at])
    seen = np.eye(n, dtype=bool)
    seen[rows, at] = True
    close[rows, at] |= best >= threshold
    while len(query):
        query, node = _onward(graph, query, node, seen)
        near = cosine(query, node)
        close[query, node] |= near >= threshold
        query, node = query[near >= threshold - RANGE_SLACK], node[near >= threshold - RANGE_SLACK]
    np.fill_diagonal(close, False)
    return close | close.T


def close_pairs(x: np.ndarray, threshold: float) -> np.ndarray:
    """The matrix of ``search`` on a graph whose audited recall reaches ``MIN_RECALL``."""
    draw = np.random.default_rng(0)
    audited = draw.choice(len(x), min(AUDITED, len(x)), replace=False)
    truth = x[audited] @ x.T >= threshold
    truth[np.arange(len(audited)), audited] = False
    degree = DEGREE
    while True:
        found = search(x, build(x, degree, draw), threshold)
        if (found[audited] & truth).sum() >= MIN_RECALL * truth.sum() or degree >= len(x):
            return found
        degree *= 2


@dataclass(frozen=True)
class Centres:
    """Centres of the blocks of every label that needs more than one."""

    by_label: dict[int, np.ndarray]

    @classmethod
    def fit(cls, nodes: DataFrame) -> Centres:
        """Place centres by a few rounds of k-means on a sample of the crowded labels."""
        sizes = {r["label"]: r["count"] for r in nodes.groupBy("label").count().where(F.col("count") > PART_ROWS).collect()}
        share = min(1.0, CENTRE_SAMPLE / max(1, sum(sizes.values())))
        drawn = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(share * 1_000_000)
        sample = nodes.where(drawn).join(F.broadcast(nodes.sparkSession.createDataFrame([(k,) for k in sizes], "label int")), "label") if sizes else nodes.limit(0)
        places = {}
        for label, rows in sample.select("label", "unit").limit(CENTRE_SAMPLE).toPandas().groupby("label"):
            x = np.stack(rows["unit"].to_numpy())
            centres = x[: max(2, min(len(x) // 4, -(-2 * sizes[label] // PART_ROWS)))]
            for _ in range(5):
                home = (x @ centres.T).argmax(1)
                centres = np.stack([x[home == i].mean(0) if (home == i).any() else c for i, c in enumerate(centres)])
                centres /= np.maximum(1e-12, np.linalg.norm(centres, axis=1, keepdims=True))
            places[int(label)] = centres
        return cls(places)

    def nearest(self, label: int, unit: np.ndarray) -> list[int]:
        """The two blocks of a vector in ascending order, or the only one."""
        centres = self.by_label.get(label)
        return [0] if centres is None else sorted(np.argsort(-(centres @ unit), kind="stable")[:2].tolist())


def linked_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``, and group what is linked.

    Returns per row of ``vec_id, embedding, label``: ``vec_id, n_links`` (other
    rows linked directly), ``component_id`` (smallest ``vec_id`` reachable by
    links) and ``kept`` (whether that is the row's own).  A null label links
    with nothing, and neither do vectors that are null, zero or hold null or
    non-finite numbers.  Equal rows link with each other.
    """
    numbers = F.transform("embedding", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda s, v: s + v * v))
    usable = F.col("label").isNotNull() & F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False)) & ~F.isnan(norm)
    rows = checkpointed(vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.when(usable, F.transform(numbers, lambda v: v / norm)).alias("unit")))
    nodes = rows.where("unit is not null").groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = checkpointed(nodes)
    centres = Centres.fit(nodes)

    def place(batches):
        for rows in batches:
            rows["blocks"] = [centres.nearest(label, unit) for label, unit in zip(rows["label"], rows["unit"], strict=True)]
            yield rows

    kind = vectors.schema["vec_id"].dataType.simpleString()
    placed = nodes.mapInPandas(place, f"label int, unit array<double>, node {kind}, copies bigint, blocks array<int>")
    placed = checkpointed(placed.withColumn("block", F.explode("blocks")))
    parts = placed.groupBy("label", "block").agg(F.ceil(F.count(F.lit(1)) / (1.5 * PART_ROWS)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    spread = placed.join(parts, ["label", "block"]).withColumn("part", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    spread = spread.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        found = close_pairs(np.stack(rows["unit"].to_numpy()), threshold)
        a, b = np.nonzero(found)
        node, part, block = rows["node"].to_numpy(), rows["part"].to_numpy(), rows["block"].iat[0]
        first = np.array([blocks[0] for blocks in rows["blocks"]])
        last = np.array([blocks[-1] for blocks in rows["blocks"]])
        # Vectors may meet in two blocks, and those of one part in several tasks; one of these counts the link.
        shared = np.where((first[a] == first[b]) | (first[a] == last[b]), first[a], last[a])
        low, high = rows["low"].iat[0], rows["high"].iat[0]
        counts = (shared == block) & ((part[a] != part[b]) | (low == high))
        links = np.bincount(a[counts], rows["copies"].to_numpy()[b[counts]], len(rows)).astype(int)
        root = np.arange(len(rows))
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        return pd.DataFrame({"node": node, "links": links, "root": node[root]})

    found = checkpointed(spread.groupBy("label", "block", "low", "high").applyInPandas(link, f"node {kind}, links bigint, root {kind}").where("links > 0 or node != root"))
    edges = found.where("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst")).distinct()
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    groups = connected_components(ends, edges).select(F.col("id").alias("node"), "component")
    counted = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    counted = counted.select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(counted, ["label", "unit"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
