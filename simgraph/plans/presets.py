"""The three graph presets, as DataFrame plans over protein records.

* **Annotation graph** (P): nodes are complete records; each unannotated
  (Unknown) node links to every annotated (Known) node whose domain set has
  Jaccard similarity above 0.7.
* **Curated graph** (R): records are cleaned, deduplicated, validated and
  normalised; every pair within a size band of 5 above Jaccard 0.5 links in
  both directions, and every record has a self-loop.
* **Clustering graph** (D): records with an entry and InterPro text; each
  pair of rows with different entries links once, from smaller to larger id,
  at Jaccard 0.2 or more with at least two shared domains.

Each preset is a function from a record DataFrame to node and edge
DataFrames; nothing runs until an action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.functions import domain_set, sampled, split_domains
from simgraph.operators import graph as g
from simgraph.operators import records as rec
from simgraph.operators import set_graph
from simgraph.operators import similarity as sim
from simgraph.operators.votes import label_votes, proposals
from simgraph.session import checkpointed

# Preset thresholds.
ANNOTATION_THRESHOLD = 0.7
ANNOTATION_EDGES_PER_SOURCE = 5
CURATED_THRESHOLD = 0.5
CURATED_FIRST_PASS_THRESHOLD = 0.3
CURATED_SIZE_TOLERANCE = 5
CLUSTERING_THRESHOLD = 0.2
CLUSTERING_MIN_OVERLAP = 2


# ---------------------------------------------------------------- annotation (P)

def annotation_nodes(records: DataFrame) -> DataFrame:
    """Nodes of complete records: ``id, name, gene, organism, domains, status``."""
    return rec.build_nodes(records)


def _annotation_sides(records: DataFrame, keep_empty: bool,
                      with_domains: bool = False) -> tuple[DataFrame, DataFrame]:
    """Unknown and Known sides: ``id, set, status`` (and the split ``domains`` on request).

    The compact node table is written once to the shared folder: the join
    reads it several times (distinct sets, token frequencies, expansion back
    to rows), and the record table, with its long sequences, is scanned once.
    """
    complete = rec.drop_incomplete(records, rec.ANNOTATION_REQUIRED)
    columns = [
        F.col("entry").alias("id"),
        domain_set(split_domains("interpro", keep_empty)).alias(sim.SET),
        rec.status().alias("status"),
    ]
    if with_domains:
        columns.append(split_domains("interpro").alias("domains"))
    nodes = checkpointed(complete.select(*columns))
    unknown = nodes.where(F.col("status") == rec.UNKNOWN)
    known = nodes.where(F.col("status") == rec.KNOWN)
    return unknown, known


def annotation_sets(records: DataFrame, *carry: str) -> DataFrame:
    """Domain set and status of complete records: ``id, set, status`` and the carried columns."""
    complete = rec.drop_incomplete(records, rec.ANNOTATION_REQUIRED)
    return complete.select(
        F.col("entry").alias("id"), domain_set(split_domains("interpro")).alias(sim.SET), rec.status().alias("status"), *carry
    )


def edges_between(sources: DataFrame, targets: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Annotation edges from the Unknown rows of one table of sets to the Known rows of another."""
    unknown, known = sources.where(F.col("status") == rec.UNKNOWN), targets.where(F.col("status") == rec.KNOWN)
    return sim.bipartite_edges(unknown, known, threshold=ANNOTATION_THRESHOLD, carry=carry)


def annotation_edges(records: DataFrame, keep_empty: bool = False,
                     threshold: float = ANNOTATION_THRESHOLD) -> DataFrame:
    """Unknown → Known edges above the threshold, uncapped: ``source, target, weight``.

    ``keep_empty`` keeps the empty token a trailing ';' leaves, so two records
    ending in ';' share it.
    """
    unknown, known = _annotation_sides(records, keep_empty)
    return sim.bipartite_edges(unknown, known, threshold=threshold)


def annotation_weights(records: DataFrame, threshold: float = ANNOTATION_THRESHOLD) -> DataFrame:
    """Number of Unknown → Known edges of each weight, without building them: ``weight, times``."""
    unknown, known = _annotation_sides(records, False)
    return set_graph.weight_counts(sim.link_sets(unknown, known, threshold=threshold))


def capped_annotation_edges(records: DataFrame, k: int = ANNOTATION_EDGES_PER_SOURCE,
                            threshold: float = ANNOTATION_THRESHOLD) -> DataFrame:
    """The ``k`` best Unknown → Known edges per source, by weight then target."""
    unknown, known = _annotation_sides(records, False)
    return sim.capped_bipartite_edges(unknown, known, threshold=threshold, k=k)


def annotation_bucket_edges(records: DataFrame, buckets: int = 100) -> DataFrame:
    """Unknown → Known edges above 0.7 found only inside shared hash buckets."""
    unknown, known = _annotation_sides(records, False, with_domains=True)
    return sim.bucket_edges(unknown, known, threshold=ANNOTATION_THRESHOLD, buckets=buckets)


# Held-out share and seed of the EC-transfer check.
HOLDOUT_FRACTION = 0.1
HOLDOUT_SEED = 7


def _ec_numbers(rows: DataFrame) -> DataFrame:
    """Distinct ``(id, ec)``: each EC text split at ';', trimmed, empty pieces dropped."""
    return (
        rows.select("id", F.explode(F.split(F.col("ec_number"), ";")).alias("_ec"))
        .select("id", F.trim(F.col("_ec")).alias("ec"))
        .where(F.col("ec") != "")
        .distinct()
    )


def ec_transfer_accuracy(records: DataFrame, threshold: float = ANNOTATION_THRESHOLD,
                         fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Held-out accuracy of annotation transfer by domain similarity.

    Annotated proteins whose id passes a reproducible sample (``h32(seed, id)
    < fraction * 2**32``) are held out; the others are the reference.  Each
    held-out node row links to reference node rows whose domain sets score
    above the threshold, and every distinct reference id votes for its EC
    numbers.  A held-out protein's prediction is its most voted EC number,
    ties by smaller text.  One row: ``held_out`` proteins, ``predicted`` (with
    at least one vote), ``correct`` (prediction among the protein's own EC
    numbers) and ``accuracy = correct / predicted``.
    """
    complete = rec.drop_incomplete(records, rec.ANNOTATION_REQUIRED).where(rec.status() == rec.KNOWN)
    known = checkpointed(complete.select(
        F.col("entry").alias("id"),
        domain_set(split_domains("interpro")).alias(sim.SET),
        "ec_number",
        sampled(F.col("entry"), fraction, seed).alias("held"),
    ))
    held, reference = known.where("held"), known.where(~F.col("held"))
    links = sim.link_sets(held, reference, threshold=threshold)
    votes = label_votes(links, _ec_numbers(reference).withColumnRenamed("ec", "label"))
    best = votes.tallies.groupBy("profile").agg(F.min(F.struct((-F.col("votes")).alias("neg"), F.col("label").alias("ec"))).alias("_top"))
    best = votes.members.join(best, "profile").select(F.col("id").alias("source"), "_top")
    truth = _ec_numbers(held).select(F.col("id").alias("source"), F.col("ec").alias("_ec"), F.lit(True).alias("_hit"))
    judged = best.join(truth, (best.source == truth.source) & (F.col("_top.ec") == F.col("_ec")), "left").select(
        best.source, F.col("_hit").isNotNull().alias("hit")
    )
    # One aggregation over both tallies, tagged by kind.
    tagged = held.select("id").distinct().select(F.lit(True).alias("_held"), F.lit(False).alias("hit")).unionByName(
        judged.select(F.lit(False).alias("_held"), "hit")
    )
    totals = tagged.agg(
        F.count_if("_held").cast("bigint").alias("held_out"),
        F.count_if(~F.col("_held")).cast("bigint").alias("predicted"),
        F.count_if(~F.col("_held") & F.col("hit")).cast("bigint").alias("correct"),
    )
    return totals.select(
        "held_out", "predicted", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("predicted").cast("double")).alias("accuracy"),
    )


# Bounds of the vote share that divide proposals into bands, and the least accuracy of each confidence.
SHARE_BANDS = (0.5, 1.0)
HIGH_ACCURACY, MEDIUM_ACCURACY = 0.9, 0.5


def annotation_transfer(records: DataFrame, threshold: float = ANNOTATION_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """An EC number for every unannotated protein, with a confidence calibrated on annotated ones.

    A protein is annotated when any of its node rows is Known.  Every annotated
    protein similar to another one, by any of their rows, votes once for each of
    its EC numbers; the most voted one is proposed, ties by smaller text.
    Annotated proteins get proposals in the same way, without their own vote, and
    show how often proposals with a given share of the votes are right.

    Returns the proposals ``id, ec_number, votes, vote_share, accuracy,
    confidence`` and the calibration ``band, proteins, correct, accuracy``,
    where band 0 holds shares below one half, 1 those below one and 2 the rest.
    """
    complete = rec.drop_incomplete(records, rec.ANNOTATION_REQUIRED)
    rows = checkpointed(complete.select(
        F.col("entry").alias("id"), domain_set(split_domains("interpro")).alias(sim.SET), rec.status().alias("status"), "ec_number"
    ))
    annotated = rows.where(F.col("status") == rec.KNOWN).select("id").distinct()
    numbers = checkpointed(_ec_numbers(rows).withColumnRenamed("ec", "label"))
    sets = rows.select("id", sim.SET)
    links = sim.link_sets(sets, sets.join(annotated, "id", "left_semi"), threshold=threshold)
    share = F.col("votes") / F.col("all_votes")
    band = sum(((share >= bound).cast("int") for bound in SHARE_BANDS), F.lit(0))
    proposed = checkpointed(proposals(label_votes(links, numbers), numbers).select(
        "id", "label", "votes", share.alias("vote_share"), band.alias("band")
    ))

    right = proposed.join(numbers, ["id", "label"], "left_semi").select("id", F.lit(1).alias("right"))
    judged = proposed.join(numbers.select("id").distinct(), "id", "left_semi").join(right, "id", "left")
    calibration = checkpointed(judged.groupBy("band").agg(
        F.count(F.lit(1)).alias("proteins"), F.count("right").alias("correct"), (F.count("right") / F.count(F.lit(1))).alias("accuracy")
    ))
    confidence = (
        F.when(F.col("votes").isNull(), "none").when(F.col("accuracy") >= HIGH_ACCURACY, "high")
        .when(F.col("accuracy") >= MEDIUM_ACCURACY, "medium").otherwise("low")
    )
    unannotated = rows.select("id").distinct().join(annotated, "id", "left_anti")
    report = unannotated.join(proposed, "id", "left").join(calibration.select("band", "accuracy"), "band", "left").select(
        "id", F.col("label").alias("ec_number"), F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"),
        "vote_share", "accuracy", confidence.alias("confidence"),
    )
    return report, calibration


def domain_frequencies(records: DataFrame) -> DataFrame:
    """Annotation nodes carrying each domain token: ``domain, proteins``.

    Counts node rows whose distinct domain set holds the token, repeats of a
    node counted.  The most frequent tokens are the hot keys of the similarity
    join, which is why it orders each set rarest first.
    """
    complete = rec.drop_incomplete(records, rec.ANNOTATION_REQUIRED)
    tokens = complete.select(F.explode(domain_set(split_domains("interpro"))).alias("domain"))
    return tokens.groupBy("domain").agg(F.count(F.lit(1)).alias("proteins"))


def ec_votes(records: DataFrame, threshold: float = ANNOTATION_THRESHOLD) -> DataFrame:
    """EC numbers proposed for each unannotated protein by the annotated proteins it resembles.

    Each Unknown → Known edge above the threshold proposes every EC number of
    its target: the EC text split at ';', trimmed, empty pieces dropped.  One
    row per source and EC number: ``votes`` = the number of distinct target
    ids proposing it and ``best_weight`` = the highest weight among them.
    Votes are counted once for all sources with the same domain set.
    """
    unknown, known = _annotation_sides(records, False)
    complete = rec.drop_incomplete(records, rec.ANNOTATION_REQUIRED).where(rec.status() == rec.KNOWN)
    numbers = _ec_numbers(complete.select(F.col("entry").alias("id"), "ec_number")).withColumnRenamed("ec", "label")
    votes = label_votes(sim.link_sets(unknown, known, threshold=threshold), numbers)
    return votes.members.join(votes.tallies, "profile").select(
        F.col("id").alias("source"), F.col("label").alias("ec_number"), "votes", "best_weight"
    )


def annotation_families(records: DataFrame, threshold: float = ANNOTATION_THRESHOLD) -> DataFrame:
    """Families of the annotation graph: its connected components of two or more proteins.

    Vertices are the distinct node ids, edges the uncapped Unknown → Known
    edges above the threshold, direction ignored.  One row per component:
    ``component`` (its smallest id), ``proteins`` (vertices), ``annotated``
    (vertices with a Known node row), ``edges`` (edge rows), and the EC number
    carried by most annotated members (``top_ec``, ties by smaller text, null
    when none) with ``top_ec_proteins``.  Every summary is a map-side combined
    aggregation; the most common EC number is a ``min`` over
    ``(-count, ec)`` structs, so no family is ever gathered into one list.
    """
    complete = rec.drop_incomplete(records, rec.ANNOTATION_REQUIRED)
    rows = checkpointed(complete.select(
        F.col("entry").alias("id"), rec.status().alias("status"), F.col("ec_number")
    ))
    vertices = rows.select("id").distinct()
    unknown, known_side = _annotation_sides(records, False)
    links = sim.link_sets(unknown, known_side, threshold=threshold)
    components = checkpointed(g.connected_components(vertices, set_graph.spanning_edges(links)))
    known = rows.where(F.col("status") == rec.KNOWN)
    annotated = known.select("id").distinct().withColumn("_known", F.lit(1))
    members = components.join(annotated, "id", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("proteins"), F.count("_known").alias("annotated")
    )
    # All rows of a linked set lie in one component, so one of its ids finds it.
    holder = links.left.groupBy(F.col("key").alias("set_a")).agg(F.min("id").alias("id"))
    edge_counts = links.pairs.join(holder, "set_a").join(components, "id").groupBy("component").agg(
        F.sum(F.col("rows_a") * F.col("rows_b")).alias("edges")
    )
    numbers = known.select(
        "id", F.explode(F.split(F.col("ec_number"), ";")).alias("_ec")
    ).select("id", F.trim(F.col("_ec")).alias("ec")).where(F.col("ec") != "").distinct()
    ec_counts = numbers.join(components, "id").groupBy("component", "ec").agg(F.count(F.lit(1)).alias("n"))
    top = ec_counts.groupBy("component").agg(F.min(F.struct((-F.col("n")).alias("neg"), "ec")).alias("_top"))
    return (
        members.where(F.col("proteins") >= 2)
        .join(edge_counts, "component", "left")
        .join(top, "component", "left")
        .select(
            "component", "proteins", "annotated",
            F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
            F.col("_top.ec").alias("top_ec"),
            (-F.col("_top.neg")).cast("bigint").alias("top_ec_proteins"),
        )
    )


# ---------------------------------------------------------------- curated (R)

def curated_edges(curated: DataFrame, threshold: float = CURATED_THRESHOLD,
                  size_tolerance: int | None = CURATED_SIZE_TOLERANCE) -> DataFrame:
    """Symmetric edges with self-loops over curated records (unique entries)."""
    sets = checkpointed(curated.select(F.col("entry").alias("id"), F.col("domains").alias(sim.SET)))
    return sim.symmetric_edges(sets, threshold=threshold, size_tolerance=size_tolerance)


def curated_out_degrees(curated: DataFrame, threshold: float = CURATED_THRESHOLD,
                        size_tolerance: int | None = CURATED_SIZE_TOLERANCE) -> DataFrame:
    """Edges leaving each curated record, its self-loop included, without building them: ``id, out_degree``."""
    sets = checkpointed(curated.select(F.col("entry").alias("id"), F.col("domains").alias(sim.SET)))
    links = sim.link_sets(sets, threshold=threshold, size_tolerance=size_tolerance)
    return sets.select("id").join(set_graph.link_degrees(links), "id", "left").select(
        "id", (F.coalesce("degree", F.lit(0)) + 1).cast("bigint").alias("out_degree")
    )


def _curated_links(curated: DataFrame, threshold: float, size_tolerance: int | None, *carry: str | Column) -> sim.SetLinks:
    """Linked domain sets of curated records, whose rows are ``id`` and the carried columns."""
    table = checkpointed(curated.select(F.col("entry").alias("id"), F.col("domains").alias(sim.SET), *carry))
    return sim.link_sets(table, threshold=threshold, size_tolerance=size_tolerance)


def protein_communities(curated: DataFrame, rounds: int = 10) -> DataFrame:
    """Densely linked communities of the curated graph at Jaccard 0.3: ``entry, community, size``.

    Common domains chain unrelated families into one connected component there;
    label propagation tells them apart.
    """
    links = _curated_links(curated, CURATED_FIRST_PASS_THRESHOLD, CURATED_SIZE_TOLERANCE)
    return set_graph.communities(links, rounds).withColumnRenamed("id", "entry")


def nonredundant_representatives(curated: DataFrame) -> DataFrame:
    """A representative for every curated record, none similar to another: ``entry, representative, weight``.

    Longer sequences are taken first, ties by smaller entry.
    """
    links = _curated_links(curated, CURATED_THRESHOLD, CURATED_SIZE_TOLERANCE, F.length("sequence").alias("letters"))
    place = F.struct((-F.col("letters")).alias("shorter"), "id")
    return set_graph.representatives(links, place).withColumnRenamed("id", "entry")


REPORT_THRESHOLDS = (0.3, 0.5, 0.7, 0.9)


def threshold_report(curated: DataFrame, thresholds: Sequence[float] = REPORT_THRESHOLDS) -> DataFrame:
    """Size, connectivity and agreement of EC numbers of the graphs that different thresholds give.

    One row per threshold: ``threshold, links, isolated, components,
    largest_component, annotated_links, agreeing_links, agreement``.  Sets are
    linked once, at the lowest threshold, and everything is counted from them.
    """
    pieces = F.transform(F.split("ec_number", ";"), lambda piece: F.trim(piece))
    numbers = F.coalesce(domain_set(F.array_remove(pieces, "")), F.array().cast("array<string>"))
    links = _curated_links(curated, min(thresholds), None, numbers.alias("numbers"))
    groups = checkpointed(links.left.groupBy("key", "numbers").agg(F.count(F.lit(1)).alias("n")))
    sets = checkpointed(groups.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.size("numbers") > 0, F.col("n")).otherwise(0)).alias("annotated")
    ))

    def side(table: DataFrame, end: str) -> DataFrame:
        return table.select([F.col(c).alias("set_" + end if c == "key" else f"{c}_{end}") for c in table.columns])

    def row_pairs(a: str, b: str) -> Column:
        # Within one set, each pair came twice and each row met itself.
        a, b = F.col(a), F.col(b)
        return F.when(F.col("set_a") != F.col("set_b"), a * b).otherwise(F.floor(a * (a - 1) / 2))

    def counted(pairs: DataFrame, name: str, times: Column) -> DataFrame:
        return pairs.select("weight", *[(times if c == name else F.lit(0)).cast("bigint").alias(c) for c in _LINK_COUNTS])

    pairs = links.pairs.select("set_a", "set_b", "weight")
    annotated = sets.where("annotated > 0").select("key", "annotated")
    both = pairs.join(side(annotated, "a"), "set_a").join(side(annotated, "b"), "set_b")
    # Two rows with several EC numbers in common meet at the smallest one.
    by_number = groups.select("key", "numbers", "n", F.explode("numbers").alias("ec"))
    agreeing = (
        pairs.join(side(by_number, "a"), "set_a")
        .join(side(by_number, "b").withColumnRenamed("ec_b", "ec_a"), ["set_b", "ec_a"])
        .where(F.col("ec_a") == F.array_min(F.array_intersect("numbers_a", "numbers_b")))
    )
    # Of one set, groups of rows with different numbers meet twice.
    once = F.when((F.col("set_a") == F.col("set_b")) & (F.col("numbers_a") < F.col("numbers_b")), F.col("n_a") * F.col("n_b"))
    once = once.when((F.col("set_a") != F.col("set_b")) | (F.col("numbers_a") == F.col("numbers_b")), row_pairs("n_a", "n_b")).otherwise(0)
    # Thresholds only need the sums per weight, of which there are few.
    counts = counted(links.pairs, "links", row_pairs("rows_a", "rows_b")).unionByName(
        counted(both, "annotated_links", row_pairs("annotated_a", "annotated_b"))).unionByName(counted(agreeing, "agreeing_links", once))
    counts = checkpointed(counts.groupBy("weight").agg(*[F.sum(c).alias(c) for c in _LINK_COUNTS]))

    report = None
    for threshold in thresholds:
        linked = counts.where(F.col("weight") > threshold)
        edges = pairs.where(F.col("weight") > threshold).select(F.col("set_a").alias("src"), F.col("set_b").alias("dst"))
        components = g.connected_components(sets.select(F.col("key").alias("id")), edges)
        sizes = components.join(sets.select(F.col("key").alias("id"), "n"), "id").groupBy("component").agg(F.sum("n").alias("n"))
        parts = sizes.select(F.lit("part").alias("kind"), "n", *[F.lit(0).alias(c) for c in _LINK_COUNTS])
        tagged = parts.unionByName(linked.select(F.lit("links").alias("kind"), F.lit(0).alias("n"), *_LINK_COUNTS))
        total = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _LINK_COUNTS]
        row = tagged.agg(
            *total,
            F.count_if((F.col("kind") == "part") & (F.col("n") == 1)).alias("isolated"),
            F.count_if(F.col("kind") == "part").alias("components"),
            F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("largest_component"),
        ).select(
            F.lit(float(threshold)).alias("threshold"), "links", "isolated", "components", "largest_component",
            "annotated_links", "agreeing_links", F.try_divide("agreeing_links", "annotated_links").alias("agreement"),
        )
        report = row if report is None else report.unionByName(row)
    return report


_LINK_COUNTS = ("links", "annotated_links", "agreeing_links")


# ---------------------------------------------------------------- clustering (D)

def clustering_records(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Records with entry and InterPro not null: ``id, set``, written once to the shared folder."""
    kept = rec.drop_incomplete(records, rec.CLUSTERING_REQUIRED, allow_empty=True)
    return checkpointed(kept.select(
        F.col("entry").alias("id"), domain_set(split_domains("interpro", keep_empty)).alias(sim.SET)
    ))


def clustering_vertices(records: DataFrame) -> DataFrame:
    """Distinct entries of the clustering records: ``id``."""
    kept = rec.drop_incomplete(records, rec.CLUSTERING_REQUIRED, allow_empty=True)
    return kept.select(F.col("entry").alias("id")).distinct()


def clustering_edges(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Each pair of rows once, smaller to larger id, Jaccard >= 0.2 with 2 shared domains."""
    return _clustering_edges_of(clustering_records(records, keep_empty))


def _clustering_edges_of(table: DataFrame) -> DataFrame:
    return sim.ordered_pair_edges(
        table, threshold=CLUSTERING_THRESHOLD, inclusive=True, min_overlap=CLUSTERING_MIN_OVERLAP,
    )


def clustering_links(records: DataFrame) -> tuple[DataFrame, sim.SetLinks]:
    """Vertices ``id`` of the clustering graph and its linked domain sets.

    Degrees and components follow from the sets; :func:`simgraph.operators.similarity.pair_edges`
    builds the edges where they are wanted.
    """
    table = clustering_records(records)
    links = sim.link_sets(
        table, threshold=CLUSTERING_THRESHOLD, inclusive=True, min_overlap=CLUSTERING_MIN_OVERLAP
    )
    return table.select("id").distinct(), links


def organism_links(records: DataFrame) -> DataFrame:
    """Clustering edges counted per pair of organisms: ``organism_1, organism_2, edges``.

    Each edge joins two record rows; their organism texts (a missing one is
    '') form an unordered pair, written with ``organism_1 <= organism_2`` in
    code-point order.  Shows which species share domain architectures.
    """
    kept = rec.drop_incomplete(records, rec.CLUSTERING_REQUIRED, allow_empty=True)
    table = checkpointed(kept.select(
        F.col("entry").alias("id"),
        domain_set(split_domains("interpro")).alias(sim.SET),
        F.coalesce(F.col("organism"), F.lit("")).alias("organism"),
    ))
    links = sim.link_sets(table, threshold=CLUSTERING_THRESHOLD, inclusive=True, min_overlap=CLUSTERING_MIN_OVERLAP)
    return set_graph.group_links(links, "organism").withColumnsRenamed(
        {"group_1": "organism_1", "group_2": "organism_2"}
    )
