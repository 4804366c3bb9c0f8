"""End-to-end jobs: each reads raw tables, builds a graph, analyses and exports it.

Each job takes its input DataFrames and an output root folder, writes every
export with an explicit save mode (a rerun replaces its outputs and never
appends), and returns its headline table, read back from what it wrote where
possible.  Tables used more than once are written to the shared folder first,
which cuts lineage and lets a restarted stage reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.functions import domain_set, is_present, split_domains
from simgraph.operators import enzyme_class
from simgraph.operators import graph as g
from simgraph.operators import records as rec
from simgraph.operators import set_graph
from simgraph.operators import similarity as sim
from simgraph.operators import sinks
from simgraph.operators import stats
from simgraph.plans import presets
from simgraph.session import checkpointed, stored
from simgraph.sources import exports as ex
from simgraph.sources import tsv

NODE_SCHEMA = "id string, name string, gene string, organism string, domains array<string>, status string"
EDGE_SCHEMA = "source string, target string, weight double"
SYMMETRIC_EDGE_SCHEMA = "src string, dst string, weight double"


def annotation_graph_job(tsv_lines: DataFrame, root: str, sample_fraction: float = 0.05,
                         sample_seed: int = 42) -> DataFrame:
    """Link unannotated proteins of TSV exports to annotated ones and export the graph.

    Parses the lines, builds nodes, keeps the 5 best Unknown → Known edges
    above Jaccard 0.7 per source, and writes: nodes and edges as JSON lines,
    node and edge CSV, node counts per status, and a 5% node sample with its
    subgraph and display labels.  Returns the kept edges read back.
    """
    spark = tsv_lines.sparkSession
    root = root.rstrip("/")
    records = stored(tsv.parse_records(tsv.scan_tsv_lines(tsv_lines)), "records")
    nodes = presets.annotation_nodes(records)
    edges = presets.capped_annotation_edges(records)

    sinks.write_jsonl(nodes, f"{root}/nodes")
    sinks.write_jsonl(edges, f"{root}/edges")
    nodes = sinks.read_jsonl(spark, f"{root}/nodes", NODE_SCHEMA)
    edges = sinks.read_jsonl(spark, f"{root}/edges", EDGE_SCHEMA)

    sinks.export_nodes_csv(nodes, f"{root}/nodes_csv")
    sinks.export_edges_csv(edges, f"{root}/edges_csv")
    sinks.write_jsonl(stats.status_counts(nodes), f"{root}/status_counts")

    sample = rec.sample_records(nodes, "id", sample_fraction, sample_seed)
    sinks.write_jsonl(rec.display_labels(sample), f"{root}/sample_nodes")
    sub = g.induced_subgraph(edges, sample, "source", "target")
    sinks.write_jsonl(rec.edge_labels(sub), f"{root}/sample_edges")
    return edges


def curated_graph_job(tsv_lines: DataFrame, root: str) -> DataFrame:
    """Clean, deduplicate, validate and profile TSV records, then build the symmetric graph.

    Writes the curated nodes, stage counts, rejected lines, proteins per
    organism, sequence-length statistics and histogram, a 5% sample, the
    edges (first at Jaccard 0.3, then replaced by the 0.5 result), the top 10
    nodes by out-degree and the graph summary.  Returns the 0.5 edges read back.
    """
    spark = tsv_lines.sparkSession
    root = root.rstrip("/")
    trace = stored(rec.curation_trace(tsv.scan_tsv_lines(tsv_lines), ["path", "line_no"], fields="fields"), "trace")
    curated = trace.where(F.col("rule").isNull()).select(*rec.RECORD_COLUMNS, "domains", "status")

    sinks.write_jsonl(curated.select(
        F.col("entry").alias("id"), F.col("protein_names").alias("name"),
        F.col("gene_names").alias("gene"), "organism", "domains", "status",
    ), f"{root}/nodes")
    sinks.write_jsonl(stats.stage_counts(trace), f"{root}/stage_counts")
    sinks.write_jsonl(trace.where(F.col("rule").isNotNull()).select(
        "path", "line_no", "raw_entry", "rule", "bad_characters", "bad_domains"
    ), f"{root}/rejected")
    sinks.write_jsonl(stats.organism_counts(curated), f"{root}/organism_counts")
    sinks.write_jsonl(stats.sequence_length_stats(curated), f"{root}/sequence_length_stats")
    lengths = curated.select(F.length("sequence").alias("length"))
    sinks.write_jsonl(stats.histogram(lengths, "length"), f"{root}/sequence_length_histogram")
    sinks.write_jsonl(rec.sample_records(curated), f"{root}/sample")

    edges_path = f"{root}/edges"
    first_pass = checkpointed(presets.curated_edges(curated, presets.CURATED_FIRST_PASS_THRESHOLD))
    sinks.write_jsonl(first_pass, edges_path)
    # Links above 0.5 are the links above 0.3 that also pass 0.5 (same size band,
    # self-loops at 1.0), so the second pass filters the first instead of joining
    # again.  Weights are i/u of small integers, far from 0.5 in double precision
    # unless exactly 0.5, which stays out as required.
    second_pass = first_pass.where(F.col("weight") > F.lit(presets.CURATED_THRESHOLD))
    sinks.write_jsonl(second_pass, edges_path)
    edges = sinks.read_jsonl(spark, edges_path, SYMMETRIC_EDGE_SCHEMA)

    sinks.write_jsonl(stats.top_out_degree(g.out_degrees(edges)), f"{root}/top_out_degree")
    sinks.write_jsonl(stats.graph_summary(curated, edges), f"{root}/summary")
    return edges


def cluster_analysis_job(records: DataFrame, root: str) -> DataFrame:
    """Build the exact clustering graph, then degree, component and PageRank per protein.

    Writes edges, degrees and component labels as three CSV datasets that
    refuse to overwrite, plus the integrity reports (ordered pairs occurring
    more than once, vertices without edges).  Returns ``id, degree,
    component, pagerank`` for every vertex.
    """
    root = root.rstrip("/")
    vertices, links = presets.clustering_links(records)
    degrees = checkpointed(set_graph.link_degrees(links))
    components = checkpointed(g.connected_components(vertices, set_graph.spanning_edges(links)))
    ranks = set_graph.pagerank(vertices, links)

    sinks.export_result_tables(sim.pair_edges(links), degrees, components, f"{root}/tables")
    sinks.write_jsonl(set_graph.duplicate_edges(links), f"{root}/duplicate_edges", "errorifexists")
    sinks.write_jsonl(g.isolated_nodes(vertices, degrees), f"{root}/isolated_nodes", "errorifexists")

    return (
        vertices.join(degrees, "id", "left")
        .join(components, "id")
        .join(ranks, "id")
        .select("id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "component", "pagerank")
    )


def graph_import_job(node_rows: DataFrame, link_rows: DataFrame, root: str) -> DataFrame:
    """Type exported node and edge tables and resolve both ends of every edge.

    Every node row becomes a ``Protein`` node; every link yields one
    ``SIMILAR`` relationship per pair of node rows matching its ends, with the
    weight text converted to a number; an infinite one is null.  Writes the node file and the
    relationship file, replacing both.  Returns ``source, target, weight, type``.
    """
    root = root.rstrip("/")
    links = ex.load_edges_csv(link_rows)
    # A graph database takes no infinite weight.
    links = links.withColumn("weight", F.when(~F.abs("weight").eqNullSafe(float("inf")), F.col("weight")))
    resolved = g.resolve_edge_endpoints(links, node_rows.select("id"))
    relationships = sinks.property_graph_relationships(resolved)
    sinks.export_property_graph(sinks.property_graph_nodes(node_rows), relationships, root)
    written = sinks.read_csv(links.sparkSession, f"{root}/relationships", "type string, source string, target string, weight double")
    return written.select("source", "target", "weight", "type")


def export_repair_job(node_rows: DataFrame, link_rows: DataFrame, root: str) -> DataFrame:
    """Turn node and edge exports that several runs appended to each other into one clean graph.

    Every id keeps one node, the smallest of its rows, and every pair of two
    different nodes one link, whose weight is computed anew from their domains.
    Writes ``nodes`` and ``links``, and sets aside what cannot be imported:
    ``unusable_nodes`` without an id, and ``unusable_links`` with the reason.  A
    rerun replaces all four.  Returns the links ``source, target, weight``.
    """
    spark, root = node_rows.sparkSession, root.rstrip("/")
    rest = [c for c in ex.NODE_COLUMNS if c != "id"]
    named = is_present("id")
    nodes = node_rows.where(named).groupBy("id").agg(F.min(F.struct(*rest)).alias("node")).select("id", "node.*")
    nodes.write.mode("overwrite").parquet(f"{root}/nodes")
    node_rows.where(~named).select(*ex.NODE_COLUMNS).write.mode("overwrite").parquet(f"{root}/unusable_nodes")

    tokens = domain_set(split_domains("domains", separator=ex.NODE_DOMAIN_SEPARATOR))
    sets = spark.read.parquet(f"{root}/nodes").select("id", tokens.alias("set"))
    links = link_rows.select("source", "target").distinct()
    for end in ("source", "target"):
        links = links.join(sets.select(F.col("id").alias(end), F.col("set").alias(f"{end}_set")), end, "left")
    dangling = F.col("source_set").isNull() | F.col("target_set").isNull()
    reason = F.when(dangling, "dangling").when(F.col("source") == F.col("target"), "self-link")
    scored = sim.jaccard_scores(links, "source_set", "target_set")
    checked = stored(scored.select("source", "target", F.col("jaccard").alias("weight"), reason.alias("reason")), "checked_links")
    checked.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{root}/links")
    checked.where("reason is not null").drop("weight").write.mode("overwrite").parquet(f"{root}/unusable_links")
    return spark.read.parquet(f"{root}/links")


def graph_update_job(records: DataFrame, tsv_lines: DataFrame, root: str) -> DataFrame:
    """Apply a newer TSV export to protein records and bring the annotation graph up to date.

    Both inputs are reduced to one complete record per entry; records without
    an entry are left out.  A new record replaces the old one of its entry.
    Records that did not change are linked once for both graphs.  Writes the
    updated ``records`` and ``edges``, replacing both, and the changed edges,
    which are returned: ``source, target, change, old_weight, new_weight``.
    """
    spark = records.sparkSession
    root = root.rstrip("/")
    columns = rec.RECORD_COLUMNS

    def one_per_entry(rows: DataFrame) -> DataFrame:
        unique = rec.dedupe_entries(rec.drop_incomplete(rows.select(*columns), rec.CURATION_REQUIRED))
        return unique.where(F.col("entry") != "").select(*columns)

    rest = F.struct(*[c for c in columns if c != "entry"])
    old = one_per_entry(records).select("entry", rest.alias("old"))
    new = one_per_entry(tsv.parse_records(tsv.scan_tsv_lines(tsv_lines))).select("entry", rest.alias("new"))
    # The record that holds now, and the one it replaces if their edges may differ; stored, so both inputs are read once.
    replaced = F.col("old").isNotNull() & F.col("new").isNotNull() & (
        ~F.col("old.interpro").eqNullSafe(F.col("new.interpro")) | (is_present("old.ec_number") != is_present("new.ec_number"))
    )
    holds = F.struct(F.coalesce("new", "old").alias("record"), (F.col("old").isNotNull() & ~replaced).alias("before"), F.lit(True).alias("after"))
    past = F.struct(F.col("old").alias("record"), F.lit(True).alias("before"), F.lit(False).alias("after"))
    versions = old.join(new, "entry", "full").select("entry", F.explode(F.when(replaced, F.array(holds, past)).otherwise(F.array(holds))).alias("v"))
    versions = stored(versions.select("entry", "v.record.*", "v.before", "v.after"), "record_versions")
    versions.where("after").select(*columns).write.mode("overwrite").parquet(f"{root}/records")

    # Old and new edges come from one join: an edge belongs to a graph if both of its ends do.
    sets = checkpointed(presets.annotation_sets(versions, "before", "after"))
    edges = presets.edges_between(sets, sets, carry=["before", "after"]).select(
        "source", "target", "weight", *[(F.col(f"source_{c}") & F.col(f"target_{c}")).alias(c) for c in ("before", "after")]
    )
    edges = checkpointed(edges.where("before or after"))
    edges.where("after").select("source", "target", "weight").write.mode("overwrite").parquet(f"{root}/edges")

    both = edges.where("not (before and after)").groupBy("source", "target").agg(
        F.max(F.when(F.col("before"), F.col("weight"))).alias("old_weight"), F.max(F.when(F.col("after"), F.col("weight"))).alias("new_weight")
    )
    change = F.when(F.col("old_weight").isNull(), "added").when(F.col("new_weight").isNull(), "removed").otherwise("changed")
    both.where(~F.col("old_weight").eqNullSafe(F.col("new_weight"))).select(
        "source", "target", change.alias("change"), "old_weight", "new_weight"
    ).write.mode("overwrite").parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/changes")


def nonredundant_set_job(records: DataFrame, root: str) -> DataFrame:
    """Reduce curated proteins to representatives, none similar to another, and assign every protein to one.

    Writes the full records of the representatives and the assignment, which is
    returned: ``entry, representative, weight``.
    """
    root = root.rstrip("/")
    curated = stored(rec.curate_records(records), "curated")
    presets.nonredundant_representatives(curated).write.mode("overwrite").parquet(f"{root}/assignment")
    assigned = records.sparkSession.read.parquet(f"{root}/assignment")
    chosen = assigned.where(F.col("entry") == F.col("representative")).select("entry")
    curated.join(chosen, "entry", "left_semi").write.mode("overwrite").parquet(f"{root}/representatives")
    return assigned


def enzyme_class_job(records: DataFrame, root: str) -> DataFrame:
    """Train a model of the main enzyme class on curated proteins and predict the class of each.

    It reaches unannotated proteins that resemble no annotated one.  Annotated
    proteins are predicted without their own record.  Writes the ``model``, the
    ``predictions``, which are returned, and the ``accuracy`` per class.
    """
    spark, root = records.sparkSession, root.rstrip("/")
    curated = stored(rec.curate_records(records).select("entry", "domains", "ec_number"), "curated")
    enzyme_class.train(curated).write.mode("overwrite").parquet(f"{root}/model")
    enzyme_class.predict(curated, spark.read.parquet(f"{root}/model")).write.mode("overwrite").parquet(f"{root}/predictions")
    predictions = spark.read.parquet(f"{root}/predictions")
    enzyme_class.accuracy_per_class(predictions).write.mode("overwrite").parquet(f"{root}/accuracy")
    return predictions


class NoGoodPartFile(RuntimeError):
    """A folder of part files holds no part file, or none that can be read."""


def merge_node_parts(part_lines: DataFrame, root: str, width: int = 6) -> tuple[DataFrame, DataFrame]:
    """Merge headerless node CSV parts into one CSV with a header per folder.

    A file is skipped whole when a line has an unclosed quote or its widest
    line is not ``width`` fields wide.  Writes the merged CSV per folder and a
    report of skipped files, and fails when a folder keeps no good file.
    Returns ``(rows, report)``.
    """
    root = root.rstrip("/")
    parts = part_lines_in(part_lines, "nodes_csv")
    report = checkpointed(ex.csv_file_report(parts, width))
    folders = report.groupBy("folder").agg(F.count_if("good").alias("good_files"))
    empty = folders.where(F.col("good_files") == 0).select("folder").limit(20).collect()
    if empty or not folders.limit(1).count():
        names = ", ".join(r["folder"] for r in empty) or "(no part files)"
        raise NoGoodPartFile(f"no readable part file in: {names}")
    good = report.where("good").select("path")
    rows = ex.parse_csv_parts(parts.join(good, "path", "left_semi"), sinks.NODE_CSV_COLUMNS)
    sinks.merged_csv_rows(rows, f"{root}/nodes_csv")
    sinks.write_jsonl(report.where(~F.col("good")), f"{root}/skipped_files")
    return rows, report


def read_merged_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node rows written by :func:`merge_node_parts`."""
    schema = ", ".join(f"{c} string" for c in sinks.NODE_CSV_COLUMNS) + ", folder string"
    return sinks.read_csv(spark, f"{root.rstrip('/')}/nodes_csv", schema).select(*sinks.NODE_CSV_COLUMNS)


def part_lines_in(part_lines: DataFrame, marker: str) -> DataFrame:
    """Lines of ``part-*`` files under folders named ``marker``.

    Fails when there is no such folder, or when a folder holds files but no
    part file (for example only a success marker).  The check is one small
    aggregation per folder; at most 20 folder names reach the Spark driver.
    """
    files = ex.marker_folder_lines(part_lines, marker)
    per_folder = files.groupBy("folder").agg(F.count_if(F.col("is_part")).alias("part_lines"))
    bare = per_folder.where(F.col("part_lines") == 0).select("folder").limit(20).collect()
    if bare:
        raise NoGoodPartFile(f"no part file in: {', '.join(r['folder'] for r in bare)}")
    parts = files.where("is_part").drop("is_part")
    if not parts.limit(1).count():
        raise NoGoodPartFile(f"no part file in any {marker} folder")
    return parts


def merge_edge_parts(part_lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Merge JSON-line edge parts into one JSON array document per folder.

    Lines that are not JSON objects are written to a quarantine with their
    path and line number.  Returns ``(records, quarantine)``.
    """
    root = root.rstrip("/")
    parts = part_lines_in(part_lines, "edges_json")
    records, quarantine = ex.parse_json_parts(parts)
    with_folder = records.withColumn("folder", ex.folder_of(F.col("path")))
    sinks.export_json_array(
        with_folder.select("folder", "path", "line_no", "source", "target", "weight"),
        f"{root}/edges_json", "folder", ["path", "line_no"],
    )
    sinks.write_jsonl(quarantine, f"{root}/quarantine")
    return records, quarantine


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array documents written by :func:`merge_edge_parts` back as records, line by line."""
    lines = spark.read.text(path)
    record = F.from_json(F.regexp_replace("value", r"\A[\[,]|\](?=\z)", ""), "source string, target string, weight double")
    return lines.select(record.alias("r"), "folder").select("r.*", "folder")


def part_merge_job(part_lines: DataFrame, root: str) -> DataFrame:
    """Merge node CSV parts and edge JSON-line parts left in export folders.

    Returns the merged node rows ``id, name, gene, organism, domains, status``, read back.
    """
    merge_node_parts(part_lines, root)
    merge_edge_parts(part_lines, root)
    return read_merged_nodes(part_lines.sparkSession, root)

