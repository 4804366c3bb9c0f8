"""Ready-made queries over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
``protein_entries``, ``tsv_lines``, ``part_lines``, ``node_rows`` and
``link_rows`` (one ``<name>.parquet`` each) and returns a DataFrame.  Queries
that write files write below a fresh folder inside ``spark.checkpoint.dir``
and return what they wrote, read back.  Where a second table is written beside
the result, ``out`` names its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph import functions as fn
from simgraph import streaming
from simgraph.operators import graph as g
from simgraph.operators import records as rec
from simgraph.operators import set_graph
from simgraph.operators import similarity as sim
from simgraph.operators import stats
from simgraph.operators.names import name_variants
from simgraph.plans import jobs, presets
from simgraph.session import checkpointed, fresh_output_dir, read_table


def _entries(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "protein_entries")


def _tsv_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "tsv_lines")


def _part_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "part_lines")


def _node_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "node_rows")


def _link_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "link_rows")


# ---------------------------------------------------------------- sources


def tsv_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Records parsed from the export lines, read as a stream of the table's files."""
    root = fresh_output_dir(spark, "tsv_stream")
    # A pattern, because a stream takes a plain path for a folder and the table may be one file.
    lines = streaming.line_table_stream(spark, tables.rstrip("/") + "/{tsv_lines.parquet}")
    streaming.ingest_tsv_stream(lines, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return streaming.read_ingested(spark, f"{root}/table")


# ---------------------------------------------------------------- record operators

def split_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's InterPro text and its list of domain tokens."""
    pe = _entries(spark, tables)
    return pe.select("entry", "interpro", fn.split_domains("interpro").alias("domains"))


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    """Records with entry, sequence and InterPro present."""
    return rec.drop_incomplete(_entries(spark, tables), rec.ANNOTATION_REQUIRED)


def filter_valid_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose sequence uses only the twenty standard letters."""
    return rec.filter_valid_sequences(_entries(spark, tables))


def filter_valid_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's well-formed InterPro ids, in order."""
    pe = rec.with_domains(_entries(spark, tables))
    return rec.filter_valid_domains(pe).select("entry", "domains")


def validate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records with a valid sequence and at least one valid domain."""
    return rec.validate_records(rec.with_domains(_entries(spark, tables)))


def normalize_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's valid domains, distinct and sorted."""
    pe = rec.filter_valid_domains(rec.with_domains(_entries(spark, tables)))
    return rec.normalize_domains(pe).select("entry", "domains")


def filter_sequence_length(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose sequence has 1 to 10,000 characters."""
    return rec.filter_sequence_length(_entries(spark, tables))


def classify_status(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with its Known or Unknown status."""
    return rec.classify_status(_entries(spark, tables))


def build_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Graph nodes of complete records."""
    return rec.build_nodes(_entries(spark, tables))


def dedupe_entries(spark: SparkSession, tables: str) -> DataFrame:
    """One complete record per entry, chosen by a fixed order."""
    complete = rec.drop_incomplete(_entries(spark, tables), rec.CURATION_REQUIRED)
    return rec.dedupe_entries(complete)


def curate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Curated records: deduplicated, validated, normalised, length-filtered, classified."""
    return rec.curate_records(_entries(spark, tables))


def sample_records(spark: SparkSession, tables: str) -> DataFrame:
    """A reproducible 5% sample of records by entry."""
    return rec.sample_records(_entries(spark, tables))


def graph_tables(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Nodes shaped as vertices with an attribute struct; the edge table is written beside them."""
    pe = _entries(spark, tables)
    vertices, links = rec.graph_tables(rec.build_nodes(pe), presets.annotation_edges(pe))
    links.write.parquet(out or fresh_output_dir(spark, "graph_edges"))
    return vertices


def display_labels(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Display label and hover title of every node; the capped edges' labels are written beside them."""
    pe = _entries(spark, tables)
    rec.edge_labels(presets.capped_annotation_edges(pe)).write.parquet(out or fresh_output_dir(spark, "edge_labels"))
    return rec.display_labels(rec.build_nodes(pe))


def nodes_by_attribute(spark: SparkSession, tables: str) -> DataFrame:
    """Exported nodes whose status is exactly 'Known'."""
    return rec.nodes_by_attribute(_node_rows(spark, tables), "status", ["Known"])


def distinct_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ids of the clustering records."""
    return presets.clustering_vertices(_entries(spark, tables))


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The first five nodes in a fixed order."""
    return stats.preview_nodes(rec.build_nodes(_entries(spark, tables)), 5)


# ---------------------------------------------------------------- similarity joins

def _link_sets(spark: SparkSession, tables: str) -> DataFrame:
    nodes = _node_rows(spark, tables).select(
        "id",
        fn.domain_set(fn.split_domains(F.col("domains"), separator="|")).alias("set"),
        F.size(fn.split_domains(F.col("domains"), separator="|")).alias("size"),
    )
    resolved = g.resolve_edge_endpoints(_link_rows(spark, tables), nodes)
    return resolved.select(
        "source", "target",
        F.col("source_set").alias("set_s"), F.col("source_size").alias("size_source"),
        F.col("target_set").alias("set_t"), F.col("target_size").alias("size_target"),
    )


def jaccard_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Jaccard similarity of the domain sets at both ends of each exported link."""
    pairs = _link_sets(spark, tables)
    return sim.jaccard_scores(pairs, "set_s", "set_t").select(
        "source", "target", "intersection_size", "union_size", "jaccard"
    )


def size_band_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Scored link pairs whose domain lists differ in length by at most 5."""
    pairs = sim.jaccard_scores(_link_sets(spark, tables), "set_s", "set_t")
    return pairs.where(F.abs(F.col("size_source") - F.col("size_target")) <= 5).select(
        "source", "target", "size_source", "size_target", "jaccard"
    )


def domain_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Each node's bucket among 100, by a portable hash of its sorted domain list."""
    nodes = rec.build_nodes(_entries(spark, tables))
    return nodes.select("id", sim.domain_bucket(F.col("domains")).alias("bucket"))


def bucket_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Unknown → Known edges above 0.7 that share a hash bucket."""
    return presets.annotation_bucket_edges(_entries(spark, tables))


def edges_unknown_to_known(spark: SparkSession, tables: str) -> DataFrame:
    """Every Unknown → Known edge above Jaccard 0.7."""
    return presets.annotation_edges(_entries(spark, tables))


def edges_unknown_to_known_keep_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Unknown → Known edges counting the empty token of a trailing ';'."""
    return presets.annotation_edges(_entries(spark, tables), keep_empty=True)


def cap_edges_per_source(spark: SparkSession, tables: str) -> DataFrame:
    """The five best Unknown → Known edges per source."""
    return presets.capped_annotation_edges(_entries(spark, tables))


def best_known_match(spark: SparkSession, tables: str) -> DataFrame:
    """Each unannotated protein's most similar annotated protein, with its EC numbers."""
    pe = _entries(spark, tables)
    best = presets.capped_annotation_edges(pe, k=1)
    known = rec.drop_incomplete(pe, rec.ANNOTATION_REQUIRED).where(rec.status() == rec.KNOWN)
    # Distinct (entry, EC number) pairs first: a map-side combined aggregation, so an
    # entry repeated in many rows reaches the final grouping as a handful of values.
    ec = (
        known.select(F.col("entry").alias("target"), "ec_number").distinct()
        .groupBy("target").agg(F.array_sort(F.collect_list("ec_number")).alias("ec_numbers"))
    )
    return best.join(ec, "target", "left").select("source", "target", "weight", "ec_numbers")


def ec_transfer_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of EC-number transfer between proteins of similar domain sets."""
    return presets.ec_transfer_accuracy(_entries(spark, tables))


def annotation_transfer_report(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """A proposed EC number with its confidence for each unannotated protein; the calibration is written beside it."""
    report, calibration = presets.annotation_transfer(_entries(spark, tables))
    calibration.write.parquet(out or fresh_output_dir(spark, "transfer_calibration"))
    return report


def threshold_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Size, connectivity and EC agreement of the curated graph at four thresholds, to choose one."""
    return presets.threshold_report(rec.curate_records(_entries(spark, tables)))


def protein_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Densely linked communities of the curated graph at Jaccard 0.3."""
    return presets.protein_communities(rec.curate_records(_entries(spark, tables)))


def organism_links(spark: SparkSession, tables: str) -> DataFrame:
    """Clustering edges counted per unordered pair of organisms."""
    return presets.organism_links(_entries(spark, tables))


def annotation_families(spark: SparkSession, tables: str) -> DataFrame:
    """Connected families of the annotation graph with their annotated share and most common EC number."""
    return presets.annotation_families(_entries(spark, tables))


def domain_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Number of annotation nodes carrying each domain token."""
    return presets.domain_frequencies(_entries(spark, tables))


def ec_votes(spark: SparkSession, tables: str) -> DataFrame:
    """EC numbers proposed for each unannotated protein by its similar annotated proteins."""
    return presets.ec_votes(_entries(spark, tables))


def edges_symmetric(spark: SparkSession, tables: str) -> DataFrame:
    """Curated records linked both ways above Jaccard 0.5 within a size band, with self-loops."""
    return presets.curated_edges(rec.curate_records(_entries(spark, tables)))


def edges_symmetric_loose(spark: SparkSession, tables: str) -> DataFrame:
    """The curated graph's first pass at Jaccard 0.3."""
    curated = rec.curate_records(_entries(spark, tables))
    return presets.curated_edges(curated, presets.CURATED_FIRST_PASS_THRESHOLD)


def edges_min_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Clustering edges: Jaccard at least 0.2 with two shared domains."""
    return presets.clustering_edges(_entries(spark, tables))


def edges_min_overlap_keep_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Clustering edges counting the empty token of a trailing ';'."""
    return presets.clustering_edges(_entries(spark, tables), keep_empty=True)


# ---------------------------------------------------------------- aggregations

def status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Annotation nodes per status."""
    return stats.status_counts(rec.build_nodes(_entries(spark, tables)))


def organism_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Annotation nodes per organism."""
    return stats.organism_counts(rec.build_nodes(_entries(spark, tables)))


def top_organisms(spark: SparkSession, tables: str) -> DataFrame:
    """The ten organisms with most proteins."""
    return stats.top_organisms(stats.organism_counts(rec.build_nodes(_entries(spark, tables))))


def organism_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Organism names that differ from a more common one by a typing error and so split its counts."""
    named = _entries(spark, tables).where(fn.is_present("organism"))
    return name_variants(named.groupBy(F.col("organism").alias("name")).agg(F.count(F.lit(1)).alias("rows")))


def sequence_length_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, population deviation, max and min of curated sequence lengths."""
    return stats.sequence_length_stats(rec.curate_records(_entries(spark, tables)))


def sequence_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Curated sequence lengths in 50 equal-width bins."""
    curated = rec.curate_records(_entries(spark, tables))
    return stats.histogram(curated.select(F.length("sequence").alias("length")), "length")


def edge_weight_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count, min, max and mean weight of the Unknown → Known edges."""
    return stats.edge_weight_stats(presets.annotation_weights(_entries(spark, tables)))


def edge_weight_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Unknown → Known edge weights in 50 equal-width bins."""
    return stats.histogram(presets.annotation_weights(_entries(spark, tables)), "weight", times="times")


def graph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Total nodes and edges of the curated graph."""
    curated = rec.curate_records(_entries(spark, tables))
    return stats.degree_summary(presets.curated_out_degrees(curated))


def out_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Out-degree of each source of the curated graph, self-loop included."""
    curated = rec.curate_records(_entries(spark, tables))
    return presets.curated_out_degrees(curated)


def top_degree_sources_symmetric(spark: SparkSession, tables: str) -> DataFrame:
    """The ten sources of highest out-degree in the curated graph."""
    curated = rec.curate_records(_entries(spark, tables))
    return stats.top_out_degree(presets.curated_out_degrees(curated))


# ---------------------------------------------------------------- clustering graph

def node_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Degree of each clustering vertex that has an edge."""
    _, links = presets.clustering_links(_entries(spark, tables))
    return set_graph.link_degrees(links)


def degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Clustering vertex degrees in 50 equal-width bins."""
    return stats.histogram(node_degrees(spark, tables), "degree")


def top_degree_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """The ten clustering vertices of highest degree."""
    return stats.top_degree_nodes(node_degrees(spark, tables))


def duplicate_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered pairs occurring more than once among clustering edges."""
    _, links = presets.clustering_links(_entries(spark, tables))
    return set_graph.duplicate_edges(links)


def isolated_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Clustering vertices without edges."""
    vertices, links = presets.clustering_links(_entries(spark, tables))
    return g.isolated_nodes(vertices, set_graph.link_degrees(links))


def high_degree_subgraph(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Clustering edges between vertices of degree above 10, which are written with their degrees."""
    _, links = presets.clustering_links(_entries(spark, tables))
    kept = checkpointed(g.high_degree_vertices(set_graph.link_degrees(links)))
    kept.write.parquet(out or fresh_output_dir(spark, "high_degree_vertices"))
    return g.induced_subgraph(sim.pair_edges(links), kept)


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """Smallest connected id of every clustering vertex."""
    vertices, links = presets.clustering_links(_entries(spark, tables))
    return g.connected_components(vertices, set_graph.spanning_edges(links))


def component_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices and edges of each connected component."""
    vertices, links = presets.clustering_links(_entries(spark, tables))
    components = g.connected_components(vertices, set_graph.spanning_edges(links))
    return g.component_sizes(components, set_graph.link_degrees(links))


def clustering_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """How closely the neighbours of each clustering vertex are linked; bridges between families have low values."""
    return set_graph.clustering_coefficients(*presets.clustering_links(_entries(spark, tables)))


def protein_reach(spark: SparkSession, tables: str) -> DataFrame:
    """About how many clustering vertices lie within two links of each, to rank hubs."""
    return set_graph.reach(*presets.clustering_links(_entries(spark, tables)))


def core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """How deep each clustering vertex sits in its family."""
    return set_graph.core_numbers(*presets.clustering_links(_entries(spark, tables)))


def pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of the clustering graph after ten rounds, directed."""
    return set_graph.pagerank(*presets.clustering_links(_entries(spark, tables)))


def pagerank_undirected(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of the clustering graph with edges followed both ways."""
    return set_graph.pagerank(*presets.clustering_links(_entries(spark, tables)), undirected=True)


def neighbourhood(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices within two hops of the ten highest-degree vertices."""
    vertices, links = presets.clustering_links(_entries(spark, tables))
    seeds = stats.top_degree_nodes(set_graph.link_degrees(links)).select("id")
    return set_graph.neighbourhood(seeds, vertices, links, hops=2)


def sampled_subgraph(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Capped annotation edges whose two ends are in the 5% node sample, which is written with its labels."""
    pe = _entries(spark, tables)
    nodes = rec.build_nodes(pe)
    sample = rec.sample_records(nodes, "id")
    rec.display_labels(sample).write.parquet(out or fresh_output_dir(spark, "sampled_nodes"))
    return g.induced_subgraph(presets.capped_annotation_edges(pe), sample, "source", "target")


# ---------------------------------------------------------------- exported graphs

def resolve_edge_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Exported links matched at both ends to exported nodes, with their statuses."""
    nodes = _node_rows(spark, tables).select("id", "status")
    links = _link_rows(spark, tables)
    return g.resolve_edge_endpoints(links, nodes).select(
        "source", "target", "weight", "source_status", "target_status"
    )


def nodes_by_edge_attribute(spark: SparkSession, tables: str) -> DataFrame:
    """Exported nodes at either end of a link of weight text '1.0'."""
    return g.nodes_by_edge_attribute(_node_rows(spark, tables), _link_rows(spark, tables), "weight", ["1.0"])


# ---------------------------------------------------------------- sinks


def compact_csv_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Node CSV parts merged per folder with a header, bad files skipped; read back."""
    root = fresh_output_dir(spark, "compacted")
    jobs.merge_node_parts(_part_lines(spark, tables), root)
    return jobs.read_merged_nodes(spark, root)


def export_json_array(spark: SparkSession, tables: str) -> DataFrame:
    """Edge JSON-line parts turned into one JSON array per folder; read back."""
    root = fresh_output_dir(spark, "json_arrays")
    jobs.merge_edge_parts(_part_lines(spark, tables), root)
    return jobs.read_json_arrays(spark, f"{root}/edges_json").select("folder", "source", "target", "weight")


# ---------------------------------------------------------------- jobs

def annotation_graph_job(spark: SparkSession, tables: str) -> DataFrame:
    """Annotation graph from the export lines, end to end."""
    return jobs.annotation_graph_job(_tsv_lines(spark, tables), fresh_output_dir(spark, "annotation_graph"))


def curated_graph_job(spark: SparkSession, tables: str) -> DataFrame:
    """Curated symmetric graph from the export lines, end to end."""
    return jobs.curated_graph_job(_tsv_lines(spark, tables), fresh_output_dir(spark, "curated_graph"))


def cluster_analysis_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clustering graph with degree, component and PageRank per protein."""
    return jobs.cluster_analysis_job(_entries(spark, tables), fresh_output_dir(spark, "cluster_analysis"))


def graph_update_job(spark: SparkSession, tables: str) -> DataFrame:
    """Edges of the annotation graph that change when the export lines are applied to the records."""
    return jobs.graph_update_job(
        _entries(spark, tables), _tsv_lines(spark, tables), fresh_output_dir(spark, "graph_update")
    )


def nonredundant_set_job(spark: SparkSession, tables: str) -> DataFrame:
    """A non-redundant representative for every curated protein."""
    return jobs.nonredundant_set_job(_entries(spark, tables), fresh_output_dir(spark, "nonredundant_set"))


def enzyme_class_model(spark: SparkSession, tables: str) -> DataFrame:
    """The main enzyme class of every curated protein, predicted from its domains."""
    return jobs.enzyme_class_job(_entries(spark, tables), fresh_output_dir(spark, "enzyme_class"))


def graph_import_job(spark: SparkSession, tables: str) -> DataFrame:
    """Exported nodes and links typed and resolved for a graph database."""
    return jobs.graph_import_job(
        _node_rows(spark, tables), _link_rows(spark, tables), fresh_output_dir(spark, "graph_import")
    )


def export_repair_job(spark: SparkSession, tables: str) -> DataFrame:
    """Links of one clean graph made from node and edge exports that were appended to each other."""
    return jobs.export_repair_job(_node_rows(spark, tables), _link_rows(spark, tables), fresh_output_dir(spark, "repaired"))


def part_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    """Node CSV parts and edge JSON parts merged per folder."""
    return jobs.part_merge_job(_part_lines(spark, tables), fresh_output_dir(spark, "part_merge"))
