"""Record operators: completeness, validation, dedupe, classification and nodes.

Records carry the eight string columns of an export (``entry`` ...
``interpro``).  Every operator here is a narrow transform of built-in
expressions except the dedupe, which is one partially-aggregated ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.functions import (
    bad_domain_tokens,
    bad_sequence_characters,
    domain_set,
    is_present,
    sampled,
    shortest_text,
    split_domains,
    valid_domains,
    valid_sequence,
)

RECORD_COLUMNS = [
    "entry", "entry_name", "protein_names", "gene_names",
    "organism", "sequence", "ec_number", "interpro",
]

# Fields each preset requires.  P links unannotated proteins to annotated ones,
# R curates records into a symmetric graph, D builds the exact clustering graph.
ANNOTATION_REQUIRED = ("entry", "sequence", "interpro")
CURATION_REQUIRED = ("sequence", "interpro")
CLUSTERING_REQUIRED = ("entry", "interpro")

KNOWN = "Known"
UNKNOWN = "Unknown"

# Inclusive bounds of the sequence length filter.
MIN_SEQUENCE_LENGTH = 1
MAX_SEQUENCE_LENGTH = 10_000

# The order in which curation rules are tested; a removed record reports the first it failed.
REJECTION_RULES = [
    "short_row", "incomplete", "duplicate", "invalid_sequence", "no_valid_domain", "length",
]


def with_domains(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Add ``domains``: the InterPro text split at ';', untrimmed, in order, with repeats."""
    return records.withColumn("domains", split_domains(F.col("interpro"), keep_empty))


def drop_incomplete(
    records: DataFrame, required: Sequence[str] = ANNOTATION_REQUIRED, allow_empty: bool = False
) -> DataFrame:
    """Keep records whose required fields are all present.

    A field is present when it is not null and, unless ``allow_empty``, not the
    empty string; white space alone counts as present.
    """
    cond = F.lit(True)
    for name in required:
        cond = cond & (F.col(name).isNotNull() if allow_empty else is_present(name))
    return records.where(cond)


def filter_valid_sequences(records: DataFrame) -> DataFrame:
    """Keep records whose sequence uses only the twenty standard amino-acid letters."""
    return records.where(valid_sequence("sequence"))


def filter_valid_domains(records: DataFrame) -> DataFrame:
    """Replace ``domains`` by its well-formed InterPro ids, in order, with repeats."""
    return records.withColumn("domains", valid_domains("domains"))


def validate_records(records: DataFrame) -> DataFrame:
    """Keep records with a valid sequence and at least one valid domain, carrying the valid ones."""
    valid = filter_valid_domains(filter_valid_sequences(records))
    return valid.where(F.size("domains") > 0)


def normalize_domains(records: DataFrame) -> DataFrame:
    """Make each domain list distinct and sorted by code point."""
    return records.withColumn("domains", domain_set("domains"))


def sequence_length_ok(lo: int = MIN_SEQUENCE_LENGTH, hi: int = MAX_SEQUENCE_LENGTH) -> Column:
    """True when the sequence has ``lo`` to ``hi`` characters; a null sequence fails."""
    return F.coalesce(F.length("sequence").between(lo, hi), F.lit(False))


def filter_sequence_length(
    records: DataFrame, lo: int = MIN_SEQUENCE_LENGTH, hi: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Keep records whose sequence length lies within the inclusive bounds."""
    return records.where(sequence_length_ok(lo, hi))


def status(ec_number: Column | str = "ec_number") -> Column:
    """'Known' when an EC number is present (a single space counts), else 'Unknown'."""
    return F.when(is_present(ec_number), F.lit(KNOWN)).otherwise(F.lit(UNKNOWN))


def classify_status(records: DataFrame) -> DataFrame:
    """Add ``status``: Known for records with an EC number, Unknown otherwise."""
    return records.withColumn("status", status())


def dedupe_order(extra: Sequence[str] = ()) -> list[str]:
    """Columns that decide the survivor of a dedupe, compared in this order."""
    return [c for c in RECORD_COLUMNS if c != "entry"] + list(extra)


def dedupe_entries(records: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Keep one record per entry; a null entry counts as '' and forms one group.

    The survivor is the smallest record by entry name, then the other fields,
    in code-point order with null first, then ``tie_breakers``, so the result
    never depends on partitioning.  This is a ``min`` aggregate over a struct,
    which Spark combines on the map side, so even an entry holding a large
    share of all rows is reduced before the shuffle.
    """
    order = dedupe_order(tie_breakers)
    carried = [c for c in records.columns if c not in order and c != "entry"]
    key = F.coalesce(F.col("entry"), F.lit("")).alias("entry")
    best = records.groupBy(key).agg(F.min(F.struct(*order, *carried)).alias("_best"))
    return best.select("entry", *[F.col(f"_best.`{c}`").alias(c) for c in order + carried])


def build_nodes(records: DataFrame) -> DataFrame:
    """Project complete records to graph nodes ``id, name, gene, organism, domains, status``.

    Records must have entry, sequence and InterPro.  Missing name, gene and
    organism become ''.  Domains are split but not validated; the sequence is
    not carried.
    """
    complete = drop_incomplete(records, ANNOTATION_REQUIRED)
    return complete.select(
        F.col("entry").alias("id"),
        F.coalesce("protein_names", F.lit("")).alias("name"),
        F.coalesce("gene_names", F.lit("")).alias("gene"),
        F.coalesce("organism", F.lit("")).alias("organism"),
        split_domains("interpro").alias("domains"),
        status().alias("status"),
    )


def sample_records(records: DataFrame, key: str = "entry", fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample decided by ``h32(seed, key)``; rows sharing a key go together."""
    return records.where(sampled(F.col(key), fraction, seed))


def curation_trace(records: DataFrame, ids: Sequence[str], fields: str | None = None) -> DataFrame:
    """Follow every record through curation and name the first rule that removed it.

    ``records`` holds the eight record columns, or, when ``fields`` names an
    array column of split TSV fields, that column (rows with fewer than six
    fields fail ``short_row``).  ``ids`` are columns that identify a row, such
    as ``path, line_no``; they decide last among exact copies.

    The result has one row per input row: ``ids``, the record columns with a
    null entry as '', ``first_field`` (the row's first field, null for a blank
    line), ``domains`` (valid, distinct, sorted), ``status``,
    ``rule`` (null for a kept record), ``bad_characters`` and ``bad_domains``.
    Curation requires sequence and InterPro, keeps one record per entry, then
    validates the sequence and the domains and filters the length.  The dedupe
    runs before validation, so an invalid copy can displace a valid one.
    """
    ids = list(ids)
    if fields is not None:
        arr = F.col(fields)
        short = F.size(arr) < 6
        blank = (F.size(arr) == 1) & (F.get(arr, 0) == "")
        rows = records.select(
            *ids, short.alias("_short"),
            F.when(~blank, F.get(arr, 0)).alias("first_field"),
            *[F.when(~short, F.get(arr, i)).alias(c) for i, c in enumerate(RECORD_COLUMNS)],
        )
    else:
        rows = records.select(
            *ids, F.lit(False).alias("_short"), F.col("entry").alias("first_field"), *RECORD_COLUMNS
        )

    complete = ~F.col("_short") & is_present("sequence") & is_present("interpro")
    rows = rows.withColumn("_complete", complete)
    key = F.coalesce(F.col("entry"), F.lit(""))
    winners = (
        rows.where("_complete")
        .groupBy(key.alias("_key"))
        .agg(F.min(F.struct(*dedupe_order(ids))).alias("_w"))
        .select(*[F.col(f"_w.`{c}`").alias(c) for c in ids], F.lit(True).alias("_winner"))
    )
    # Everything that needs the sequence is computed before the join, which then
    # moves sequences only where the caller reads them.
    domains = F.col("domains")
    rows = rows.select(
        "*",
        domain_set(valid_domains(split_domains("interpro"))).alias("domains"),
        valid_sequence("sequence").alias("_valid"),
        sequence_length_ok().alias("_length_ok"),
        bad_sequence_characters("sequence").alias("bad_characters"),
        bad_domain_tokens("interpro").alias("bad_domains"),
    )
    joined = rows.join(winners, ids, "left")

    rule = (
        F.when(F.col("_short"), "short_row")
        .when(~F.col("_complete"), "incomplete")
        .when(F.col("_winner").isNull(), "duplicate")
        .when(~F.col("_valid"), "invalid_sequence")
        .when(F.size(domains) == 0, "no_valid_domain")
        .when(~F.col("_length_ok"), "length")
    )
    return joined.select(
        *ids,
        key.alias("entry"),
        *[c for c in RECORD_COLUMNS if c != "entry"],
        F.col("entry").alias("raw_entry"),
        "first_field",
        "domains",
        status().alias("status"),
        rule.alias("rule"),
        "bad_characters",
        "bad_domains",
    )


def curate_records(records: DataFrame) -> DataFrame:
    """Curated records: one per entry, valid, normalised, length-filtered and classified.

    Returns the eight record columns (a null entry becomes ''), ``domains``
    (valid, distinct, sorted) and ``status``.
    """
    complete = drop_incomplete(records, CURATION_REQUIRED)
    unique = dedupe_entries(complete)
    valid = validate_records(with_domains(filter_valid_sequences(unique)))
    normalised = normalize_domains(valid)
    return classify_status(filter_sequence_length(normalised)).select(
        *RECORD_COLUMNS, "domains", "status"
    )


def graph_tables(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shape nodes as ``(id, attributes)`` vertices and edges as ``(src, dst, weight)``."""
    vertices = nodes.select(
        "id", F.struct("name", "gene", "organism", "domains", "status").alias("attributes")
    )
    links = edges.select(
        F.col("source").alias("src"), F.col("target").alias("dst"), F.col("weight")
    )
    return vertices, links


def display_labels(nodes: DataFrame) -> DataFrame:
    """Label each node with its id and a four-line hover title for drawing."""
    title = F.concat_ws(
        "\n",
        F.concat(F.lit("Gene: "), F.col("gene")),
        F.concat(F.lit("Organism: "), F.col("organism")),
        F.concat(F.lit("Domains: "), F.array_join("domains", ", ")),
        F.concat(F.lit("Status: "), F.col("status")),
    )
    return nodes.select("id", F.col("id").alias("label"), title.alias("title"))


def edge_labels(edges: DataFrame) -> DataFrame:
    """Give each edge ``value = weight`` and the title 'Weight: w'."""
    return edges.select(
        "source", "target", "weight",
        F.col("weight").alias("value"),
        F.concat(F.lit("Weight: "), shortest_text(F.col("weight"))).alias("title"),
    )


def nodes_by_attribute(nodes: DataFrame, prop: str = "status", values: Sequence[str] = ("Known",)) -> DataFrame:
    """Nodes whose property, as text, is one of ``values``; null and empty never match."""
    text = F.col(prop).cast("string")
    return nodes.where(is_present(text) & text.isin(list(values)))
