"""Aggregations, histograms and top-k reports.

Counts are ``groupBy`` aggregations, combined on the map side before the
shuffle.  Histograms read the minimum and maximum in one aggregation (two
numbers reach the Spark driver), then bin every value with built-in
arithmetic; empty bins come from a left join against the bin numbers.
Top-k reports plan as a distributed ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from simgraph.functions import sampled
from simgraph.session import checkpointed

HISTOGRAM_BINS = 50
TOP_K = 10


def status_counts(nodes: DataFrame) -> DataFrame:
    """Nodes per status: ``status, nodes``."""
    return nodes.groupBy("status").agg(F.count(F.lit(1)).alias("nodes"))


def organism_counts(nodes: DataFrame) -> DataFrame:
    """Proteins per organism text, exactly as written: ``organism, proteins``."""
    return nodes.groupBy("organism").agg(F.count(F.lit(1)).alias("proteins"))


def sequence_length_stats(records: DataFrame) -> DataFrame:
    """Count, mean, population standard deviation, max and min of sequence length.

    The deviation is ``sqrt((n * sum(x^2) - sum(x)^2) / n^2)`` with the sums
    and the numerator in exact 38-digit integers, so it does not depend on
    how rows are split between tasks.
    """
    length = F.length("sequence")
    exact = length.cast("decimal(38,0)")
    totals = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(length).alias("mean"),
        F.sum(exact).alias("_s"),
        F.sum(exact * exact).alias("_q"),
        F.max(length).alias("max_length"),
        F.min(length).alias("min_length"),
    )
    n = F.col("records").cast("decimal(38,0)")
    spread = (n * F.col("_q") - F.col("_s") * F.col("_s")).cast("double")
    stddev = F.sqrt(F.try_divide(spread, (n * n).cast("double")))
    return totals.select("records", "mean", stddev.alias("stddev"), "max_length", "min_length")


def edge_weight_stats(weights: DataFrame) -> DataFrame:
    """Number, minimum, maximum and mean of edge weights, given as ``weight, times``; no row without edges."""
    stats = weights.agg(
        F.sum("times").alias("edges"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        (F.sum(F.col("weight") * F.col("times")) / F.sum("times")).alias("mean_weight"),
    )
    return stats.where(F.col("edges") > 0)


def graph_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: total ``nodes`` and total ``edges``, from one aggregation over both tables."""
    tagged = nodes.select(F.lit(True).alias("_node")).unionByName(
        edges.select(F.lit(False).alias("_node"))
    )
    return tagged.agg(
        F.count_if(F.col("_node")).cast("bigint").alias("nodes"),
        F.count_if(~F.col("_node")).cast("bigint").alias("edges"),
    )


def degree_summary(degrees: DataFrame) -> DataFrame:
    """One row: total ``nodes`` and total ``edges``, from the out-degree of every node."""
    return degrees.agg(
        F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges")
    )


def histogram(values: DataFrame, column: str, bins: int = HISTOGRAM_BINS, times: str | None = None) -> DataFrame:
    """Equal-width histogram of one numeric column: ``bin, lower, upper, count``.

    With ``times`` each row stands for as many values as that column says.

    Bins span ``[min, max]``, widened by 0.5 each way when the two are equal.
    Value ``x`` falls in bin ``min(floor((x - lo) * bins / (hi - lo)), bins - 1)``,
    computed exactly for integer and decimal columns.  Every bin appears, empty
    ones with count 0; with no values there are no rows.
    """
    data = values.select(F.col(column).alias("x"), (F.col(times) if times else F.lit(1)).alias("times"))
    data = checkpointed(data.where(F.col("x").isNotNull()).groupBy("x").agg(F.sum("times").alias("times")))
    bounds = data.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = values.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.range(0).select(
            F.col("id").cast("int").alias("bin"), F.lit(0.0).alias("lower"),
            F.lit(0.0).alias("upper"), F.lit(0).cast("bigint").alias("count"),
        )
    floating = isinstance(values.schema[column].dataType, (DoubleType, FloatType))
    if floating:
        lo, hi = float(bounds["lo"]), float(bounds["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        lo_c, span_c = F.lit(lo), F.lit(hi - lo)
    else:
        lo, hi = Decimal(bounds["lo"]), Decimal(bounds["hi"])
        if lo == hi:
            lo, hi = lo - Decimal("0.5"), hi + Decimal("0.5")
        lo_c, span_c = F.lit(lo), F.lit(hi - lo)
    position = F.floor((F.col("x") - lo_c) * F.lit(bins) / span_c)
    binned = data.select(F.least(position, F.lit(bins - 1)).cast("int").alias("bin"), "times")
    counts = binned.groupBy("bin").agg(F.sum("times").alias("count"))
    # lower = lo + bin * (hi - lo) / bins, in doubles and in this order.
    lo_f, span_f = float(lo), float(hi) - float(lo)
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo_f) + F.col("bin").cast("double") * F.lit(span_f) / F.lit(float(bins))).alias("lower"),
        (F.lit(lo_f) + (F.col("bin") + 1).cast("double") * F.lit(span_f) / F.lit(float(bins))).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def ranked(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1 to ``k``.

    ``orderBy().limit()`` plans as a distributed top-k; the ranking window
    then numbers at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_degree_nodes(degrees: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` vertices of highest degree, ties by smaller id: ``rank, id, degree``."""
    return ranked(degrees, [F.desc("degree"), F.asc("id")], k, ["id", "degree"])


def top_out_degree(degrees: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` sources of highest out-degree: ``rank, id, out_degree``."""
    return ranked(degrees, [F.desc("out_degree"), F.asc("id")], k, ["id", "out_degree"])


def top_organisms(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` organisms with most proteins: ``rank, organism, proteins``."""
    return ranked(counts, [F.desc("proteins"), F.asc("organism")], k, ["organism", "proteins"])


def preview_nodes(nodes: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` nodes by id, name, gene, organism, status and domains text."""
    order = [F.asc(c) for c in ("id", "name", "gene", "organism", "status")]
    keyed = nodes.withColumn("_domains_text", F.array_join("domains", ";"))
    order.append(F.asc("_domains_text"))
    return ranked(keyed, order, n, ["id", "name", "gene", "organism", "domains", "status"])


def stage_counts(trace: DataFrame, sample_fraction: float = 0.05, sample_seed: int = 42) -> DataFrame:
    """Rows left after each curation stage, from one aggregation over a curation trace.

    ``trace`` comes from :func:`simgraph.operators.records.curation_trace` over
    scanned lines.  Stages: raw, parsed, complete, deduplicated, validated,
    normalised, length_filtered, classified and sampled.
    """
    rule = F.col("rule")
    survived = {
        "raw": F.lit(True),
        "parsed": ~rule.eqNullSafe("short_row"),
        "complete": ~rule.isin("short_row", "incomplete") | rule.isNull(),
        "deduplicated": ~rule.isin("short_row", "incomplete", "duplicate") | rule.isNull(),
        "validated": rule.isNull() | (rule == "length"),
        "normalised": rule.isNull() | (rule == "length"),
        "length_filtered": rule.isNull(),
        "classified": rule.isNull(),
        "sampled": rule.isNull() & sampled(F.col("entry"), sample_fraction, sample_seed),
    }
    totals = trace.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in survived.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in survived)
    return totals.selectExpr(f"stack({len(survived)}, {stack}) as (stage, records)")


def rejection_counts(trace: DataFrame) -> DataFrame:
    """Removed records per rule: ``rule, records``."""
    return trace.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.count(F.lit(1)).alias("records"))
