"""Ready-made queries of ``(spark, tables_dir)`` over the text tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.llm import personal_data, pieces, quality, toxicity
from simgraph.llm.decontamination import contamination
from simgraph.llm.filter_audit import audit_filters
from simgraph.llm.quality_rules import apply_rules
from simgraph.llm.repeated_lines import drop_repeated_lines
from simgraph.llm.resampling import resample
from simgraph.llm.simhash import near_duplicates
from simgraph.llm.tables import remainder
from simgraph.llm.vector_graph import linked_vectors
from simgraph.session import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SUBWORD_RANKS = "byte_bpe_multi_50k.tiktoken"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two best segmentations of every document into vocabulary pieces, and whether decoding restores the text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, pieces.Vocabulary.load(vocabulary_file(PIECE_MODEL)), n=2).drop("text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labels, by a hash of the id, is held out to test the scores."""
    docs, held_out = read_table(spark, tables_dir, "documents"), remainder(F.col("doc_id"), 5) == 0
    model = quality.train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document with its offending sentences; a quarter of the labels is held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), remainder(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "offending")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that stand earlier in the collection."""
    docs = read_table(spark, tables_dir, "documents")
    return drop_repeated_lines(docs).select("doc_id", "text", "n_chars", "removed_lines")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and in which items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=3)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    number = lambda i: F.size(F.filter("base", lambda s: s["kind_at"] == i)).cast("bigint")
    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    spans = personal_data.written(F.array_sort(F.concat("base", "added")))
    return found.select("doc_id", *counts, F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"), spans.alias("spans"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between near-duplicate embeddings of a label, and the one to keep of each group."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, per language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that their words resemble the benchmark's."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether rules with a bounded share of false rejections keep it."""
    return apply_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
