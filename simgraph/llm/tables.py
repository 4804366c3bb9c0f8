"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows handed to Python code at a time; bounds the memory that derived lists take.
SLICE_ROWS = 256

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bytes that continue a character in UTF-8; all others start one.
CONTINUATION = bytes(range(0x80, 0xC0))


def occurrences(text: bytes, members: bytes) -> int:
    """How many bytes of ``text`` are among ``members``."""
    return len(text) - len(text.translate(None, members))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character unchanged."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of the key's text modulo ``divisor``: a fixed split of rows into folds."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def row_key(docs: DataFrame) -> Column:
    """Equal only where both id and text are, so it tells texts apart that share an id or have none; those without come last."""
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text_hash"))


def by_key(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with their ``row_key`` as ``doc_id``."""
    return docs.select(row_key(docs).alias("doc_id"), docs["text"])


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is no ``doc_id`` of ``rejected``, with all their columns."""
    keys = rejected.select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(keys, row_key(docs) == keys["rejected"], "left_anti")


def like_documents(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` in their order, with a new text and, where there is one, its length."""
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "bigint"))}
    return [new.get(name, docs[name]).alias(name) for name in docs.columns]


def sampled(docs: DataFrame, marked: DataFrame, usable: Column, limit: int) -> DataFrame:
    """About ``limit`` rows at most of ``docs`` joined with ``marked`` on ``doc_id``, chosen by a hash of the id.

    ``usable`` is a condition on ``doc_id``; rows for which it fails are never chosen.
    """
    ids = marked.where(usable)
    # The share of all 64-bit hashes, so that it stays above zero at any number of rows.
    hashes = min(2**64, limit * 2**64 // max(1, ids.count()))
    chosen = F.xxhash64("doc_id") <= F.lit(max(0, hashes - 1) - 2**63)
    return docs.select("doc_id", "text").where(usable & chosen).join(ids.where(chosen), "doc_id").limit(limit)
