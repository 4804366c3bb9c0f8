"""Draws documents that resemble a target collection, by importance resampling.

Texts are compared by hashed word n-grams (Xie et al., NeurIPS 2023).  A bucket
of n-grams that is more frequent in the target than in the documents has a
positive gain; a document's weight is the sum of its gains.  Adding Gumbel noise
to the weights and taking the highest scores draws documents without
replacement, each with a chance that grows with its weight.

Each n-gram of a batch of texts is interned once in an open-addressed hash table
of NumPy arrays, so buckets are computed for distinct n-grams only, and the
gains of all occurrences are gathered by their slots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simgraph.llm.tables import slices, utf8
from simgraph.session import checkpointed

BUCKETS = 10_000
#: Texts are interned together until they have this many bytes; a longer text stands alone.
RUN_BYTES = 1 << 20

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: Lower-cases A to Z and turns every byte outside words into a space.
_WORD_BYTES = bytes(b if b in _LETTERS else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def text_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII digits and letters, A to Z in lower case, and all other characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def word_runs(words: list[bytes], shortest: int, longest: int) -> list[bytes]:
    """All runs of ``shortest`` to ``longest`` consecutive words, joined by a space."""
    if longest == 1:
        return words
    return [b" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


class Interned(NamedTuple):
    """Distinct n-grams in slots: ``bucket`` and ``count`` per slot, and the ``slot`` of every occurrence."""

    bucket: np.ndarray
    count: np.ndarray
    slot: np.ndarray


def intern(grams: list[bytes]) -> Interned:
    """Put n-grams into an open-addressed table of twice their number of slots.

    Slots are found by XXH64 and linear probing; an n-gram shares a slot only
    with equal bytes, so equal hashes do no harm.  All occurrences probe together.
    """
    n = len(grams)
    size = 1 << max(1, (2 * n - 1).bit_length())
    keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, n)
    texts = np.empty(n, object)
    texts[:] = grams
    holder, slot = np.full(size, -1), np.empty(n, np.int64)
    waiting, at = np.arange(n), (keys & np.uint64(size - 1)).astype(np.int64)
    while len(waiting):
        free = holder[at] < 0
        holder[at[free]] = waiting[free]  # of several, the last one stays
        held = holder[at]
        equal = keys[held] == keys[waiting]
        equal[equal] = texts[held[equal]] == texts[waiting[equal]]
        slot[waiting[equal]] = at[equal]
        waiting, at = waiting[~equal], (at[~equal] + 1) & (size - 1)
    bucket = np.zeros(size, np.int64)
    taken = np.flatnonzero(holder >= 0)
    bucket[taken] = [crc32(gram) % BUCKETS for gram in texts[holder[taken]]]
    return Interned(bucket, np.bincount(slot, minlength=size), slot)


def _interned_runs(texts: list[bytes], shortest: int, longest: int) -> Iterator[tuple[list[int], list[int], Interned]]:
    """Texts interned in runs of bounded size: words and n-grams of each text, and their table."""
    start = 0
    while start < len(texts):
        end, size = start + 1, len(texts[start])
        while end < len(texts) and size + len(texts[end]) <= RUN_BYTES:
            size += len(texts[end])
            end += 1
        words = [text_words(text) for text in texts[start:end]]
        grams = [word_runs(w, shortest, longest) for w in words]
        yield [len(w) for w in words], [len(g) for g in grams], intern([gram for g in grams for gram in g])
        start = end


def bucket_counts(docs: DataFrame, shortest: int = 1, longest: int = 1) -> np.ndarray:
    """Occurrences of n-grams per bucket over all texts.  Every task sends at most one row a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for _, _, table in _interned_runs(utf8(batch.column(0)), shortest, longest):
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target and in the source, rounded down."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratio = lambda s, t: float((t + 1) * s_all) / float((s + 1) * t_all)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def text_weights(docs: DataFrame, gains: np.ndarray, shortest: int = 1, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; a text without n-grams weighs nothing."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_grams, weights = [], [], []
            for words, grams, table in _interned_runs(utf8(batch.column(1)), shortest, longest):
                sums = np.append(0, np.cumsum(gains[table.bucket][table.slot]))
                ends = np.cumsum(grams)
                n_words += words
                n_grams += grams
                weights += (sums[ends] - sums[ends - grams]).tolist()
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (n_words, n_grams, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their place in the given order as ``place``, from 1, found without bringing them together.

    Tasks sort ranges of the order; the sizes of the ranges before it shift a range's places.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = checkpointed(sorted_rows.withColumn("_number", F.monotonically_increasing_id()))
    # The number of a row holds its range in the upper bits and its place there in the lower 33.
    numbered = numbered.withColumn("_range", F.shiftright("_number", 33))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_number").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.join(F.broadcast(ranges), "_range").withColumn("place", place).drop("_range", "_number", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             shortest: int = 1, longest: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, so that they resemble ``target``.

    Returns ``doc_id, n_features, weight, score`` of every row and ``rank``: 1 for
    the highest score drawn, ties by smaller id, null where a document is not
    drawn.  The noise comes from a hash of the seed and the id, so a draw can be
    repeated.  A null text has no words; a null id draws its noise as an empty
    one and comes last in ties.  Repeated rows are drawn each on their own, and
    an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, shortest, longest), bucket_counts(target, shortest, longest))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))
    scored = text_weights(docs, gains, shortest, longest).withColumn("score", F.col("weight") + noise)
    scored = scored.withColumn("fit", F.col("n_words") >= min_words)
    # Written first, because a range partitioning reads its input twice.
    placed = ranked(checkpointed(scored), F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = placed.where("fit").count() * percent // 100
    rank = F.when(F.col("fit") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
