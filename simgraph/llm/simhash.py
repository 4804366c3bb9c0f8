"""Near-duplicate documents by SimHash, with pivot distance tables to discard pairs early.

The fingerprint of a text has a bit set where more than half of its shingle
hashes have it set.  Two documents link when their fingerprints differ in at
most ``max_bits`` bits.  Equal fingerprints form one class, so copies are never
paired with each other.  Candidate classes come from an equi-join: cut into
``max_bits + 3`` blocks, two linked fingerprints agree in at least three blocks.
Every class carries a table of its Hamming distances to reference fingerprints
(pivots).  By the triangle inequality two linked fingerprints lie at distances
to each pivot that differ by at most ``max_bits``, so a pair with a larger
difference at any pivot is discarded; the survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.llm.tables import by_key, slices, utf8, without
from simgraph.operators.graph import connected_components
from simgraph.session import checkpointed

HASH_SEED = 42
#: Distances of 0 to 64 take a byte each, so one bigint holds a table of eight.
PIVOTS = 8

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included, as an unsigned 64-bit number.

    A to Z count as lower case; words end at ASCII white space.  A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, HASH_SEED)]
    else:
        after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *after[: len(words) - shingle].tolist()]
        ends = (after[shingle - 1 :] - 1).tolist()
        hashes = [digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends, strict=True)]
    octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` of every row; the 64 bits are stored as a signed bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = np.array([text_fingerprint(text, shingle) for text in utf8(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _block_masks(blocks: int) -> list[int]:
    """The 64 bits cut into runs of almost equal length, as signed masks of each three runs together."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    runs = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    joined = [a | b | c for a, b, c in combinations(runs, 3)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in joined]


def _distance_table(fingerprint: Column) -> Column:
    """Hamming distances to the pivots, a byte each.  The pivots are hashes of 0, 1, 2 and so on."""
    one = lambda i: F.shiftleft(F.bit_count(fingerprint.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("bigint"), 8 * i)
    return reduce(Column.bitwiseOR, [one(i) for i in range(PIVOTS)])


def _within_reach(a: Column, b: Column, max_bits: int) -> Column:
    """Whether no pivot's distances differ by more than ``max_bits``."""
    at = lambda table, i: F.shiftright(table, 8 * i).bitwiseAND(F.lit(127))
    return F.greatest(*[F.abs(at(a, i) - at(b, i)) for i in range(PIVOTS)]) <= max_bits


def linked_fingerprints(classes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``src, dst`` of different fingerprints in ``classes`` that differ in at most ``max_bits`` bits."""
    masks = _block_masks(max_bits + 3)
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(masks)])
    rows = classes.select("fingerprint", _distance_table(F.col("fingerprint")).alias("distances"), F.explode(keys).alias("key"))
    rows = rows.select("key.blocks", "key.bits", "fingerprint", "distances")
    a, b = rows.alias("a"), rows.alias("b")
    close = (
        (F.col("a.blocks") == F.col("b.blocks"))
        & (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & _within_reach(F.col("a.distances"), F.col("b.distances"), max_bits)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
    )
    return a.join(b, close).select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  A null text counts
    as empty; texts without words share fingerprint zero and are one class.
    Repeated rows give repeated rows; a null ``doc_id`` never names a group
    unless the group has no other.  An empty table gives no rows.
    """
    marks = checkpointed(fingerprints(docs, shingle))
    classes = checkpointed(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = checkpointed(linked_fingerprints(classes, max_bits))
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    groups = connected_components(ends, links).withColumnRenamed("id", "fingerprint")
    labelled = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its columns.

    Different texts that share an id are grouped one by one, and of rows that
    repeat both id and text one stays.  A row without an id stays only where its
    group has none with an id.
    """
    groups = near_duplicates(by_key(docs), shingle, max_bits)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id"))).dropDuplicates(["doc_id", "text"])
