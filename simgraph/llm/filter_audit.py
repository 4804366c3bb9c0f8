"""How text filters act together: what each one removes in every order of application.

Which filter takes the credit for a bad document depends on the order they run
in.  Each document is reduced to the set of filters it fails.  From the number
of documents per set follows what any group of filters (a coalition) removes,
and from those 32 numbers everything else: a step of an order removes what its
filters so far remove, less what the ones before it did.

A filter's fair share of all removals is its Shapley value.  It solves a least
squares problem: additive shares that come closest to what all coalitions
remove, weighted by the Shapley kernel, and that add up to what all filters
remove together (Charnes et al., 1988).  The normal equations are solved once in
fractions, so the shares are exact.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simgraph.llm.tables import CONTINUATION, UPPER, occurrences, slices, utf8

#: A: fewer than 100 words.  B: under 80 % of the words are distinct.  C: over 10 % of the characters are A to Z.
#: D: holds one of the symbols.  E: repeats the text of a document with a smaller id.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")


def failed_filters(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, a bit each, A lowest.  Words end at ASCII white space."""
    words = text.split()
    characters = len(text) - occurrences(text, CONTINUATION)
    fails = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * occurrences(text, UPPER.encode()) > 10 * characters,
        occurrences(text, SYMBOLS) > 0,
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def filter_marks(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, fails`` of every row: its language, a 128-bit hash of its text, and the filters A to D it fails."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch.column(2))
            digests = pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
            fails = pa.array([failed_filters(text) for text in texts], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), digests, fails], ["doc_id", "part", "digest", "fails"])

    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    return docs.select("doc_id", part, "text").mapInArrow(run, f"doc_id {kind}, part string, digest binary, fails int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: ``part, fails, documents, good, toxic``.

    Copies of a text are counted together before they are told apart, so a text
    with very many copies is a few rows.
    """
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = filter_marks(docs).join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    kinds = rows.groupBy("digest", "fails", "part", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    earliest = Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last(), "part", "good", "toxic")
    original = (F.row_number().over(earliest) == 1).cast("bigint")
    split = F.array(
        F.struct(F.col("fails"), F.col("original").alias("n")),
        F.struct(F.col("fails").bitwiseOR(F.lit(REPEATED)).alias("fails"), (F.col("n") - F.col("original")).alias("n")),
    )
    told = kinds.withColumn("original", original).select("part", "good", "toxic", F.explode(split).alias("s"))
    n = F.col("s.n")
    return told.groupBy("part", F.col("s.fails").alias("fails")).agg(
        F.sum(n).alias("documents"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def shapley_weights(players: int) -> list[list[int]]:
    """For every player, the weight of each coalition's value in the player's Shapley value times ``players!``.

    Coalitions are numbered by their members' bits.  Solves the least squares
    problem for all values at once, by elimination in fractions.
    """
    everyone = (1 << players) - 1
    kernel = {s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count())) for s in range(1, everyone)}
    # One row for each player and one for the sum of shares; the last unknown is the constraint's multiplier.
    rows = [
        [sum(w for s, w in kernel.items() if s >> i & 1 and s >> j & 1) for j in range(players)] + [Fraction(1)]
        + [kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(everyone + 1)]
        for i in range(players)
    ]
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(s == everyone) for s in range(everyone + 1)])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * factorial(players)) for x in row[players + 1 :]] for row in rows[:players]]


def interactions(counts: DataFrame) -> DataFrame:
    """What every step of every order of the filters does, from :func:`failure_counts`."""
    n, everyone = len(FILTERS), (1 << len(FILTERS)) - 1
    tallies = ("documents", "good", "toxic")
    each = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(everyone))).alias("coalition"))
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    removed = each.groupBy("part", "coalition").agg(
        F.sum("documents").alias("all"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(f"{c}_out") for c in tallies])
    table = removed.groupBy("part").agg(
        F.max("all").alias("all"), F.array_sort(F.collect_list(F.struct("coalition", *[F.col(f"{c}_out").alias(c) for c in tallies]))).alias("out"))
    shares = [sum((w * F.col("out")[s]["documents"] for s, w in enumerate(row) if w), F.lit(0)) for row in shapley_weights(n)]

    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[j] for j in order), "step": step, "i": i, "own": 1 << i, "before": before})
            before |= 1 << i
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,i:int,own:int,before:int>>")
    rows = table.select("part", "all", "out", F.array(*shares).alias("shares"), F.explode(every_step).alias("s"))
    own = F.col("s.own")
    at = lambda coalition: F.get("out", coalition)
    after, before = at(F.col("s.before") + own), at(F.col("s.before"))
    gone = after["documents"] - before["documents"]
    return rows.select(
        "part", "s.filter_order", "s.step",
        (F.col("all") - after["documents"]).alias("kept"),
        gone.alias("removed"),
        (at(own)["documents"] - gone).alias("redundant"),
        (at(F.lit(everyone))["documents"] - at(F.lit(everyone) - own)["documents"]).alias("unique_fails"),
        (after["good"] - before["good"]).alias("good_lost"),
        (after["toxic"] - before["toxic"]).alias("toxic_lost"),
        F.get("shares", F.col("s.i")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at every step of all 120 orders, per language.

    Returns ``part`` (the language, null as an empty text), ``filter_order,
    step`` and counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but gone before), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (labelled ones
    among the removed), and ``shapley``, the filter's removals summed over all
    orders.  A null text counts as empty.  Of rows that repeat an id with one
    text, one is the original and the rest are repeats; a row without an id is
    the original only where no other row has its text.  An empty table gives no rows.
    """
    return interactions(failure_counts(docs, labels))
