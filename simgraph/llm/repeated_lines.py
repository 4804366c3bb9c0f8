"""Removal of passages that repeat, found by overlapping windows of consecutive lines.

Lines are cut at sentence ends, so that a passage is found inside a long line
and beside differing text too.  Every window of three consecutive pieces is
hashed; a text of fewer pieces is one window.  A window that occurs more than
once anywhere keeps its first occurrence, by ``doc_id`` and then position; the
pieces that later occurrences cover are merged and removed.  Each removed piece
still stands at an earlier place, so none is lost from the collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.llm.tables import let, like_documents

WINDOW_LINES = 3
#: Parts that the occurrences of one window are spread over.
SALTS = 32
#: Where a piece begins: at a line break, at the space after a sentence, or right after a full-width stop.
_CUTS = r"(?=\n)|(?<=[.!?])(?=\x20)|(?<=[。！？])(?=.)"


def _pieces(text: Column) -> Column:
    """Lines cut at sentence ends, each with the break or space before it; the first follows a break too."""
    return F.split(F.concat(F.lit("\n"), text), _CUTS, -1)


def _bare(piece: Column) -> Column:
    """A piece without the break or space before it."""
    return F.when(piece.startswith("\n") | piece.startswith(" "), F.substr(piece, F.lit(2))).otherwise(piece)


def line_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``doc_id, at, h1, h2``: a 96-bit hash of every run of ``size`` pieces, or of all where there are fewer.

    ``at`` is the first piece, from 1, in its low 32 bits; above them stands a
    hash of the text, which tells texts apart that share an id.
    """
    starts = F.expr(f"sequence(1, greatest(1, size(lines) - {size - 1}))")
    hashed = lambda i: [F.get("lines", i - 1 + k) for k in range(size)]
    windows = F.transform(starts, lambda i: F.struct((F.col("text_bits") + i).alias("at"), F.xxhash64(*hashed(i)).alias("h1"), F.hash(*hashed(i)).alias("h2")))
    text_bits = F.shiftleft(F.hash("text").cast("bigint"), 32).alias("text_bits")
    lines = docs.where("text != ''").select("doc_id", text_bits, F.transform(_pieces(F.col("text")), _bare).alias("lines"))
    return lines.select("doc_id", F.explode(windows).alias("w")).select("doc_id", "w.at", "w.h1", "w.h2")


def later_occurrences(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``doc_id, text_hash, starts``: sorted first pieces (from 1) of the windows that stand earlier too.

    The occurrences of a window are spread over ``SALTS`` keys, and
    its first place is copied to those keys that hold any.
    """
    windows = line_windows(docs, size).withColumn("salt", F.pmod(F.hash("doc_id", "at"), F.lit(SALTS)))
    place = F.struct("doc_id", "at")
    salts = F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
    repeated = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"), salts).where("times > 1")
    used = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda i: F.getbit("salts", i) == 1)
    later = windows.join(repeated.select("h1", "h2", F.explode(used).alias("salt"), "first"), ["h1", "h2", "salt"]).where(place > F.col("first"))
    start = F.col("at").bitwiseAND(F.lit(2**32 - 1)).cast("int")
    return later.groupBy("doc_id", F.shiftright("at", 32).cast("int").alias("text_hash")).agg(F.sort_array(F.collect_set(start)).alias("starts"))


def drop_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut, and ``removed_lines``.

    ``n_chars``, where present, is the new length; a sentence counts as a line
    of its own in ``removed_lines``.  A null text stays.  A document cut whole
    keeps its row with an empty text.  Rows that repeat both id and text count as
    one occurrence and are cut alike; a row without an id counts as earliest and
    is never cut.
    """
    found = later_occurrences(docs, size).select(F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"), F.col("starts").alias("_starts"))
    joined = docs.join(found, (docs["doc_id"] == found["_cut_id"]) & (F.hash(docs["text"]) == found["_cut_hash"]), "left")

    def kept(lines: Column) -> Column:
        # Between one window's start and the next, what lies beyond the first window's lines stays.
        lows = F.concat(F.array(F.lit(1 - size)), "_starts")
        highs = F.concat("_starts", F.array(F.size(lines) + 1))
        gaps = F.zip_with(lows, highs, lambda a, b: F.struct((a + size).alias("start"), b.alias("end")))
        return let(F.filter(gaps, lambda g: g["start"] < g["end"]), lambda runs: joined_up(lines, runs))

    def joined_up(lines: Column, runs: Column) -> Column:
        def run(r: Column, i: Column) -> Column:
            text = F.array_join(F.slice(lines, r["start"], r["end"] - r["start"]), "")
            last = F.get(runs, i - 1)["end"]
            # Where a line break went with the cut, what follows still begins a line.
            broken = F.exists(F.slice(lines, last, r["start"] - last), lambda piece: piece.startswith("\n"))
            return F.when(broken, F.concat(F.lit("\n"), _bare(text))).otherwise(text)

        stays = F.aggregate(runs, F.lit(0), lambda n, r: n + r["end"] - r["start"])
        return F.struct(_bare(F.array_join(F.transform(runs, run), "")).alias("text"), (F.size(lines) - stays).alias("removed"))

    cut = joined.withColumn("_cut", F.when(F.col("_starts").isNotNull(), let(_pieces(docs["text"]), kept)))
    text = F.when(F.col("_cut").isNotNull(), F.col("_cut.text")).otherwise(docs["text"])
    removed = F.coalesce("_cut.removed", F.lit(0)).cast("bigint")
    return cut.select(*like_documents(docs.drop("removed_lines"), text), removed.alias("removed_lines"))
