"""Benchmark passages in documents, found by winnowed fingerprints and extended word by word.

A window is ten consecutive words of a benchmark item.  Of every run of six
consecutive five-word hashes, which together span ten words, the smallest is a
fingerprint.  A document that holds a window selects the same fingerprint there
as the item does, so the join of the two fingerprint sets misses no window.
Every match fixes how the two texts align; along that alignment the words are
compared, and stretches of at least ten equal words are hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.llm.tables import by_key, let, lower_ascii, without
from simgraph.session import checkpointed

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Low bits of a hash that give way to a position within a window.
_LOW = 15

#: What separates words: ASCII other than digits and small letters, once A to Z are in lower case.
SEPARATORS = "".join(chr(i) for i in range(128) if not (48 <= i <= 57 or 97 <= i <= 122))


def words_of(text: Column) -> Column:
    """The words of a text in order, A to Z in lower case; null and texts without words give an empty array."""
    inner = F.btrim(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(SEPARATORS))
    return let(inner, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")))


def _grams(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words, its low bits cleared; the text has at least that many."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]).bitwiseAND(F.lit(~_LOW)))


def _winnowed(grams: Column, span: int) -> Column:
    """``position, gram`` of the smallest hash in each run of ``span``, the rightmost of equal ones."""
    smallest = lambda i: F.least(*[F.get(grams, i + k) + (span - 1 - k) for k in range(span)])
    chosen = F.transform(F.sequence(F.lit(0), F.size(grams) - span), lambda i: i + (span - 1) - smallest(i).bitwiseAND(F.lit(_LOW)).cast("int"))
    once = lambda at: F.filter(at, lambda p, i: (i == 0) | (p != F.get(at, i - 1)))
    return F.transform(let(chosen, once), lambda p: F.struct(p.alias("position"), F.get(grams, p).alias("gram")))


def _fingerprints(words: Column, short: list[int]) -> Column:
    """``length, position, gram``: winnowed hashes (length 0) and every run as long as a short item."""
    none = F.array().cast("array<struct<length:int,position:int,gram:bigint>>")
    tagged = lambda length, marks: F.transform(marks, lambda m: F.struct(F.lit(length).alias("length"), m["position"].alias("position"), m["gram"].alias("gram")))
    long = let(_grams(words, GRAM_WORDS), lambda g: tagged(0, _winnowed(g, WINDOW_WORDS - GRAM_WORDS + 1)))
    parts = [F.when(F.size(words) >= WINDOW_WORDS, long).otherwise(none)]
    for length in short:
        every = F.transform(_grams(words, length), lambda g, i: F.struct(i.alias("position"), g.alias("gram")))
        parts.append(F.when(F.size(words) >= length, tagged(length, every)).otherwise(none))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _equal_stretches(doc: Column, item: Column, shift: Column) -> Column:
    """``start, end`` in the document of the stretches equal to the item, where item word i stands at i + shift."""
    first, after = F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size(doc) - shift)
    unequal = F.filter(F.sequence(first, after - 1), lambda i: F.get(item, i) != F.get(doc, i + shift))

    def between(stops: Column) -> Column:
        pair = lambda a, b: F.struct((a + 1 + shift).alias("start"), (b - 1 + shift).alias("end"))
        return F.zip_with(F.concat(F.array(first - 1), stops), F.concat(stops, F.array(after)), pair)

    needed = F.least(F.lit(WINDOW_WORDS), F.size(item))
    return F.filter(let(unequal, between), lambda s: s["end"] - s["start"] + 1 >= needed)


def _covered(stretches: Column) -> Column:
    """How many positions lie in at least one of the stretches."""
    start = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(seen: Column, s: Column) -> Column:
        fresh = F.greatest(F.lit(0), s["end"] - F.greatest(s["start"] - 1, seen["end"]))
        return F.struct(F.greatest(seen["end"], s["end"]).alias("end"), (seen["total"] + fresh).alias("total"))

    return F.aggregate(F.array_sort(stretches), start, add, lambda seen: seen["total"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of every document that lie in an occurrence of a benchmark window.

    An item of fewer than ten words, but not none, is one window.  Returns per
    row of ``docs``: ``doc_id, n_words, n_hit, item_ids`` (those with a window
    in the text, sorted as strings).  Null texts have no words.  Repeated items
    count once; rows that repeat a ``doc_id`` with other texts are each held
    against the items found for any of them.  A row without an id is not
    searched.  Empty tables give no rows or no hits.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = checkpointed(items.distinct().withColumn("item", F.xxhash64("item_id", "words")))
    # At most nine different lengths.
    short = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < WINDOW_WORDS).distinct().collect())

    own = F.when(F.size("words") < WINDOW_WORDS, F.size("words")).otherwise(0)
    item_marks = items.select("item", own.alias("own"), F.explode(_fingerprints(F.col("words"), short)).alias("m"))
    item_marks = checkpointed(item_marks.where("own = m.length").select("item", "m.length", "m.gram", F.col("m.position").alias("item_position")))
    marks = docs.where("doc_id is not null").select("doc_id", F.explode(let(words_of(F.col("text")), lambda w: _fingerprints(w, short))).alias("m"))
    marks = marks.select("doc_id", "m.length", "m.gram", "m.position")
    aligned = marks.join(item_marks, ["length", "gram"]).select("doc_id", "item", (F.col("position") - F.col("item_position")).alias("shift")).distinct()
    found = aligned.join(items, "item").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("_found"))

    def compare(words: Column) -> Column:
        match = lambda f: F.struct(f["item_id"].alias("item_id"), _equal_stretches(words, f["words"], f["shift"]).alias("stretches"))
        matches = F.filter(F.transform(F.coalesce("_found", F.array().cast(found.schema["_found"].dataType)), match), lambda m: F.size(m["stretches"]) > 0)
        report = lambda m: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _covered(F.flatten(F.transform(m, lambda x: x["stretches"]))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.transform(m, lambda x: x["item_id"]))).alias("item_ids"),
        )
        return let(matches, report)

    joined = docs.select("doc_id", "text").join(found, "doc_id", "left")
    return joined.select("doc_id", let(words_of(F.col("text")), compare).alias("r")).select("doc_id", "r.n_words", "r.n_hit", "r.item_ids")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with all their columns.

    Each text is judged by itself, also where rows share an id or have none.
    """
    return without(docs, contamination(by_key(docs), benchmark).where("n_hit > 0"))
