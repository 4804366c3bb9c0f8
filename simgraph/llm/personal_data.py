"""Personal data in texts: well-formed identifiers, and others found by the contexts they share with them.

E-mail addresses, IP addresses, card numbers and phone numbers of a fixed form
are found by pattern.  They seed a bootstrap: the words before a seed form a
lexical pattern, and each pattern is scored by the share of its instances that
are known identifiers of a kind.  Instances of high-scoring patterns become
known, patterns are scored again, and what the final patterns introduce is
reported although its own form gives nothing away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.llm.tables import let
from simgraph.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
#: Least share of known identifiers among a pattern's instances, and least number of different ones.
MIN_CONFIDENCE = 0.8
MIN_SUPPORT = 5
ROUNDS = 3

# The quantifiers are possessive and the runs begin at their first character, so
# a long run of letters or digits is passed once.  \G admits what directly
# follows the match before.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Private-use characters that stand for a known identifier while others are looked for: its first one, and the rest.
_FIRST, _REST = "\ue000", "\ue001"
_GROUP = r"[0-9]++(?:[./][0-9]++)*+"
#: What could be an identifier: a known one; groups of digits joined by spaces, brackets or hyphens; or a word.
#: The last two have at least four digits, or the word an at sign.
_CANDIDATE = "|".join([
    rf"{_FIRST}{_REST}*+",
    rf"(?<![\w@+(./-])[+(]*+(?=(?:(?:[\x20()-]|[./](?=[0-9]))*+[0-9]){{4}}){_GROUP}(?:[\x20()-]++{_GROUP})++(?![-./,_]?[A-Za-z0-9@])",
    rf"(?<![^\s{_FIRST}{_REST}])(?=[^\s@{_FIRST}]*+@|(?:[^\s0-9{_FIRST}]*+[0-9]){{4}})[^\s{_FIRST}]++",
])

#: What a text with an identifier or a candidate has: an at sign, or four digits in one word or joined as in numbers.
_HINT = r"@|[0-9](?:(?:[^\s0-9]*+|[\x20()./-]*+)[0-9]){3}"

_SPANS = "array<struct<start:int,end:int,text:string,before:string>>"
#: Matches, and characters, of a very long text that are worked on at a time: arrays and texts are copied at every change.
_MATCH_BLOCK = 256
_TEXT_BLOCK = 4096


def _matches(text: Column, pattern: str) -> Column:
    """``start, end, text, before`` of every match: places in characters, and the text since the last match."""

    def placed(hits: Column) -> Column:
        gaps = F.split(text, pattern, -1)

        def add(seen: Column, pair: Column) -> Column:
            start = seen["at"] + F.length(pair["gap"])
            end = start + F.length(pair["hit"])
            span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("text"), pair["gap"].alias("before"))
            return F.struct(end.alias("at"), F.array_append(seen["spans"], span).alias("spans"))

        def add_block(seen: Column, block: Column) -> Column:
            begin = F.struct(seen["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
            extend = lambda done: F.struct(done["at"].alias("at"), F.array_append(seen["blocks"], done["spans"]).alias("blocks"))
            return let(F.aggregate(block, begin, add), extend)

        pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
        cut = lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(_MATCH_BLOCK)), lambda i: F.slice(p, i, F.lit(_MATCH_BLOCK)))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
        found = F.aggregate(let(pairs, cut), begin, add_block, lambda seen: F.flatten(seen["blocks"]))
        return F.when(F.size(hits) == 0, F.array().cast(_SPANS)).otherwise(found)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        doubled = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i))
    return total % 10 == 0


def _holds(kind: str, text: Column) -> Column:
    """Whether a match is an identifier of its kind."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(14, 19), _passes_luhn(d)).otherwise(False))
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _last_words(text: Column) -> Column:
    """The last two words of what stands before a candidate, in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(F.substr(text, F.greatest(F.lit(1), F.length(text) - 79), F.lit(80)), r"(\S+(?:\s+\S+)?)\s*$", 1)), F.lit(""))


def _hidden(text: Column, spans: Column) -> Column:
    """``text`` with ``_FIRST`` at the start of every span and ``_REST`` on what else they cover."""

    def cover(block: Column, i: Column) -> Column:
        low, high = i * _TEXT_BLOCK, (i + 1) * _TEXT_BLOCK

        def hide(shown: Column, s: Column) -> Column:
            start = F.greatest(s["start"], low)
            length = F.least(s["end"], high) - start
            mark = F.when(s["start"] >= low, F.lit(_FIRST)).otherwise(F.lit(_REST))
            return F.overlay(shown, F.rpad(mark, length, F.lit(_REST)), start - low + 1, length)

        return F.aggregate(F.filter(spans, lambda s: (s["start"] < high) & (s["end"] > low)), block, hide)

    own = F.when(text.contains(_FIRST) | text.contains(_REST), F.translate(text, _FIRST + _REST, "\ufffd\ufffd")).otherwise(text)
    blocks = F.regexp_extract_all(own, F.lit(f"(?s).{{1,{_TEXT_BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, own).otherwise(F.array_join(F.transform(blocks, cover), ""))


def fixed_forms(docs: DataFrame) -> DataFrame:
    """``row, doc_id, spans, candidates``: identifiers of fixed form, and these with what could be others.

    ``spans`` holds ``start, kind_at`` (place in ``KINDS``), ``end`` and
    ``text``; ``candidates`` also ``before``, the last words before it, and no
    ``kind_at`` where the form does not tell it.
    """
    text = F.col("text")
    # Most of the work is in the patterns, so a text without a hint counts as empty, and one without an at sign has no address.
    hinted = docs.select("doc_id", F.when(text.rlike(_HINT), text).otherwise("").alias("text"))

    def of_kind(kind: str) -> Column:
        searched = F.when(text.contains("@"), text).otherwise("") if kind == "email" else text
        found = F.filter(_matches(searched, _PATTERNS[kind]), lambda m: _holds(kind, m["text"]))
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_at"), m["end"].alias("end"), m["text"].alias("text")))

    def candidate(m: Column, written: Column, kind_at: Column) -> Column:
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lower(written).alias("text"), _last_words(m["before"]).alias("before"), kind_at.alias("kind_at"))

    def with_seeds(found: Column) -> Column:
        # Every hidden match is a seed: the first span that starts there, in the same order.
        seeds = F.filter("spans", lambda s, i: (i == 0) | (s["start"] != F.get("spans", i - 1)["start"]))
        hidden = F.filter(found, lambda m: m["text"].startswith(_FIRST))
        others = F.filter(found, lambda m: ~m["text"].startswith(_FIRST))
        known = F.zip_with(hidden, seeds, lambda m, s: candidate(m, s["text"], s["kind_at"]))
        return F.concat(known, F.transform(others, lambda m: candidate(m, m["text"], F.lit(None).cast("int"))))

    candidates = let(let(_hidden(text, F.col("spans")), lambda t: _matches(t, _CANDIDATE)), with_seeds)
    found = hinted.select("doc_id", "text", F.array_sort(F.concat(*map(of_kind, KINDS))).alias("spans"))
    return found.select("doc_id", "spans", candidates.alias("candidates")).withColumn("row", F.monotonically_increasing_id())


def induced_patterns(instances: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE, min_support: int = MIN_SUPPORT) -> DataFrame:
    """``before, kind_at, confidence`` of the lexical patterns that introduce identifiers of one kind.

    ``instances`` holds ``before, text, kind_at`` (null unless known).  A
    pattern's confidence is the share of its different instances that are known;
    instances of patterns that reach ``min_confidence`` with ``min_support``
    known instances are known in the next round.
    """
    graph = checkpointed(instances.where("before is not null").groupBy("before", "text").agg(F.max("kind_at").alias("seed")))
    known = graph.where("seed is not null").select("text", F.col("seed").alias("kind_at")).distinct()
    for _ in range(rounds):
        total = graph.groupBy("before").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") >= min_support)
        hits = graph.join(known, "text").groupBy("before", "kind_at").agg(F.count(F.lit(1)).alias("hits")).where(F.col("hits") >= min_support)
        patterns = hits.join(total, "before").withColumn("confidence", F.col("hits") / F.col("all")).where(F.col("confidence") >= min_confidence)
        patterns = checkpointed(patterns.select("before", "kind_at", "confidence"))
        found = graph.where("seed is null").join(patterns, "before").select("text", "kind_at")
        known = graph.where("seed is not null").select("text", F.col("seed").alias("kind_at")).unionByName(found).distinct()
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All identifiers in every text: ``doc_id``, ``base`` and ``added``, arrays of ``start, kind_at, end``.

    ``base`` holds those of fixed form, ``added`` what shared contexts reveal
    beside them; both are sorted, in characters, the end exclusive.  Null texts
    have none, and repeated rows are searched one by one.
    """
    rows = checkpointed(fixed_forms(docs))
    instances = rows.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    patterns = induced_patterns(instances)
    place = F.struct("start", "kind_at", "end")
    added = instances.where("kind_at is null").drop("kind_at").join(patterns, "before").groupBy("row").agg(F.sort_array(F.collect_set(place)).alias("added"))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind_at"].alias("kind_at"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,kind_at:int,end:int>>")
    return rows.join(added, "row", "left").select("doc_id", base.alias("base"), F.coalesce("added", none).alias("added"))


def written(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kind = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind_at"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")
