"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Every rule compares a measure of a text with a cutoff.  The cutoffs of all rules
tighten together over a fixed list of levels.  Good documents with a label tell,
for every stratum and level, how often a good document would be rejected: a level
may be used only where an exact binomial test shows, at the confidence asked for,
that this happens to no more than the share allowed.  The confidence is divided
by the number of tests (Bonferroni), so all usable levels hold together and the
best of them may be chosen freely.  A stratum with too few labels to show
anything has no usable level, and its documents stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.llm.tables import CONTINUATION, occurrences, slices, utf8
from simgraph.session import stored

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\f"

#: Largest share of the good documents of a stratum that may be rejected, and the chance that this fails anywhere.
ALLOWED_SHARE = 0.05
ERROR_CHANCE = 0.05
#: Bad documents that have to go for every good one that a level rejects, or a looser level is taken.
GOOD_DOCUMENT_WORTH = 10

#: Cutoffs of each rule by level, loosest first.  A text fails a level when any measure is above the level's cutoff.
CUTOFFS = {
    "word_length": (14.0, 12.0, 11.0, 10.0, 9.0, 8.5, 8.0, 7.5),
    "symbols_per_word": (3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2),
    # Good short texts often say one line twice, so these stay loose.
    "repeated_lines": (0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.55),
    "repeated_words": (0.5, 0.48, 0.46, 0.44, 0.42, 0.4, 0.38, 0.36),
}
LEVELS = len(CUTOFFS["word_length"])

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that stand in a run of ``window`` words found twice or more in the text."""
    if len(words) <= window:
        return 0
    ids: dict[bytes, int] = {}
    runs = np.fromiter((ids.setdefault(word, len(ids)) for word in words), np.int64, len(words))
    numbers = runs
    for offset in range(1, window):
        # A run is numbered by the number of its beginning and its last word.
        pairs = runs[: len(words) - offset] * len(ids) + numbers[offset:]
        _, runs, times = np.unique(pairs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    often = np.flatnonzero(times[runs] > 1)
    for offset in range(window):
        covered[often + offset] = True
    return int(covered.sum())


def text_measures(text: bytes) -> tuple[int, ...]:
    """The :data:`MEASURES` of a UTF-8 text.  Words end at ASCII white space; only lines with a word count."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    characters = len(text) - occurrences(text, CONTINUATION + SPACE)
    return len(words), characters, occurrences(text, SYMBOLS), len(lines), len(lines) - len(set(lines)), repeated_words(words)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id, stratum`` and the measures of every row; the stratum is its language, null as an empty text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([text_measures(text) for text in utf8(batch.column(2))], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c) for c in found.T)], ["doc_id", "stratum", *MEASURES])

    stratum = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum")
    counts = ", ".join(f"{name} bigint" for name in MEASURES)
    return docs.select("doc_id", stratum, "text").mapInArrow(run, f"doc_id {kind}, stratum string, {counts}")


def base_failed() -> Column:
    """Whether a text has fewer than 50 words, or more than half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def failed_level() -> Column:
    """The loosest level, from 1, at which a text fails a rule; one more than there are where it fails none."""
    words = F.greatest("n_words", F.lit(1))
    values = {
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
    }
    passed = [sum(((values[rule] <= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)) for rule, cutoffs in CUTOFFS.items()]
    return F.least(*passed) + 1


def log_chance_of_at_most(k: int, n: int, share: float) -> float:
    """Logarithm of the exact chance that at most ``k`` of ``n`` happen when each happens with chance ``share``."""
    i = np.arange(k + 1)
    steps = np.log(np.maximum(n - i[:-1], 1)) - np.log(i[1:]) + math.log(share) - math.log1p(-share)
    terms = n * math.log1p(-share) + np.append(0, np.cumsum(steps))
    return float(np.logaddexp.reduce(terms))


def usable(rejected: int, good: int, tests: int, allowed: float = ALLOWED_SHARE, error: float = ERROR_CHANCE) -> bool:
    """Whether ``rejected`` of ``good`` documents show that at most the share ``allowed`` is rejected, as one of many tests."""
    if not good or rejected >= allowed * good:
        return False
    return log_chance_of_at_most(rejected, good, allowed) <= math.log(error / tests)


def choose_levels(measured: DataFrame, labels: DataFrame, allowed: float = ALLOWED_SHARE, error: float = ERROR_CHANCE) -> DataFrame:
    """The level to use in every stratum with labels: ``stratum, level``, null where none is usable.

    Of the usable levels, the one that rejects most bad documents, less ten times the good ones; ties by the looser.
    """
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = measured.where(~base_failed()).join(marked, "doc_id").select("stratum", failed_level().alias("level"), (F.col("quality") == 1).alias("good"))
    counts = judged.groupBy("stratum", "level").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    per_stratum = stored(counts.groupBy("stratum").agg(F.collect_list(F.struct("level", "good", "bad")).alias("counts")), "rule_counts")
    tests = max(1, per_stratum.count() * LEVELS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = []
            for found in batch.column(1).to_pylist():
                tally = np.zeros((LEVELS + 2, 2), np.int64)
                for row in found:
                    tally[row["level"]] = row["good"], row["bad"]
                total, rejected = int(tally[:, 0].sum()), np.cumsum(tally, axis=0)
                gain = {level: int(rejected[level, 1] - GOOD_DOCUMENT_WORTH * rejected[level, 0]) for level in range(1, LEVELS + 1)
                        if usable(int(rejected[level, 0]), total, tests, allowed, error)}
                levels.append(max(gain, key=lambda level: (gain[level], -level)) if gain else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(levels, pa.int32())], ["stratum", "level"])

    return per_stratum.mapInArrow(run, "stratum string, level int")


def apply_rules(docs: DataFrame, labels: DataFrame, allowed: float = ALLOWED_SHARE, error: float = ERROR_CHANCE) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Returns ``doc_id``, the measures, ``base_failed`` and ``kept``.  With a chance
    of at least ``1 - error``, the rules reject no more than the share ``allowed``
    of the good documents of any language, beside those that fail the base rules.
    A null text counts as empty and fails the base.  Of several labels of an id
    the lowest quality counts.  Repeated rows are judged each on their own, and
    an empty table gives no rows.
    """
    measured = stored(measures(docs), "measures")
    levels = stored(choose_levels(measured, labels, allowed, error), "rule_levels")
    judged = measured.join(levels, "stratum", "left")
    kept = ~base_failed() & F.coalesce(failed_level() > F.col("level"), F.lit(True))
    return judged.select("doc_id", *MEASURES, base_failed().alias("base_failed"), kept.alias("kept"))
