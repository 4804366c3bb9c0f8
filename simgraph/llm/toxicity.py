"""Toxic documents and their offending sentences, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences and is toxic when
at least one of them is.  A sentence's probability is logistic in the words it
holds; noisy-or combines them, ``P(document) = 1 - prod(1 - P(sentence))``, and
the word weights are fitted to the document labels through that formula.  The
fitted sentence scores then tell which sentences offend.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.llm.tables import by_key, sampled, slices, utf8, without

#: Labelled documents that the weights are fitted on, at most.
TRAINING_DOCS = 6000
THRESHOLD = 0.3
#: Lengths in bytes of the word beginnings that can have a weight.
STEMS = (4, 5, 6, 7)
#: Words whose weight a Python process keeps.
KEPT_WORDS = 300_000

_ENDS = b".!?\n"
#: Small letters, digits and bytes beyond ASCII stay; sentence ends become line feeds; the rest separates words.
_CLEAN = bytes(
    i + 32 if 65 <= i <= 90 else 10 if i in _ENDS else i if i >= 128 or 97 <= i <= 122 or 48 <= i <= 57 else 32 for i in range(256)
)


def sentences(text: bytes) -> list[bytes]:
    """The sentences of a UTF-8 text, cleaned byte by byte, so that lengths and places are those of the text."""
    return text.translate(_CLEAN).split(b"\n")


def marks(word: bytes) -> list[bytes]:
    """What a word is known by: itself, and how it begins, which inflected forms share."""
    return [word, *(b"^" + word[:n] for n in STEMS if n <= len(word))]


@dataclass
class SentenceModel:
    """Log-odds that a sentence offends: ``bias`` plus the weights of the marks of all its words."""

    weights: dict[bytes, float]
    bias: float
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def _weight(self, word: bytes) -> float:
        if len(self.known) >= KEPT_WORDS:
            self.known.clear()
        self.known[word] = total = sum(self.weights.get(m, 0.0) for m in marks(word))
        return total

    def sentence_scores(self, text: bytes) -> np.ndarray:
        """The probability of each sentence, in order."""
        known, weight = self.known, self._weight
        odds = [sum([known[w] if w in known else weight(w) for w in s.split()]) for s in sentences(text)]
        return 1 / (1 + np.exp(-np.clip(np.array(odds) + self.bias, -50, 50)))


def noisy_or(scores: np.ndarray) -> float:
    """The probability that at least one sentence offends."""
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def fit(texts: list[bytes], toxic: np.ndarray, rounds: int = 200, min_docs: int = 4) -> SentenceModel:
    """Fit the weights by gradient descent on the noisy-or likelihood of the document labels.

    Only marks that stand in ``min_docs`` toxic texts, and make up at least four
    times the share of their words that they do of other texts', have a weight.
    Without texts, or with labels of one kind only, all texts get the same low
    or high odds.
    """
    if not len(texts) or toxic.min() == toxic.max():
        return SentenceModel({}, 5.0 if len(texts) and toxic.min() else -15.0)
    # Words become numbers at once: as strings they would take many times the memory of the texts.
    place: dict[bytes, int] = {}
    lengths, numbers, doc = [], [], []
    for i, text in enumerate(texts):
        parts = [s.split() for s in sentences(text)]
        numbers.append(np.array([place.setdefault(w, len(place)) for s in parts for w in s], np.int32))
        lengths += map(len, parts)
        doc += [i] * len(parts)
    doc, words = np.array(doc), np.concatenate(numbers)
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    in_toxic = toxic[doc[sentence]]
    uses = [np.bincount(words[in_toxic == y], minlength=len(place)) for y in (False, True)]

    clean_uses, toxic_uses, reach = Counter(), Counter(), Counter()
    vocabulary = list(place)
    for word, bad in zip(vocabulary, uses[1], strict=True):
        for mark in marks(word) if bad else ():
            toxic_uses[mark] += int(bad)
    for word, clean in zip(vocabulary, uses[0], strict=True):
        for mark in marks(word) if clean else ():
            if mark in toxic_uses:
                clean_uses[mark] += int(clean)
    for row in np.flatnonzero(toxic):
        reach.update({m for w in np.unique(numbers[row]) for m in marks(vocabulary[w])})
    ratio = (uses[0].sum() + 1) / (uses[1].sum() + 1)
    lift = {m: toxic_uses[m] / (clean_uses[m] + 1) * ratio for m, n in reach.items() if n >= min_docs}
    lift = {m: x for m, x in lift.items() if x >= 4}
    order = {m: i for i, m in enumerate(lift)}
    of_word = [[order[m] for m in marks(w) if m in order] for w in vocabulary]
    counts = np.array([len(m) for m in of_word])
    telling = counts[words] > 0
    words, sentence = words[telling], sentence[telling]
    sentence = np.repeat(sentence, counts[words])
    words = np.fromiter(chain.from_iterable(of_word[w] for w in words), np.int64)

    theta = np.append(np.log(np.fromiter(lift.values(), float)) / 4, -8.0)  # the last one is the bias
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        odds = np.clip(np.bincount(sentence, theta[words], len(doc)) + theta[-1], -30, 30)
        clean = np.bincount(doc, np.logaddexp(0, odds), len(texts))  # minus the log probability that no sentence offends
        slope = np.where(toxic, -1 / np.expm1(np.maximum(clean, 1e-9)), 1.0)
        back = slope[doc] / (1 + np.exp(-odds))
        grad = np.append(np.bincount(words, back[sentence], len(order)), back.sum()) / len(texts) + 1e-5 * theta
        first += 0.1 * (grad - first)
        second += 0.01 * (grad**2 - second)
        theta -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return SentenceModel({m: float(theta[i]) for m, i in order.items()}, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = TRAINING_DOCS) -> SentenceModel:
    """A model fitted on at most ``limit`` labelled documents for whose ``doc_id`` the condition ``usable`` holds."""
    rows = sampled(docs, labels.where("toxic is not null").select("doc_id", "toxic"), usable, limit).select("text", "toxic").toPandas()
    return fit([(t or "").encode() for t in rows["text"]], rows["toxic"].to_numpy(dtype=bool))


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id, score`` of every row, and ``offending``: start, end and score of sentences at 0.5 or more.

    Places are in characters, the end exclusive.  Null and empty texts have no
    offending sentence and score close to 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, offending = [], []
            for text in utf8(batch.column(1)):
                each = model.sentence_scores(text)
                scores.append(noisy_or(each))
                offending.append(_located(text, each) if each.max() >= 0.5 else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(offending, spans)], ["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, offending array<struct<start:int,end:int,score:double>>")


def _located(text: bytes, scores: np.ndarray) -> list[dict]:
    after = np.cumsum([len(s) + 1 for s in sentences(text)])
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    found = np.flatnonzero(scores >= 0.5)
    starts = np.where(found > 0, after[found - 1], 0)
    return [{"start": int(chars[a]), "end": int(chars[b - 1]), "score": float(p)} for a, b, p in zip(starts, after[found], scores[found], strict=True)]


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.

    The model is trained on the labelled rows among them.  Each text is judged by
    itself, also where rows share an id or have none.
    """
    scored = score(by_key(docs), train(docs, labels, F.lit(True)))
    return without(docs, scored.where(F.col("score") >= threshold))
