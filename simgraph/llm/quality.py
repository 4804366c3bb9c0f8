"""Text quality learned from trusted good documents and unlabelled web text.

Positive-unlabelled learning: only documents marked good serve as examples; all
others are unlabelled.  With the share of good text known as the class prior,
the risk of a classifier can be estimated without negative examples, and its
non-negative form keeps a flexible model from overfitting the estimate (Kiryo
et al., NeurIPS 2017).  The features describe how a text is written and not
what it says: how often each kind of character follows each other kind, word
lengths, and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.llm.tables import sampled, slices, utf8

#: Good documents that the model is fitted on, at most, and as many unlabelled ones.
TRAINING_DOCS = 5000
THRESHOLD = 0.3

#: Kinds of bytes: each string lists the members of one; other ASCII characters are kind 0.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",;:", "!", "?", "|", "'\"()-", "%&*#$@", "<>{}[]\\/=+_~^`")
_KIND = np.zeros(256, np.uint8)
for _i, _members in enumerate(_KINDS, 1):
    _KIND[list(_members.encode())] = _i
_KIND[128:192], _KIND[192:] = 14, 15
FEATURES = 256 + 5


def features(text: bytes) -> np.ndarray:
    """The features of a UTF-8 text; an empty text has zeros only."""
    out = np.zeros(FEATURES, np.float32)
    if not text:
        return out
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(16) + kinds[1:], minlength=256)
    out[:256] = np.sqrt(pairs / len(text))
    words, lines = text.split(), text.split(b"\n")
    out[256] = np.log1p(len(text)) / 10
    out[257] = len(set(words)) / max(1, len(words))
    out[258] = len(text) / (len(words) + 1) / 10
    out[259] = len(set(lines)) / len(lines)
    out[260] = 1
    return out


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that each row of features belongs to a good text."""
        return np.append(np.tanh(((x - self.mean) * self.scale) @ self.hidden), np.ones((len(x), 1)), axis=1) @ self.out


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 400, units: int = 16) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss.

    ``prior`` is the share of good texts among the unlabelled.  Without rows of
    either kind the model gives every text the odds of the prior.
    """
    width = FEATURES
    draw = np.random.default_rng(0)
    base = np.log(prior / (1 - prior))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros((width, units)), np.append(np.zeros(units), base))
    x = np.concatenate([good, unlabelled]).astype(float)
    mean, scale = x.mean(0), 1 / np.maximum(x.std(0), 0.02)
    x = (x - mean) * scale
    is_good = np.arange(len(x)) < len(good)
    weights = [draw.normal(0, 0.05, (width, units)), np.append(draw.normal(0, 0.1, units), base)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, rounds + 1):
        inner = np.append(np.tanh(x @ weights[0]), np.ones((len(x), 1)), axis=1)
        odds = inner @ weights[1]
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        as_bad = np.logaddexp(0, odds)
        negative_risk = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
        to_bad = np.where(is_good, -prior * chance / len(good), chance / len(unlabelled))
        if negative_risk >= 0:
            slope = to_bad + np.where(is_good, -prior * (1 - chance) / len(good), 0)
        else:  # the estimate has gone below what a risk can be: undo that
            slope = -to_bad
        back = np.outer(slope, weights[1][:-1]) * (1 - inner[:, :-1] ** 2)
        for w, m, grad in zip(weights, moments, (x.T @ back + 1e-4 * weights[0], inner.T @ slope), strict=True):
            m[0] += 0.1 * (grad - m[0])
            m[1] += 0.01 * (grad**2 - m[1])
            w -= 0.01 * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(mean, scale, *weights)


def train(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = TRAINING_DOCS) -> QualityModel:
    """A model fitted on documents for whose ``doc_id`` the condition ``usable`` holds.

    At most ``limit`` good and ``limit`` unlabelled documents are drawn by a hash
    of their id.  The class prior is the share of good ones among all usable
    labels.
    """
    marked = labels.where("quality is not null").where(usable)
    share, total = marked.agg(F.avg("quality"), F.count(F.lit(1))).first()
    prior = min(0.98, max(0.02, (share or 0.5) if total else 0.5))
    texts = lambda rows: np.array([features((r[0] or "").encode()) for r in rows.select("text").toLocalIterator()]).reshape(-1, FEATURES)
    good = texts(sampled(docs, marked.where("quality = 1").select("doc_id"), usable, limit))
    unlabelled = texts(sampled(docs, docs.select("doc_id"), usable, limit))
    return fit(good, unlabelled, prior)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row: the probability that its text is good; null counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            odds = model.odds(np.stack([features(text) for text in utf8(batch.column(1))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
