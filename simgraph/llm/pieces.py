"""Encoding of texts into SentencePiece vocabulary ids with N-best segmentation, and exact decoding.

The pieces that match a text span a lattice over its characters.  A forward
Viterbi pass gives the best score from the start to every place.  These scores
are exact heuristics for an A-star search from the end back to the start, which
yields whole segmentations in order of their score.  No piece crosses the
boundary between two words, so the search runs word by word and is kept for
words seen before; the N best of a text follow exactly from those of its words.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from simgraph.llm.tables import slices

SPACE = "▁"
#: Words whose segmentations a Python process keeps, from one task to the next.
KEPT_WORDS = 500_000
_KNOWN: dict[tuple[str, int], dict[str, tuple[bytes, float, float]]] = {}
#: Ways to cut a text into parts, the finest first; one serves if no piece crosses its cuts.
PART_PATTERNS = (r" *[A-Za-zÀ-ɏ]+| *[^A-Za-zÀ-ɏ \n]+| *\n| +", r" *[^ \n]+| *\n| +", r"(?s).+")

CHANGE = StructType([StructField("start", IntegerType()), StructField("length", IntegerType()), StructField("ids", ArrayType(IntegerType()))])
ALTERNATIVE = StructType([StructField("score", DoubleType()), StructField("changes", ArrayType(CHANGE))])


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their log-probabilities, and the ids that stand for single bytes."""

    name: str
    #: Score and id of every piece; of what only begins one, None.
    pieces: dict[str, tuple[float, tuple[int, ...]] | None]
    bytes_first: int
    byte_score: float
    surface: list[bytes] = field(repr=False)
    part_pattern: str = PART_PATTERNS[-1]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file with byte fallback.

        A byte-pair model scores pieces by their rank and not by probability;
        Zipf's law then supplies it, as 1 over the rank.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        octets = [i for i in ids if model.is_byte(i)]
        if len(octets) != 256:
            raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        # Single characters can carry a score far below every rank.
        if np.all(scores == np.round(scores)):
            ranks = np.argsort(np.argsort(-scores, kind="stable"), kind="stable") + 1
            scores = -np.log(ranks * np.log(len(plain) + 1))
        texts = [model.id_to_piece(i).replace(SPACE, " ") for i in plain]
        surface = [b""] * len(ids)
        for i, text in zip(plain, texts, strict=True):
            surface[i] = text.encode()
        for value, i in enumerate(octets):
            surface[i] = bytes([value])
        pattern = next(p for p in PART_PATTERNS if all(len(re.findall(p, t)) == 1 for t in texts))
        pieces = dict.fromkeys(t[:n] for t in texts for n in range(1, len(t)))
        pieces |= {t: (float(s), (i,)) for t, i, s in zip(texts, plain, scores, strict=True)}
        return cls(model_file, pieces, octets[0], float(scores.min()) - 10, surface, pattern)

    def decode(self, ids: Iterator[int]) -> str:
        """The text whose segmentation ``ids`` is; bytes that form no character become U+FFFD."""
        return b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")[1:]


def best_segmentations(vocabulary: Vocabulary, text: str, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of ``text`` with their scores, best first.

    A character that is no piece becomes its UTF-8 bytes.  Of equal scores the
    one found first by the search comes first, which is the same on every run.
    """
    find, size = vocabulary.pieces.get, len(text)
    ahead = [0.0] + [-np.inf] * size
    into: list[list[tuple[float, int, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
    for i in range(size):
        here, end = ahead[i], i + 1
        found = find(text[i], False)
        if not found:
            octets = tuple([vocabulary.bytes_first + b for b in text[i].encode()])
            score = vocabulary.byte_score * len(octets)
            into[end].append((score, i, octets))
            if here + score > ahead[end]:
                ahead[end] = here + score
        while found is not False:  # None: only the beginning of pieces
            if found:
                score = found[0]
                into[end].append((score, i, found[1]))
                if here + score > ahead[end]:
                    ahead[end] = here + score
            end += 1
            if end > size:
                break
            found = find(text[i:end], False)
    order, done = 0, []
    heap: list[tuple] = [(-ahead[size], 0, size, 0.0, None)]
    while heap and len(done) < n:
        cost, _, at, behind, rest = heapq.heappop(heap)
        wanted = n - len(done) - 1
        while at:  # the best way on is followed at once, the others wait
            ways = into[at]
            if len(ways) == 1:
                score, at, own = ways[0]
            else:
                ways = [(behind + score + ahead[before], score, before, own) for score, before, own in ways]
                chosen = max(ways)
                if wanted:
                    for way in ways:
                        # For one more segmentation only the best of all waiting ways counts.
                        if way is not chosen and (wanted > 1 or not heap or -way[0] < heap[0][0]):
                            order += 1
                            heapq.heappush(heap, (-way[0], order, way[2], behind + way[1], (way[3], rest)))
                _, score, at, own = chosen
            behind += score
            rest = own, rest
        ids: list[int] = []
        while rest:
            ids.extend(rest[0])
            rest = rest[1]
        done.append((-cost, ids))
    return done


class Encoder:
    """Segments whole texts; keeps the segmentations of words it has met."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self.parts = re.compile(vocabulary.part_pattern).findall
        self.known = _KNOWN.setdefault((vocabulary.name, n), {})

    def _part(self, part: str) -> tuple[bytes, float, float, bool, tuple[tuple[float, bytes], ...]]:
        """Ids as 32-bit numbers, score, loss of the second best segmentation, whether the ids give the part again, and the others."""
        (score, ids), *others = best_segmentations(self.vocabulary, part, self.n)
        exact = b"".join(map(self.vocabulary.surface.__getitem__, ids)) == part.encode()
        # Numbers as bytes, because the garbage collector would look through lists again and again.
        losses = tuple([(score - other, array("i", changed).tobytes()) for other, changed in others])
        entry = array("i", ids).tobytes(), score, losses[0][0] if losses else np.inf, exact, losses
        if len(part) <= 40:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            self.known[part] = entry
        return entry

    def encode(self, text: str) -> tuple[np.ndarray, float, list[dict]]:
        """Ids and score of the best segmentation, and the next best ones as changes to it."""
        return self.segment(text)[:3]

    def segment(self, text: str) -> tuple[np.ndarray, float, list[dict], bool]:
        """As :meth:`encode`, and whether decoding the ids gives the text again."""
        if not text:
            return np.empty(0, np.int32), 0.0, [], True
        parts, known = self.parts(" " + text), self.known.get
        entries = [known(part) or self._part(part) for part in parts]
        octets, scores, losses, exact, _ = zip(*entries, strict=True)
        ids, score = np.frombuffer(b"".join(octets), np.int32), sum(scores)
        return ids, score, self._alternatives(entries, np.array(losses), score) if self.n > 1 else [], all(exact)

    def _alternatives(self, entries: list[tuple], losses: np.ndarray, score: float) -> list[dict]:
        # Only the parts that lose least can differ in the n best segmentations of the whole.
        few = np.sort(np.argsort(losses, kind="stable")[: self.n - 1]) if len(losses) < 64 else np.sort(np.argpartition(losses, self.n - 2)[: self.n - 1])
        best: list[tuple[float, list[tuple[int, list[int]]]]] = [(0.0, [])]
        for k in few[np.isfinite(losses[few])].tolist():
            own = [(0.0, [])] + [(loss, [(k, array("i", ids).tolist())]) for loss, ids in entries[k][4]]
            best = sorted(((a + b, x + y) for a, x in best for b, y in own), key=lambda o: o[0])[: self.n]
        places = {}
        if len(best) > 1:
            start, done = 0, 0
            for k in few.tolist():
                start += sum([len(e[0]) for e in entries[done:k]]) // 4
                places[k] = start, len(entries[k][0]) // 4
                done, start = k + 1, start + places[k][1]
        change = lambda k, ids: {"start": places[k][0], "length": places[k][1], "ids": ids}
        return [{"score": score - loss, "changes": [change(k, ids) for k, ids in changed]} for loss, changed in best[1:]]


def changed(ids: list[int], changes: list[dict]) -> list[int]:
    """The segmentation that ``changes`` make of the best one, ``ids``."""
    out = list(ids)
    for c in sorted(changes, key=lambda c: -c["start"]):
        out[c["start"] : c["start"] + c["length"]] = c["ids"]
    return out


def encode(docs: DataFrame, vocabulary: Vocabulary, n: int = 2) -> DataFrame:
    """All rows and columns of ``docs`` with the segmentation of ``text``.

    Adds ``piece_ids`` (best segmentation), ``piece_score`` (its log-probability),
    ``alternatives`` (the next best ones, up to ``n`` in all) and ``exact``:
    whether decoding the ids gives the text again.  Columns of these names in
    ``docs`` are replaced.  Null and empty texts have no ids and score 0.
    """
    added = ["piece_ids", "piece_score", "alternatives", "exact"]
    docs = docs.drop(*added)
    schema = StructType(list(docs.schema.fields)).add("piece_ids", ArrayType(IntegerType())).add("piece_score", "double").add("alternatives", ArrayType(ALTERNATIVE)).add("exact", "boolean")
    change = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    alternative = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
    names, at = [*docs.columns, *added], docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, n)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(at).to_pylist()]
            found = [encoder.segment(text) for text in texts]
            offsets = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([f[0] for f in found])))
            new = [ids, pa.array([float(f[1]) for f in found]), pa.array([f[2] for f in found], alternative), pa.array([f[3] for f in found])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that ``piece_ids`` stand for; null ids give an empty text."""
    rest = encoded.drop("decoded")
    names, at = [*rest.columns, "decoded"], rest.columns.index("piece_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [vocabulary.decode(ids or []) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return rest.mapInArrow(run, StructType(list(rest.schema.fields)).add("decoded", "string"))
