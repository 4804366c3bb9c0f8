"""Text operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from simgraph.llm import chat, personal_data, pieces, quality, toxicity
from simgraph.llm.decontamination import contamination, drop_contaminated
from simgraph.llm.repeated_lines import drop_repeated_lines
from simgraph.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicates, text_fingerprint
from simgraph.llm.tables import sampled
from simgraph.llm.vector_graph import linked_vectors

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def prose(draw: random.Random, words: int, stock: int = 400) -> str:
    """Invented words; a line ends now and then."""
    return "".join(f"w{draw.randrange(stock)}" + draw.choice([" ", " ", " ", ". ", ".\n"]) for _ in range(words)).strip()


ODD = [None, "", " \n\t ", "a", "\x00 É é ▁ 日本", "x" * 50_000, "same words here", "same words here"]


# SentencePiece encoding


def all_segmentations(v, text):
    if not text:
        return [(0.0, [])]
    found = []
    for j in range(1, len(text) + 1):
        piece = v.pieces.get(text[:j])
        if piece is None and j == 1:
            octets = [v.bytes_first + b for b in text[0].encode()]
            piece = v.byte_score * len(octets), octets
        if piece:
            found += [(piece[0] + s, [*piece[1], *ids]) for s, ids in all_segmentations(v, text[j:])]
    return found


@pytest.mark.parametrize("text", [" the", " unseen", "日é", "   a", " a.b,c"])
def test_best_segmentations_match_enumeration(vocabulary, text):
    expected = sorted((s for s, _ in all_segmentations(vocabulary, text)), reverse=True)[:6]
    found = pieces.best_segmentations(vocabulary, text, 6)
    assert [s for s, _ in found] == pytest.approx(expected)
    assert len({tuple(ids) for _, ids in found}) == len(found)


def test_second_best_of_a_text_follows_from_its_words(vocabulary):
    text = "unseen words here"
    whole = pieces.best_segmentations(vocabulary, " " + text, 3)
    ids, score, others = pieces.Encoder(vocabulary, 3).encode(text)
    assert [score, *(o["score"] for o in others)] == pytest.approx([s for s, _ in whole])
    assert all(vocabulary.decode(pieces.changed(ids.tolist(), o["changes"])) == text for o in others)


def test_encoding_round_trip(spark, vocabulary):
    encoded = pieces.encode(documents(spark, ODD).withColumn("exact", F.lit("clash")), vocabulary)
    rows = pieces.decode(encoded, vocabulary).orderBy("doc_id").collect()
    assert all(r["exact"] for r in rows)
    assert [r["decoded"] for r in rows] == [t or "" for t in ODD]
    assert pieces.encode(documents(spark, []), vocabulary).count() == 0


# Personal data


def test_fixed_forms(spark):
    text = "é a.b@c.de_x@y.org 300.1.1.1 1.2.3.4.5 x 4111 1111-1111 1111 or +1 (555) 010-9999 x " + "7" * 9000
    row = personal_data.find_personal_data(documents(spark, [text, None])).orderBy("doc_id").collect()
    found = [(personal_data.KINDS[s["kind_at"]], text[s["start"] : s["end"]]) for s in row[0]["base"]]
    assert found == [("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert row[1]["base"] == [] and row[1]["added"] == []


def test_contexts_reveal_other_identifiers(spark):
    texts = [f"so call me: +1555010{i:04d} today" for i in range(9)] + ["well call me: 0155-5010-77 or not", "order no. 0155-5010-78 came"]
    rows = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [texts[r["doc_id"]][s["start"] : s["end"]] for r in rows for s in r["added"]] == ["0155-5010-77"]


def test_contexts_reveal_numbers_written_in_groups(spark):
    # Made-up numbers: the known ones and those to find are both written with spaces.
    texts = [f"so call me at +1 (555) 010-{i:04d} today" for i in range(9)] + [f"my card is: 4111 1111 1111 1111 {'x' * i}" for i in range(2)]
    texts += ["well call me at (0155) 5010 77-12, or a@b.de", "order no. 0155 5010 78 came", "so me at 1.2.3.4 0155 5010 79", "\ue000 me at \ue000\ue001 12 34ab"]
    rows = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [texts[r["doc_id"]][s["start"] : s["end"]] for r in rows for s in r["added"]] == ["(0155) 5010 77-12"]


def plain_spans(text):
    """The identifiers of fixed form, found by plain patterns and checks."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), personal_data.KINDS.index(kind), m.end()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0]))


def test_base_spans_match_plain_patterns(spark):
    draw = random.Random(7)
    # Made-up identifiers and fragments of them, run together at random.
    parts = ["a.b@c.de", "@", ".", "+1 (555) 010-9999", "1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1111", "+", " ", " ", "é", "x", "\n", "-", "300", "7", "(", ")", "\ue000", "日本"]
    texts = ["".join(draw.choices(parts, k=draw.choice([5, 20, 60]))) for _ in range(400)]
    texts.append("".join(draw.choices(parts, k=6000)))
    rows = {r["doc_id"]: r["base"] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i]] == plain_spans(text), text[:300]
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_only_texts_with_hints_are_searched(spark):
    draw = random.Random(8)
    # Made-up fragments of identifiers and of what only looks like one.
    parts = ["12", "3", "4/5", "+1", "1.2", "a", "b7", "@", ".", "-", " ", " ", "(", ")", "\n", "é", "\ue000"]
    docs = documents(spark, ["".join(draw.choices(parts, k=draw.choice([4, 8, 12]))) for _ in range(2000)])
    found, hinted = F.col("text").rlike(personal_data._CANDIDATE.replace("\ue000", "\ue002")), F.col("text").rlike(personal_data._HINT)
    assert docs.where(found & ~hinted).count() == 0 and docs.where(~hinted).count() > 100

    odd = documents(spark, [None, "", "in 20 or 30 days", "nr. 12-34"], [1, None, 2, 2])
    rows = personal_data.fixed_forms(odd)
    assert "RLIKE(text" in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["doc_id"] or 0, len(r["spans"]), [c["text"] for c in r["candidates"]]) for r in rows.collect()) == [(0, 0, []), (1, 0, []), (2, 0, []), (2, 0, ["12-34"])]


def test_seeds_keep_their_contexts_in_long_texts(spark):
    # Made-up addresses; the long text reaches over several blocks of matches and characters.
    text = "".join(f" hôte {'x' * (i % 7)} 10.0.{i // 250}.{i % 250}" for i in range(1200))
    row = personal_data.fixed_forms(documents(spark, [text])).first()
    assert [(c["start"], c["text"], c["kind_at"]) for c in row["candidates"]] == [(s["start"], s["text"], s["kind_at"]) for s in row["spans"]]
    assert len(row["spans"]) == 1200
    assert [c["before"] for c in row["candidates"]] == [f"hôte {'x' * (i % 7)}".strip() for i in range(1200)]


# Quality and toxicity


def test_small_shares_still_give_a_sample(spark):
    docs = spark.range(5_000_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    assert 1 <= sampled(docs, docs.select("doc_id"), F.lit(True), 4).count() <= 4
    assert sampled(docs.limit(50), docs.limit(50).select("doc_id"), F.lit(True), 50).count() == 50


def test_quality_separates_held_out_texts(spark):
    draw = random.Random(1)
    texts = [prose(draw, 80) if i % 4 else re.sub(r"\s+", "%%% ", prose(draw, 80)).upper() for i in range(600)]
    docs = documents(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id bigint, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels, F.col("doc_id") < 400)).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 4 > 0) for i in range(400, 600)]) > 0.97
    assert 0 <= scores[600] <= 1
    empty = quality.train(docs.limit(0), labels.limit(0), F.lit(True))
    assert quality.score(docs, empty).count() == 601


def test_toxicity_finds_documents_and_sentences(spark):
    draw = random.Random(2)
    texts = [prose(draw, 60) + (". You é vile fool! " if i % 5 == 0 else " ") + prose(draw, 60) for i in range(500)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id bigint, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.train(docs, labels, F.col("doc_id") < 300)).collect()}
    assert all((rows[i]["score"] >= 0.3) == (i % 5 == 0) for i in range(300, 500))
    assert [texts[300][s["start"] : s["end"]] for s in rows[300]["offending"]] == [" You é vile fool"]
    assert rows[500]["score"] < 0.3 and rows[501]["score"] < 0.3
    assert toxicity.drop_toxic(docs, labels).count() == 402


# Chats


def test_chats_read_back(spark):
    # Made-up turns that imitate the marks, repeat and lack fields.
    turns = [(1, 2, "assistant", "b<|im_end|>"), (1, 1, "user", r"<|im_sep|> <\|x \|"), (1, 0, "user", None), (1, 3, "assistant", ""), (1, 3, "assistant", ""), (2, 0, None, "x"), (None, 0, "assistant", "é")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    chats = {r["conv_id"]: r for r in chat.format_chats(table).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in chats[1]["turns"]] == [("user", ""), ("user", r"<|im_sep|> <\|x \|"), ("assistant", "b<|im_end|>"), ("assistant", ""), ("assistant", "")]
    assert chats[1]["formatted"].count(chat.START) == 2
    digests = {r["conv_id"]: r for r in chat.chat_digest(table).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(b"b<|im_end|>").hexdigest() and digests[1]["n_turns"] == 5
    assert digests[None]["loss_chars"] == 1 and digests[2]["loss_chars"] == 0
    assert chat.chat_digest(table.limit(0)).count() == 0


# Language model


# Embeddings


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(300, 16))
    x = np.concatenate([centres, centres[:40].repeat(6, 0) + draw.normal(size=(240, 16)) * 0.12, centres[:1].repeat(30, 0)]).tolist()
    rows = [(i, v, i % 2 if i < 540 else 0) for i, v in enumerate(x)] + [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0], None), (904, [None] * 16, 0)]
    found = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = np.array(x, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(x)]])
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    assert [found[i]["n_links"] for i in range(len(x))] == link.sum(1).tolist()
    smallest = np.arange(len(x))
    for _ in x:
        smallest = np.array([min(smallest[i], smallest[link[i]].min(initial=i)) for i in range(len(x))])
    assert [found[i]["component_id"] for i in range(len(x))] == smallest.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))


# Repeated lines


def test_later_passages_go(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "b\nc", "q\nq\nq\nq\nq", None, "a\nb\nc"]
    docs = documents(spark, texts).withColumn("removed_lines", F.lit("clash"))
    rows = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["a\nb\nc\nd", "x\ny", "b\nc", "q", None, ""]
    assert [r["removed_lines"] for r in rows] == [0, 4, 0, 4, 0, 3] and rows[1]["n_chars"] == 3
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_later_passages_go_inside_lines_and_from_short_texts(spark):
    texts = ["New. One a. Two b! Three c? End.", "Other. One a. Two b! Three c? Last.", "x\nOne a. Two b!\nThree c? y", "Only this.", "Only this.", "", "", "前。一。二。三。", "一。二。三。后"]
    rows = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "Other. Last.", "x\ny", "Only this.", "", "", "", texts[7], "后"]
    assert [r["removed_lines"] for r in rows] == [0, 3, 3, 0, 1, 0, 0, 0, 3]


def test_texts_that_share_an_id_are_cut_one_by_one(spark):
    texts = ["a\nb\nc", "x\ny\nz\nu", "a\nb\nc\nv", "a\nb\nc\nv"]
    rows = drop_repeated_lines(documents(spark, texts, [1, 2, 2, 2])).collect()
    assert sorted(r["text"] for r in rows) == ["a\nb\nc", "v", "v", "x\ny\nz\nu"]


def test_a_very_frequent_window_keeps_its_first_place(spark):
    docs = documents(spark, [f"own {i}\nh1\nh2\nh3" for i in range(3000)])
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert rows.pop(0) == "own 0\nh1\nh2\nh3"
    assert rows == {i: f"own {i}" for i in range(1, 3000)}


# Benchmark passages


def test_contamination_matches_brute_force(spark):
    draw = random.Random(5)
    items = [prose(draw, n, 30) for n in (40, 12, 10, 3, 1)] + [None, "...", "the the the the the the the the the the the the"]
    texts = [prose(draw, 60, 30) + " " + items[i % 5][: draw.randrange(400)] + " " + prose(draw, 9, 30) for i in range(60)] + ["The " * 30, *ODD]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = {r["doc_id"]: r for r in contamination(documents(spark, texts), benchmark).collect()}
    clean = 0
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in enumerate(items):
            w = words(passage)
            size = min(10, len(w))
            windows = {tuple(w[a : a + size]) for a in range(len(w) - size + 1)} if w else set()
            at = [a for a in range(len(own) - size + 1) if tuple(own[a : a + size]) in windows]
            hit.update(p for a in at for p in range(a, a + size))
            found |= {str(item)} if at else set()
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["item_ids"]) == (len(own), len(hit), sorted(found)), text
        clean += not hit
    assert drop_contaminated(documents(spark, texts), benchmark).count() == clean


# SimHash


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(6)
    base = [prose(draw, 300) for _ in range(12)]
    texts = [t if k == 0 else t.replace(" ", "  ", k) + f" extra{k}" for t in base for k in range(4)] + ODD
    ids = [100 - i for i in range(len(texts))]
    marks = [text_fingerprint((t or "").encode()) for t in texts]
    smallest = dict(zip(ids, ids, strict=True))
    for _ in ids:
        for i, a in zip(ids, marks, strict=True):
            smallest[i] = min(smallest[j] for j, b in zip(ids, marks, strict=True) if (a ^ b).bit_count() <= 3)
    docs = documents(spark, texts, ids)
    rows = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in rows.items()} == smallest
    assert all(rows[i]["fingerprint"] == f"{m:016x}" for i, m in zip(ids, marks, strict=True))
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(smallest.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_block_join_finds_every_close_pair(spark):
    draw = random.Random(8)
    base = [draw.getrandbits(64) for _ in range(60)]
    flipped = [b ^ sum(1 << i for i in draw.sample(range(64), k)) for b in base for k in (1, 2, 3, 4)]
    marks = [m - (1 << 64) if m >> 63 else m for m in {*base, *flipped, 0, 1, 2**64 - 1}]
    links = linked_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint bigint"), 3)
    expected = {(a, b) for a in marks for b in marks if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in links.collect()} == expected


# Texts that share an id or have none


def test_filters_judge_each_text_by_itself(spark):
    draw = random.Random(9)
    passage, clean = prose(draw, 40), [prose(draw, 60) for _ in range(4)]
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    docs = documents(spark, [clean[0], passage, clean[1], passage, None], [5, 5, None, None, None]).withColumn("rejected", F.lit("clash"))
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "" for r in kept.collect())) == sorted([clean[0], clean[1], ""])

    texts, ids = [clean[0], clean[1], clean[1], clean[2], clean[2], clean[3], clean[3]], [5, 5, 6, None, 7, None, None]
    kept = drop_near_duplicates(documents(spark, texts, ids).withColumn("_row", F.lit(1)))
    assert sorted((r["doc_id"] or 0, r["text"], r["_row"]) for r in kept.collect()) == sorted([(5, clean[0], 1), (5, clean[1], 1), (7, clean[2], 1), (0, clean[3], 1)])

    toxic = [t + ". You vile fool! " + t if i % 4 == 0 else t for i, t in enumerate(prose(draw, 60) for _ in range(200))]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    docs = documents(spark, [*toxic, clean[0], clean[1] + ". You vile fool! "], [*range(200), 0, None])
    assert sorted(r["text"] for r in toxicity.drop_toxic(docs, labels).collect()) == sorted([*(t for i, t in enumerate(toxic) if i % 4), clean[0]])
