"""Filter audit, resampling and quality rules against plain calculations over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import pytest

from simgraph.llm import filter_audit, quality_rules, resampling

DOCS = "doc_id bigint, text string, lang string, n string, bucket string, stratum string, part string"
WORDS = ["alpha", "Beta", "GAMMA", "d3lta", "été", "x", "#tag", "a|b", "ça-va", "one."]


def _docs(spark, rows):
    # The last columns have names that the operators use themselves.
    return spark.createDataFrame([(i, text, lang, "n", "b", "s", "p") for i, text, lang in rows], DOCS).repartition(3)


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def _texts(count, seed):
    draw = random.Random(seed)
    spaces = [" ", "  ", "\n", "\t", "\r\n", " "]
    texts = ["".join(draw.choice(WORDS[: draw.randrange(1, 11)]) + draw.choice(spaces) for _ in range(draw.choice([0, 3, 25, 120, 400]))) for _ in range(count)]
    distinct = " ".join(f"w{i}" for i in range(150))
    return texts + [None, "", " \n\t", distinct, distinct, distinct + " $", distinct.upper(), "A" * 5000] + texts[:5]


def test_every_step_of_every_order_equals_a_filter_run(spark):
    draw = random.Random(1)
    rows = [(i, text, draw.choice(["en", "fr", None])) for i, text in enumerate(_texts(40, 1))]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i, _, _ in rows if i % 3]
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    seen, failing = set(), {}
    for i, text, _ in rows:
        text = text or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        failing[i] = {letter for letter, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}.items() if fails}
        seen.add(text)
    want, shares = {}, Counter()
    for part in ("en", "fr", ""):
        ids = [i for i, _, lang in rows if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in failing[i]]
                left = [i for i in left if letter not in failing[i]]
                fails = [i for i in ids if letter in failing[i]]
                shares[part, letter] += len(gone)
                want[part, order, step] = (len(left), len(gone), len(fails) - len(gone), sum(failing[i] == {letter} for i in ids),
                                           sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone))
    got = filter_audit.audit_filters(_docs(spark, rows), _labels(spark, labels)).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want and len(got) == len(want)
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)


def _gain(s, t, s_all, t_all):
    return math.floor(1000 * math.log((t + 1) * (s_all + 10000) / ((s + 1) * (t_all + 10000))))


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_calculation(spark, monkeypatch, longest):
    # Runs of 500 bytes give every batch several tables.
    monkeypatch.setattr(resampling, "RUN_BYTES", 500)
    rows = [(i, text, "en") for i, text in enumerate(_texts(60, 2))]
    target = ["alpha beta alpha x", None, "Été X one"]

    def grams(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10000 for run in runs]

    source = Counter(b for _, text, _ in rows for b in grams(text)[1])
    wanted = Counter(b for text in target for b in grams(text)[1])
    want, fit = {}, []
    for i, text, _ in rows:
        words, buckets = grams(text)
        weight = sum(_gain(source[b], wanted[b], source.total(), wanted.total()) for b in buckets)
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [i, len(buckets), weight, score, None]
        fit += [(-score, i)] if words >= 20 else []
    for rank, (_, i) in enumerate(sorted(fit)[: len(fit) * 10 // 100], 1):
        want[i][4] = rank
    benchmark = spark.createDataFrame([("a", text) for text in target], "item_id string, text string")
    got = resampling.resample(_docs(spark, rows), benchmark, longest=longest)
    assert {r.doc_id: list(r) for r in got.collect()} == want


def test_equal_hashes_keep_different_words_apart(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: len(gram) % 2)
    grams = [random.Random(i).choice([b"a", b"b", b"cc", b"dd", b"eee"]) for i in range(200)]
    table = resampling.intern(grams)
    assert len({(gram, slot) for gram, slot in zip(grams, table.slot.tolist(), strict=True)}) == len(set(grams)) == len(set(table.slot.tolist()))
    assert [int(table.count[slot]) for slot in table.slot] == [grams.count(gram) for gram in grams]


def test_measures_equal_a_plain_calculation():
    for text in _texts(60, 3):
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        covered = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))
        assert quality_rules.text_measures(text.encode()) == want


def test_binomial_test_is_exact():
    for n, k, share in [(20, 0, 0.05), (20, 3, 0.05), (300, 7, 0.05), (5, 5, 0.3), (1, 0, 0.5)]:
        want = sum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1))
        assert math.exp(quality_rules.log_chance_of_at_most(k, n, share)) == pytest.approx(want)
    assert not quality_rules.usable(0, 58, 1) and quality_rules.usable(0, 59, 1)
    assert not quality_rules.usable(0, 59, 2) and not quality_rules.usable(0, 0, 1)


def test_rules_reject_bad_texts_only_where_labels_suffice(spark):
    def text(i, junk):
        return " ".join(f"word{i}x{j}" + ("###" if junk else "") for j in range(60))

    rows = [(i, text(i, i % 4 == 0), "en" if i < 400 else "xx") for i in range(420)]
    labels = [(i, int(i % 4 != 0), 0) for i in range(0, 420) if i % 8 < 7]
    got = {r.doc_id: r for r in quality_rules.apply_rules(_docs(spark, rows), _labels(spark, labels)).collect()}
    assert {i for i, r in got.items() if not r.kept} == {i for i in range(400) if i % 4 == 0}
    assert not any(r.base_failed for r in got.values())


def test_empty_tables_and_repeated_or_missing_ids(spark):
    none, labels = _docs(spark, []), _labels(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert filter_audit.audit_filters(none, labels).count() == 0
    assert resampling.resample(none, benchmark).count() == 0
    assert quality_rules.apply_rules(none, labels).count() == 0
    long = " ".join(f"w{i}" for i in range(150))
    odd = _docs(spark, [(1, long, "en"), (1, long, "en"), (None, long, None), (None, None, "en")])
    last = {(r.part, r.filter_order): r.kept for r in filter_audit.audit_filters(odd, labels).where("step = 5").collect()}
    assert last["en", "ABCDE"] == 1 and last["", "ABCDE"] == 0
    assert sorted(str(r.rank) for r in resampling.resample(odd, benchmark, percent=100).collect()) == ["1", "2", "3", "None"]
    assert sorted(r.kept for r in quality_rules.apply_rules(odd, labels).collect()) == [False, True, True, True]
