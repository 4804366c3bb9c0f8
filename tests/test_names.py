"""Name variants against an edit distance worked out letter by letter."""

from __future__ import annotations

import random

from simgraph.operators.names import name_variants


def _one_error(a: str, b: str) -> bool:
    cuts = {a[:i] + a[i + 1 :] for i in range(len(a))}
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return b in cuts or a in {b[:i] + b[i + 1 :] for i in range(len(b))} or b in swaps or replaced


def test_variants_are_one_typing_error_apart(spark):
    draw = random.Random(2)
    names = sorted({"".join(draw.choice("abé 1") for _ in range(draw.randrange(1, 6))) for _ in range(250)} | {"Mus musculus", "Mus musclus", "Mus musculus ", "😀x", "x😀"})
    rows = {name: draw.randrange(1, 4) for name in names}
    digits = lambda name: [c for c in name if c.isdigit()]
    want = {(a, rows[a], b, rows[b]) for a in names for b in names
            if (rows[a], b) < (rows[b], a) and digits(a) == digits(b) and _one_error(a, b)}
    got = name_variants(spark.createDataFrame(list(rows.items()), "name string, rows bigint")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
