"""Spelling variants against a brute-force version, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cabflow.llm import spelling
from cabflow.llm.spelling import letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words: list[str], length: int, count: int, ratio: int) -> set[tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= length and k >= count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(some, key=lambda x: (-n[x], x)) for w, some in near.items() if some}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def edited_words() -> list[str]:
    chance = random.Random(11)
    out: list[str] = []
    for word, n in (("straße", 400), ("aaaaaaa", 200), ("abababab", 90), ("dispatcher", 300), ("été", 50), ("x" * 40, 60)):
        out += [word] * n
        for _ in range(60):
            w = list(word)
            for _ in range(chance.randint(1, 3)):
                i = chance.randrange(len(w))
                edit = chance.randrange(3)
                w[i : i + (edit > 0)] = [] if edit == 1 else [chance.choice("abxé😀")]
            out += ["".join(w)] * chance.choice([1, 2, 2, 5, 25])
    return out


@pytest.mark.parametrize("length, ratio, tile", [(1, 2, 1 << 22), (5, 3, 60), (7, 10, 1 << 22)])
def test_equals_brute_force(spark, monkeypatch, length, ratio, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    words = edited_words()
    table = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int").repartition(4)
    got = spelling_variants(table, length, 2, ratio).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == plain(words, length, 2, ratio)


def test_letter_runs(spark):
    texts = [None, "", "Cabs, ÉTÉ×x 12 d'Or_ab", "z" * 100_000 + " Y"]
    rows = letter_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    low = str.maketrans(spelling.UPPER, spelling.LOWER)
    assert [(r.doc_id, r.word) for r in rows] == [(i, w.translate(low)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
