"""Repeated runs of words against a brute-force version, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cabflow.llm import repeated_words
from cabflow.llm.repeated_words import remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts: list[str | None], width: int) -> list[tuple[int, int, str]]:
    split = [WORD.findall(t or "") for t in texts]
    runs = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for w in split:
        again = {i + k for i in range(len(w) - width + 1) if runs[tuple(w[i : i + width])] > 1 for k in range(width)}
        out.append((len(w), len(again), " ".join(x for i, x in enumerate(w) if i not in again)))
    return out


def shared_texts() -> list[str | None]:
    chance = random.Random(5)
    passages = [[f"p{k}w{chance.randrange(4)}" for _ in range(size)] for k, size in enumerate((9, 10, 11, 12, 30, 80))]
    out: list[str | None] = [None, "", " \t\n", "a", "é  漢字 x\n", "a " * 50, "b\x0bc " * 9]
    for _ in range(120):
        words = []
        for _ in range(chance.randint(1, 6)):
            words += [f"w{chance.randrange(10**6)}" for _ in range(chance.randint(0, 15))]
            some = chance.choice(passages)
            words += some[chance.choice([0, 0, 1, 3]) :]
        out.append(chance.choice([" ", "\n", "  "]).join(words))
    return out + out[20:24]


@pytest.mark.parametrize("width, group, tree", [(10, 1 << 14, 1 << 20), (10, 3, 500), (10, 0, 1), (1, 5, 50), (3, 5, 50)])
def test_equals_brute_force(spark, monkeypatch, width, group, tree):
    monkeypatch.setattr(repeated_words, "TREE_WORDS", tree)
    texts = shared_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.remaining) for r in remove_repeated_words(rows, width, group).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, width)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "a"), (1, text, "b"), (None, text + " end", "c"), (None, None, None), (2, "alone", "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string").selectExpr("*", "row as runs", "row as n_words", "row as core")
    out = remove_repeated_words(table)
    assert out.columns == ["doc_id", "text", "row", "runs", "core", "n_words", "n_removed", "remaining"]
    got = sorted((r.row or "", r.runs or "", r.n_words, r.n_removed, r.remaining) for r in out.collect())
    assert got == [("", "", 0, 0, ""), ("a", "a", 40, 40, ""), ("b", "b", 40, 40, ""), ("c", "c", 41, 40, "end"), ("d", "d", 1, 0, "alone")]


def test_very_long_text(spark):
    words = [str(i) for i in range(200_000)]
    texts = [" ".join(words), " ".join(["x", *words[100_000:100_035], "y"])]
    out = remove_repeated_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, len(r.remaining.split())) for r in out} == {0: (35, 199_965), 1: (35, 2)}


def test_empty_table(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []
