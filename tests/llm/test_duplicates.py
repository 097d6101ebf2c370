"""Near duplicates and repeated passages against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from cabflow.llm.components import connected
from cabflow.llm.merging import front_code, front_decode, merge
from cabflow.llm.near_duplicates import most_flipped, near_duplicates, parities
from cabflow.llm.near_vectors import LINKS, Graph, links_between, near_vectors
from cabflow.llm.passages import WIDTH, remove_repeated_passages

ODD = [None, "", "   ", "a", "A", "a b", "\0", "é É"]


def words_of(text: str | None) -> list[str]:
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def smallest(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def similar_texts() -> list[str | None]:
    chance = random.Random(3)
    pool = [f"w{i}" for i in range(300)] + ["The", "été"]
    out: list[str | None] = []
    for size in (3, 5, 8, 20, 60, 60, 300):
        base = [chance.choice(pool) for _ in range(size)]
        for _ in range(chance.choice([2, 4, 30])):
            copy = list(base)
            for _ in range(chance.randint(0, max(1, size // 14))):
                copy[chance.randrange(size)] = chance.choice(pool)
            out.append(" ".join(copy))
    return out + ODD


def test_near_duplicates_equal_brute_force(spark):
    texts = similar_texts()
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    alike = lambda x, y: len(x & y) > 0 and 100 * len(x & y) >= 80 * len(x | y)
    links = [(a, b) for a in range(len(sets)) for b in range(a) if alike(sets[a], sets[b])]
    low = smallest(links, list(range(len(sets))))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = near_duplicates(table, words=2, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)
    }


def test_near_duplicates_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, id long, hub string")
    assert near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "A b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(rows).collect()) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False),
    ]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(10, 80)] + [(5, 5), (None, 3), (100, 90)]
    found = {r.id: r.component for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 81)} | {90: 90, 100: 90}


def test_near_vectors_equal_brute_force(spark):
    chance = np.random.default_rng(1)
    rows = []
    for label in (0, 1):
        centres = chance.normal(size=(200, 16))
        near = np.concatenate([centres[:1] + chance.normal(size=(50, 16)) * 0.1, centres[1:20] + 0.05, centres[1:20]])
        rows += [(v.tolist(), label) for v in np.concatenate([centres, near])]
    unit = np.array([v for v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for _, label in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    low = smallest(list(zip(*np.nonzero(linked), strict=True)), list(range(len(rows))))
    n = len(rows)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None]]
    data = [(i, v, label) for i, (v, label) in enumerate(rows)] + [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 9, rows[0][0], None)]
    found = near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"))
    wanted = {i: (int(linked[i].sum()), low[i]) for i in range(n)} | {i: (0, i) for i in (*range(n, n + 4), n + 9)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == wanted


def test_only_repeated_vectors_are_looked_up_by_value(spark):
    rng = np.random.default_rng(3)
    single = [(100 + i, x.tolist(), 0) for i, x in enumerate(rng.normal(size=(3000, 8)))]
    a, b, c = np.eye(8)[:3].tolist()
    # Copies, also with one id twice, the same id for two vectors, and zeros of either sign.
    odd = [(1, a, 1), (2, a, 1), (2, a, 1), (3, b, 1), (3, c, 1), (4, [-0.0, *c[1:]], 1), (5, a, 2), (None, a, 1), (6, None, 1)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        found = near_vectors(spark.createDataFrame(single + odd, "vec_id long, embedding array<double>, label int"), least=0.9999)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    got = sorted(tuple(r)[:3] for r in found.where("vec_id < 100 or vec_id is null").collect() if r.vec_id)
    assert got == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)]
    assert found.count() == len(single) + len(odd)


def test_vectors_out_of_the_graphs_reach_are_found():
    rows = np.repeat(np.eye(20), 3, axis=0)
    alone = np.tile(np.arange(60, dtype=np.int32)[:, None], (1, 2 * LINKS))
    query, row = links_between(Graph(rows, [alone]), rows, 0.98)
    assert set(zip(query.tolist(), row.tolist(), strict=True)) == {(a, b) for a in range(60) for b in range(60) if a // 3 == b // 3}


def test_runs_merge_in_order():
    chance = random.Random(2)
    runs = [sorted({bytes(chance.choice(b"ab\0") for _ in range(9)) for _ in range(60)}) for _ in range(5)]
    coded = [front_decode(*front_code(run, 9), 9) for run in runs]
    merged = list(merge(coded))
    assert [text for *_, text in merged] == sorted(x for run in runs for x in run)
    for (_, _, before), (shared, _, text) in zip(merged, merged[1:], strict=False):
        assert before[:shared] == text[:shared] and (shared == 9 or before[shared] != text[shared])


def test_repeated_passages_equal_brute_force(spark):
    chance = random.Random(5)
    text = lambda n: " ".join("".join(chance.choice("abcdéfgh") for _ in range(chance.randint(1, 7))) for _ in range(n))
    passage, twice, near = text(150), text(90), text(500).split()
    texts: list[str | None] = [text(200) for _ in range(5)] + [*ODD, passage[:380], passage, passage]
    texts += [text(chance.randint(0, 60)) + passage + text(50) for _ in range(4)] + [twice + text(5) + twice, "ab" * 500]
    for _ in range(5):
        copy = list(near)
        for _ in range(6):
            copy[chance.randrange(len(copy))] = text(1)
        texts.append(" ".join(copy))
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + WIDTH] for d in data for i in range(len(d) - WIDTH + 1))
    wanted = {}
    for i, d in enumerate(data):
        keep = bytearray(b"\1" * len(d))
        for at in range(len(d) - WIDTH + 1):
            if seen[d[at : at + WIDTH]] > 1:
                keep[at : at + WIDTH] = bytes(WIDTH)
        wanted[i] = (len(re.findall(b"\0+", bytes(keep))), hashlib.sha256(bytes(x for x, k in zip(d, keep, strict=True) if k)).digest())
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = remove_repeated_passages(table).collect()
    assert {r.doc_id: (len(r.removed), hashlib.sha256(bytes(r.remaining)).digest()) for r in found} == wanted


def test_documents_that_barely_miss_a_large_group_find_their_links_in_tiles(spark, monkeypatch):
    """Copies of one text with one to twelve new words in 60, compared in tiles of a few rows."""
    monkeypatch.setattr("cabflow.llm.near_duplicates.TILE", 16)
    chance = random.Random(11)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        copy = list(base)
        for place in chance.sample(range(60), 1 + i % 12):
            copy[place] = f"new{i}x{place}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 2]) for i in range(59)} for t in texts]
    links = [(a, b) for a in range(150) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = smallest(links, list(range(150)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.component_id for r in near_duplicates(table, words=2, percent=80).collect()}
    assert found == low and len(set(low.values())) > 5


def test_flipped_bits_keep_pairs_at_the_threshold():
    numbers = np.random.default_rng(5)
    for size in (9, 90, 900, 9000):
        for _ in range(50):
            items = numbers.integers(1, 1 << 50, size + size // 9, dtype=np.uint64)
            rows = np.repeat([0, 1], size)
            x, y = parities(rows, np.concatenate([items[:size], items[size // 9 :]]), 2)
            alike = (size - size // 9) / (size + size // 9)
            assert np.bitwise_count(x ^ y).sum() <= most_flipped(np.array([2 * size]), alike)[0]
