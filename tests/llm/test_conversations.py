"""The radix tree and the tree of conversations against plain versions; all turns are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from cabflow.llm import conversation_tree as module
from cabflow.llm.conversation_tree import conversation_tree
from cabflow.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn int, role string, text string"


def test_radix_tree_keeps_every_key():
    chance = random.Random(2)
    keys = [bytes(chance.choices(range(256 if chance.random() < 0.5 else 3), k=chance.randint(0, 6))) for _ in range(5000)]
    tree = RadixTree()
    for i, key in enumerate(keys):
        tree.insert(key, i)
    above, found = {}, defaultdict(list)
    nodes = list(tree.from_below())
    for node, start, up in nodes:
        byte = b"" if up is None else bytes(b for b in range(256) if up.child(b) is node)
        above[id(node)] = up, byte + node.path
        assert node.size == sum(c is not None for c in node.children) and (node.size != 1 or node.items or up is None)
    for node, start, _ in nodes:
        key, at = b"", node
        while at is not None:
            at, part = above[id(at)]
            key = part + key
        assert len(key) == start + len(node.path)
        found[key] += node.items
    assert {k: v for k, v in found.items() if v} == {k: [i for i, x in enumerate(keys) if x == k] for k in set(keys)}


def plain(turns: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children = defaultdict(list), Counter()
    for conv in sorted(turns):
        for depth in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:depth])].append(conv)
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            for total in (leaves, saved):
                total[path[:-1]] += total[path]
            children[path[:-1]] += 1
    digest = lambda path: sha256(",".join(str(c) for c in members[path] if tuple(turns[c]) == path).encode()).hexdigest()
    parent = lambda path: members[path[:-1]][0] if path else None
    return Counter((m[0], len(p), parent(p), len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items())


@pytest.mark.parametrize("stretch", [1, 2, 7, 1 << 13])
def test_equals_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(module, "STRETCH", stretch)
    chance = random.Random(stretch)
    turns = {c: [(chance.choice(["user", ""]), chance.choice(["hi", "é", ""])) for _ in range(chance.choice([0, 1, 2, 3, 3, 5]))] for c in range(150)}
    turns |= {c: turns[7] for c in range(200, 260)}
    turns[300] = [("user", "on")] * 300
    rows = [(c, i, r or None, t or None) for c, some in turns.items() for i, (r, t) in enumerate(some)]
    table = spark.createDataFrame(rows, TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    assert Counter(tuple(r) for r in conversation_tree(table, ids).collect()) == plain(turns)


def test_order_missing_ids_and_extra_columns(spark):
    rows = [(1, 2, "u", "b"), (1, None, "u", "a"), (2, 5, "u", "a"), (None, 1, "u", "a")]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "turn as stretch", "text as place", "text as key")
    got = Counter(tuple(r) for r in conversation_tree(table).collect())
    assert got == plain({1: [("u", "a"), ("u", "b")], 2: [("u", "a")]})


def test_empty_table(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).collect() == []
