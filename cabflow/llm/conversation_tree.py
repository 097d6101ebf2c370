"""Prefix tree of conversations: which openings they share, and what sharing saves.

A conversation becomes a key of one 16-byte id per turn.  The keys are sorted
into ranges, and tasks build an adaptive radix tree for one short stretch of a
range after the other, so a popular opening is dealt to as many tasks as its
conversations fill.  A tree's nodes at whole turns are final unless they lead
to the first or the last key of the stretch: those may go on in the next one.
They are few, one for each turn of these two keys, and a last pass in key
order joins them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.radix_tree import RadixTree
from cabflow.llm.staging import staged
from cabflow.operators.attach import fits_broadcast

#: Bytes of a turn's id.
TURN = 16
#: Conversations, and turns, of a stretch that has a tree of its own.
STRETCH, STRETCH_TURNS = 1 << 13, 1 << 19

NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
#: Nodes of one stretch.  An open one has a place, its last turn and its ends as text; ``above`` is the place of an open parent.
PART = f"{NODE}, stretch long, place int, above int, turn binary, turn_bytes long, ends string"
JOINED = f"{NODE}, places array<struct<stretch: long, place: int>>"


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.rsplit(" ", 1) for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Key of every conversation, with the length of each turn's text: conv_id, key, sizes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    named = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    keyed = turns.select("conv_id", "turn", F.substring(named, 1, 2 * TURN).alias("id"), F.octet_length(text).alias("bytes"))
    path = F.sort_array(F.collect_list(F.struct("turn", "id", "bytes")))
    keys = keyed.groupBy("conv_id").agg(path.alias("path"))
    if conversations is not None:
        keys = conversations.select("conv_id").distinct().join(keys, "conv_id", "left")
    ids, sizes = F.coalesce("path.id", F.array().cast("array<string>")), F.coalesce("path.bytes", F.array().cast("array<int>"))
    return keys.where("conv_id is not null").select("conv_id", F.unhex(F.array_join(ids, "")).alias("key"), sizes.alias("sizes"))


def _stretch_nodes(stretch: int, convs: list[int], keys: list[bytes], sizes: list[list[int]]) -> list[tuple]:
    """Nodes of the tree over some conversations in key order."""
    tree, last = RadixTree(), len(keys) - 1
    for i, key in enumerate(keys):
        tree.insert(key, i)
    rows: list[list] = []
    second = len(keys[0]) // TURN + 1
    totals: dict[int, list] = {}
    for node, start, above in tree.from_below():
        end = start + len(node.path)
        # First and last conversation below, their number and smallest id; closed children, their leaves, savings and rows.
        low, high, n, least, children, leaves, saved, waiting = totals.pop(id(node), [last, 0, 0, None, 0, 0, 0, []])
        ends = [convs[i] for i in node.items]
        if ends:
            low, high, n = min(low, node.items[0]), max(high, node.items[-1]), n + len(ends)
            least = min(ends) if least is None else min(least, *ends)
        for depth in range(end // TURN, -(-start // TURN) - 1, -1):
            here = ",".join(map(str, sorted(ends))) if ends and depth * TURN == end else ""
            size = sizes[low][depth - 1] if depth else 0
            is_open = low == 0 or high == last
            place = depth + (0 if low == 0 else second) if is_open else None
            for child in waiting:
                rows[child][2 if place is None else 10] = least if place is None else place
            if is_open:
                turn = keys[low][(depth - 1) * TURN : depth * TURN] if depth else b""
                rows.append([least, depth, None, n, children, leaves, saved, None, stretch, place, None, turn, size, here])
                children, leaves, saved, waiting = 0, 0, 0, []
            else:
                leaves, saved = leaves if children else 1, saved + (n - 1) * size
                digest = sha256(here.encode()).hexdigest()
                rows.append([least, depth, None, n, children, leaves, saved, digest, stretch, None, None, None, None, None])
                children, waiting = 1, [len(rows) - 1]
        if above is not None:
            up = totals.setdefault(id(above), [last, 0, 0, None, 0, 0, 0, []])
            up[0], up[1], up[2] = min(up[0], low), max(up[1], high), up[2] + n
            up[3] = least if up[3] is None else min(up[3], least)
            up[4], up[5], up[6] = up[4] + children, up[5] + leaves, up[6] + saved
            up[7] += waiting
    return [tuple(r) for r in rows]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stretch = TaskContext.get().partitionId() << 32
    convs, keys, sizes, turns = [], [], [], 0
    for batch in batches:
        for conv, key, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "sizes")), strict=True):
            convs.append(conv)
            keys.append(key)
            sizes.append(size)
            turns += len(size)
            if len(keys) == STRETCH or turns >= STRETCH_TURNS:
                yield _rows(_stretch_nodes(stretch, convs, keys, sizes), PART)
                convs, keys, sizes, turns, stretch = [], [], [], 0, stretch + 1
    if keys:
        yield _rows(_stretch_nodes(stretch, convs, keys, sizes), PART)


class _Open:
    """A node that several stretches share, while they are read in key order."""

    def __init__(self, turn: bytes, depth: int, size: int) -> None:
        self.turn, self.depth, self.size = turn, depth, size
        self.least, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.any_end = sha256(), False
        self.places: list[dict] = []
        self.below: list[list] = []

    def take(self, least: int, n: int, children: int, leaves: int, saved: int, ends: str, place: dict) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n, self.children, self.leaves, self.saved = self.n + n, self.children + children, self.leaves + leaves, self.saved + saved
        if ends:
            self.ends.update((("," if self.any_end else "") + ends).encode())
            self.any_end = True
        self.places.append(place)


def _join_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path: list[_Open] = []
    done: list[list] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            leaves, saved = node.leaves if node.children else 1, node.saved + (node.n - 1) * node.size
            for child in node.below:
                child[2] = node.least
            done.extend(node.below)
            row = [node.least, node.depth, None, node.n, node.children, leaves, saved, node.ends.hexdigest(), node.places]
            if path:
                path[-1].children, path[-1].leaves, path[-1].saved = path[-1].children + 1, path[-1].leaves + leaves, path[-1].saved + saved
                path[-1].below.append(row)
            else:
                done.append(row)

    def rows() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        places = pa.array(columns.pop(), pa.list_(pa.struct([("stretch", pa.int64()), ("place", pa.int32())])))
        plain = _rows(list(zip(*columns, strict=True)), NODE)
        done.clear()
        return pa.RecordBatch.from_arrays([*plain.columns, places], [*plain.schema.names, "places"])

    for batch in batches:
        for r in batch.to_pylist():
            depth = r["depth"]
            if depth >= len(path) or path[depth].turn != r["turn"]:
                close(depth)
                path.append(_Open(r["turn"], depth, r["turn_bytes"]))
            counts = (r[c] for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends"))
            path[depth].take(*counts, {"stretch": r["stretch"], "place": r["place"]})
        if done:
            yield rows()
    close(0)
    if done:
        yield rows()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each opening, from the empty one on: a distinct sequence of first turns.

    ``turns`` needs conv_id (a whole number), turn, role and text; other
    columns are ignored.  ``conversations`` (conv_id) adds those without turns.
    Turns follow their number, null first, and equal numbers the hash of role
    and text, so repeated rows are repeated turns.  Null roles and texts equal
    empty ones; rows without a conv_id are left out.  Empty tables give no row.

    Columns: conv_id, the smallest of the conversations that start so;
    depth, its number of turns; parent_conv_id of the opening one turn
    shorter (null for the empty one); n_convs, conversations that start so;
    n_children, openings one turn longer; n_leaves, longest openings among
    those that start so, itself included; saved_bytes, UTF-8 bytes of last turns that
    need no second copy, over all that start so; ends_sha256, digest of the
    ids of the conversations that end here, ascending and joined by commas.

    A conversation's ids, 16 bytes a turn, must fit in a row.
    """
    keys = staged(conversation_keys(turns, conversations), "conversation-keys")
    ranges = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = staged(ranges.mapInArrow(_grow, PART), "conversation-nodes")
    shared = nodes.where("place is not null").repartition(1).sortWithinPartitions("stretch", "place")
    shared = staged(shared.mapInArrow(_join_open, JOINED), "conversation-borders")
    parents = shared.select("conv_id", F.explode("places").alias("at")).select(
        F.col("conv_id").alias("parent"), F.col("at.stretch").alias("stretch"), F.col("at.place").alias("above")
    )
    if fits_broadcast(parents.count(), parents.schema, turns.sparkSession):
        parents = F.broadcast(parents)
    columns = [f.split(" ")[0] for f in NODE.split(", ")]
    closed = nodes.where("place is null").join(parents, ["stretch", "above"], "left")
    closed = closed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return closed.select(*columns).union(shared.select(*columns))
