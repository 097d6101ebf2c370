"""Near-duplicate documents by HyperMinHash.

A document is its set of word shingles.  Shingles are dealt to buckets by a
hash; a bucket keeps its smallest hash as a register of two bytes: the number
of leading zeros and the bits behind them.  Documents that agree on a band of
registers are candidates; the share of equal registers, corrected for those
that agree by accident, estimates their similarity; pairs that may reach the
threshold are confirmed on their full sets.

Documents that resemble a large group without belonging to it would meet all
of it.  They are compared with it in tiles of bounded size, by a string of bits
that a shingle flips: two strings differ in about as many bits as their sets do
in shingles, so that only pairs near the threshold leave a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import connected
from cabflow.llm.staging import discard, staged
from cabflow.llm.words import Texts, hashes, mixed, ranges, texts

BANDS, BAND_REGISTERS = 40, 6
REGISTERS = BANDS * BAND_REGISTERS
HASH_BITS, MANTISSA_BITS = 48, 10
#: A shingle is known by so many bits of its hash; the bits above hold its row in a slice.
ITEM_BITS = 50
ROWS_AT_ONCE = 1 << (64 - ITEM_BITS)
#: Two different smallest hashes of sets alike in size give equal registers this often.
ACCIDENTAL = 0.17 / (1 << MANTISSA_BITS)
#: Standard errors that an estimate may lie below the threshold and still be confirmed or refuted on the full sets.
ERRORS = 4
PARITY_BITS = 2048
#: About so many documents are compared with as many others at once.
TILE = 2048


def shingle_items(some: Texts, words: int) -> np.ndarray:
    """Distinct shingles of each text, sorted: its number in the upper bits, the shingle in the lower."""
    starts, ends, before = some.words()
    word, counts = hashes(some.sums(lower=True), starts, ends), np.diff(before)
    found = []
    for size in range(1, words + 1):  # a text with fewer words than a shingle is one shingle
        rows = np.flatnonzero(counts >= words if size == words else counts == size)
        at = ranges(before[rows], counts[rows] - size + 1)
        item = np.full(len(at), size, np.uint64)
        for place in range(size):
            item = mixed(item + word[at + place])
        found.append(np.repeat(rows, counts[rows] - size + 1).astype(np.uint64) << np.uint64(ITEM_BITS) | item >> np.uint64(64 - ITEM_BITS))
    items = np.sort(np.concatenate(found))
    return items[np.concatenate([[True], items[1:] != items[:-1]])] if len(items) else items


def sketch(rows: np.ndarray, items: np.ndarray, n: int) -> np.ndarray:
    """Registers of ``n`` sets.  A bucket that stays empty is filled by dealing the set again with another hash."""
    empty = np.uint64(1 << HASH_BITS)
    best = np.full(n * REGISTERS, empty)
    deal = 0
    while len(items):
        x = mixed(items + np.uint64(deal * 0x9E3779B97F4A7C15 % 2**64))
        at = rows * REGISTERS + ((x & np.uint64(0xFFFF)) * np.uint64(REGISTERS) >> np.uint64(16)).astype(np.int64)
        free = best[at] == empty
        np.minimum.at(best, at[free], x[free] >> np.uint64(64 - HASH_BITS))
        left = (best.reshape(n, REGISTERS) == empty).any(axis=1)[rows]
        rows, items, deal = rows[left], items[left], deal + 1
    fraction, exponent = np.frexp(np.maximum(best, 1).astype(np.float64))
    return ((HASH_BITS + 1 - exponent) * (1 << MANTISSA_BITS) + ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)).astype("<u2").reshape(n, REGISTERS)


def parities(rows: np.ndarray, items: np.ndarray, n: int) -> np.ndarray:
    """A string of bits for each of ``n`` sets, in which every item flips one."""
    bit = mixed(items ^ np.uint64(3)) % np.uint64(PARITY_BITS)
    out = np.zeros(n * (PARITY_BITS // 64), np.uint64)
    np.bitwise_xor.at(out, rows * (PARITY_BITS // 64) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return out.reshape(n, -1)


def most_flipped(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Bits in which two sets of ``sizes`` items together may differ if they are as similar as wanted."""
    apart = sizes * (1 - similarity) / (1 + similarity)
    m = PARITY_BITS
    one, two = (1 - 2 / m) ** apart, (1 - 4 / m) ** apart
    spread = np.sqrt(np.maximum(m + m * (m - 1) * two - (m * one) ** 2, 0)) / 2
    return np.minimum(apart, m * (1 - one) / 2 + ERRORS * spread) + 1e-6


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    for first in range(0, len(batch), ROWS_AT_ONCE):
        part = batch.slice(first, ROWS_AT_ONCE)
        for some in texts(part.column("text")):
            yield part.slice(some.first, len(some)), some


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, some in _slices(batch):
                keys = shingle_items(some, words)
                rows, items = (keys >> np.uint64(ITEM_BITS)).astype(np.int64), keys & np.uint64((1 << ITEM_BITS) - 1)
                counts = np.bincount(rows, minlength=len(some))
                edges = np.concatenate([[0], np.cumsum(counts)])
                sums = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mixed(items ^ np.uint64(s)))])[edges]).view(np.int64) for s in (1, 2)]
                registers = sketch(rows, items, len(some))
                packed = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (registers, parities(rows, items, len(some)))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), *map(pa.array, sums), *packed],
                    ["doc_id", "n_shingles", "low", "high", "registers", "parity"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(build, f"doc_id {kind}, n_shingles long, low long, high long, registers binary, parity binary")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, some in _slices(batch):
                keys = shingle_items(some, words)
                edges = np.searchsorted(keys, np.arange(len(some) + 1, dtype=np.uint64) << np.uint64(ITEM_BITS))
                items = pa.array((keys & np.uint64((1 << ITEM_BITS) - 1)).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), items)], ["id", "items"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInArrow(build, f"id {kind}, items array<long>")


def _likely(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Add the estimated similarity to pairs (a, b) and keep those that may reach ``similarity``."""
    least = similarity - ERRORS * (similarity * (1 - similarity) / REGISTERS) ** 0.5
    kind = pairs.schema["a"].dataType.simpleString()

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("x", "y"))
            near = ((x == y).mean(axis=1) - ACCIDENTAL) / (1 - ACCIDENTAL)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near)], ["a", "b", "near"]).filter(pa.array(near >= least))

    with_both = pairs.join(sketches.select(F.col("id").alias("a"), F.col("registers").alias("x")), "a").join(
        sketches.select(F.col("id").alias("b"), F.col("registers").alias("y")), "b"
    )
    return with_both.select("a", "b", "x", "y").mapInArrow(estimate, f"a {kind}, b {kind}, near double")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets have the wanted similarity."""
    both = pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.withColumn("common", common).where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def _near_strays(placed: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of a band's strays and its documents of other groups that may reach ``similarity``.

    ``placed`` holds band, id, own (its group) and main (the group of the
    band's hub).  A band is dealt to tiles of strays and others, so no task
    gets a whole large band; a band of two is settled by its hub.
    """
    kind = placed.schema["id"].dataType.simpleString()

    def compare(tile: pa.Table) -> pa.Table:
        sides = [tile.filter(pc.equal(tile["asks"], asks)) for asks in (True, False)]
        x, y = (np.frombuffer(b"".join(t["parity"].to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64) for t in sides)
        (n, own), (m, other) = ((t["n"].to_numpy(), t["own"].to_numpy()) for t in sides)
        found = [
            np.flatnonzero((other != own[i]) & (np.bitwise_count(y ^ x[i]).sum(axis=1) <= most_flipped(m + n[i], similarity)))
            for i in range(len(x))
        ]
        a = np.repeat(np.arange(len(x)), [len(f) for f in found])
        b = np.concatenate([np.zeros(0, np.int64), *found])
        return pa.table({"a": sides[0]["id"].take(pa.array(a)), "b": sides[1]["id"].take(pa.array(b))})

    stray = F.col("own") != F.col("main")
    crowded = placed.groupBy("band").agg(F.count("*").alias("size"), F.count_if(stray).alias("strays")).where("size > 2 and strays > 0")
    rows = placed.join(crowded, "band").join(nodes.select("id", "n", "parity"), "id")
    tiles = {"asking": F.ceil(F.col("strays") / TILE), "asked": F.ceil(F.col("size") / TILE)}

    def side(some: DataFrame, asks: bool, dealt: str, repeated: str) -> DataFrame:
        return some.select(
            "band",
            F.pmod(F.xxhash64("id"), tiles[dealt]).alias(dealt),
            F.explode(F.sequence(F.lit(0).cast("long"), tiles[repeated] - 1)).alias(repeated),
            F.lit(asks).alias("asks"),
            "id",
            F.xxhash64("own").alias("own"),
            "n",
            "parity",
        )

    both = side(rows.where(stray), True, "asking", "asked").unionByName(side(rows, False, "asked", "asking"))
    near = both.groupBy("band", "asking", "asked").applyInArrow(compare, f"a {kind}, b {kind}")
    return near.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _bands() -> Column:
    width = 2 * BAND_REGISTERS
    return F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)])


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Words are lower-cased (A-Z).  Returns for each row of ``documents``
    (doc_id, text): doc_id, n_shingles, component_id (smallest doc_id that can
    be reached over links, itself included) and kept (doc_id = component_id).
    A text with fewer words than a shingle is one shingle.  A null text or one
    without words has no shingle and no link; a row without doc_id has no link
    and no component and is kept.  Rows that repeat a doc_id have the links of all its texts.

    Equal sets are one node.  Each band's documents are compared with one of
    them first; whoever doesn't end up in its group is then compared with
    every other document of the band, in tiles, so large groups cost a few
    comparisons for each member and no link within a band is lost.  Two documents at the
    threshold share none of the 40 bands with a probability of 5 in a million.
    """
    sketches = staged(_sketches(documents, words), "sketches")
    filled = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = staged(
        filled.groupBy("low", "high").agg(
            F.min("doc_id").alias("id"), F.min("n_shingles").alias("n"), F.first("registers").alias("registers"), F.first("parity").alias("parity")
        ),
        "sets",
    )
    # A set of n items is alike but not equal to another only if n / (n + 1) is enough.
    bands = nodes.where(F.col("n") * (100 - percent) >= percent).select("id", F.explode(_bands()).alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1").drop("size")
    shared = staged(bands.join(hubs, "band"), "bands")
    stars = shared.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    likely = staged(_likely(stars, nodes, percent / 100), "likely")
    members = shared.select("id").distinct()
    text_of = documents.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    sets = staged(_sets(text_of.join(members, "id", "left_semi"), words), "shingles")
    first = staged(connected(_confirmed(likely, sets, percent)), "groups")

    group = lambda column, name: first.select(F.col("id").alias(column), F.col("component").alias(name))
    placed = (
        shared.join(group("id", "own"), "id", "left")
        .join(group("hub", "main"), "hub", "left")
        .select("band", "id", F.coalesce("own", "id").alias("own"), F.coalesce("main", "hub").alias("main"))
    )
    placed = staged(placed, "placed")
    near = _near_strays(placed, nodes, percent / 100)
    more = _confirmed(_likely(near, nodes, percent / 100), sets, percent)
    groups = connected(first.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    component = nodes.join(groups, "id", "left").select("low", "high", F.coalesce("component", "id").alias("component_id"))
    component = staged(component, "components")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    discard(nodes, shared, likely, sets, first, placed)
    found = sketches.where(~alone).drop("registers", "parity").join(component, ["low", "high"]).select("doc_id", "n_shingles", "component_id")
    found = staged(found.union(sketches.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))), "near-groups")
    discard(sketches, component)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
