"""Removal of long passages that occur more than once, by sorted suffixes.

A passage of a given width is repeated if the suffix that starts with it has
a neighbour in sorted order with the same first bytes.  Sorting every
suffix of a corpus is out of reach, so hashes settle the clear cases first.
Each start has an anchor, the position of the smallest hash behind it.  Starts
with one anchor lie next to each other and form a stretch.  What follows an
anchor must be repeated for any of its starts to be, which rules most
stretches out; a stretch that is repeated as a whole is settled as well.  What
is left is cut into cells of a few starts at fixed distances from the anchor,
which are settled likewise.  Only the suffixes of cells at the borders of
repeated passages are sorted: tasks sort runs of them, exchange the runs
front-coded by ranges, and merge them with loser trees.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.merging import front_code, front_decode, merge
from cabflow.llm.staging import discard, schema_with, staged, unused, with_columns
from cabflow.llm.words import Texts, hashes, ranges, texts

WIDTH = 400
#: Starts among whose positions an anchor is the smallest, as a share of the width, and bytes that its hash covers.
SPREAD, GRAM = 0.64, 16
#: Starts of a cell.
CELL = 16
#: Suffixes of a sorted run and, about, of a range that one task merges.
RUN_SUFFIXES, RANGE_SUFFIXES = 1 << 14, 1 << 15
#: Bytes that stand for a word where passages are counted in words.
CODE = 6
#: Stretches looked at to cut the suffixes into ranges.
SPLIT_SAMPLE = 4000
STRETCH = "row long, start int, starts int, back int, core long, whole long"


def _row() -> Column:
    """Identity of a document; rows that are equal share it, as they share what is removed."""
    return F.xxhash64("doc_id", "text")


def _stretches(some: Texts, width: int) -> tuple[np.ndarray, ...]:
    """Document, first start and number of starts of each stretch, bytes up to its anchor, the hash behind that and of the whole."""
    size, sums, spread = len(some.data), some.sums(), int(width * SPREAD)
    lengths = np.diff(some.offsets)
    long = np.flatnonzero(lengths >= width)
    if not len(long):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    at = np.arange(size)
    value = hashes(sums, at, np.minimum(at + GRAM, size)) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    blocks = np.full((size // spread + 2) * spread, np.iinfo(np.uint64).max)
    blocks[:size] = value
    blocks = blocks.reshape(-1, spread)
    since = np.minimum.accumulate(blocks, axis=1).ravel()
    until = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(until[:size], since[spread - 1 : spread - 1 + size]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts, ends = some.offsets[long], some.offsets[long + 1] - width + 1
    new = np.zeros(size + 1, bool)
    new[1:size] = anchor[1:] != anchor[:-1]
    new[firsts] = True
    change = np.zeros(size + 1, np.int32)
    change[firsts] = 1
    change[ends] -= 1
    start = np.flatnonzero(new & (np.cumsum(change) > 0))
    doc = np.searchsorted(firsts, start, "right") - 1
    end = np.minimum(np.append(start[1:], size), ends[doc])
    place = anchor[start]
    behind = hashes(sums, place, place + width - spread + 1)
    whole = hashes(sums, start, end + width - 1) + (place - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return long[doc], start - firsts[doc], end - start, place - start, behind.view(np.int64), whole.view(np.int64)


def _all_stretches(documents: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("row"))
            for some in texts(batch.column("text")):
                doc, *places, core, whole = _stretches(some, width)
                columns = [rows[some.first + doc], *(x.astype(np.int32) for x in places), core, whole]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["row", "start", "starts", "back", "core", "whole"])

    return documents.mapInArrow(cut, STRETCH)


def _all_cells(stretches: DataFrame, width: int) -> DataFrame:
    """Cells of stretches (row, start, starts, back, text).  ``core`` hashes the bytes that all starts of a full cell have in common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, starts, back = (np.asarray(batch.column(c)).astype(np.int64) for c in ("row", "start", "starts", "back"))
            data = b"".join(batch.column("text").to_pylist())
            sums = Texts(0, np.frombuffer(data, np.uint8), np.zeros(1, np.int64)).sums()
            first = np.cumsum(starts + width - 1) - (starts + width - 1)
            far, near = back // CELL, (back - starts + 1) // CELL
            cells = far - near + 1
            own = np.repeat(np.arange(len(row)), cells)
            cell = far[own] - ranges(np.zeros(len(row), np.int64), cells)
            anchor = first[own] + back[own]
            high = np.minimum(back[own], cell * CELL + CELL - 1)
            low = np.maximum(back[own] - starts[own] + 1, cell * CELL)
            core = hashes(sums, anchor - cell * CELL, anchor - cell * CELL - CELL + 1 + width)
            whole = hashes(sums, anchor - high, anchor - low + width) + high.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            columns = [(start[own] + back[own] - high), high - low + 1, high]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[own]), *(pa.array(x.astype(np.int32)) for x in columns), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                ["row", "start", "starts", "back", "core", "whole"],
            )

    return stretches.select("row", "start", "starts", "back", "text").mapInArrow(cut, STRETCH)


def _settled(stretches: DataFrame, label: str) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Stretches that are repeated as a whole, one of each kind of those that hashes can't settle, and the tables that hold them."""
    stretches = staged(stretches, label)
    alive = stretches.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("mixed")).where("n > 1").drop("n")
    hits = staged(stretches.join(alive, "core"), f"{label}-hits")
    discard(stretches)
    place = ("row", "start", "starts", "back")
    kinds = staged(hits.where("mixed").groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("one")), f"{label}-kinds")
    again = hits.where("mixed").join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"])
    return hits.where("not mixed").select(*place).union(again.select(*place)), kinds.select("one.*"), [hits, kinds]


def _span(width: int, first: Column, starts: Column | int = 1) -> list[Column]:
    return [first.alias("from"), (first + starts + width - 1).alias("to")]


def _sorted_runs(stretches: DataFrame, splits: list[bytes], width: int) -> DataFrame:
    """Front-coded runs, cut at ``splits``, and, without a range, the suffixes that are repeated within a run."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[bytes, int, int]] = []

        def run() -> pa.RecordBatch:
            waiting.sort()
            keep, again = [], set()
            for i, (suffix, _, _) in enumerate(waiting):
                if keep and waiting[keep[-1]][0] == suffix:
                    again |= {keep[-1], i}
                else:
                    keep.append(i)
            strings = [waiting[i][0] for i in keep]
            cuts = [0, *(bisect_left(strings, s) for s in splits), len(strings)]
            out = [(None, b"", b"", sorted(again))]
            out += [(part, *front_code(strings[a:b], width), keep[a:b]) for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
            columns = [[part for part, *_ in out], [np.asarray(shared).tobytes() if part is not None else b"" for part, shared, *_ in out], [rest for *_, rest, _ in out]]
            owners = [([waiting[i][1] for i in some], [waiting[i][2] for i in some]) for *_, some in out]
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array(x, pa.binary()) for x in columns[1:])]
                + [pa.array([x[0] for x in owners], pa.list_(pa.int64())), pa.array([x[1] for x in owners], pa.list_(pa.int32()))],
                ["part", "shared", "rests", "rows", "firsts"],
            )

        for batch in batches:
            for row, start, text in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "text")), strict=True):
                waiting += [(text[i : i + width], row, start + i) for i in range(len(text) - width + 1)]
                if len(waiting) >= RUN_SUFFIXES:
                    yield run()
        if waiting:
            yield run()

    return stretches.mapInArrow(sort, "part int, shared binary, rests binary, rows array<long>, firsts array<int>")


def _merged(runs: DataFrame, ranges_: int, width: int) -> DataFrame:
    """Suffixes of the runs that have an equal neighbour once a range is merged."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("part", "shared", "rests", "rows", "firsts")
        runs = (run for batch in batches for run in zip(*(batch.column(c) for c in columns), strict=True))
        # A task's ranges follow one another, and only the runs of one are held at a time.
        for _, part in groupby(runs, lambda run: run[0].as_py()):
            some = [(np.frombuffer(s.as_py(), np.uint16), rests.as_py(), *(np.array(o.values) for o in owners)) for _, s, rests, *owners in part]
            places, last, again = [-1] * len(some), None, []
            for known, run, _ in merge([front_decode(shared, rests, width) for shared, rests, *_ in some]):
                places[run] += 1
                here = run, places[run]
                if known == width:
                    again += [last, here]
                last = here
            yield pa.RecordBatch.from_arrays(
                [pa.array([some[r][2][i] for r, i in again], pa.int64()), pa.array([some[r][3][i] for r, i in again], pa.int32())], ["row", "first"]
            )

    # More partitions than ranges, so that few tasks get several of them.
    return runs.where("part is not null").repartition(4 * ranges_, "part").sortWithinPartitions("part").mapInArrow(join, "row long, first int")


def repeated_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Bytes of ``documents`` (row, text) covered by a string of ``width`` bytes that also starts elsewhere.

    One row for each document with such bytes: row and its ``spans``, sorted by ``from`` and
    ``to``, which may overlap.
    """
    whole, rest, tables = _settled(_all_stretches(documents, width), "stretches")
    cut = lambda text, first: F.substring(text, first + 1, F.col("starts") + width - 1).alias("text")
    place = ("row", "start", "starts", "back")
    text = documents.select("row", F.col("text").cast("binary").alias("text"))
    rest = staged(text.join(rest, "row").select(*place, cut(F.col("text"), F.col("start"))).dropDuplicates(["row", "start"]), "rest")
    cells, borders, more = _settled(_all_cells(rest, width), "cells")
    spans = whole.union(cells).select("row", *_span(width, F.col("start"), F.col("starts")))
    within = (F.col("start") >= F.col("from")) & (F.col("start") < F.col("from") + F.col("all"))
    open_ = staged(
        rest.select("row", F.col("start").alias("from"), F.col("starts").alias("all"), "text")
        .join(borders, "row")
        .where(within)
        .select("row", "start", cut(F.col("text"), F.col("start") - F.col("from"))),
        "open",
    )
    tables += [*more, rest, open_]
    suffixes = open_.agg(F.sum(F.length("text") - width + 1)).first()[0] or 0
    if suffixes:
        parts = 1 + suffixes // RANGE_SUFFIXES
        sample = open_.select("text").orderBy(F.xxhash64("row", "start")).limit(SPLIT_SAMPLE).collect()
        sample = sorted(bytes(r["text"])[(i := n * 97 % (len(r["text"]) - width + 1)) : i + width] for n, r in enumerate(sample))
        splits = [sample[len(sample) * i // parts] for i in range(1, parts)]
        runs = staged(_sorted_runs(open_, splits, width), "runs")
        tables.append(runs)
        again = runs.where("part is null").select(F.explode(F.arrays_zip("rows", "firsts")).alias("x")).select("x.rows", "x.firsts")
        spans = spans.union(again.union(_merged(runs, parts, width)).toDF("row", "first").select("row", *_span(width, F.col("first"))))
    found = staged(spans.distinct().groupBy("row").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("spans")), "spans")
    discard(*tables)
    return found


def _coded(documents: DataFrame) -> DataFrame:
    """Texts (row, text) with a code of ``CODE`` bytes for each word; only a code's first byte is 64 or more."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in texts(batch.column("text")):
                begins, ends, before = some.words()
                ids = hashes(some.sums(), begins, ends)
                codes = (ids[:, None] >> np.arange(0, 6 * CODE, 6, dtype=np.uint64) & np.uint64(63)).astype(np.uint8)
                codes[:, 0] += 64
                buffers = [None, pa.py_buffer(before.astype(np.int64) * CODE), pa.py_buffer(codes.tobytes())]
                column = pa.Array.from_buffers(pa.large_string(), len(some), buffers).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(some.first, len(some)), column], ["row", "text"])

    return documents.mapInArrow(code, "row long, text string")


def _word_places(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes from the first to the last whole word of spans over a text's codes."""
    begins, ends, _ = Texts(0, data, np.array([0, len(data)])).words()
    first, last = -(-first // CODE), last // CODE
    return begins[first], ends[last - 1]


def remove_repeated_passages(documents: DataFrame, width: int = WIDTH, words: int | None = None) -> DataFrame:
    """Cut every passage of ``width`` bytes or more that occurs more than once, wherever it occurs.

    With ``words``, a passage is a run of at least so many whole words instead,
    whatever their length; ``width`` has no effect then.

    ``documents`` needs doc_id and text; other columns stay.  Adds ``removed``,
    the cut spans as ``from`` and ``to`` in bytes of the UTF-8 text, and
    ``remaining``, the other bytes.  Passages may repeat within a document,
    may overlap and never cross documents; what is repeated is judged on the
    texts as given.  Null and empty texts have nothing to cut and an empty
    remainder, and an empty table gives none.
    """
    documents = documents.drop("removed", "remaining")
    columns, row, found = documents.columns, unused(documents, "row"), unused(documents, "spans")
    rows = documents.select(_row().alias("row"), "text")
    spans = repeated_spans(_coded(rows), words * CODE) if words else repeated_spans(rows, width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, remaining = [], []
            for text, spans in zip(batch.column("text"), batch.column(found), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                keep = np.zeros(0, np.int64)
                if spans.is_valid:
                    first, last = (np.asarray(spans.values.field(i)).astype(np.int64) for i in (0, 1))
                    last = np.maximum.accumulate(last)
                    new = np.concatenate([[True], first[1:] > last[:-1]])
                    first, last = first[new], last[np.append(np.flatnonzero(new)[1:] - 1, len(last) - 1)]
                    if words:
                        first, last = _word_places(data, first, last)
                    edges = np.concatenate([[0], last]), np.concatenate([first, [len(data)]])
                    keep = ranges(edges[0], edges[1] - edges[0])
                    removed.append([{"from": a, "to": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)])
                    remaining.append(data[keep].tobytes())
                else:
                    removed.append([])
                    remaining.append(data.tobytes())
            kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
            yield with_columns(
                batch.select(columns), removed=pa.array(removed, kind), remaining=pa.array(remaining, pa.binary())
            )

    joined = documents.withColumn(row, _row()).join(spans.toDF(row, found), row, "left").select(*columns, found)
    return joined.mapInArrow(cut, schema_with(documents, removed="array<struct<from: int, to: int>>", remaining="binary"))
