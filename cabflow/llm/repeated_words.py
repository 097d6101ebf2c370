"""Removal of runs of words that occur more than once, by suffix trees over parts of the corpus.

Only runs of ``width`` words matter, so a suffix ends there.  Each suffix has
an anchor, the word with the smallest hash among its first ones, and suffixes
in a row with one anchor form a stretch.  Equal suffixes have equal anchors,
and all of a stretch go on alike behind it: these words are the prefix by which
stretches are dealt into groups.  A prefix that occurs once ends there.  If all
stretches of a group are equal, its tree is a single path and all of it is
repeated.  The other groups get suffix trees, many small ones at a time.  A
group too large for a task's memory is split by longer prefixes, up to the
whole width, at which a group is one node and only needs to be counted.

Equal stretches enter a group once, with their number, so thousands of copies
weigh no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import discard, schema_with, staged, unused, with_columns
from cabflow.llm.words import Texts, hashes, powers, ranges, texts

WIDTH = 35
#: Words behind a suffix's start that may be its anchor, as a share of the width and at most, and words that its hash covers.
SPREAD, MOST_SPREAD, GRAM = 0.7, 48, 3
#: Stretches of a group that gets a tree of its own, and words of a tree over many groups.
GROUP, TREE_WORDS = 1 << 14, 1 << 20
STRETCH = "row long, start int, starts int, core long, whole long"


def _row() -> Column:
    """Identity of a document; rows that are equal share it, as they share what is removed."""
    return F.xxhash64("doc_id", "text")


def _spread(width: int) -> int:
    return max(1, min(MOST_SPREAD, int(width * SPREAD)))


def _sums(ids: np.ndarray) -> np.ndarray:
    """Running polynomial sums of word ids, from which the hash of any run of words follows."""
    up, _ = powers(len(ids) + 1)
    out = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(ids * up[: len(ids)], out=out[1:])
    return out


def _stretches(some: Texts, width: int) -> tuple[np.ndarray, ...]:
    """Text, first suffix and number of suffixes of each stretch, and hashes of its prefix and of the whole."""
    begins, ends, before = some.words()
    size, spread = len(begins), _spread(width)
    long = np.flatnonzero(np.diff(before) >= width)
    if not len(long):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = _sums(hashes(some.sums(), begins, ends))
    at = np.arange(size)
    value = hashes(sums, at, np.minimum(at + min(GRAM, width - spread + 1), size)) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    # The smallest value of the next words is the smaller of two running ones: up to a block's end, and from the next one's start.
    blocks = np.full((size // spread + 2) * spread, np.iinfo(np.uint64).max)
    blocks[:size] = value
    blocks = blocks.reshape(-1, spread)
    since = np.minimum.accumulate(blocks, axis=1).ravel()
    until = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(until[:size], since[spread - 1 : spread - 1 + size]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts, lasts = before[long], before[long + 1] - width + 1
    new = np.append(True, anchor[1:] != anchor[:-1])
    new[firsts] = True
    start = np.flatnonzero(new)
    text = np.searchsorted(firsts, start, "right") - 1
    start, text = (x[(text >= 0) & (start < lasts[text])] for x in (start, text))
    end = np.minimum(np.append(start[1:], size), lasts[text])
    place = anchor[start]
    core = hashes(sums, place, place + width - spread + 1)
    whole = hashes(sums, start, end + width - 1) + (place - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return long[text], start - firsts[text], end - start, core.view(np.int64), whole.view(np.int64)


def _all_stretches(documents: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("row"))
            for some in texts(batch.column("text")):
                text, start, starts, core, whole = _stretches(some, width)
                columns = [rows[some.first + text], start.astype(np.int32), starts.astype(np.int32), core, whole]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["row", "start", "starts", "core", "whole"])

    return documents.select(_row().alias("row"), "text").mapInArrow(cut, STRETCH)


def _with_words(documents: DataFrame, kinds: DataFrame, width: int) -> DataFrame:
    """Adds the words of one stretch of each kind, as bytes of its text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in texts(batch.column("text")):
                begins, ends, before = some.words()
                found = batch.column("kinds").slice(some.first, len(some))
                inside = found.flatten()
                first = np.repeat(before[:-1], np.asarray(found.value_lengths())) + np.asarray(inside.field("start"))
                last = first + np.asarray(inside.field("starts")) + width - 2
                words = [some.data[a:b].tobytes() for a, b in zip(begins[first].tolist(), ends[last].tolist(), strict=True)]
                names = ["core", "whole", "n", "starts"]
                yield pa.RecordBatch.from_arrays([*(inside.field(n) for n in names), pa.array(words, pa.binary())], [*names, "words"])

    listed = kinds.groupBy("one.row").agg(F.collect_list(F.struct("core", "whole", "n", "one.start", "one.starts")).alias("kinds"))
    text = documents.select(_row().alias("row"), "text").dropDuplicates(["row"])
    return text.join(listed, "row").select("text", "kinds").mapInArrow(cut, "core long, whole long, n long, starts int, words binary")


def _word_ids(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words of some stretches, after one another, and where each stretch begins."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    some = Texts(0, np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])
    begins, ends, before = some.words()
    return hashes(some.sums(), begins, ends), before[:-1]


def repeated_suffixes(ids: np.ndarray, suffixes: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Which suffixes lie below a node of the suffix tree that is ``width`` words deep and has a weight of two or more.

    The tree is kept as the nodes that each place belongs to at depths of 1,
    2, 4, ... words; a node twice as deep is a pair of nodes in a row.
    """
    depth, node = 1, np.unique(ids, return_inverse=True)[1]
    while 2 * depth <= width:
        node = np.unique(node[:-depth] * (len(ids) + 1) + node[depth:], return_inverse=True)[1]
        depth *= 2
    deep = node[suffixes] * (len(ids) + 1) + node[suffixes + width - depth]
    leaf = np.unique(deep, return_inverse=True)[1]
    return np.bincount(leaf, weights)[leaf] > 1


def _by_trees(kinds: DataFrame, width: int) -> DataFrame:
    """Repeated suffixes of each kind of stretch, as bits of ``again``; a group's rows lie in one task."""

    def solve(tables: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(tables).combine_chunks()
        starts, n = (np.asarray(table.column(c)) for c in ("starts", "n"))
        ids, first = _word_ids(table.column("words").combine_chunks())
        own, bit = np.repeat(np.arange(len(starts)), starts), ranges(np.zeros(len(starts), np.int64), starts)
        found = repeated_suffixes(ids, first[own] + bit, n[own], width)
        again = np.bincount(own, found * 2.0**bit, len(starts)).astype(np.int64)
        return pa.RecordBatch.from_arrays([*(table.column(c).combine_chunks() for c in ("core", "whole")), pa.array(again)], ["core", "whole", "again"])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        words = 0
        for batch in (b for b in batches if b.num_rows):
            core, size = np.asarray(batch.column("core")), np.asarray(batch.column("starts")) + width
            if waiting and words >= TREE_WORDS:
                # Groups that end in this batch belong to the tree; the one that may go on waits for the next.
                same = waiting[-1].column("core")[-1].as_py() == core
                cut = len(core) if same.all() else int(same.argmin())
                if cut < len(core):
                    yield solve([*waiting, batch.slice(0, cut)])
                    waiting, words, batch, size = [], 0, batch.slice(cut), size[cut:]
            waiting.append(batch)
            words += int(size.sum())
        if waiting:
            yield solve(waiting)

    dealt = kinds.repartition("core").sortWithinPartitions("core")
    return dealt.mapInArrow(trees, "core long, whole long, again long")


def _by_width(kinds: DataFrame, width: int) -> DataFrame:
    """As :func:`_by_trees`, for groups of any size: prefixes of the whole width, each counted as one node."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.asarray(batch.column("starts"))
            ids, first = _word_ids(batch.column("words"))
            own, bit = np.repeat(np.arange(len(starts)), starts), ranges(np.zeros(len(starts), np.int64), starts)
            at = first[own] + bit
            columns = [*(np.asarray(batch.column(c))[own] for c in ("core", "whole", "n")), bit, hashes(_sums(ids), at, at + width).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["core", "whole", "n", "bit", "prefix"])

    suffixes = kinds.mapInArrow(cut, "core long, whole long, n long, bit long, prefix long")
    again = suffixes.groupBy("prefix").agg(F.sum("n").alias("n")).where("n > 1").select("prefix")
    return suffixes.join(again, "prefix").groupBy("core", "whole").agg(F.bit_or(F.expr("shiftleft(1L, int(bit))")).alias("again"))


def repeated_runs(documents: DataFrame, width: int = WIDTH, group: int = GROUP) -> DataFrame:
    """Suffixes of ``documents`` (doc_id, text) whose first ``width`` words also start elsewhere: row, runs.

    ``row`` is the hash of doc_id and text; a run's ``again`` has a bit for
    each suffix from the word ``start`` on.  Groups of more than ``group``
    different stretches are split.
    """
    stretches = staged(_all_stretches(documents, width), "word-stretches")
    # Written first, so that the join can split a prefix that a large part of the corpus shares.
    common = staged(stretches.groupBy("core").count().where("count > 1").select("core"), "word-common")
    hits = staged(stretches.join(common, "core"), "word-hits")
    discard(stretches, common)
    one = F.min(F.struct("row", "start", "starts")).alias("one")
    kinds = staged(hits.groupBy("core", "whole").agg(F.count("*").alias("n"), one), "word-kinds")
    groups = staged(kinds.groupBy("core").agg(F.count("*").alias("kinds")), "word-prefixes")
    several = staged(_with_words(documents, kinds.join(groups.where("kinds > 1").select("core"), "core"), width), "word-groups")
    large = groups.where(F.col("kinds") > group).select("core")
    found = _by_trees(several.join(large, "core", "left_anti"), width)
    if large.head(1):
        found = found.union(_by_width(several.join(large, "core", "left_semi"), width))
    single = kinds.join(groups.where("kinds = 1").select("core"), "core")
    path = single.select("core", "whole", F.expr("shiftleft(1L, one.starts) - 1").alias("again"))
    found = staged(found.where("again <> 0").union(path), "word-repeats")
    discard(several, groups, kinds)
    runs = hits.select("row", "start", "core", "whole").join(found, ["core", "whole"])
    runs = staged(runs.groupBy("row").agg(F.collect_set(F.struct("start", "again")).alias("runs")), "word-runs")
    discard(hits, found)
    return runs


def remove_repeated_words(documents: DataFrame, width: int = WIDTH, group: int = GROUP) -> DataFrame:
    """Cut every run of ``width`` or more words that occurs more than once, wherever it occurs.

    ``documents`` needs doc_id and text; other columns stay.  Words are
    separated by blanks, tabs and line ends.  Adds ``n_words``, ``n_removed`` and
    ``remaining``, the other words joined by one blank; columns of these names
    are replaced.  Runs may repeat within a document, may overlap and never cross
    documents; what is repeated is judged on the texts as given, so equal
    documents of ``width`` words or more lose everything, also if a row is
    delivered twice.  Null and empty texts have no words and an empty
    remainder, shorter ones keep all words, and an empty table gives none.
    """
    documents = documents.drop("n_words", "n_removed", "remaining")
    columns = documents.columns
    runs = repeated_runs(documents.select("doc_id", "text"), width, group)
    row, found = unused(documents, "row"), unused(documents, "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, remaining = [], [], []
            for some in texts(batch.column("text")):
                begins, ends, before = some.words()
                here = batch.column(found).slice(some.first, len(some))
                first = np.repeat(before[:-1], np.asarray(here.value_lengths().fill_null(0)))
                change = np.zeros(len(begins) + 1, np.int64)
                if len(first):
                    start, again = (np.asarray(here.flatten().field(i)) for i in (0, 1))
                    for bit in range(int(again.max()).bit_length()):
                        at = (first + start + bit)[(again >> bit & 1) > 0]
                        np.add.at(change, at, 1)
                        np.add.at(change, at + width, -1)
                keep = np.cumsum(change[:-1]) == 0
                counts.append(np.diff(before))
                left = np.append(0, np.cumsum(keep))[before]
                removed.append(counts[-1] - np.diff(left))
                sizes = (ends - begins + 1)[keep]
                data = np.append(some.data, np.uint8(32))[ranges(begins[keep], sizes)]
                after = np.append(0, np.cumsum(sizes))
                data[after[1:] - 1] = 32
                text = data.tobytes()
                remaining += [text[a : max(a, b - 1)].decode() for a, b in zip(after[left[:-1]].tolist(), after[left[1:]].tolist(), strict=True)]
            numbers = {n: pa.array(np.concatenate([*x, np.zeros(0, np.int64)])) for n, x in (("n_words", counts), ("n_removed", removed))}
            yield with_columns(batch.select(columns), **numbers, remaining=pa.array(remaining, pa.string()))

    joined = documents.withColumn(row, _row()).join(runs.toDF(row, found), row, "left")
    return joined.select(*columns, found).mapInArrow(cut, schema_with(documents, n_words="long", n_removed="long", remaining="string"))
