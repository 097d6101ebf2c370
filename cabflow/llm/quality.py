"""Document quality: statistics of rules, judged by an isolation forest.

A tree of the forest splits its share of the labelled rows at random until every
row is on its own.  Rows that few splits set apart are anomalies, so a short mean path marks
a document whose statistics are unlike those of the others.  Labelled rows
tell how short is too short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import discard, schema_with, staged, with_columns
from cabflow.llm.words import Texts, hashes, mixed, texts

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
ENDS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
UPPER, LETTERS = np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = LETTERS[65:91] = LETTERS[97:123] = True
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_shouts", "n_ends")


def _again(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their group, and which of them not for the first time."""
    key = mixed(value + mixed(group.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, some = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    some[order[1:]] |= same
    some[order[:-1]] |= same
    return some, later


def _statistics(some: Texts) -> np.ndarray:
    """One row for each text, one column for each of ``STATISTICS``."""
    data, offsets = some.data, some.offsets
    starts, ends, before = some.words()
    sums, n, size = some.sums(), len(some), np.diff(before)
    text = np.repeat(np.arange(n), size)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    word = hashes(sums, starts, ends)
    first = np.flatnonzero(text[2:] == text[:-2])
    windows, _ = _again(text[first], mixed(mixed(word[first]) + mixed(word[first + 1] + np.uint64(1)) * np.uint64(3)) + word[first + 2])
    covered = np.zeros(len(word), bool)
    for place in range(3):
        covered[first[windows] + place] = True

    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = np.concatenate([data == 10])
    cut[offsets] = True
    line_starts = np.flatnonzero(cut)
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[np.maximum(line_ends, 1) - 1] == 10)) if len(data) else line_ends
    spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[spoken], line_ends[spoken]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    _, later = _again(line_text, hashes(sums, line_starts, line_ends))

    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    in_word = np.cumsum(inside[:-1]) > 0
    return np.stack(
        [
            size,
            per_text(in_word & ((data & 0xC0) != 0x80)),
            per_text(SYMBOLS[data]),
            np.bincount(line_text[later], minlength=n),
            np.bincount(text[covered], minlength=n),
            np.bincount(line_text, minlength=n),
            per_text(UPPER[data]),
            per_text(LETTERS[data]),
            per_text(data == 33),
            per_text(ENDS[data]),
        ],
        axis=1,
    ).astype(np.int64)


def rule_statistics(documents: DataFrame) -> DataFrame:
    """Add the rule statistics of each whole text; the text itself is left out, other columns stay.

    n_words; word_chars, the characters of its words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier one;
    n_repeat_words, words in runs of three that occur more than once; n_lines
    with a word; n_upper and n_letters (A-Z, a-z); n_shouts (!) and n_ends (.!?).
    A null text counts as empty.
    """
    left = documents.drop("text", *STATISTICS)
    names = left.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.concatenate([np.zeros((0, len(STATISTICS)), np.int64), *map(_statistics, texts(batch.column("text")))])
            columns = {name: pa.array(np.ascontiguousarray(table[:, i])) for i, name in enumerate(STATISTICS)}
            yield with_columns(batch.select(names), **columns)

    return documents.select(*names, "text").mapInArrow(measure, schema_with(left, **dict.fromkeys(STATISTICS, "long")))


def rates() -> list[Column]:
    """What the forest looks at: statistics that don't grow with the text."""
    of = lambda part, all_: (F.col(part) / F.greatest(F.col(all_), F.lit(1))).cast("double")
    return [
        of("word_chars", "n_words"),
        of("n_symbols", "n_words"),
        of("n_dup_lines", "n_lines"),
        of("n_repeat_words", "n_words"),
        of("n_upper", "n_letters"),
        of("n_shouts", "n_words"),
        of("n_ends", "n_words"),
    ]


@dataclass(frozen=True)
class Forest:
    """Trees as arrays; an inner node sends a row to ``child`` or the node after it.  ``longest``: rejected are shorter paths."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    longest: float = 0.0

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, child, path in zip(self.feature, self.split, self.child, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = child[node] + (rows[every, feature[node]] > split[node])
            total += path[node]
        return total / max(1, len(self.feature))


def _usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_tree(rows: np.ndarray, depth: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of an isolation tree over ``rows`` as the arrays of a forest; leaves point to themselves."""
    width = 2 ** (depth + 1) + 1
    feature, split, child, path = np.zeros(width, np.int64), np.full(width, np.inf), np.arange(width), np.zeros(width)
    used, open_ = 1, [(0, rows, 0)]
    while open_:
        node, some, level = open_.pop()
        low, high = (some.min(axis=0), some.max(axis=0)) if len(some) else (np.zeros(1), np.zeros(1))
        uneven = np.flatnonzero(high > low)
        if level == depth or not len(uneven):
            path[node] = level + _usual_path(len(some))
            continue
        at = random.choice(uneven)
        cut = random.uniform(low[at], high[at])
        feature[node], split[node], child[node] = at, cut, used
        above = some[:, at] > cut
        open_ += [(used, some[~above], level + 1), (used + 1, some[above], level + 1)]
        used += 2
    return feature, split, child, path


def grow_forest(statistics: DataFrame, trees: int = 200, sample: int = 256, seed: int = 11) -> Forest:
    """Isolation trees over all of ``statistics``: every row is dealt to at least one tree by a hash of its doc_id.

    Few rows are dealt to several trees, so that a tree gets about ``sample`` of them.
    """
    depth = int(np.ceil(np.log2(sample)))
    shares = min(4 * trees, -(-trees * sample // max(1, statistics.count())))
    tree = F.transform(F.sequence(F.lit(1), F.lit(shares)), lambda i: F.pmod(F.xxhash64("doc_id", i), F.lit(trees)))
    dealt = statistics.select(F.explode(F.array_distinct(tree)).alias("tree"), F.array(*rates()).alias("rates"))

    def grow(table: pa.Table) -> pa.Table:
        number = table["tree"][0].as_py()
        rows = np.asarray(table["rates"].combine_chunks().flatten()).reshape(len(table), -1)
        nodes = grow_tree(rows, depth, np.random.default_rng([seed, number]))
        return pa.table({"tree": [number]} | {name: [part.tobytes()] for name, part in zip(("feature", "split", "child", "path"), nodes, strict=True)})

    grown = dealt.groupBy("tree").applyInArrow(grow, "tree long, feature binary, split binary, child binary, path binary").orderBy("tree").collect()
    part = lambda name, kind: np.array([np.frombuffer(r[name], kind) for r in grown])
    return Forest(part("feature", np.int64), part("split", float), part("child", np.int64), part("path", float), depth)


# Path lengths are counted in steps of this size to find the longest that is rejected.
STEP = 1 / 1024


def _threshold(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, spared: float) -> float:
    """Path length below which rows are rejected: the best balance of both labels that spares ``spared`` of the good rows.

    ``good`` and ``bad`` are the rows of each label by ``steps``, which are in order.
    """
    if not good.sum() or not bad.sum():
        return 0.0
    lost, caught = np.cumsum(good) / good.sum(), np.cumsum(bad) / bad.sum()
    gain = np.where(lost <= 1 - spared, caught - lost, -1)
    if gain.max() <= 0:
        return 0.0
    best = int(gain.argmax())
    return float(steps[best] + 1 + np.append(steps, steps[-1] + 1)[best + 1]) / 2 * STEP


def learn_quality(statistics: DataFrame, labels: DataFrame, spared: float = 0.99) -> Forest:
    """Grow a forest from all labelled rows and find the path length that marks a bad document.

    ``statistics``: doc_id and the columns of ``rule_statistics``; ``labels``:
    doc_id, quality (1 good, 0 bad).  Rows without a word are left out.  At least
    ``spared`` of the good ones are kept.  Without labels of both kinds nothing is rejected.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    rows = staged(statistics.where("n_words > 0").select("doc_id", *STATISTICS).join(known, "doc_id"), "labelled")
    forest = grow_forest(rows)
    step = F.floor(F.col("path_length") / STEP).alias("step")
    counts = judge_quality(rows, forest).groupBy(step).agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    table = np.array(counts.orderBy("step").collect(), np.int64).reshape(-1, 3)
    discard(rows)
    return replace(forest, longest=_threshold(*table.T, spared))


def judge_quality(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Add path_length and normal (not shorter than the forest allows) to rule statistics; other columns stay."""
    statistics = statistics.drop("path_length", "normal")
    names = statistics.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("_rates").flatten()
            paths = forest.paths(np.asarray(values).reshape(len(batch), -1))
            yield with_columns(batch.select(names), path_length=pa.array(paths), normal=pa.array(paths >= forest.longest))

    return statistics.withColumn("_rates", F.array(*rates())).mapInArrow(judge, schema_with(statistics, path_length="double", normal="boolean"))


def assess_quality(documents: DataFrame, labels: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Rule statistics of ``documents`` (doc_id, text) with base_failed and kept.

    base_failed: fewer than ``least_words`` words, or more than
    ``most_repeated`` % of them in repeated runs.  kept: the base rules hold
    and the forest finds the document normal.  Null and empty texts have no words and
    fail the base rules; other columns stay, and an empty table gives none.
    """
    statistics = staged(rule_statistics(documents), "statistics")
    judged = judge_quality(statistics, learn_quality(statistics, labels))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("normal"))
