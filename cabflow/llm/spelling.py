"""Grouping of spelling variants: words that differ by one code point hang under the frequent one.

Two words a single edit apart are equal before and behind it.  So each word is
cut into pieces of a few code points, and words that agree in all but one piece meet in a
group; a group holds what can stand in one piece, whatever the size of the
corpus.  Tasks lay the words of many groups out as matrices of code points, one
aligned left and one aligned right, and compare tile by tile: common prefix
plus common suffix reach the longer length minus one exactly if one edit
separates two different words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import discard, staged

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Code points of a piece, and of the matrices that a task compares at a time.
PIECE, TILE = 3, 1 << 22
MEMBER = "short int, piece int, rest long, word string, n long"


def letter_runs(documents: DataFrame, least: int = 1) -> DataFrame:
    """Maximal runs of at least ``least`` letters in every text (null: none), A to Z lower-cased: doc_id, word."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def _members(words: DataFrame) -> DataFrame:
    """Each word with the groups it is in: the shorter length of the pairs sought, the piece left out and a hash of the rest."""
    size = F.length("word")
    # A word is the shorter one or as long, and the longer one of a pair whose shorter one lacks a code point.
    short = F.explode(F.filter(F.array(size, size - 1), lambda s: s > 0)).alias("short")
    lengths = words.select("word", "n", short)
    last = F.floor((F.col("short") - 1) / PIECE).cast("int")
    pieces = lengths.select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    left = F.expr(f"left(word, piece * {PIECE})")
    right = F.expr(f"right(word, greatest(short - piece * {PIECE} - {PIECE}, 0))")
    return pieces.select("short", "piece", F.xxhash64("short", "piece", left, right).alias("rest"), "word", "n")


def _differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Place of the first difference in each row, the width if there is none."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def single_edits(words: list[str], groups: np.ndarray, short: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose words are one edit apart, the edit being in the group's piece.

    ``groups`` is sorted.  The matrix meets itself moved by 1, 2, ... rows, as
    far as the groups reach.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    left = np.array(words, dtype=f"U{sizes.max()}").view(np.uint32).reshape(len(words), -1)
    right = np.array([w[::-1] for w in words], dtype=f"U{sizes.max()}").view(np.uint32).reshape(len(words), -1)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    rows, step = np.arange(len(words)), 1
    while len(rows):
        rows = rows[: np.searchsorted(rows, len(words) - step)]
        rows = rows[groups[rows] == groups[rows + step]]
        for tile in np.array_split(rows, 1 + left.shape[1] * len(rows) // TILE):
            other, low = tile + step, short[tile]
            longer = np.maximum(sizes[tile], sizes[other])
            tile, other, low, longer = (x[np.minimum(sizes[tile], sizes[other]) == low] for x in (tile, other, low, longer))
            before = np.minimum(_differences(left[tile], left[other]), low)
            behind = np.minimum(_differences(right[tile], right[other]), low)
            near = (before + behind >= longer - 1) & (np.minimum(before, low - 1) // PIECE == piece[tile])
            found.append((tile[near], other[near]))
        step += 1
    a, b = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in zip(*found, strict=True)) if found else (rows, rows)
    return np.concatenate([a, b]), np.concatenate([b, a])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within whole groups: for each word their number and the most frequent one."""

    def compare(tables: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(tables)
        rest, short, piece, n = (np.asarray(table.column(c)) for c in ("rest", "short", "piece", "n"))
        # Words alone in their group have no partner.
        same = rest[1:] == rest[:-1]
        some = np.flatnonzero(np.append(same, False) | np.append(False, same))
        words = table.column("word").take(pa.array(some)).to_pylist()
        if not words:
            return pa.RecordBatch.from_pylist([], kind)
        one, other = single_edits(words, rest[some], short[some], piece[some])
        n, rank = n[some], np.unique(np.array(words), return_inverse=True)[1]
        order = np.lexsort((rank[other], -n[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else one
        rows = [[words[i] for i in one[first]], np.diff(np.append(first, len(one))), [words[i] for i in other[first]], n[other[first]]]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(rows, kind, strict=True)], schema=kind)

    kind = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    waiting: list[pa.RecordBatch] = []
    points = 0
    for batch in (b for b in batches if b.num_rows):
        short, rest = np.asarray(batch.column("short")), np.asarray(batch.column("rest"))
        if waiting and points + int(short.max()) * len(short) > TILE:
            # The group at the end of what waits may go on in this batch.
            same = rest == waiting[-1].column("rest")[-1].as_py()
            cut = len(rest) if same.all() else int(same.argmin())
            if cut < len(rest):
                yield compare([*waiting, batch.slice(0, cut)])
                waiting, points, batch, short = [], 0, batch.slice(cut), short[cut:]
        waiting.append(batch)
        points += int(short.max()) * len(short)
    if waiting:
        yield compare(waiting)


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """The last form that each word leads to; every step doubles the way."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    for _ in range(steps):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
        discard(roots)
        roots = further
    return roots


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Frequent form of every rare spelling.

    ``words`` has one row for each occurrence of a ``word``; other columns are
    ignored, nulls too.  Words of at least ``least_length`` code points that
    occur ``least_count`` times or more take part.  Two are near if they differ by one
    inserted, deleted or replaced code point.

    Columns: word; form, its most frequent near word (ties: the first in
    code-point order) if that occurs at least ``ratio`` times as often, else null; root,
    the end of the chain of forms, the word itself if it has none; n, its
    occurrences; n_near, its near words; form_n, occurrences of the form.  An
    empty table gives none.  ``ratio`` must be 2 or more.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = staged(counts.where(F.col("n") >= least_count), "word-counts")
    dealt = _members(counts).repartition("rest").sortWithinPartitions("short", "rest")
    near = dealt.mapInArrow(_near, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    known = -F.col("best.n") >= ratio * F.col("n")
    forms = counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("best.form")).alias("form"),
        F.when(known, -F.col("best.n")).alias("form_n"),
    )
    forms = staged(forms, "spelling-forms")
    discard(counts)
    # Counts grow by the ratio along a chain, which bounds its length.
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = _roots(forms.where("form is not null"), math.ceil(math.log2(1 + math.log(most, ratio))))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
