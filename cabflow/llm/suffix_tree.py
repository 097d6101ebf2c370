"""Language model scores from a probabilistic suffix tree.

Words are spelt byte by byte with a blank behind each; an end closes the text.
The tree keeps a context of up to ``DEPTH`` bytes only if what follows it
differs enough from what follows the context one byte shorter.  Its next-byte
distributions are smoothed with those of the shorter context.  A byte is
scored after the longest kept context that ends before it.

Contexts of up to two bytes fit in memory.  Those above grow with the corpus
and stay in a table: what ends in the same three bytes is a branch of the
tree, and tasks settle one branch after another.  The probabilities of
frequent grams are sent to every task; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import discard, schema_with, staged, unused, with_columns
from cabflow.llm.words import LOWER, Texts, hashes, texts

DEPTH = 5
END, BLANK = 0, 32
#: Nats a context must save over the shorter one, for all places it occurs in together.
LEAST_GAIN = 12.0
#: Weight of the shorter context's distribution, as observations for each different byte that follows the longer one.
SMOOTHING = 2.0
#: Grams that a task holds before it adds up equal ones; it passes them on if more than half of them differ.
GRAMS_AT_ONCE = 1 << 22
#: Rows of a batch that a task passes on.
BATCH_ROWS = 1 << 17
#: Grams whose branches a task settles together; a larger branch is settled by itself.
BRANCH_GRAMS = 1 << 20
#: Grams whose probabilities are sent to every task, at most.
FREQUENT_GRAMS = 1 << 20


def _spelt(some: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words with one blank behind each and an end for each text; also where each text starts."""
    starts, ends, before = some.words()
    lengths = ends - starts + 1
    shift = np.concatenate([[0], np.cumsum(lengths)])
    out = np.full(int(shift[-1]) + len(some), BLANK, np.uint8)
    text = np.repeat(np.arange(len(some)), np.diff(before))
    inside = np.zeros(len(some.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    here = np.cumsum(inside[:-1]) > 0
    word = np.repeat(np.arange(len(starts)), lengths - 1)
    place = np.flatnonzero(here) - starts[word] + shift[word] + text[word]
    out[place] = LOWER[some.data[here]]
    stops = shift[before[1:]] + np.arange(len(some))
    out[stops] = END
    # A zero byte inside a word is not the end of a text.
    zero = place[out[place] == END]
    out[zero] = 1
    return out, np.concatenate([[0], stops + 1])


def _grams(symbols: np.ndarray) -> np.ndarray:
    """Each symbol with those before it, as an integer; what lies before an end counts as more ends."""
    out = symbols.astype(np.uint64)
    open_ = np.ones(len(symbols), bool)
    for back in range(1, DEPTH + 1):
        before = np.concatenate([np.zeros(min(back, len(symbols)), np.uint8), symbols[:-back]])
        open_ &= before != END
        out |= np.where(open_, before, END).astype(np.uint64) << np.uint64(8 * back)
    return out


def _added(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different gram once, with the sum of its counts."""
    keys, times = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.add.reduceat(times, new)


def _batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    for first in range(0, len(whole), BATCH_ROWS):
        yield whole.slice(first, BATCH_ROWS)


def _counted(documents: DataFrame, size: int) -> DataFrame:
    """How often each gram of ``size`` bytes occurs in texts to learn from (text, learnt), by task; 0 for those of other texts."""
    mask = np.uint64((1 << 8 * size) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = [], []
        for batch in batches:
            learnt = np.asarray(batch.column("learnt"))
            for some in texts(batch.column("text")):
                symbols, starts = _spelt(some)
                known = np.repeat(learnt[some.first : some.first + len(some)], np.diff(starts))
                every = _grams(symbols) & mask
                for part, times in ((every[known], 1), (every[~known], 0)):
                    keys, n = np.unique(part, return_counts=True)
                    grams.append(keys)
                    counts.append(n * times)
                if sum(map(len, grams)) > GRAMS_AT_ONCE:
                    keys, n = _added(grams, counts)
                    grams, counts = [keys], [n]
                    if len(keys) > GRAMS_AT_ONCE // 2:
                        yield from _batches(gram=keys.view(np.int64), n=n)
                        grams, counts = [], []
        if sum(map(len, grams)):
            keys, n = _added(grams, counts)
            yield from _batches(gram=keys.view(np.int64), n=n)

    return documents.select("text", "learnt").mapInArrow(count, "gram long, n long")


def _longer(base: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Distributions after contexts with these counts, or ``base``, those after the shorter ones, where they differ too little."""
    total = counts.sum(axis=1, keepdims=True)
    weight = np.maximum(1, (counts > 0).sum(axis=1, keepdims=True)) * SMOOTHING
    own = (counts + weight * base) / (total + weight)
    return np.where((counts * np.log(own / base)).sum(axis=1, keepdims=True) >= LEAST_GAIN, own, base)


def short_contexts(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The tree down to contexts of two bytes: log10 probabilities of each byte after them, and the row of each two bytes.

    Only the counts of three bytes in a row reach the driver, whose number the
    alphabet limits.  Without texts, all bytes are equally likely.
    """
    threes = _counted(documents.select("text", F.lit(True).alias("learnt")), 3).groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    three, n = (np.asarray(threes[c]).astype(np.int64) for c in ("gram", "n"))
    every = np.bincount(three & 0xFF, n, 256) + 1
    one = _longer(np.tile(every / every.sum(), (256, 1)), np.bincount(three & 0xFFFF, n, 1 << 16).reshape(256, 256))
    pairs, pair = np.unique(three >> 8, return_inverse=True)
    two = _longer(one[pairs & 0xFF], np.bincount(pair << 8 | three & 0xFF, n, len(pairs) << 8).reshape(-1, 256))
    state = np.arange(1 << 16) & 0xFF
    state[pairs] = 256 + np.arange(len(pairs))
    return np.log10(np.concatenate([one, two])).astype(np.float32), state


def _branch_costs(grams: np.ndarray, n: np.ndarray, cost: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each gram after those before it; the grams are those of whole branches."""
    for depth in range(3, DEPTH + 1):
        # Shifts drop the bytes before the context, also where the gram fills the integer.
        spare = np.uint64(64 - 8 * (depth + 1))
        keys, place = np.unique(grams.view(np.uint64) << spare >> spare, return_inverse=True)
        if depth == 3:
            base = 10.0 ** cost[state[(keys >> np.uint64(8) & np.uint64(0xFFFF)).astype(int)], (keys & np.uint64(0xFF)).astype(int)].astype(float)
        else:
            base = chance[np.searchsorted(shorter, keys & np.uint64((1 << 8 * depth) - 1))]
        counts = np.bincount(place, n, len(keys))
        context = keys >> np.uint64(8)
        new = np.concatenate([[True], context[1:] != context[:-1]])
        first, own = np.flatnonzero(new), np.cumsum(new) - 1
        weight = (np.maximum(1, np.add.reduceat((counts > 0).astype(int), first)) * SMOOTHING)[own]
        after = (counts + weight * base) / (np.add.reduceat(counts, first)[own] + weight)
        kept = np.add.reduceat(counts * np.log(after / base), first) >= LEAST_GAIN
        shorter, chance = keys, np.where(kept[own], after, base)
    return np.log10(chance[place])


def _gram_costs(documents: DataFrame, short: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Count of every gram of ``documents`` (text, learnt) and the log10 probability of its last byte.

    Grams are shuffled once, by branch, so they are added up and settled in
    the same task, which holds a few branches at a time.
    """
    shared = documents.sparkSession.sparkContext.broadcast(short)

    def settled(waiting: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
        """All whole branches with their costs, and what has come of the last one."""
        some = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        branch = np.asarray(some.column("branch"))
        whole = int(np.searchsorted(branch, branch[-1]))
        return some.slice(0, whole), [some.slice(whole)]

    def out(some: pa.RecordBatch) -> pa.RecordBatch:
        costs = _branch_costs(np.asarray(some.column("gram")), np.asarray(some.column("n")), *shared.value)
        return pa.RecordBatch.from_arrays([some.column("gram"), some.column("n"), pa.array(costs.astype(np.float32))], ["gram", "n", "cost"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, limit = [], 0, BRANCH_GRAMS
        for batch in batches:
            if not len(batch):
                continue
            waiting.append(batch)
            size += len(batch)
            if size >= limit:
                whole, waiting = settled(waiting)
                size = len(waiting[0])
                limit = max(BRANCH_GRAMS, 2 * size)
                if len(whole):
                    yield out(whole)
        if size:
            yield out(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])

    branch = F.shiftrightunsigned("gram", 8).bitwiseAND(0xFFFFFF).alias("branch")
    placed = _counted(documents, DEPTH + 1).select(branch, "gram", "n").repartition("branch")
    return placed.groupBy("branch", "gram").agg(F.sum("n").alias("n")).sortWithinPartitions("branch").mapInArrow(settle, "gram long, n long, cost float")


def _frequent_costs(costs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams, sorted, with their costs."""
    size = F.floor(8 * F.log2("n"))
    least, total = None, 0
    for r in sorted(costs.where("n > 0").groupBy(size.alias("size")).count().collect(), reverse=True):
        total += r["count"]
        if total > FREQUENT_GRAMS:
            break
        least = r["size"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0)
    table = costs.where((F.col("n") > 0) & (size >= least)).select("gram", "cost").toArrow()
    order = np.argsort(np.asarray(table["gram"]))
    return np.asarray(table["gram"])[order], np.asarray(table["cost"])[order].astype(float)


class _Finder:
    """Places of integers in a sorted array, most of them by one look into a table of hashes."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.bits = keys, max(1, (4 * len(keys)).bit_length())
        self.slots = np.zeros(1 << self.bits, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, x: np.ndarray) -> np.ndarray:
        return (x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each integer, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(x), np.int64), np.zeros(len(x), bool)
        at = self.slots[self._slot(x)]
        hit = self.keys[at] == x
        left = np.flatnonzero(~hit)
        at[left] = np.minimum(np.searchsorted(self.keys, x[left]), len(self.keys) - 1)
        hit[left] = self.keys[at[left]] == x[left]
        return at, hit


def score_texts(documents: DataFrame, learnt: Column) -> DataFrame:
    """Add ``score``, the log10 probability of each whole text, its end included.

    The tree is learnt from the texts of ``documents`` for which ``learnt``
    holds; to score others by a given corpus, union the two.  A null text
    counts as an empty one, and repeated rows count each time.  If nothing is
    learnt, all bytes are equally likely.  The columns of :func:`score_words`
    come along as a base, so that texts are read once and never shuffled.
    Other columns stay, the text does not; a column ``score`` is replaced.
    """
    place, rare_grams, rest_cost = (unused(documents, n) for n in ("_place", "_grams", "_rest"))
    texts_ = documents.select("text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    costs = staged(_gram_costs(texts_, short_contexts(texts_.where("learnt"))), "grams")
    shared = documents.sparkSession.sparkContext.broadcast(_frequent_costs(costs))
    training = documents.where(learnt)
    documents = documents.drop("score").withColumn(place, F.monotonically_increasing_id())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known = shared.value
        find, known = _Finder(keys), np.append(known, 0.0)
        for batch in batches:
            scores, rare, sizes = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for some in texts(batch.column("text")):
                symbols, starts = _spelt(some)
                grams = _grams(symbols).view(np.int64)
                at, hit = find(grams)
                scores.append(np.add.reduceat(np.where(hit, known[at], 0.0), starts[:-1]))
                rare.append(grams[~hit])
                sizes.append(np.add.reduceat((~hit).astype(np.int64), starts[:-1]))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(rare)))
            yield with_columns(batch, **{"score": pa.array(np.concatenate(scores)), rare_grams: lists})

    known_part = documents.mapInArrow(score, schema_with(documents, **{"score": "double", rare_grams: "array<long>"}))
    scored = staged(score_words(known_part, training), "scored-texts")
    rare = scored.select(F.col(place).alias("place"), F.explode(rare_grams).alias("gram"))
    rest = staged(rare.join(costs.select("gram", "cost"), "gram").groupBy("place").agg(F.sum("cost").alias(rest_cost)), "rare-grams")
    discard(costs)
    whole = scored.drop(rare_grams).join(rest.withColumnRenamed("place", place), place, "left")
    return whole.withColumn("score", F.col("score") + F.coalesce(rest_cost, F.lit(0.0))).drop(place, rest_cost)


#: Words whose counts are sent to every task: the most frequent ones.  All others are joined.
FREQUENT = 1 << 18
END_WORD = -1


def _word_hashes(some: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, before = some.words()
    return (hashes(some.sums(lower=True), starts, ends) >> np.uint64(1)).view(np.int64), before


def _word_counts(documents: DataFrame) -> DataFrame:
    """Count of each word's hash and of the ends (``END_WORD``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, ends = [], 0, 0
        for batch in batches:
            ends += len(batch)
            for some in texts(batch.column("text")):
                waiting.append(_word_hashes(some)[0])
                size += len(waiting[-1])
            if size > GRAMS_AT_ONCE:
                yield from out(waiting)
                waiting, size = [], 0
        waiting.append(np.full(ends, END_WORD, np.int64))
        yield from out(waiting)

    def out(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words, n = np.unique(np.concatenate(waiting), return_counts=True)
        return _batches(word=words, n=n)

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_words(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score texts by single words with add-one smoothing, the base to compare a model with.

    Words are lower-cased (A-Z); an end follows the last and counts as one.
    Adds n_tokens, n_known (tokens that occur in ``training``), train_tokens
    and base_score, the sum of log10((count + 1) / (tokens + different tokens
    + 1)).  Counts cover all of ``training``.  ``documents`` needs a text; its
    other columns stay, the text does not.
    """
    counts = staged(_word_counts(training), "words")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    order = np.argsort(np.asarray(common["word"]))
    table = np.asarray(common["word"])[order], np.asarray(common["n"])[order]
    shared = documents.sparkSession.sparkContext.broadcast(table)
    base = np.log10(total + different + 1.0)
    documents = documents.drop("n_tokens", "n_known", "train_tokens", "base_score").withColumn("_row", F.monotonically_increasing_id())
    left = documents.drop("text")
    names = left.columns

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = shared.value
        end = n[words == END_WORD]
        for batch in batches:
            tokens, known, scores, rare, edges = [], [], [], [], [np.zeros(1, np.int64)]
            for some in texts(batch.column("text")):
                found, before = _word_hashes(some)
                at = np.minimum(np.searchsorted(words, found), max(0, len(words) - 1))
                hit = words[at] == found if len(words) else np.zeros(len(found), bool)
                gain = np.zeros(len(found) + 1)
                gain[:-1][hit] = np.log10(n[at[hit]] + 1.0)
                sums = np.concatenate([[0], np.cumsum(gain)])
                tokens.append(np.diff(before) + 1)
                hits = np.concatenate([[0], np.cumsum(hit)])
                known.append(np.diff(hits[before]) + len(end))
                scores.append(np.diff(sums[before]) + (np.log10(end[0] + 1.0) if len(end) else 0) - tokens[-1] * base)
                rare.append(found[~hit])
                edges.append(edges[-1][-1] + np.cumsum(np.diff((before - hits[before]))))
            whole = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(edges).astype(np.int32)), pa.array(whole(rare, np.int64)))
            yield with_columns(
                batch.select(names), n_tokens=pa.array(whole(tokens, np.int64)), n_known=pa.array(whole(known, np.int64)), base_score=pa.array(whole(scores, float)), _rare=lists
            )

    scored = staged(documents.mapInArrow(look_up, schema_with(left, n_tokens="long", n_known="long", base_score="double", _rare="array<long>")), "scored")
    rest = (
        scored.select("_row", F.explode("_rare").alias("word"))
        .join(counts, "word")
        .groupBy("_row")
        .agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("_gain"))
    )
    return (
        scored.drop("_rare")
        .join(rest, "_row", "left")
        .withColumn("n_known", F.col("n_known") + F.coalesce("_known", F.lit(0)))
        .withColumn("base_score", F.col("base_score") + F.coalesce("_gain", F.lit(0.0)))
        .withColumn("train_tokens", F.lit(total).cast("long"))
        .drop("_row", "_known", "_gain")
    )
