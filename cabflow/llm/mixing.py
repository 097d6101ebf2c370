"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  Token counts are summed by source and hash
range; the range in which a source's budget ends is split again, and only that
one, until it holds a single hash value.  The mix is then a plain filter on
the hash: nothing is sorted, and a larger budget keeps all that a smaller takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.staging import staged

HASH_BITS = 63
RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Share ``budget`` by weight; no share passes ``most`` times its size, the excess is shared again."""
    out, rest, open_ = [0.0] * len(sizes), float(budget), {i for i, n in enumerate(sizes) if n > 0}
    while open_ and rest > 0:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        rest -= sum(out[i] for i in full)
        open_ -= full
    return out


def _thresholds(sized: DataFrame, budgets: dict[int, float]) -> dict[int, int]:
    """For each source the hash below which its documents hold about the budgeted tokens."""
    found = {s: 0 for s, b in budgets.items() if b <= 0}
    state = {s: (0, 0.0) for s in budgets if s not in found}
    shift = HASH_BITS
    while state and shift > 0:
        step = min(RANGE_BITS, shift)
        shift -= step
        at = sized.sparkSession.createDataFrame(
            [(s, prefix, budgets[s] - taken) for s, (prefix, taken) in state.items()], "rank int, prefix long, room double"
        )
        ranges = (
            sized.join(F.broadcast(at), "rank")
            .where(F.shiftright("position", shift + step) == F.col("prefix"))
            .groupBy("rank", "room", F.shiftright("position", shift).alias("range"))
            .agg(F.sum("size").alias("size"), F.min("position").alias("low"), F.max("position").alias("high"))
        )
        running = F.sum("size").over(Window.partitionBy("rank").orderBy("range"))
        ends = (
            ranges.withColumn("until", running)
            .where(F.col("until") > F.col("room"))
            .groupBy("rank")
            .agg(F.min_by(F.struct("range", "size", "low", "high", "until", "room"), "range").alias("x"))
            .select("rank", "x.*")
            .collect()
        )
        left = set(state) - {r["rank"] for r in ends}
        found |= {s: (state[s][0] + 1) << (shift + step) for s in left}
        for r in ends:
            before = r["until"] - r["size"]
            if r["low"] == r["high"]:
                closer = r["until"] - r["room"] < r["room"] - before
                found[r["rank"]] = r["low"] + int(closer)
                del state[r["rank"]]
            else:
                state[r["rank"]] = (r["range"], state[r["rank"]][1] + before)
        for s in left:
            del state[s]
    return found


def position() -> Column:
    """Hash of a document, by which the mix takes it."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def _planned(documents: DataFrame, weights: Sequence[float], budget: float, most: float) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents; for each source its size, target, whole rounds and the hash at which the rest ends."""
    spark = documents.sparkSession
    sized = staged(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), position().alias("position")), "sizes"
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], budget * sum(sizes), most)
    rounds = [int(t // n) if n else 0 for t, n in zip(wanted, sizes, strict=True)]
    ranks = spark.createDataFrame([(i, r["source"]) for i, r in enumerate(totals)], "rank int, name string")
    ranked = sized.join(F.broadcast(ranks), F.col("source").eqNullSafe(F.col("name")))
    ends = _thresholds(ranked, {i: t - k * n for i, (t, k, n) in enumerate(zip(wanted, rounds, sizes, strict=True))})
    plan = [(r["source"], sizes[i], wanted[i], rounds[i], ends[i]) for i, r in enumerate(totals)]
    return sized, spark.createDataFrame(plan, "name string, source_size long, target double, rounds int, ends long")


def _copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.col("rounds") + (F.col("position") < F.col("ends")).cast("int")
    return documents.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", copies)


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.0, most: float = 3.0
) -> DataFrame:
    """Take documents so that each source's words meet its share of the mix.

    ``documents``: doc_id, text, source.  Sources in code point order, null
    last, weigh ``weights`` in turn and share ``budget`` times all words;
    a target ends at ``most`` times its source's words and the excess goes to
    the others.  Returns doc_id, source, position (the document's hash), size,
    source_size, target and copies, the number of times the mix takes the
    document.  Whole rounds of a source come first; the hash decides the rest,
    so reruns agree and equal rows are taken alike.

    A null or empty text has size 0; it is kept as often as its hash says.  An
    empty table gives an empty result.  One row for each source reaches the
    driver, never a document.
    """
    sized, plan = _planned(documents, weights, budget, most)
    return _copies(sized, plan).select("doc_id", "source", "position", "size", "source_size", "target", "copies")


def mixed_documents(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.0, most: float = 3.0
) -> DataFrame:
    """The documents of the mix of ``mix_sources`` with all their columns, each as often as it is taken."""
    _, plan = _planned(documents, weights, budget, most)
    names = documents.columns
    placed = _copies(documents.select(F.struct(*names).alias("row"), "source", position().alias("position")), plan)
    repeated = placed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("row.*")
