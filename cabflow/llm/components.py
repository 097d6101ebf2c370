"""Groups of linked ids, worked out by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import discard, staged


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b") % (1 << 31)), F.lit(0))).first()
    return row[0], row[1]


def connected(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: ``id``, ``component``.

    ``links`` holds two id columns, ``a`` and ``b``; their order, repeated
    links and links of an id with itself don't matter, and links with a null
    are ignored.  An id without a link to another has no row.

    Every step hangs the larger neighbours of an id, then its smaller ones,
    under the smallest; it ends when a step changes nothing, after a number of
    steps that grows with the logarithm of the longest path.
    """
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        hung = staged(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "hung")
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        below = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        linked = staged(below.union(lowest).distinct(), "links")
        discard(links, least, hung)
        links = linked
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
