"""Zone flow graph: PageRank and connected regions as iterative DataFrame jobs.

The graph is built from trips by aggregation (one edge per zone pair), so
its size is bounded by the zone pairs, not the trips.  Iterations are plain
joins and aggregations over that edge table; lineage is cut by pinning the
state in the shared checkpoint folder, and only scalars (a convergence
measure) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.attach import fits_broadcast, pin


def zone_pairs(trips: DataFrame) -> DataFrame:
    """Trips of every pickup and dropoff zone, NULLs included: src, dst, w.  Counted once, it gives edges, nodes and totals."""
    return pin(
        trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def flow_edges(pairs: DataFrame) -> DataFrame:
    """Directed edges src -> dst weighted by trip rows (self-loops kept)."""
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def flow_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull()).distinct()


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(rows, df.schema, df.sparkSession) else df


def pagerank(
    trips: DataFrame, damping: float = 0.85, tol: float = 1e-10, block: int = 10
) -> DataFrame:
    """Weighted PageRank over zone flows: LocationID, rank (ranks sum to 1).

    Each node passes ``damping`` of its rank along out-edges in proportion to
    weight; nodes without out-edges spread theirs evenly; every node gets
    ``(1 - damping) / n``.  Because dangling mass and teleport are both
    uniform, the ranks equal the normalised solution of
    ``y = damping * P^T y + (1 - damping) / n``, which needs no global sum per
    step.  Iterates until the total absolute change of one step of the
    normalised ranks is below ``tol``, checking every ``block`` steps.
    """
    pairs = zone_pairs(trips)
    nodes = pin(flow_nodes(pairs))
    n = nodes.count()
    edges = flow_edges(pairs)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    probs = pin(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    probs = _maybe_broadcast(probs, probs.count())
    nodes_b = _maybe_broadcast(nodes, n)
    base = (1.0 - damping) / max(n, 1)

    def step(y: DataFrame) -> DataFrame:
        contrib = (
            y.join(probs, y["id"] == probs["src"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("y") * F.col("p")).alias("c"))
        )
        return nodes_b.join(contrib, "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("y")
        )

    def total(y: DataFrame) -> float:
        return y.agg(F.sum("y")).first()[0]

    y = pin(nodes.select("id", F.lit(1.0 / max(n, 1)).alias("y")))
    while n:
        cur = y
        for _ in range(block - 1):
            cur = step(cur)
        prev = pin(cur)
        y = pin(step(prev))
        s_prev, s_cur = total(prev), total(y)
        change = (
            y.join(prev.withColumnRenamed("y", "old"), "id")
            .select(F.sum(F.abs(F.col("y") / s_cur - F.col("old") / s_prev)))
            .first()[0]
        )
        if change is not None and change < tol:
            break
    norm = total(y)
    return y.select(F.col("id").alias("LocationID"), (F.col("y") / F.lit(norm)).alias("rank"))


def flow_components(trips: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Connected regions of zones linked by substantial two-way flow.

    Zones u != v are linked when trips u->v plus v->u reach ``min_share`` of
    all trip rows.  Labels propagate the smallest id along links until no
    label changes.  Output: LocationID, component (smallest id in it), size.
    """
    pairs = zone_pairs(trips)
    total = pairs.select(F.sum("w")).scalar()
    und = (
        flow_edges(pairs)
        .where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.sum("w").alias("w"))
        .where(F.col("w") >= F.lit(min_share) * total)
    )
    links = pin(und.select("a", "b").unionByName(und.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = _maybe_broadcast(links, links.count())
    labels = pin(flow_nodes(pairs).select("id", F.col("id").alias("label")))
    while True:
        offers = (
            labels.join(links, labels["id"] == links["a"])
            .groupBy(F.col("b").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        new = pin(
            labels.join(offers, "id", "left").select("id", F.least("label", F.coalesce("offer", "label")).alias("label"))
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("LocationID"), F.col("label").alias("component"), "size"
    )
