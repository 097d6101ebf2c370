"""Approximate statistics that stay bounded in memory at any scale.

Quantiles use Spark's mergeable quantile summaries and distinct counts use
HyperLogLog++; both aggregate map-side, so a hot zone only ever ships a
sketch, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.time import month_start
from cabflow.schema import PICKUP


def zone_fare_quantiles(
    trips: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per pickup zone: exact trip count and approximate fare quantiles.

    With ``accuracy`` 10000 each reported value's rank is within 1/10000 of
    the zone's rows from its target rank, and every value is a fare that
    occurs in the zone.
    """
    names = ["p" + str(round(p * 100)) for p in probabilities]
    q = F.percentile_approx("fare_amount", list(probabilities), accuracy)
    out = (
        trips.where(F.col("PULocationID").isNotNull() & F.col("fare_amount").isNotNull())
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    )
    return out.select("PULocationID", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_dropoffs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct dropoff zones per pickup zone and pickup month."""
    return trips.groupBy("PULocationID", month_start(F.col(PICKUP)).alias("month")).agg(
        F.approx_count_distinct("DOLocationID", rsd).alias("dropoff_zones")
    )


def top_od_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (pickup, dropoff) zone pairs with their counts.

    Pair counts are a partial aggregation (one row per pair and task before
    the shuffle); the top ``k`` is taken per partition and merged, so no
    step holds more than ``k`` rows per task beyond the pair table itself.
    Counts are exact, which meets any error bound for the estimates.
    """
    pairs = (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("trips_estimate"))
    )
    return pairs.orderBy(
        F.col("trips_estimate").desc(), F.col("PULocationID"), F.col("DOLocationID")
    ).limit(k)
