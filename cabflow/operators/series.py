"""Rankings, dense time series, rolling and period-over-period windows.

Windows always run over aggregated rows (one per zone and hour, vendor and
day, ...), never over raw trips, so a window partition is bounded by the
number of periods and not by the number of trips of a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.time import calendar_date, duration_seconds, hour_start, month_start, ntz_literal, week_start
from cabflow.operators.attach import sized_for_join
from cabflow.operators.rides import distinct_rides
from cabflow.schema import DROPOFF, PICKUP

def _rows() -> Column:
    return F.count(F.lit(1))


def top_zones_per_borough(trips: DataFrame, zones: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` pickup zones with most revenue per borough (ties by LocationID).

    Zones with only NULL totals rank last.  Only zones with at least one trip
    take part.
    """
    revenue = trips.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(
        F.sum("total_amount").alias("revenue")
    )
    lookup = zones.select("LocationID", "Borough", "Zone")
    ranked = lookup.join(revenue, lookup["LocationID"] == revenue["PULocationID"], "inner")
    w = Window.partitionBy("Borough").orderBy(F.col("revenue").desc_nulls_last(), F.col("LocationID").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("Borough", "rank", "LocationID", "Zone", "revenue")
    )


def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone, the clock hour with most pickups (earliest on ties) and its count."""
    per_hour = (
        trips.where(F.col("PULocationID").isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", hour_start(F.col(PICKUP)).alias("hour_start"))
        .agg(_rows().alias("trips"))
    )
    w = Window.partitionBy("PULocationID").orderBy(F.col("trips").desc(), F.col("hour_start").asc())
    return (
        per_hour.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("PULocationID", "hour_start", "trips")
    )


def zone_hour_series(
    trips: DataFrame, zones: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Dense hourly pickup counts per lookup zone for hours in [start, end], zeros filled.

    The hour grid is generated per zone with ``sequence`` (no cross join);
    counts are aggregated first and joined onto the grid.  The range filters the
    stored pickup time, so files without such trips can be skipped.
    """
    lo = ntz_literal(start)
    hi = ntz_literal(end)
    grid = zones.select(
        "LocationID", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    counts = (
        trips.where(F.col("PULocationID").isNotNull())
        .where((F.col(PICKUP) >= lo) & (F.col(PICKUP) < ntz_literal(end + dt.timedelta(hours=1))))
        .groupBy(F.col("PULocationID").alias("LocationID"), hour_start(F.col(PICKUP)).alias("hour_start"))
        .agg(_rows().alias("trips"))
    )
    return (
        grid.join(counts, ["LocationID", "hour_start"], "left")
        .select("LocationID", "hour_start", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
    )


def vendor_rolling_revenue(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per vendor with a trailing ``days``-calendar-day total."""
    daily = (
        trips.where(F.col("VendorID").isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy("VendorID", calendar_date(F.col(PICKUP)).alias("pickup_date"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    day_no = F.datediff(F.col("pickup_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("VendorID").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn(f"revenue_{days}d", F.sum("revenue").over(w))


def zone_week_over_week(trips: DataFrame) -> DataFrame:
    """Weekly pickups per zone (weeks start Monday) and the change from the week before."""
    weekly = (
        trips.where(F.col("PULocationID").isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", week_start(F.col(PICKUP)).alias("week_start"))
        .agg(_rows().alias("trips"))
    )
    prev = weekly.select(
        F.col("PULocationID").alias("_zone"),
        F.date_add(F.col("week_start"), 7).alias("_next_week"),
        F.col("trips").alias("prev_trips"),
    )
    joined = weekly.join(
        prev,
        (weekly["PULocationID"] == prev["_zone"]) & (weekly["week_start"] == prev["_next_week"]),
        "left",
    )
    return joined.select(
        "PULocationID", "week_start", "trips",
        F.coalesce("prev_trips", F.lit(0)).cast("bigint").alias("prev_trips"),
    ).withColumn("change", F.col("trips") - F.col("prev_trips"))


def od_travel_time_median(trips: DataFrame) -> DataFrame:
    """Exact median positive ride duration per pickup and dropoff zone pair.

    Durations are first counted per (pair, duration); the median is then an
    exact weighted percentile over that compact histogram.
    """
    secs = duration_seconds(F.col(PICKUP), F.col(DROPOFF))
    hist = (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .select("PULocationID", "DOLocationID", secs.alias("secs"))
        .where(F.col("secs") > 0)
        .groupBy("PULocationID", "DOLocationID", "secs")
        .agg(_rows().alias("n"))
    )
    return hist.groupBy("PULocationID", "DOLocationID").agg(
        F.sum("n").alias("trips"),
        F.percentile(F.col("secs"), F.lit(0.5), F.col("n")).alias("median_seconds"),
    )


def fare_outliers_by_zone(trips: DataFrame, k: float = 5.0) -> DataFrame:
    """Trips whose fare is more than ``k`` median absolute deviations from their zone's median.

    Medians come from a per-zone fare histogram (exact weighted
    percentiles); the per-zone result is size-checked before it is joined back.
    """
    hist = (
        trips.where(F.col("PULocationID").isNotNull() & F.col("fare_amount").isNotNull())
        .groupBy("PULocationID", "fare_amount")
        .agg(_rows().alias("n"))
    )
    med = hist.groupBy("PULocationID").agg(
        F.percentile(F.col("fare_amount"), F.lit(0.5), F.col("n")).alias("zone_median")
    )
    dev = hist.join(med, "PULocationID").withColumn(
        "_dev", F.abs(F.col("fare_amount") - F.col("zone_median"))
    )
    mad = dev.groupBy("PULocationID", "zone_median").agg(
        F.percentile(F.col("_dev"), F.lit(0.5), F.col("n")).alias("mad")
    )
    stats = sized_for_join(mad.where(F.col("mad") > 0))
    flagged = trips.join(stats, "PULocationID", "inner")
    flagged = flagged.where(F.abs(F.col("fare_amount") - F.col("zone_median")) > k * F.col("mad"))
    return flagged.select(*trips.columns, "zone_median", "mad")


def like_for_like_fares(trips: DataFrame) -> DataFrame:
    """Each month's fares against those of the month before on the same routes.

    Columns: month, trips, matched_trips (on routes that also have a trip in
    the month before) and fare_index, 100 times the geometric mean of a matched
    trip's fare over its route's geometric mean fare of the month before.  A
    shift towards longer routes doesn't move the index.  Repeated records count
    once; trips without a positive fare, a zone or a pickup time don't count.

    Trips are grouped once into routes and months; months are compared on that table.
    """
    route = ["PULocationID", "DOLocationID"]
    known = distinct_rides(trips.where((F.col("fare_amount") > 0) & F.col(PICKUP).isNotNull())).dropna(subset=route)
    monthly = known.groupBy(*route, month_start(F.col(PICKUP)).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.ln("fare_amount")).alias("usual")
    )
    order = Window.partitionBy(*route).orderBy("month")
    follows = F.lag("month").over(order) == F.add_months("month", -1)
    change = monthly.withColumn("change", F.when(follows, F.col("usual") - F.lag("usual").over(order)))
    matched = F.coalesce(F.sum(F.when(F.col("change").isNotNull(), F.col("trips"))), F.lit(0))
    return change.groupBy("month").agg(
        F.sum("trips").alias("trips"),
        matched.alias("matched_trips"),
        (100 * F.exp(F.try_divide(F.sum(F.col("change") * F.col("trips")), matched))).alias("fare_index"),
    )
