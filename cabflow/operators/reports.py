"""Aggregate reports over all landed files.

Each report is a hash aggregation with a partial (map-side) step, so a hot
key such as the busiest pickup zone costs one row per task in the shuffle.
Shares of a whole use a scalar subquery for the total instead of a window
over all rows.  Zone lookups are joined only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.numeric import safe_ratio
from cabflow.functions.time import calendar_date, duration_seconds, month_start
from cabflow.operators.attach import sized_for_join
from cabflow.schema import DROPOFF, PICKUP

def _rows() -> Column:
    return F.count(F.lit(1))


def _total_rows(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery."""
    return df.select(F.count(F.lit(1)).cast("double")).scalar()


def _with_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    lookup = sized_for_join(
        zones.select(F.col("LocationID").alias("_loc"), F.col("Borough")).where("LocationID IS NOT NULL")
    )
    return trips.join(lookup, trips["PULocationID"] == lookup["_loc"], "left").drop("_loc")


def borough_daily_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and distance per pickup borough and pickup date."""
    return (
        _with_pickup_borough(trips, zones)
        .withColumn("pickup_date", calendar_date(F.col(PICKUP)))
        .groupBy("Borough", "pickup_date")
        .agg(_rows().alias("trips"), F.sum("total_amount").alias("revenue"),
             F.sum("trip_distance").alias("distance"))
    )


def od_zone_flows(trips: DataFrame) -> DataFrame:
    """Trips, fares and distance per pickup and dropoff zone pair."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        _rows().alias("trips"), F.sum("fare_amount").alias("fare"), F.sum("trip_distance").alias("distance")
    )


def vendor_daily_revenue(trips: DataFrame) -> DataFrame:
    """Trips, revenue and tips per vendor and pickup date."""
    return (
        trips.withColumn("pickup_date", calendar_date(F.col(PICKUP)))
        .groupBy("VendorID", "pickup_date")
        .agg(_rows().alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"))
    )


def payment_type_summary(trips: DataFrame) -> DataFrame:
    """Trips, fares and tips per payment type; tip_share = tips / fare."""
    return (
        trips.groupBy("payment_type")
        .agg(_rows().alias("trips"), F.sum("fare_amount").alias("fare"), F.sum("tip_amount").alias("tips"))
        .withColumn("tip_share", safe_ratio(F.col("tips"), F.col("fare")))
    )


def tip_rate_by_hour(trips: DataFrame) -> DataFrame:
    """Mean tip / fare of card-paid trips with a positive fare, per pickup hour."""
    return (
        trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
                    & F.col("tip_amount").isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy(F.hour(PICKUP).alias("pickup_hour"))
        .agg(_rows().alias("trips"), F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_ratio"))
    )


def airport_trip_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips, revenue and airport fees to and from each airport zone.

    A trip counts once per end that is an airport, so it can count twice.
    """
    airports = sized_for_join(
        zones.where(F.col("service_zone") == "Airport").select(F.col("LocationID").alias("_airport")).distinct()
    )
    ends = F.explode(
        F.array(
            F.struct(F.col("PULocationID").alias("LocationID"), F.lit("pickup").alias("direction")),
            F.struct(F.col("DOLocationID").alias("LocationID"), F.lit("dropoff").alias("direction")),
        )
    )
    rows = trips.select(
        ends.alias("e"), month_start(F.col(PICKUP)).alias("month"), "total_amount", "airport_fee"
    ).select("e.LocationID", "e.direction", "month", "total_amount", "airport_fee")
    rows = rows.join(airports, rows["LocationID"] == airports["_airport"], "left_semi")
    return rows.groupBy("LocationID", "direction", "month").agg(
        _rows().alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("airport_fee").alias("airport_fees")
    )


def rate_code_summary(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and share of all trips per rate code."""
    return (
        trips.groupBy("RatecodeID")
        .agg(_rows().alias("trips"), F.avg("fare_amount").alias("avg_fare"))
        .withColumn("share", F.col("trips") / _total_rows(trips))
    )


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Trips, revenue, distance and mean passengers per pickup month."""
    return trips.groupBy(month_start(F.col(PICKUP)).alias("month")).agg(
        _rows().alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance"), F.avg("passenger_count").alias("avg_passengers"),
    )


def hourly_weekday_profile(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup day of week (Sunday 1) and hour."""
    return trips.groupBy(
        F.dayofweek(PICKUP).alias("pickup_day_of_week"), F.hour(PICKUP).alias("pickup_hour")
    ).agg(_rows().alias("trips"), F.sum("total_amount").alias("revenue"))


def vendor_share_by_zone(trips: DataFrame) -> DataFrame:
    """Each vendor's share of a pickup zone's trips.

    The window runs over the already aggregated (zone, vendor) rows, a few
    per zone, never over trips.
    """
    per = trips.groupBy("PULocationID", "VendorID").agg(_rows().alias("trips"))
    zone_total = F.sum("trips").over(Window.partitionBy("PULocationID"))
    return per.withColumn("share", F.col("trips") / zone_total)


def trip_distance_histogram(trips: DataFrame, top: int = 20) -> DataFrame:
    """Trips per one-mile distance bucket: -1 negative, ``top`` and above, NULL missing."""
    d = F.col("trip_distance")
    bucket = (
        F.when(d.isNull(), F.lit(None))
        .when(d < 0, F.lit(-1))
        .when(d >= top, F.lit(top))
        .otherwise(F.floor(d))
        .cast("int")
    )
    return (
        trips.groupBy(bucket.alias("bucket"))
        .agg(_rows().alias("trips"))
        .withColumn("share", F.col("trips") / _total_rows(trips))
    )


def hourly_speed_profile(trips: DataFrame, max_seconds: int = 6 * 3600, max_miles: float = 100.0) -> DataFrame:
    """Average traffic speed per pickup hour: total distance over total ride time.

    Only plausible trips count: positive distance below ``max_miles`` and a
    positive wall-clock duration up to ``max_seconds``.  Weighting by time
    (sum of miles over sum of hours) keeps a few very short trips from
    dominating the average.
    """
    secs = duration_seconds(F.col(PICKUP), F.col(DROPOFF))
    rows = trips.select(F.hour(PICKUP).alias("pickup_hour"), F.col("trip_distance"), secs.alias("_secs")).where(
        (F.col("trip_distance") > 0) & (F.col("trip_distance") < max_miles)
        & (F.col("_secs") > 0) & (F.col("_secs") <= max_seconds)
    )
    return rows.groupBy("pickup_hour").agg(
        _rows().alias("trips"),
        F.sum("trip_distance").alias("distance"),
        (F.sum("_secs") / F.lit(3600.0)).alias("hours"),
        (F.sum("trip_distance") / (F.sum("_secs") / F.lit(3600.0))).alias("avg_speed_mph"),
    )
