"""Publish trip data that singles out no passenger."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.time import calendar_date, hour_start, month_start
from cabflow.operators.attach import pin
from cabflow.operators.lookup import with_zone_names
from cabflow.operators.rides import distinct_rides
from cabflow.schema import PICKUP

ZONES = ["PULocationID", "DOLocationID"]
BOROUGHS = ["PU_Borough", "DO_Borough"]
SUMS = ["trips", "fares", "fare_sum", "distances", "distance_sum"]


class Release(NamedTuple):
    """Groups of trips that may be published, and one row with the number of trips that may not."""

    groups: DataFrame
    withheld: DataFrame


def release_trips(trips: DataFrame, zones: DataFrame, least: int = 10) -> Release:
    """Groups of at least ``least`` trips that look alike, as fine as that allows.

    Trips look alike at level 1 if they share both zones and the pickup hour,
    then both boroughs and the hour (2), the date (3) or the month (4).  Those in
    smaller groups go on to the next level, without the trips released before.
    Repeated records count once, so a trip can't hide among its own copies.
    Unknown zones and missing times are values like others.

    Trips are grouped once, by zones and hour; all levels work on that table.
    """
    fine = distinct_rides(trips).groupBy(*ZONES, hour_start(F.col(PICKUP)).alias("pickup_from")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("fare_amount").alias("fares"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("trip_distance").alias("distances"),
        F.sum("trip_distance").alias("distance_sum"),
    )
    rest = pin(with_zone_names(fine, zones, fields=["Borough"]))
    since = F.col("pickup_from")
    released = []
    for level, start in enumerate((None, since, calendar_date(since), month_start(since)), 1):
        if start is not None:
            coarser = rest.groupBy(*BOROUGHS, start.cast("timestamp_ntz").alias("pickup_from")).agg(*[F.sum(c).alias(c) for c in SUMS])
            rest = coarser.select(*[F.lit(None).cast("long").alias(z) for z in ZONES], "*")
        released.append(
            rest.where(F.col("trips") >= least).select(
                F.lit(level).alias("level"),
                *ZONES,
                *BOROUGHS,
                "pickup_from",
                "trips",
                F.try_divide("fare_sum", "fares").alias("avg_fare"),
                F.try_divide("distance_sum", "distances").alias("avg_distance"),
            )
        )
        rest = rest.where(F.col("trips") < least)
    return Release(reduce(DataFrame.union, released), rest.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips")))
