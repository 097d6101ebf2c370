"""Group summaries of trips, scoped to one landed file by default.

The jobs read one landed file per run, so every total covers one file; with
several files in one frame the ``scope`` keys (``source_file``) keep totals
per file.  NULL keys form their own group, sums skip NULLs and are NULL when
all inputs are NULL, and counts count rows.  Every summary is a hash
aggregate with a partial (map-side) step, so only one row per group and
task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.features import with_time_parts

FILE_SCOPE: tuple[str, ...] = ("source_file",)


def vendor_revenue(df: DataFrame, scope: Sequence[str] = FILE_SCOPE) -> DataFrame:
    """Sum of total_amount per vendor: scope..., VendorID, total_amount_sum."""
    return df.groupBy(*scope, "VendorID").agg(F.sum("total_amount").alias("total_amount_sum"))


def vendor_distance(df: DataFrame, scope: Sequence[str] = FILE_SCOPE) -> DataFrame:
    """Sum of trip_distance per vendor: scope..., VendorID, total_distance_sum."""
    return df.groupBy(*scope, "VendorID").agg(F.sum("trip_distance").alias("total_distance_sum"))


def vendor_zone_distance(df: DataFrame, scope: Sequence[str] = FILE_SCOPE) -> DataFrame:
    """Sum of trip_distance per vendor and pickup zone: ..., total_distance_sum_pu."""
    return df.groupBy(*scope, "VendorID", "PULocationID").agg(
        F.sum("trip_distance").alias("total_distance_sum_pu")
    )


def vendor_summary(
    df: DataFrame, scope: Sequence[str] = FILE_SCOPE, with_trips: bool = True
) -> DataFrame:
    """Both vendor sums in one pass, plus the trip count when ``with_trips``."""
    aggs = [
        F.sum("total_amount").alias("total_amount_sum"),
        F.sum("trip_distance").alias("total_distance_sum"),
    ]
    if with_trips:
        aggs.append(F.count(F.lit(1)).alias("trips"))
    return df.groupBy(*scope, "VendorID").agg(*aggs)


def vendor_summary_tagged(df: DataFrame, scope: Sequence[str] = FILE_SCOPE) -> DataFrame:
    """Vendor sums tagged with a constant integer ``key`` of 1."""
    return vendor_summary(df, scope, with_trips=False).withColumn("key", F.lit(1))


def _timed(df: DataFrame) -> DataFrame:
    return df if "hour" in df.columns else with_time_parts(df)


def zone_hour_count(df: DataFrame, scope: Sequence[str] = FILE_SCOPE) -> DataFrame:
    """Trips per pickup zone and clock hour: scope..., PULocationID, year, month, day, hour, count."""
    return _timed(df).groupBy(*scope, "PULocationID", "year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("count")
    )


def vendor_day_count(df: DataFrame, scope: Sequence[str] = FILE_SCOPE) -> DataFrame:
    """Trips per vendor and pickup day: scope..., VendorID, year, month, day, count."""
    return _timed(df).groupBy(*scope, "VendorID", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("count")
    )
