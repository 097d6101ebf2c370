"""Per-trip calendar, duration and fare-rate columns.

Each function adds columns to a canonical trip frame and keeps every row.
All are narrow projections that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.numeric import safe_ratio
from cabflow.functions.time import calendar_date, duration_seconds
from cabflow.schema import DROPOFF, PICKUP


def with_time_parts(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Add year, month, day and hour of ``ts`` (NULL when it is NULL)."""
    c = F.col(ts)
    return df.withColumns(
        {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c), "hour": F.hour(c)}
    )


def with_pickup_calendar(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Add pickup_year, pickup_month, pickup_day, pickup_day_of_week (Sunday 1) and pickup_hour."""
    c = F.col(ts)
    return df.withColumns(
        {
            "pickup_year": F.year(c),
            "pickup_month": F.month(c),
            "pickup_day": F.dayofmonth(c),
            "pickup_day_of_week": F.dayofweek(c),
            "pickup_hour": F.hour(c),
        }
    )


def with_pickup_date(df: DataFrame, ts: str = PICKUP, name: str = "pickup_date") -> DataFrame:
    """Add the calendar date of ``ts``."""
    return df.withColumn(name, calendar_date(F.col(ts)))


def with_duration_seconds(df: DataFrame, start: str = PICKUP, end: str = DROPOFF) -> DataFrame:
    """Add ride_duration_seconds: end minus start, both cut to whole seconds."""
    return df.withColumn("ride_duration_seconds", duration_seconds(F.col(start), F.col(end)))


def with_duration_minutes(df: DataFrame) -> DataFrame:
    """Add ride_duration_minutes (seconds / 60 with its fraction); adds seconds if absent."""
    if "ride_duration_seconds" not in df.columns:
        df = with_duration_seconds(df)
    return df.withColumn("ride_duration_minutes", F.col("ride_duration_seconds") / F.lit(60.0))


def with_fare_per_minute(df: DataFrame) -> DataFrame:
    """Add fare_per_minute, NULL for a zero or missing duration; adds minutes if absent."""
    if "ride_duration_minutes" not in df.columns:
        df = with_duration_minutes(df)
    return df.withColumn(
        "fare_per_minute", safe_ratio(F.col("fare_amount"), F.col("ride_duration_minutes"))
    )


def with_fare_per_distance(df: DataFrame) -> DataFrame:
    """Add fare_per_distance, NULL for a zero or missing distance."""
    return df.withColumn(
        "fare_per_distance", safe_ratio(F.col("fare_amount"), F.col("trip_distance"))
    )


def with_trip_features(df: DataFrame) -> DataFrame:
    """Every per-trip feature in one projection: calendar, date, duration and fare rates."""
    out = with_pickup_date(with_pickup_calendar(df))
    out = with_fare_per_minute(with_duration_minutes(with_duration_seconds(out)))
    return with_fare_per_distance(out)
