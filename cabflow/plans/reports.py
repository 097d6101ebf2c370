"""Reporting queries over every landed trip of both layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import anonymity, reports, rides, series
from cabflow.sources.tables import read_taxi_zones
from cabflow.sources.trips import load_trip_tables

# The dense hourly series covers the first half of 2024.
SERIES_START = dt.datetime(2024, 1, 1, 0, 0)
SERIES_END = dt.datetime(2024, 6, 30, 23, 0)


def borough_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_daily_summary(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir))


def od_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.od_zone_flows(load_trip_tables(spark, data_dir))


def vendor_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_daily_revenue(load_trip_tables(spark, data_dir))


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_summary(load_trip_tables(spark, data_dir))


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tip_rate_by_hour(load_trip_tables(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_trip_summary(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir))


def rate_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_code_summary(load_trip_tables(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_kpis(load_trip_tables(spark, data_dir))


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_weekday_profile(load_trip_tables(spark, data_dir))


def vendor_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_share_by_zone(load_trip_tables(spark, data_dir))


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_distance_histogram(load_trip_tables(spark, data_dir))


def hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_speed_profile(load_trip_tables(spark, data_dir))


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.top_zones_per_borough(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir))


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.busiest_hour_per_zone(load_trip_tables(spark, data_dir))


def zone_hour_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.zone_hour_series(
        load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir), SERIES_START, SERIES_END
    )


def vendor_rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.vendor_rolling_revenue(load_trip_tables(spark, data_dir), days=7)


def zone_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.zone_week_over_week(load_trip_tables(spark, data_dir))


def od_travel_time_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.od_travel_time_median(load_trip_tables(spark, data_dir))


def fare_outliers_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.fare_outliers_by_zone(load_trip_tables(spark, data_dir))


def ride_pooling_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_pooling_savings(load_trip_tables(spark, data_dir))


def peak_rides_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.peak_rides_per_day(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir))


def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.zone_cab_balance(load_trip_tables(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.dashboard_cube(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir))


def like_for_like_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.like_for_like_fares(load_trip_tables(spark, data_dir))


def anonymous_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return anonymity.release_trips(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir)).groups
