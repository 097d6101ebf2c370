"""Per-trip and per-file queries over both landed trip layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import enrich, features, summaries
from cabflow.operators.lineage import with_lineage
from cabflow.operators.lookup import with_zone_names
from cabflow.operators.normalize import normalize_types
from cabflow.sources.tables import read_table, read_taxi_zones
from cabflow.sources.trips import load_trip_tables

LANDING_BUCKET = "tripyard-landing"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row of both layouts in canonical form."""
    return load_trip_tables(spark, data_dir)


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of both layouts in one canonical schema, one row per landed row."""
    return trips(spark, data_dir)


def normalize_legacy_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy trips with the four drifting columns converted to double in place."""
    return normalize_types(read_table(spark, data_dir, "trip_records_legacy"))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_time_parts(trips(spark, data_dir))


def pickup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_pickup_calendar(trips(spark, data_dir))


def pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_pickup_date(trips(spark, data_dir))


def ride_duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_duration_seconds(trips(spark, data_dir))


def ride_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_duration_minutes(trips(spark, data_dir))


def fare_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.with_fare_per_minute(trips(spark, data_dir))
    return out.drop("ride_duration_seconds")


def fare_per_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_fare_per_distance(trips(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_trip_features(trips(spark, data_dir))


def zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with pickup and dropoff borough, zone and service zone."""
    return with_zone_names(trips(spark, data_dir), read_taxi_zones(spark, data_dir))


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the landing bucket and the file name of its landed object."""
    return with_lineage(trips(spark, data_dir), "source_file", bucket=LANDING_BUCKET)


def vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.vendor_revenue(trips(spark, data_dir))


def vendor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.vendor_distance(trips(spark, data_dir))


def vendor_zone_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.vendor_zone_distance(trips(spark, data_dir))


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.vendor_summary(trips(spark, data_dir))


def vendor_summary_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.vendor_summary_tagged(trips(spark, data_dir))


def zone_hour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.zone_hour_count(trips(spark, data_dir))


def vendor_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.vendor_day_count(trips(spark, data_dir))


def enrich_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly job over every landed file, totals scoped to each file."""
    return enrich.enrich_hourly(trips(spark, data_dir))


def enrich_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor job over every landed file, totals scoped to each file."""
    return enrich.enrich_vendor(trips(spark, data_dir))
