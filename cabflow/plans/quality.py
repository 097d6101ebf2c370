"""Validation queries and the publish-with-quarantine job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import quality
from cabflow.sources.tables import read_table, read_taxi_zones
from cabflow.sources.trips import TRIP_TABLES, load_trip_tables


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_quality_report(load_trip_tables(spark, data_dir))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its validation reasons and is_valid flag."""
    return quality.with_validation(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir))


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_trips(load_trip_tables(spark, data_dir))


def dedupe_removed_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, rows kept by deduplication and rows removed as repeats."""
    trips = load_trip_tables(spark, data_dir)
    return quality.removed_per_file(trips, quality.dedupe_trips(trips))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cross_file_duplicates(load_trip_tables(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows(load_trip_tables(spark, data_dir))


def fare_component_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fare_component_mismatch(load_trip_tables(spark, data_dir))


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.speed_outliers(load_trip_tables(spark, data_dir))


def orphan_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_zone_ids(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir))


def type_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.type_drift_report([read_table(spark, data_dir, t) for t in TRIP_TABLES])


def publish_validated(trips: DataFrame, zones: DataFrame, dest: str) -> tuple[str, str]:
    """Validate ``trips`` and write clean and quarantined rows in one pass.

    The output folder is partitioned by ``is_valid``: ``is_valid=true`` holds
    the clean table and ``is_valid=false`` the quarantine with its reasons.
    Returns the two folder paths.  Clean plus quarantined rows equal the input.
    """
    flagged = quality.with_validation(trips, zones)
    flagged.write.mode("overwrite").partitionBy("is_valid").parquet(dest)
    return f"{dest}/is_valid=true", f"{dest}/is_valid=false"


def write_deduplicated(trips: DataFrame, dest: str, report_dest: str) -> None:
    """Write the deduplicated trips and the removed-rows count per landed file."""
    deduped = quality.dedupe_trips(trips)
    deduped.write.mode("overwrite").parquet(dest)
    written = trips.sparkSession.read.parquet(dest)
    quality.removed_per_file(trips, written).write.mode("overwrite").parquet(report_dest)
