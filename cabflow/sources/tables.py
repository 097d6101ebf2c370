"""Readers for the tables kept next to the trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup: LocationID, Borough, Zone, service_zone."""
    return read_table(spark, data_dir, "taxi_zones")


def read_landed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the landing bucket, one row per object."""
    return read_table(spark, data_dir, "landed_objects")


def read_arrival_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-created notifications, one row per delivery."""
    return read_table(spark, data_dir, "arrival_notices")
