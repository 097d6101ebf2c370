"""Approximate statistics and zone-graph queries over every landed trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import approx, graph
from cabflow.sources.trips import load_trip_tables


def approx_zone_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.zone_fare_quantiles(load_trip_tables(spark, data_dir))


def approx_distinct_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_dropoffs(load_trip_tables(spark, data_dir))


def approx_top_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_od_pairs(load_trip_tables(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(load_trip_tables(spark, data_dir))


def zone_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.flow_components(load_trip_tables(spark, data_dir))
