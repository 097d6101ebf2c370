"""Plan shape and properties: no Python UDFs or cartesian products, pruning, invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.operators import summaries
from cabflow.plans import quality, reports, trips
from cabflow.sources.trips import load_trip_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [trips.enrich_hourly, trips.enrich_vendor, trips.zone_names, trips.trip_features,
     quality.quarantine_invalid_trips, quality.cross_file_duplicates, quality.file_quality_report,
     reports.borough_daily_summary, reports.zone_hour_series_filled, reports.fare_outliers_by_zone],
)
def test_no_python_or_cartesian(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_enrich_scans_each_layout_once(spark, small_dir):
    plan = _plan(trips.enrich_hourly(spark, small_dir))
    assert plan.count("trip_records.parquet") == 1
    assert plan.count("trip_records_legacy.parquet") == 1
    assert "Exchange hashpartitioning" not in plan


def test_report_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.od_zone_flows(spark, small_dir))
    assert "ReadSchema: struct<trip_distance:double,PULocationID:bigint,DOLocationID:bigint,fare_amount:double>" in plan
    assert "total_amount" not in plan


def test_hourly_series_filters_the_stored_pickup_time(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        plan = _plan(reports.zone_hour_series_filled(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line.split("PushedFilters: ")[1] for line in plan.splitlines() if "trip_records" in line]
    assert len(pushed) == 2
    assert all("GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01" in p and "LessThan(tpep_pickup_datetime,2024-07-01" in p for p in pushed), pushed


def test_zone_distances_add_up_to_vendor_distance(spark, odd_dir):
    t = load_trip_tables(spark, odd_dir)
    by_zone = summaries.vendor_zone_distance(t).groupBy("source_file", "VendorID").agg(
        F.sum("total_distance_sum_pu").alias("z"))
    by_vendor = summaries.vendor_distance(t)
    j = by_vendor.join(by_zone, [by_vendor["source_file"].eqNullSafe(by_zone["source_file"]),
                                 by_vendor["VendorID"].eqNullSafe(by_zone["VendorID"])])
    for r in j.select("total_distance_sum", "z").collect():
        assert (r[0] is None and r[1] is None) or abs(r[0] - r[1]) < 1e-6


def test_zone_hour_counts_add_up_to_file_rows(spark, odd_dir):
    t = load_trip_tables(spark, odd_dir)
    counts = summaries.zone_hour_count(t).groupBy("source_file").agg(F.sum("count").alias("n"))
    rows = t.groupBy("source_file").count()
    assert counts.join(rows, "source_file").where("n != count").count() == 0


def test_results_ignore_partitioning(spark, odd_dir):
    t = load_trip_tables(spark, odd_dir)
    a = summaries.vendor_summary(t)
    b = summaries.vendor_summary(t.repartition(7, "PULocationID"))
    key = ["source_file", "VendorID"]
    ra = sorted((str(r[0]), str(r[1]), r[4]) for r in a.select(*key, "total_amount_sum", "total_distance_sum", "trips").collect())
    rb = sorted((str(r[0]), str(r[1]), r[4]) for r in b.select(*key, "total_amount_sum", "total_distance_sum", "trips").collect())
    assert ra == rb
