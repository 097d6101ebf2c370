"""Arrivals, the processed folder, the catalog table and SQL over it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow import process
from cabflow.plans import publish as plans
from cabflow.sources.trips import load_trip_tables

CASES = {
    "arrival_manifest": plans.arrival_manifest_query,
    "notice_reconciliation": plans.notice_reconciliation,
    "notice_driven_ingest": plans.notice_driven_ingest,
    "recover_missed_files": plans.recover_missed_files,
    "append_sink": plans.append_sink,
    "processed_replay_check": plans.processed_replay_check,
    "partitioned_overwrite": plans.partitioned_overwrite,
    "catalog_table": plans.catalog_table,
    "processed_vendor_totals": plans.processed_vendor_totals,
}


def _notice(bucket: str, key: str) -> str:
    # Made-up notification documents for the test.
    return '{"Records":[{"s3":{"bucket":{"name":"%s"},"object":{"key":"%s"}}}]}' % (bucket, key)


def test_reprocessing_a_file_replaces_its_rows(spark, odd_dir, scratch):
    trips = load_trip_tables(spark, odd_dir)
    one = trips.where(F.col("source_file").contains("2024-02-000-01"))
    dest = f"{scratch}/processed"
    plans.run_hourly_job(one, dest)
    again = plans.run_hourly_job(one, dest)
    assert again.count() == one.count()


def test_command_runs_the_vendor_job_on_landed_paths(spark, odd_dir, scratch):
    trips = load_trip_tables(spark, odd_dir)
    landed = f"{scratch}/bucket/data/ingest/a.parquet"
    trips.drop("source_file").coalesce(1).write.parquet(landed)
    args = ["vendor", f"{scratch}/bucket", f"{scratch}/processed", f"{scratch}/rejects"]
    assert process.main([*args, landed, f"{scratch}/bucket/none.parquet"]) == 1
    out = spark.read.parquet(f"{scratch}/processed")
    assert out.count() == trips.count() and "total_distance_sum_pu" in out.columns


def test_vendor_job_writes_its_own_folder(spark, odd_dir, scratch):
    trips = load_trip_tables(spark, odd_dir)
    hourly = plans.run_hourly_job(trips, f"{scratch}/hourly")
    vendor = plans.run_vendor_job(trips, f"{scratch}/vendor")
    assert hourly.count() == vendor.count() == trips.count()
    assert "total_distance_sum_pu" in vendor.columns and "count" in hourly.columns
