"""Validation queries against expected SQL, plus properties of dedupe and quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cabflow.plans import quality as plans
from cabflow.plans.expected import expected_sql
from cabflow.sources.trips import load_trip_tables
from tests.oracle import assert_same_rows, duck

CASES = [
    "file_quality_report",
    "quarantine_invalid_trips",
    "dedupe_trips",
    "cross_file_duplicates",
    "late_rows",
    "fare_component_mismatch",
    "speed_outliers",
    "orphan_zone_ids",
    "type_drift_report",
    "dedupe_removed_per_file",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, mid_dir, name):
    got = getattr(plans, name)(spark, mid_dir)
    assert_same_rows(got, duck(mid_dir, expected_sql(name)))


def test_publish_validated_keeps_every_row(spark, odd_dir, scratch):
    trips = load_trip_tables(spark, odd_dir)
    zones = spark.read.parquet(f"{odd_dir}/taxi_zones.parquet")
    clean, quarantine = plans.publish_validated(trips, zones, f"{scratch}/validated")
    n_clean = spark.read.parquet(clean).count()
    q = spark.read.parquet(quarantine)
    assert n_clean + q.count() == trips.count()
    assert q.where(F.size("reasons") == 0).count() == 0


def test_removed_per_file_adds_up(spark, odd_dir, scratch):
    trips = load_trip_tables(spark, odd_dir)
    plans.write_deduplicated(trips, f"{scratch}/dedup", f"{scratch}/report")
    report = spark.read.parquet(f"{scratch}/report")
    kept = spark.read.parquet(f"{scratch}/dedup").count()
    removed = report.agg(F.sum("removed")).first()[0]
    assert kept + removed == trips.count()
