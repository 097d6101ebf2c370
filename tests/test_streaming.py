"""Streaming queries: final results equal their batch definitions; restarts do not double count."""

from __future__ import annotations

from pathlib import Path

import pytest
from cabflow.schema import TRIP_IDENTITY_COLUMNS, TRIP_SCHEMA
from cabflow.sources.tables import read_taxi_zones
from cabflow.sources.trips import load_trip_tables
from cabflow.streaming import jobs
from cabflow.streaming.sources import trip_stream
from tests.oracle import assert_same_rows, duck


def test_stream_dedupe_keeps_first_copy_in_stream_order(spark, mid_dir):
    got = jobs.stream_dedupe_trips(spark, mid_dir)
    # Stream order: every trip_records row before every legacy row, each in stored order.
    sql = f"""
    WITH o AS (
      SELECT *, 0 AS tbl FROM (SELECT * REPLACE (CAST(VendorID AS BIGINT) AS VendorID),
             file_row_number FROM read_parquet('{mid_dir}/trip_records.parquet', file_row_number=true))
      UNION ALL BY NAME
      SELECT *, 1 AS tbl FROM (SELECT * EXCLUDE (Airport_fee) REPLACE (
               CAST(VendorID AS BIGINT) AS VendorID,
               TRY_CAST(trim(passenger_count) AS DOUBLE) AS passenger_count,
               CAST(RatecodeID AS DOUBLE) AS RatecodeID, CAST(PULocationID AS BIGINT) AS PULocationID,
               CAST(DOLocationID AS BIGINT) AS DOLocationID,
               CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge),
             CAST(Airport_fee AS DOUBLE) AS airport_fee
             FROM read_parquet('{mid_dir}/trip_records_legacy.parquet', file_row_number=true))
    )
    SELECT {", ".join(TRIP_IDENTITY_COLUMNS)}, arg_min(source_file, (tbl, file_row_number)) AS source_file
    FROM o GROUP BY ALL
    """
    assert_same_rows(got, duck(mid_dir, sql))


def test_restart_does_not_double_count(spark, odd_dir, scratch):
    ckpt, dest = f"{scratch}/ckpt", f"{scratch}/out"
    first = jobs.vendor_running_totals_stream(trip_stream(spark, odd_dir), ckpt, dest)
    before = sorted((str(r) for r in first.collect()))
    again = jobs.vendor_running_totals_stream(trip_stream(spark, odd_dir), ckpt, dest)
    assert sorted(str(r) for r in again.collect()) == before
    total = load_trip_tables(spark, odd_dir).count()
    assert sum(r["trips"] for r in again.collect()) == total


def test_dedupe_in_parts_of_a_date_gives_the_same_trips(spark, small_dir, monkeypatch):
    whole = jobs.stream_dedupe_trips(spark, small_dir)
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 5)
    parts = jobs.stream_dedupe_trips(spark, small_dir)
    assert parts.count() == whole.count() and parts.exceptAll(whole).isEmpty()


def test_dedupe_across_files_and_restarts(spark, odd_dir, scratch):
    """The later copy of each trip has the smaller row number, in a second file."""
    trips = load_trip_tables(spark, odd_dir).where("VendorID = 1").limit(20).dropDuplicates(["tpep_pickup_datetime"]).collect()
    source = f"{scratch}/in/trip_records.parquet"
    copies = [r.asDict() | {"source_file": "second"} for r in trips]
    first = [r.asDict() | {"source_file": "first"} for r in reversed(trips)]

    def run():
        return jobs.dedupe_stream(trip_stream(spark, f"{scratch}/in", ["trip_records"], True, 1), f"{scratch}/ckpt", f"{scratch}/out")

    for rows in (first, copies[:1] + copies):
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        assert [r.source_file for r in run().collect()] == ["first"] * len(trips)
    assert spark.read.parquet(f"{scratch}/out").count() == len(trips)


def test_zone_enrichment_keeps_every_row(spark, odd_dir):
    out = jobs.stream_zone_enrichment(spark, odd_dir)
    assert out.count() == load_trip_tables(spark, odd_dir).count()
    assert read_taxi_zones(spark, odd_dir).count() > 0


def test_manifest_emits_each_path_once_across_restarts(spark, odd_dir, scratch):
    from cabflow.streaming.sources import table_stream

    ckpt, dest = f"{scratch}/ckpt", f"{scratch}/out"
    first = jobs.arrival_manifest_stream(table_stream(spark, odd_dir, "arrival_notices"), ckpt, dest)
    n = first.count()
    again = jobs.arrival_manifest_stream(table_stream(spark, odd_dir, "arrival_notices"), ckpt, dest)
    assert again.count() == n == again.select("path").distinct().count()
