"""Runs over chosen, listed and notified files, and the clean publish; files and notifications are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from cabflow.plans import publish as plans
from cabflow.sources.tables import read_taxi_zones
from cabflow.sources.trips import load_trip_tables


def test_months_are_read_from_the_names_of_files_not_of_rows(spark, odd_dir):
    months = plans.enrich_hourly_by_batch(spark, odd_dir).select("batch")
    assert "regexp_extract" not in months._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def by_file(spark, odd_dir, scratch):
    return plans.lay_out_by_file(load_trip_tables(spark, odd_dir), f"{scratch}/landed")


def test_runs_take_some_files_at_a_time_and_report_keys_without_trips(spark, by_file, scratch):
    keys = [r[0] for r in by_file.select("source_file").distinct().orderBy("source_file").collect()][:5]
    named = spark.createDataFrame([(k,) for k in [*keys, *keys, "data/ingest/none.parquet", "notes.txt", keys[0].upper(), None]], "key string")
    for size in (2, 100):
        plans.run_on_files(by_file, named, f"{scratch}/out{size}", files_per_run=size, rejects_dir=f"{scratch}/rejects{size}")
        got = dict(spark.read.parquet(f"{scratch}/out{size}").groupBy("source_file").count().collect())
        assert got == dict(by_file.where(F.col("source_file").isin(keys)).groupBy("source_file").count().collect())
        missing = {r.object_key: r.reason for r in spark.read.parquet(f"{scratch}/rejects{size}").collect()}
        assert missing == {"data/ingest/none.parquet": "no trip rows", "notes.txt": "not a trip file", keys[0].upper(): "not a trip file"}


def test_a_damaged_file_does_not_make_the_others_load_twice(spark, odd_dir, scratch):
    trips = load_trip_tables(spark, odd_dir).drop("source_file").limit(30).toPandas()
    paths = [f"{scratch}/{n}.parquet" for n in ("a", "b (1)", "damaged")]
    for path in paths:
        trips.to_parquet(path, index=False, coerce_timestamps="us")
    data = Path(paths[2]).read_bytes()
    footer = int.from_bytes(data[-8:-4], "little") + 8
    Path(paths[2]).write_bytes(bytes(len(data) - footer) + data[-footer:])
    runs = []

    def job(some):
        runs.append(some.count())
        return some

    folders = (f"{scratch}/{n}" for n in ("processed", "rejects"))
    assert plans.process_landed_files(spark, [*paths, f"{scratch}/none.parquet"], scratch, *folders, job=job, log_path=f"{scratch}/log") == 2
    assert runs == [60]
    log = {r.object_key: (r.rows, (r.reason or "").split(":")[0]) for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert log == {"a.parquet": (30, ""), "b (1).parquet": (30, ""), "damaged.parquet": (0, "unreadable"), "none.parquet": (0, "unreadable")}


def notice(*files: tuple[str, str], bucket: str = plans.LANDING_BUCKET) -> str:
    records = [{"s3": {"bucket": {"name": bucket}, "object": {"key": k.replace(" ", "+"), "eTag": tag, "sequencer": "1"}}} for k, tag in files]
    return json.dumps({"Records": records})


def test_publish_balances_every_file(spark, odd_dir, scratch):
    trips = load_trip_tables(spark, odd_dir)
    plans.publish_clean(trips, read_taxi_zones(spark, odd_dir), f"{scratch}/clean", "clean_probe")
    balance = {r.source_file: r for r in spark.read.parquet(f"{scratch}/clean/balance").collect()}
    rows = dict(trips.groupBy("source_file").count().collect())
    assert {k: r.read for k, r in balance.items()} == rows
    assert all(r.read == r.quarantined + r.repeats + r.published and r.repeats >= 0 for r in balance.values())
    table, quarantine = spark.table("clean_probe"), spark.read.parquet(f"{scratch}/clean/quarantine")
    assert sum(r.published for r in balance.values()) == table.count() == table.select(*trips.columns[:-1]).distinct().count()
    assert sum(r.quarantined for r in balance.values()) == quarantine.count() == quarantine.where(F.size("reasons") > 0).count()
    assert sum(r.repeats for r in balance.values()) > 0
    one_day = table.where("pickup_date = date'2024-03-05'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in one_day


def test_balance_reads_only_the_names_of_files(spark, scratch):
    # Made-up trips: file a has a repeat and an invalid row, and so have the rows without a file.
    rows = [(file, vendor) for file in ("a", None) for vendor in (1, 1, None)] + [("b", None)]
    spark.createDataFrame(rows, "source_file string, VendorID bigint").write.parquet(f"{scratch}/trips")
    trips = spark.read.parquet(f"{scratch}/trips")
    balance = plans.balance_by_file(trips, trips.where("VendorID is null"), trips.where("VendorID = 1").distinct())
    assert {tuple(r) for r in balance.collect()} == {("a", 3, 1, 1, 1), ("b", 1, 1, 0, 0), (None, 3, 0, 2, 0)}
    balance = plans.balance_by_file(trips, trips, trips)
    plan = balance._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema") == plan.count("ReadSchema: struct<source_file:string>") == 3


def test_publish_shuffles_trips_without_added_columns(spark, odd_dir, scratch, monkeypatch):
    written = []
    overwrite = plans.sinks.overwrite_by_date
    monkeypatch.setattr(plans.sinks, "overwrite_by_date", lambda df, *args, **kinds: (written.append((df, kinds)), overwrite(df, *args, **kinds)))
    plans.publish_clean(load_trip_tables(spark, odd_dir), read_taxi_zones(spark, odd_dir), f"{scratch}/clean", "shuffle_probe")
    [(trips, kinds)] = written
    added, _, moved = trips._jdf.queryExecution().optimizedPlan().toString().partition("RebalancePartitions [pickup_date")
    assert kinds == {"laid_out": True} and moved
    assert "Join" in added and "fare_per_minute" in added and "fare_per_minute" not in moved
