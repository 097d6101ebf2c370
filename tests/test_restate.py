"""Corrected files and the repair of a processed folder, on rides made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from cabflow.plans.restate import before_and_after, daily_totals, take_in
from cabflow.schema import TRIP_SCHEMA
from cabflow.session import stored


def made_up(spark, rows: list[tuple]):
    """Trips from (file, vendor, day of March or None, total)."""
    empty = dict.fromkeys(TRIP_SCHEMA.names)
    names = ("source_file", "VendorID", "tpep_pickup_datetime", "total_amount")
    at = lambda day: day and dt.datetime(2024, 3, day, 23, 59)
    return spark.createDataFrame([tuple((empty | dict(zip(names, (f, v, at(d), t), strict=True))).values()) for f, v, d, t in rows], TRIP_SCHEMA)


def totals(spark, store: str) -> dict:
    return {(r.pickup_date and r.pickup_date.day, r.VendorID): (r.trips, r.revenue) for r in daily_totals(spark, store).collect()}


def test_corrected_files_replace_only_their_own_totals(spark, scratch):
    rows = [("a", 1, 1, 5.0), ("a", 1, 1, 5.0), ("a", 2, 2, 7.0), ("b", 1, 1, 1.0), ("b", None, None, None), ("c", 3, 9, 2.0)]
    first = made_up(spark, rows)
    take_in(first, first.select("source_file"), scratch)
    before = {(1, 1): (3, 11.0), (2, 2): (1, 7.0), (None, None): (1, None), (9, 3): (1, 2.0)}
    assert totals(spark, scratch) == before
    stored = daily_totals(spark, scratch).checkpoint()
    # File c has no trips left.
    corrected, files = made_up(spark, [("a", 1, 1, 5.0), ("a", 4, 1, 3.0)]), spark.createDataFrame([("a",), ("c",)], "key string")
    for _ in range(2):
        take_in(corrected, files, scratch)
        assert totals(spark, scratch) == {(1, 1): (2, 6.0), (1, 4): (1, 3.0), (None, None): (1, None)}
    change = before_and_after(stored, daily_totals(spark, scratch)).collect()
    assert sorted((r.trips_before, r.trips_after, r.revenue_after) for r in change if r.VendorID) == [(1, 0, None), (1, 0, None), (3, 2, 6.0)]
    assert [(r.trips_before, r.trips_after) for r in change if not r.VendorID] == [(1, 1)]


def test_a_stored_table_opens_only_the_rows_asked_for(spark):
    with stored(spark.range(100).selectExpr("id % 5 as part", "id"), "by-part", "part") as table:
        assert table.columns == ["part", "id"]
        assert table.where("part = 3").select("id").count() == 20
        assert len(table.inputFiles()) >= 5
        plan = table.where("part = 3")._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(part" in plan
