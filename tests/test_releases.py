"""Fares on the same routes and the release of trips in groups, on the odd tables and on rides made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.operators.anonymity import release_trips
from cabflow.operators.rides import distinct_rides
from cabflow.operators.series import like_for_like_fares
from cabflow.plans import reports as plans
from cabflow.plans.expected import expected_sql
from cabflow.schema import TRIP_SCHEMA
from cabflow.sources.tables import read_taxi_zones
from cabflow.sources.trips import load_trip_tables
from tests.oracle import assert_same_rows, duck


def made_up(spark, rows: list[tuple]):
    """Trips from (pickup zone, dropoff zone, pickup, fare)."""
    names = ("PULocationID", "DOLocationID", "tpep_pickup_datetime", "fare_amount", "trip_distance")
    empty = dict.fromkeys(TRIP_SCHEMA.names)
    # The distance tells rides apart that are otherwise equal.
    return spark.createDataFrame([tuple((empty | dict(zip(names, (*r, float(i)), strict=True))).values()) for i, r in enumerate(rows)], TRIP_SCHEMA)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
@pytest.mark.parametrize("name", ["like_for_like_fares", "anonymous_trip_release"])
def test_matches_expected_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, data), duck(data, expected_sql(name)))


def test_longer_routes_do_not_raise_the_index(spark):
    month = lambda m: dt.datetime(2024, m, 5)
    rows = [(1, 2, month(1), 10.0), (1, 3, month(1), 80.0), (1, 2, month(2), 11.0), *[(1, 3, month(2), 88.0)] * 5]
    # A route that skips a month has nothing to be compared with.
    rows += [(4, 4, month(1), 5.0), (4, 4, month(3), 50.0), (1, 2, month(2), -3.0), (None, 2, month(2), 9.0)]
    got = {r.month.month: (r.trips, r.matched_trips, r.fare_index) for r in like_for_like_fares(made_up(spark, rows)).collect()}
    assert got == {1: (3, 0, None), 2: (6, 6, pytest.approx(110)), 3: (1, 0, None)}


def test_index_does_not_depend_on_the_currency(spark, mid_dir):
    trips = load_trip_tables(spark, mid_dir)
    index = lambda df: {r.month: r.fare_index for r in like_for_like_fares(df).collect()}
    assert index(trips.withColumn("fare_amount", F.col("fare_amount") * 7)) == pytest.approx(index(trips))


def test_trips_are_released_as_finely_as_the_least_group_allows(spark):
    zones = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], "LocationID long, Borough string")
    at = dt.datetime(2024, 3, 9, 22, 15)
    rows = [(1, 1, at, 5.0)] * 3 + [(1, 2, at, 6.0)] * 2 + [(2, 2, at, None)]
    rows += [(1, 1, at.replace(hour=4), 5.0)] * 2 + [(2, 1, at.replace(hour=5), 5.0)] + [(3, 3, at, 1.0)] * 2
    groups, withheld = release_trips(made_up(spark, rows), zones, least=3)
    got = {(r.level, r.PULocationID, r.PU_Borough, r.pickup_from): (r.trips, r.avg_fare) for r in groups.collect()}
    assert got == {
        (1, 1, "North", dt.datetime(2024, 3, 9, 22)): (3, 5.0),
        (2, None, "North", dt.datetime(2024, 3, 9, 22)): (3, 6.0),
        (3, None, "North", dt.datetime(2024, 3, 9)): (3, 5.0),
    }
    assert withheld.first().trips == 2


@pytest.mark.parametrize("least", [1, 4, 10**9])
def test_every_trip_is_released_or_withheld(spark, odd_dir, least):
    trips = load_trip_tables(spark, odd_dir)
    groups, withheld = release_trips(trips, read_taxi_zones(spark, odd_dir), least)
    released = groups.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("n"), F.min("trips").alias("least")).first()
    assert released.n + withheld.first().trips == distinct_rides(trips).count()
    assert released.least is None or released.least >= least
