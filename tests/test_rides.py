"""Sharing and rides under way against brute-force versions, on rides made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cabflow.operators import rides
from cabflow.plans import reports as plans
from cabflow.plans.expected import expected_sql
from cabflow.schema import TRIP_SCHEMA
from tests.oracle import assert_same_rows, duck

DAY = dt.datetime(2024, 3, 9, 22)
NAMES = ["ride_pooling_savings", "peak_rides_per_day", "zone_cab_balance", "dashboard_cube"]


def made_up(spark, rows: list[tuple]):
    """Trips from (pickup zone, dropoff zone, pickup, dropoff, file)."""
    names = ("PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "source_file")
    empty = dict.fromkeys(TRIP_SCHEMA.names)
    return spark.createDataFrame([tuple((empty | dict(zip(names, r, strict=True))).values()) for r in rows], TRIP_SCHEMA)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_match_expected_sql(spark, odd_dir, name):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), duck(odd_dir, expected_sql(name)))


def most_pairs(starts: list[dt.datetime]) -> int:
    """Largest matching by trying every partner for the first ride."""
    if len(starts) < 2:
        return 0
    first, rest = starts[0], starts[1:]
    near = [i for i, s in enumerate(rest) if abs((s - first).total_seconds()) <= 300]
    return max([most_pairs(rest), *(1 + most_pairs(rest[:i] + rest[i + 1 :]) for i in near)])


def test_pooling_finds_the_most_pairs(spark):
    chance = random.Random(4)
    rows = []
    for zone in range(25):
        # Chains of rides run over the full hour and over midnight; some gaps are just too long.
        at = DAY + dt.timedelta(minutes=chance.choice([55, 118]))
        for _ in range(chance.randint(1, 8)):
            rows.append((zone, 1, at, None, f"f{chance.randrange(3)}"))
            at += dt.timedelta(seconds=chance.choice([0, 100, 290, 300, 300.001, 400]))
    got = {r.PULocationID: (r.rides, r.cabs_saved) for r in rides.ride_pooling_savings(made_up(spark, rows + rows[:40])).collect()}
    starts = {z: sorted({r[2] for r in rows if r[0] == z}) for z in range(25)}
    assert got == {z: (len(s), most_pairs(s)) for z, s in starts.items()}


def test_pooling_spreads_a_busy_pair_over_its_hours(spark, mid_dir):
    plan = plans.ride_pooling_savings(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    first = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line][-2]
    assert "hour" in first, first


def test_peak_counts_every_instant(spark):
    chance = random.Random(8)
    zones = spark.createDataFrame([(1, "North", "a", None), (2, None, "b", None)], "LocationID long, Borough string, Zone string, service_zone string")
    rows = []
    for i in range(60):
        start = DAY + dt.timedelta(minutes=30 * chance.randrange(10))
        rows.append((chance.choice([1, 1, 2, 9, None]), i, start, start + dt.timedelta(minutes=30 * chance.choice([-1, 0, 1, 2, 4, 200])), "f"))
    borough = lambda r: "North" if r[0] == 1 else None
    expected = {}
    for name in ("North", None):
        some = [(r[2], r[3]) for r in rows if borough(r) == name]
        for half_hour in range(400):
            at = dt.datetime(2024, 3, 9) + dt.timedelta(minutes=30 * half_hour)
            n = sum(a <= at < b for a, b in some)
            if n > expected.get((name, at.date()), (0,))[0]:
                expected[name, at.date()] = n, at
    got = rides.peak_rides_per_day(made_up(spark, rows), zones).collect()
    assert {(r.Borough, r.ride_date): (r.peak_rides, r.peak_at) for r in got} == expected and len(got) == len(expected)


def test_cube_reads_trips_once(spark, mid_dir):
    plan = plans.dashboard_cube(spark, mid_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 2 and plan.index("Expand") < plan.rindex("Aggregate")


def test_cube_levels_add_up(spark, odd_dir):
    rows = plans.dashboard_cube(spark, odd_dir).collect()
    total = {r.level: 0 for r in rows}
    for r in rows:
        total[r.level] += r.trips
    assert len(total) == 16 and len(set(total.values())) == 1
