"""Seven hand-worked trips: NULL keys, zero divisors, the hour boundary, negative values."""

from __future__ import annotations

import datetime as dt

import pytest

from cabflow.operators import features
from cabflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from pyspark.sql import types as T


def _ts(hms):
    if hms is None:
        return None
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2024, 1, 7, h, m, s)


# Made-up trips for the test, all on Sunday 2024-01-07:
# trip_id, VendorID, PULocationID, pickup, dropoff, trip_distance, fare_amount, total_amount
TRIPS = [
    (1, 1, 10, "08:00:00", "08:10:00", 2.0, 10.0, 12.0),
    (2, 1, 10, "08:59:59", "08:59:59", 0.0, 3.0, 4.0),
    (3, 1, 20, "09:00:00", "09:30:00", 6.0, 24.0, 30.0),
    (4, 2, 10, "09:00:00", "08:58:00", 1.0, -5.0, -6.0),
    (5, None, 10, "08:30:00", "08:35:00", 1.5, 6.0, 8.0),
    (6, 2, None, "08:15:00", "08:35:00", 4.0, 16.0, 20.0),
    (7, 4, 20, None, "10:00:00", 3.0, 9.0, None),
]

# trip_id: total_amount_sum, total_distance_sum, total_distance_sum_pu, count,
#          ride_duration_seconds, ride_duration_minutes, fare_per_minute, fare_per_distance
EXPECTED = {
    1: (46.0, 8.0, 2.0, 3, 600, 10.0, 1.0, 5.0),
    2: (46.0, 8.0, 2.0, 3, 0, 0.0, None, None),
    3: (46.0, 8.0, 6.0, 1, 1800, 30.0, 0.8, 4.0),
    4: (14.0, 5.0, 1.0, 1, -120, -2.0, 2.5, -5.0),
    5: (None, None, None, 3, 300, 5.0, 1.2, 4.0),
    6: (14.0, 5.0, None, None, 1200, 20.0, 0.8, 4.0),
    7: (None, 3.0, 3.0, None, None, None, None, 3.0),
}


@pytest.fixture()
def golden(spark):
    rows = []
    for tid, vendor, zone, pu, do, dist, fare, total in TRIPS:
        values = {name: None for name, _ in TRIP_COLUMNS}
        values.update(
            VendorID=vendor, PULocationID=zone, tpep_pickup_datetime=_ts(pu),
            tpep_dropoff_datetime=_ts(do), trip_distance=dist, fare_amount=fare,
            total_amount=total, source_file="data/ingest/yellow_tripdata_2024-01-golden.parquet",
        )
        rows.append(tuple(values[n] for n, _ in TRIP_COLUMNS) + (tid,))
    schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("trip_id", T.LongType())])
    return spark.createDataFrame(rows, schema)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


def test_duration_and_fare_rates(golden):
    out = {r["trip_id"]: r for r in features.with_trip_features(golden).collect()}
    for tid, exp in EXPECTED.items():
        r = out[tid]
        assert r["ride_duration_seconds"] == exp[4], tid
        assert _close(r["ride_duration_minutes"], exp[5]), tid
        assert _close(r["fare_per_minute"], exp[6]), tid
        assert _close(r["fare_per_distance"], exp[7]), tid
        if r["tpep_pickup_datetime"] is not None:
            assert r["pickup_day_of_week"] == 1


def test_sub_second_times_are_cut_first(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 8, 0, 0, 900000), dt.datetime(2024, 1, 7, 8, 0, 1, 100000))],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    assert features.with_duration_seconds(df).first()["ride_duration_seconds"] == 1
