"""Canonical trip schema shared by both landed file layouts."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical trip columns, in the order of the current file layout.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("source_file", T.StringType()),
]

TRIP_COLUMN_NAMES: list[str] = [name for name, _ in TRIP_COLUMNS]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

# The four columns whose physical type drifts between landed files.
DRIFTING_COLUMNS: list[str] = [
    "passenger_count",
    "RatecodeID",
    "airport_fee",
    "congestion_surcharge",
]

# Trip columns that identify a trip record: everything but its landed file.
TRIP_IDENTITY_COLUMNS: list[str] = [n for n in TRIP_COLUMN_NAMES if n != "source_file"]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
