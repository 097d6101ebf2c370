"""The two per-file enrichment jobs and their summaries against expected SQL."""

from __future__ import annotations

import pytest

from cabflow.operators import attach
from cabflow.operators.features import with_pickup_date
from cabflow.plans import trips as plans
from cabflow.plans.expected import expected_sql
from cabflow.plans.publish import lay_out_by_file
from tests.oracle import assert_same_rows, duck

CASES = [
    "load_trip_files",
    "time_parts",
    "pickup_calendar",
    "pickup_date",
    "ride_duration_seconds",
    "ride_duration_minutes",
    "fare_per_minute",
    "fare_per_distance",
    "trip_features",
    "zone_names",
    "source_lineage",
    "vendor_revenue",
    "vendor_distance",
    "vendor_zone_distance",
    "vendor_summary",
    "vendor_summary_tagged",
    "zone_hour_count",
    "vendor_day_count",
    "enrich_hourly",
    "enrich_vendor",
]


def test_normalize_types_matches_expected_sql(spark, mid_dir):
    got = plans.normalize_legacy_types(spark, mid_dir)
    assert_same_rows(got, duck(mid_dir, expected_sql("normalize_types")))
