"""Reporting and window queries against expected SQL."""

from __future__ import annotations

import pytest

from cabflow.plans import reports as plans
from cabflow.plans.expected import expected_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    "borough_daily_summary",
    "od_zone_flows",
    "vendor_daily_revenue",
    "payment_type_summary",
    "tip_rate_by_hour",
    "airport_trip_summary",
    "rate_code_summary",
    "monthly_kpis",
    "hourly_weekday_profile",
    "vendor_share_by_zone",
    "trip_distance_histogram",
    "top_zones_per_borough",
    "busiest_hour_per_zone",
    "zone_hour_series_filled",
    "vendor_rolling_7day_revenue",
    "zone_week_over_week",
    "od_travel_time_median",
    "fare_outliers_by_zone",
    "hourly_speed_profile",
    "ride_pooling_savings",
    "peak_rides_per_day",
    "zone_cab_balance",
    "dashboard_cube",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, mid_dir, name):
    got = getattr(plans, name)(spark, mid_dir)
    assert_same_rows(got, duck(mid_dir, expected_sql(name)))
