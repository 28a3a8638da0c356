"""Stored-cost reports against their reference SQL, at two scales and on the odd-rows copy."""

import pytest

from spotwatt.plans import stored, stored_sql
from tests.compare import assert_frames_match, data_dir, duckdb_frame

CASES = [
    ("daily_summary", ["meter_id", "date"]),
    ("daily_summary_utc", ["meter_id", "date"]),
    ("daily_average_price", ["meter_id", "date"]),
    ("month_to_date_consumption", ["meter_id", "date"]),
    ("month_to_date_price", ["meter_id", "date"]),
    ("year_to_date_view", ["meter_id", "date"]),
    ("hourly_profile", ["meter_id", "hour"]),
    ("hourly_profile_utc", ["meter_id", "hour"]),
    ("fleet_hourly_profile", ["hour"]),
    ("weekday_hour_grid", ["meter_id", "weekday", "hour"]),
    ("weekday_hour_pivot", ["meter_id", "weekday"]),
    ("peak_usage", ["meter_id"]),
    ("last_hours", ["meter_id", "rank"]),
    ("overview_dashboard", ["meter_id"]),
    ("last_days_costs", ["meter_id", "timestamp"]),
    ("costs_for_year", ["meter_id", "timestamp"]),
    ("price_consumption_points", ["meter_id", "timestamp"]),
    ("hourly_costs_calendar", ["meter_id", "timestamp"]),
    ("extended_monthly_report", ["meter_id", "month"]),
    ("period_totals", ["meter_id"]),
    ("monthly_summary", ["meter_id", "month"]),
    ("monthly_averages", ["meter_id", "month"]),
    ("monthly_effective_price", ["meter_id", "month"]),
    ("compare_contracts", ["meter_id"]),
    ("monthly_comparison", ["meter_id", "month"]),
    ("monthly_comparison_mean_basis", ["meter_id", "month"]),
    ("monthly_cost_at_period_mean", ["meter_id", "month"]),
    ("yearly_comparison", ["meter_id", "year"]),
    ("spot_vs_fixed_report", ["meter_id", "period"]),
    ("spot_cheaper_share", ["month"]),
    ("top_saving_meters", ["year", "rank"]),
    ("hourly_cost_breakdown", ["meter_id", "month"]),
    ("cheap_hour_usage", ["meter_id", "month"]),
    ("upcoming_cost_forecast", ["meter_id", "start_ts"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, keys):
    tables = data_dir(scale)
    actual = getattr(stored, name)(spark, tables)
    expected = duckdb_frame(tables, getattr(stored_sql, name.upper() + "_SQL"))
    assert_frames_match(actual, expected, keys)
