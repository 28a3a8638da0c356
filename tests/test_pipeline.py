"""Raw-input jobs against their reference SQL, at two scales and on the odd-rows copy."""

import pytest

from spotwatt.plans import pipeline, pipeline_sql
from tests.compare import assert_frames_match, data_dir, duckdb_frame

CASES = [
    ("meter_readings", ["doc_id", "month_pos", "pos"]),
    ("chosen_series", ["doc_id", "month_pos"]),
    ("latest_readings", ["meter_id", "role", "ts_local"]),
    ("fetch_coverage_log", ["doc_id", "month_pos"]),
    ("production_monthly_energy", ["meter_id", "month"]),
    ("netted_share", ["meter_id", "month"]),
    ("spot_prices_with_vat", ["ts_local"]),
    ("price_file_values", ["ts_local"]),
    ("priced_readings", ["meter_id", "ts_local"]),
    ("price_file_drift", ["ts_local"]),
    ("combine_extents", ["series", "meter_id"]),
    ("price_interval_rows", ["fetch_id", "pos"]),
    ("current_spot_price", ["doc_id"]),
    ("missing_cost_hours", ["meter_id", "first_ts_local"]),
    ("complete_hourly_costs", ["meter_id", "ts_local"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, keys):
    tables = data_dir(scale)
    actual = getattr(pipeline, name)(spark, tables)
    expected = duckdb_frame(tables, getattr(pipeline_sql, name.upper() + "_SQL"))
    assert_frames_match(actual, expected, keys)
