"""The recurring runs: results against reference SQL, reruns, and loads of single files."""

import os
import tempfile

import pytest

from spotwatt.plans import publish, publish_sql
from tests.compare import assert_frames_match, data_dir, duckdb_frame

CASES = [
    ("dashboard_refresh", ["page", "meter_id", "item", "measure"]),
    ("warehouse_cumulative_report", ["meter_id", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, keys):
    tables = data_dir(scale)
    actual = getattr(publish, name)(spark, tables)
    expected = duckdb_frame(tables, getattr(publish_sql, name.upper() + "_SQL"))
    assert_frames_match(actual, expected, keys)


def test_loading_again_changes_nothing_and_one_file_changes_its_days(spark):
    tables = data_dir("sf0.001")
    first = publish.warehouse_cumulative_report(spark, tables, table="loaded_costs").toPandas()
    again = publish.warehouse_cumulative_report(spark, tables, table="loaded_costs", view="second_view")
    assert_frames_match(again, first, ["meter_id", "date"])

    # A made-up upload of one hour, for a meter that has none yet.
    folder = os.path.join(tempfile.mkdtemp(prefix="upload-"), "meter_id=000000000000000042")
    os.makedirs(folder)
    with open(os.path.join(folder, "costs.csv"), "w") as out:
        out.write("timestamp,consumption_kWh,price_cents_per_kWh,cost_euros\n2025-07-01T00:00:00+0300,2.0,5.0,0.112\n")
    after = publish.warehouse_cumulative_report(
        spark, tables, table="loaded_costs", files=os.path.join(folder, "costs.csv")).toPandas()
    new = after[after.meter_id == "000000000000000042"]
    assert new[["daily_consumption_kwh", "cumulative_cost_euros"]].values.tolist() == [[2.0, 0.112]]
    assert str(new.date.iloc[0])[:10] == "2025-07-01"
    assert len(after) == len(first) + 1
    spark.sql("DROP TABLE loaded_costs")
