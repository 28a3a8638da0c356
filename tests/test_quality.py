"""Quality jobs against their reference SQL, and revisions worked out by hand."""

import datetime as dt

import pytest

from spotwatt.operators import quality as operators
from spotwatt.plans import quality, quality_sql
from spotwatt.sources.tables import SCHEMAS
from tests.compare import assert_frames_match, data_dir, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["reading_revisions", "stored_costs_audit"])
def test_matches_reference_sql(spark, scale, name):
    tables = data_dir(scale)
    expected = duckdb_frame(tables, getattr(quality_sql, name.upper() + "_SQL"))
    assert_frames_match(getattr(quality, name)(spark, tables), expected, ["meter_id", "month"])


def test_revisions_compare_the_first_and_the_last_document(spark):
    def document(number, day, *values):
        readings = [{"t": f"2025-03-01T0{h}:00:00", "v": v} for h, v in values]
        return number, "m", "consumption", 2025, dt.datetime(2025, 4, day), [{"month": 3, "hourly_values": readings, "hourly_values_netted": None}]

    first = document(5, 1, (0, 7000.0), (0, 1000.0), (1, 2000.0))  # the hour's later reading counts
    docs = spark.createDataFrame([document(1, 3, (0, 4000.0), (2, 1000.0), (3, 9000.0)), first, first, document(2, 2, (0, 8000.0))],
                                 SCHEMAS["meter_documents"])
    prices = spark.createDataFrame([(dt.datetime(2025, 3, 1, h), 9.4) for h in range(3)], "ts_local TIMESTAMP_NTZ, price_cents_per_kwh DOUBLE")
    rows = operators.reading_revisions(docs, prices, margin="0.6").collect()
    assert [tuple(r) for r in rows] == [("m", "2025-03", 3, 1, 4.0, 7.0, pytest.approx(0.4), pytest.approx(0.7))]
