"""Files that land between two calls of a job are part of the second result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spotwatt.functions.numbers import parse_number
from spotwatt.functions.time import parse_instant, parse_wall_time
from spotwatt.operators import reports
from spotwatt.plans import pipeline, stored
from spotwatt.session import shared_dir

T = dt.datetime(2025, 1, 1, 12)


def land(spark, tables, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tables}/{name}.parquet")


COST_LINE = "file_name STRING, meter_id STRING, landed_at TIMESTAMP, line_no INT, line STRING"
PRICE_LINE = "file_name STRING, landed_at TIMESTAMP, line_no INT, line STRING"
STORED = "meter_id STRING, timestamp TIMESTAMP, consumption_kWh DOUBLE, price_cents_per_kWh DOUBLE, cost_euros DOUBLE"


def test_a_price_file_that_lands_later_wins(spark):
    tables = shared_dir(spark, "fresh")
    for day, price in ((1, 5.0), (2, 7.0)):
        landed = dt.datetime(2025, 1, day)
        land(spark, tables, "price_csv_lines", [(f"f{day}", landed, 0, "timeStamp;value"),
                                                (f"f{day}", landed, 1, f"2025-01-01T00:00:00;{price}")], PRICE_LINE)
        assert [r["price_cents_per_kwh"] for r in pipeline.price_file_values(spark, tables).collect()] == [price]


def test_a_meter_that_is_stored_later_has_a_peak(spark):
    tables = shared_dir(spark, "fresh")
    for meters, meter in enumerate("ab", 1):
        land(spark, tables, "stored_costs", [(meter, T, 1.0, 2.0, 3.0)], STORED)
        assert stored.peak_usage(spark, tables).count() == meters


def test_peaks_read_the_table_once(spark, capsys):
    tables = shared_dir(spark, "fresh")
    land(spark, tables, "stored_costs", [("a", T, 1.0, 2.0, 3.0)], STORED)
    for job in (stored.peak_usage, stored.overview_dashboard):
        job(spark, tables).explain()
        assert capsys.readouterr().out.count("FileScan") == 1


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_text_with_a_line_break_at_its_end_does_not_parse(spark, end):
    row = spark.createDataFrame([("1.5" + end, "2025-01-01T00:00:00" + end, "2025-01-01T00:00:00Z" + end)], "n STRING, w STRING, i STRING")
    parsed = row.select(parse_number(F.col("n")), parse_wall_time(F.col("w")), parse_instant(F.col("i"))).first()
    assert tuple(parsed) == (None, None, None)


def test_cheapest_quarter_of_a_day(spark):
    hours = [("a", dt.datetime(2025, 1, 1, h), dt.datetime(2025, 1, 1, h), 1.0 + h, p, 0.0) for h, p in enumerate([3.0, -1.0, 3.0, 3.0, -1.0])]
    costs = spark.createDataFrame(hours, "meter_id STRING, ts TIMESTAMP, ts_local TIMESTAMP, consumption_kwh DOUBLE, price_cents_per_kwh DOUBLE, cost_eur DOUBLE")
    row = reports.cheap_hour_usage(costs).first()
    assert (row["hours"], row["cheap_hours"], row["cheap_kwh"], row["total_kwh"]) == (5, 1, 2.0, 15.0)
