"""Column functions on small made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from spotwatt.functions import (
    existing_wall_time,
    format_local_with_offset,
    instant_to_local,
    local_to_instant,
    parse_instant,
    parse_number,
    parse_price_text,
    parse_wall_time,
    round_half_up,
    utc_wall_time,
    with_vat,
)
from spotwatt.operators.readings import consumption_readings
from spotwatt.sources import SCHEMAS


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_parse_instant_forms(spark):
    texts = ["2025-07-01T00:00:00+0300", "2025-07-01 00:00:00+03:00", "2025-06-30T21:00:00Z",
             "2025-07-01T00:00:00", "2025-07-01T00:00:00.000Z", "2025-13-01T00:00:00Z", "x"]
    got = [r[0] for r in _one_column(spark, texts).select(parse_instant(F.col("x"))).collect()]
    assert got[:3] == [dt.datetime(2025, 6, 30, 21, 0)] * 3
    assert got[3:] == [None, None, None, None]
    frac = _one_column(spark, ["2025-03-01T22:00:00.000Z"]).select(
        parse_instant(F.col("x"), fractional_seconds=True)).first()[0]
    assert frac == dt.datetime(2025, 3, 1, 22, 0)


def test_parse_wall_time_is_strict(spark):
    texts = ["2025-01-01T05:00:00", "2025-01-01 05:00:00", "2025-02-30T00:00:00", "2025-01-01T5:00:00", None]
    got = [r[0] for r in _one_column(spark, texts).select(parse_wall_time(F.col("x"))).collect()]
    assert got == [dt.datetime(2025, 1, 1, 5, 0), None, None, None, None]


def test_numbers(spark):
    texts = ["12", "-0.5", ".5", "3.", "1e-05", "", " 1", "NaN", "Infinity", "1e999", "1,5", "abc", None]
    got = [r[0] for r in _one_column(spark, texts).select(parse_number(F.col("x"))).collect()]
    assert got == [12.0, -0.5, 0.5, 3.0, 1e-05, None, None, None, None, None, None, None, None]
    prices = [r[0] for r in _one_column(spark, [" 1,5 ", "2.25", "\t7\n", "x"]).select(
        parse_price_text(F.col("x"))).collect()]
    assert prices == [1.5, 2.25, 7.0, None]


def test_rounding_and_vat(spark):
    values = _one_column(spark, [1.0, -1.0, 0.125, 2.675, 0.0], "double")
    vat = [r[0] for r in values.select(with_vat(F.col("x"))).collect()]
    assert vat == [1.26, -1.26, 0.16, 3.36, 0.0]
    rounded = [r[0] for r in values.select(round_half_up(F.col("x"), 2)).collect()]
    assert rounded == [1.0, -1.0, 0.13, 2.68, 0.0]


def test_offsets_follow_daylight_saving(spark):
    walls = _one_column(spark, ["2025-01-15T12:00:00", "2025-07-15T12:00:00", "2025-10-26T03:00:00",
                                "2025-03-30T03:00:00"])
    instants = walls.select(local_to_instant(parse_wall_time(F.col("x"))).alias("ts"))
    got = [r[0] for r in instants.select(format_local_with_offset(F.col("ts"))).collect()]
    assert got == ["2025-01-15T12:00:00+0200", "2025-07-15T12:00:00+0300", "2025-10-26T03:00:00+0300",
                   "2025-03-30T04:00:00+0300"]
    second_autumn = spark.createDataFrame([(dt.datetime(2025, 10, 26, 1, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert second_autumn.select(format_local_with_offset(F.col("ts"))).first()[0] == "2025-10-26T03:00:00+0200"


def test_wall_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Half past one for the second time in New York.
        row = spark.sql("SELECT TIMESTAMP '2024-11-03T06:30:00Z' AS ts").select(
            utc_wall_time(F.col("ts")).cast("string"), instant_to_local(F.col("ts")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2024-11-03 06:30:00", "2024-11-03 08:30:00")


def test_the_time_of_a_reading_is_parsed_once_whatever_is_asked_of_it(spark):
    months = [(1, [("2025-01-01T00:00:00", 1.0)], [])]  # made up for the test
    docs = spark.createDataFrame([(1, "1", "consumption", 2025, dt.datetime(2025, 2, 1), months)], SCHEMAS["meter_documents"])
    wall = F.col("ts_local")
    plan = consumption_readings(docs).where(existing_wall_time(wall) == wall)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
