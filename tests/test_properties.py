"""Properties of the reports and plans, on the landed test tables."""

import pytest
from pyspark.sql import functions as F

from spotwatt.operators import reports
from spotwatt.operators.dedupe import chronological, keep_last
from spotwatt.plans import pipeline, stored
from spotwatt.sources import read_stored_costs
from tests.compare import assert_frames_match, data_dir


@pytest.fixture(scope="module")
def costs(spark):
    return reports.costs_from_stored(read_stored_costs(spark, data_dir("sf0.01")))


def test_daily_monthly_and_period_totals_agree(costs):
    daily = reports.daily_summary(costs).groupBy("meter_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("total_kwh").alias("d_kwh"), F.sum("total_cost_eur").alias("d_cost"), F.sum("hours").alias("d_hours"))
    monthly = reports.monthly_summary(costs)
    joined = monthly.join(daily, ["meter_id", "month"], "full").collect()
    assert joined and all(r["hours"] == r["d_hours"] for r in joined)
    assert all(r["total_kwh"] == pytest.approx(r["d_kwh"]) and r["total_cost_eur"] == pytest.approx(r["d_cost"])
               for r in joined)
    period = {r["meter_id"]: r for r in reports.period_totals(costs).collect()}
    per_meter = monthly.groupBy("meter_id").agg(F.sum("total_kwh").alias("kwh"), F.sum("hours").alias("hours"))
    for r in per_meter.collect():
        assert period[r["meter_id"]]["total_kwh"] == pytest.approx(r["kwh"])
        assert period[r["meter_id"]]["hours"] == r["hours"]


def test_last_running_sum_is_the_month_total(costs):
    mtd = reports.month_to_date_consumption(costs).withColumn("month", F.date_format("date", "yyyy-MM"))
    last = keep_last(mtd, ["meter_id", "month"], order=["date"], values=["month_to_date_kwh"])
    totals = {(r["meter_id"], r["month"]): r["total_kwh"] for r in reports.monthly_summary(costs).collect()}
    for r in last.collect():
        assert r["month_to_date_kwh"] == pytest.approx(totals[(r["meter_id"], r["month"])])


def test_results_do_not_depend_on_partition_count(spark):
    tables = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = stored.spot_vs_fixed_report(spark, tables).toPandas()
        latest_one = pipeline.latest_readings(spark, tables).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = stored.spot_vs_fixed_report(spark, tables)
        latest_many = pipeline.latest_readings(spark, tables)
        assert_frames_match(many, one, ["meter_id", "period"])
        assert_frames_match(latest_many, latest_one, ["meter_id", "role", "ts_local"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_keep_last_is_deterministic_and_chronological_limits(spark):
    rows = spark.createDataFrame(
        [("a", 1, 10), ("a", 3, 30), ("a", 2, 20), ("b", 5, 50), ("b", 5, 50)], "k string, seq int, v int")
    assert sorted(tuple(r) for r in keep_last(rows, ["k"], ["seq"], ["v"]).collect()) == [("a", 30), ("b", 50)]
    first = chronological(rows, "seq", first=2, by=["k"]).where("k = 'a'").orderBy("rank").collect()
    assert [(r["seq"], r["rank"]) for r in first] == [(1, 1), (2, 2)]
    last = chronological(rows, "seq", last=1, by=["k"]).where("k = 'a'").collect()
    assert [(r["seq"], r["rank"]) for r in last] == [(3, 1)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_parquet_scan(spark):
    tables = data_dir("sf0.01")
    plan = _plan(stored.costs_for_year(spark, tables))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    scan = _plan(stored.monthly_summary(spark, tables))
    assert "price_cents_per_kWh" not in scan.split("ReadSchema:")[1].split("\n")[0]
