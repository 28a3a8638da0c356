"""Recurring runs that publish what others read: the dashboard's pages and the warehouse's cumulative view."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.operators import costs, profiles, reports, uploads
from spotwatt.plans.jobs import refresh_year_costs
from spotwatt.session import shared_dir, use_utc
from spotwatt.settings import DEFAULT_FIXED_PRICE, DEFAULT_MARGIN
from spotwatt.sources import read_cost_csv_lines, read_stored_costs
from spotwatt.sources.files import read_cost_table
from spotwatt.streaming.uploads import file_lines

PAGE_SCHEMA = "meter_id STRING, item STRING, measure STRING, value DOUBLE, page STRING"


def _page(report: DataFrame, item: Column | str, measures: list[str]) -> DataFrame:
    """A report as one row per meter, item and measure."""
    wide = report.select("meter_id", F.col(item).cast("string").alias("item") if isinstance(item, str) else item.alias("item"),
                         *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(["meter_id", "item"], measures, "measure", "value")


def dashboard_pages(hourly: DataFrame, fixed_price: float = DEFAULT_FIXED_PRICE) -> dict[str, DataFrame]:
    """The data of each dashboard page from an hourly cost table, as (meter_id, item, measure, value)."""
    frame = costs.costs_for_reports(hourly)
    # The peak is shown, and ties are settled, by the clock on the wall.
    by_wall_clock = reports.overview(frame.withColumn("ts", F.col("ts_local").cast("timestamp")))
    peak = F.date_format("peak_timestamp", "yyyy-MM-dd'T'HH:mm:ss")
    cell = F.concat_ws("-", "weekday", F.lpad(F.col("hour").cast("string"), 2, "0"))
    return {
        "overview": _page(by_wall_clock, F.lit("total"), ["total_kwh", "total_cost_eur", "avg_price"]).unionByName(
            _page(by_wall_clock, peak, ["peak_kwh"])),
        "consumption": _page(reports.month_to_date_consumption(frame), "date", ["daily_kwh", "month_to_date_kwh"]),
        "prices": _page(reports.month_to_date_price(frame), "date", ["avg_price", "month_to_date_price"]),
        "patterns": _page(profiles.weekday_hour_grid(frame), cell, ["total_kwh", "samples", "avg_kwh"]),
        "annual": _page(reports.spot_vs_fixed_report(frame, fixed_price), "period",
                        ["total_kwh", "total_cost_eur", "effective_price", "fixed_cost_eur", "savings_eur"]),
    }


def dashboard_refresh(spark: SparkSession, tables_dir: str, year: int = 2025, margin: Decimal | str | float = DEFAULT_MARGIN,
                      fixed_price: float = DEFAULT_FIXED_PRICE, target: str | None = None,
                      output: str | None = None) -> DataFrame:
    """The nightly update: rebuild ``year``'s hourly costs in ``target``, then write every dashboard page from them.

    Each page replaces its own folder ``page=<name>`` under ``output``.
    """
    hourly = refresh_year_costs(spark, tables_dir, year, margin, target)
    output = output or shared_dir(spark, "dashboard")
    for name, rows in dashboard_pages(hourly, fixed_price).items():
        rows.write.mode("overwrite").parquet(f"{output.rstrip('/')}/page={name}")
    return spark.read.schema(PAGE_SCHEMA).parquet(output).select("page", "meter_id", "item", "measure", "value")


def load_cost_table(spark: SparkSession, lines: DataFrame, table: str, initial: DataFrame,
                    location: str | None = None) -> None:
    """Upsert the good files among ``lines`` into the catalog table ``table``.

    A missing table is created and starts as ``initial``; both have the columns of
    stored costs.  The new content goes to a folder of its own under ``location``
    (by default the cluster's shared folder) and the table is then pointed at it, so
    readers see all of a load or none, and a load that fails changes nothing.
    Earlier contents stay until their folders are removed.
    """
    exists = spark.catalog.tableExists(table)
    current = read_cost_table(spark, table) if exists else initial
    merged = uploads.merge_costs(uploads.stored_as_rows(current), uploads.cost_upload_rows(lines)).select(
        "meter_id", "timestamp", F.col("consumption_kwh").alias("consumption_kWh"),
        F.col("price_cents_per_kwh").alias("price_cents_per_kWh"), F.col("cost_eur").alias("cost_euros"))
    version = f"{location.rstrip('/')}/{uuid.uuid4().hex}" if location else shared_dir(spark, "cost-table")
    merged.write.parquet(version)
    if exists:
        quoted = version.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=version, source="parquet", schema=merged.schema)


def warehouse_cumulative_report(spark: SparkSession, tables_dir: str, table: str | None = None,
                                view: str = "cumulative_costs", files: str | None = None) -> DataFrame:
    """Load landed cost files into a named table, then publish its cumulative daily view as ``view``.

    ``files`` is one cost file, or a folder of them, in ``meter_id=<id>`` folders; by
    default the landed lines are loaded.  Without a ``table`` name the run makes a new table.
    """
    use_utc(spark)
    table = table or f"hourly_costs_{uuid.uuid4().hex[:12]}"
    lines = read_cost_csv_lines(spark, tables_dir) if files is None else file_lines(
        spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).text(files, wholetext=True))
    load_cost_table(spark, lines, table, read_stored_costs(spark, tables_dir))
    reports.year_to_date(reports.costs_from_stored(read_cost_table(spark, table))).createOrReplaceTempView(view)
    return spark.table(view)
