"""Usage profiles and per-hour views of hourly costs.

Inputs are cost frames (see :mod:`spotwatt.operators.reports`).  The dense
weekday-by-hour views first aggregate each meter to at most 168 cells, then
expand every meter's cells into a fixed grid from one bounded map per meter, so
no grid is joined against the meters and no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.time import calendar_columns, instant_to_local, utc_wall_time
from spotwatt.settings import ZONE

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def hourly_profile(costs: DataFrame, clock: str = "local") -> DataFrame:
    """Per meter: samples and mean energy for each hour of day (local or UTC) present."""
    if clock == "local":
        wall = F.col("ts_local")
    elif clock == "utc":
        wall = utc_wall_time(F.col("ts"))
    else:
        raise ValueError(f"clock must be 'local' or 'utc', not {clock!r}")
    return costs.groupBy("meter_id", F.hour(wall).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("consumption_kwh").alias("avg_kwh"))


def fleet_hourly_profile(costs: DataFrame) -> DataFrame:
    """Across all meters: samples, meters, energy and mean energy per local hour of day.

    Rolled up per (hour, meter) first, so counting distinct meters needs no
    separate distinct aggregation.
    """
    per_meter = costs.groupBy(F.hour("ts_local").alias("hour"), "meter_id").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("consumption_kwh").alias("total_kwh"))
    return per_meter.groupBy("hour").agg(
        F.sum("samples").alias("samples"),
        F.count(F.lit(1)).alias("meters"),
        F.sum("total_kwh").alias("total_kwh"),
    ).withColumn("avg_kwh", F.col("total_kwh") / F.col("samples"))


def _cells_by_meter(costs: DataFrame) -> DataFrame:
    """One row per meter with a map: cell (weekday * 24 + hour) -> (total_kwh, samples)."""
    cells = costs.groupBy(
        "meter_id", (F.weekday("ts_local") * 24 + F.hour("ts_local")).alias("cell")
    ).agg(F.sum("consumption_kwh").alias("total_kwh"), F.count(F.lit(1)).alias("samples"))
    return cells.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "cell", F.struct("total_kwh", "samples")))).alias("cells"))


def weekday_hour_grid(costs: DataFrame) -> DataFrame:
    """Per meter: all 168 weekday-by-hour cells with total, count and mean energy; empty cells 0."""
    grid = _cells_by_meter(costs).select(
        "meter_id", "cells", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("cell"))
    cell = F.col("cells")[F.col("cell")]
    total = F.coalesce(cell["total_kwh"], F.lit(0.0))
    samples = F.coalesce(cell["samples"], F.lit(0).cast("bigint"))
    return grid.select(
        "meter_id",
        (F.col("cell") / 24).cast("int").alias("weekday"),
        (F.col("cell") % 24).cast("int").alias("hour"),
        total.alias("total_kwh"),
        samples.alias("samples"),
        F.when(samples > 0, total / samples).otherwise(F.lit(0.0)).alias("avg_kwh"),
    )


def weekday_hour_pivot(costs: DataFrame) -> DataFrame:
    """Per meter: seven weekday rows, Monday first, with 24 hour columns of mean energy (null if empty)."""
    rows = _cells_by_meter(costs).select(
        "meter_id", "cells", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    names = F.array(*[F.lit(d) for d in DAY_NAMES])

    def mean_at(hour: int) -> Column:
        cell = F.col("cells")[F.col("weekday") * 24 + hour]
        return (cell["total_kwh"] / cell["samples"]).alias(f"h{hour}")

    return rows.select(
        "meter_id", F.col("weekday").cast("int").alias("weekday"),
        names[F.col("weekday")].alias("day_name"), *[mean_at(h) for h in range(24)],
    )


def price_consumption_points(stored: DataFrame) -> DataFrame:
    """One (price, energy) pair per stored hour: the data behind a scatter plot."""
    return stored.select(
        "meter_id", "timestamp",
        F.col("price_cents_per_kWh").alias("price_cents_per_kwh"),
        F.col("consumption_kWh").alias("consumption_kwh"),
    )


def hourly_costs_calendar(stored: DataFrame, zone: str = ZONE) -> DataFrame:
    """Every stored hour with its local wall time and calendar keys."""
    local = instant_to_local(F.col("timestamp"), zone)
    keys = calendar_columns(F.col("ts_local"))
    return stored.select("meter_id", "timestamp", local.alias("ts_local")).select(
        "meter_id", "timestamp", "ts_local",
        *[keys[k].alias(k) for k in ("year", "month", "date", "hour", "weekday", "day_name")],
    )
