"""Estimates for hours that a meter's readings lack."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.time import existing_wall_time
from spotwatt.operators.joins import broadcast_if_small
from spotwatt.settings import DEFAULT_MARGIN, ZONE

_WEEK_HOURS = 7 * 24


def complete_readings(readings: DataFrame, zone: str = ZONE) -> DataFrame:
    """Each hour from a meter's first to its last reading, with estimates where it has none.

    ``readings`` hold one row per meter and wall-clock hour.  A missing hour takes the mean of
    the nearest earlier and the nearest later reading of the same weekday and hour, the only
    one if the other is missing, and null if both are.  The hour that the clock skips in
    spring is left out, and so are readings in it or off the hour.

    Missing hours are what lies between two neighbours of the same weekday and hour, so no
    calendar is joined.  A meter's hours meet in one task; the calendar bounds their number.
    """
    wall, hour, week = F.col("ts_local"), F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 7 DAYS")
    meter = Window.partitionBy("meter_id")
    read = readings.where((F.date_trunc("hour", wall) == wall) & (existing_wall_time(wall, zone) == wall)).select(
        "meter_id", "ts_local", "consumption_kwh", F.min("ts_local").over(meter).alias("first"), F.max("ts_local").over(meter).alias("last"))

    # For each weekday and hour, a mark without energy a week before its first hour and one a week
    # after its last, so that hours outside all readings lie between neighbours, too.
    before = F.sequence(F.col("first") - week, F.col("first") - hour, hour)
    after = F.sequence(F.col("last") + hour, F.col("last") + week, hour)
    marks = F.transform(F.concat(before, after), lambda t: F.struct(t.alias("ts_local"), F.lit(None).cast("double").alias("kwh")))
    own = F.array(F.struct("ts_local", F.col("consumption_kwh").alias("kwh")))
    placed = read.select("meter_id", F.inline(F.when(wall == F.col("first"), F.concat(own, marks)).otherwise(own)))

    slot = Window.partitionBy("meter_id", F.weekday("ts_local"), F.hour("ts_local")).orderBy("ts_local")
    kwh, previous = F.col("kwh"), F.col("previous")
    estimate = F.coalesce((kwh + previous["kwh"]) / 2, kwh, previous["kwh"])
    unread = F.when(previous["ts_local"] + week < wall, F.filter(
        F.sequence(previous["ts_local"] + week, wall - week, week), lambda t: existing_wall_time(t, zone) == t))
    hours = F.concat(
        F.when(kwh.isNotNull(), F.array(F.struct("ts_local", F.lit(False).alias("estimated"), kwh.alias("consumption_kwh"))))
        .otherwise(F.array()),
        F.coalesce(F.transform(unread, lambda t: F.struct(
            t.alias("ts_local"), F.lit(True).alias("estimated"), estimate.alias("consumption_kwh"))), F.array()))
    return placed.withColumn("previous", F.lag(F.struct("ts_local", "kwh")).over(slot)).select("meter_id", F.inline(hours))


def complete_hourly_costs(readings: DataFrame, prices: DataFrame, margin: Decimal | str | float = DEFAULT_MARGIN,
                          zone: str = ZONE) -> DataFrame:
    """:func:`complete_readings` with each hour's price and cost, null where the hour has no price."""
    priced = complete_readings(readings, zone).join(broadcast_if_small(prices.select("ts_local", "price_cents_per_kwh")), "ts_local", "left")
    return priced.select("meter_id", "ts_local", "estimated", "consumption_kwh", "price_cents_per_kwh", (
        F.col("consumption_kwh") * (F.col("price_cents_per_kwh") + F.lit(float(margin))) / 100).alias("cost_eur"))
