"""What a home battery would save a household with its own production."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import round_half_up
from spotwatt.operators.joins import broadcast_if_small
from spotwatt.operators.readings import net_and_gross_readings
from spotwatt.settings import DEFAULT_MARGIN

DEFAULT_CAPACITY_KWH = 10.0

_METERS = ["consumption_meter_id", "production_meter_id"]


def battery_savings(points: DataFrame, docs: DataFrame, prices: DataFrame, capacity_kwh: float = DEFAULT_CAPACITY_KWH,
                    margin: Decimal | str | float = DEFAULT_MARGIN) -> DataFrame:
    """Per household with both meters and month: what a battery takes in, gives back and saves.

    ``points`` is the result of :func:`spotwatt.operators.customers.metering_points`.  The
    battery starts empty.  In each hour with a gross reading, a production reading and a price it takes
    what is produced beyond the use, or gives what is used beyond the production, between empty and
    full and without loss.

    A level depends on all hours before it, yet months are worked out side by side: whatever the
    level at a month's start, its end is that level plus a shift, held between two bounds.
    Chaining these three numbers per month gives each month's first level.
    """
    capacity, zero = F.lit(float(capacity_kwh)), F.lit(0.0)

    def held(level: Column) -> Column:
        return F.least(capacity, F.greatest(zero, level))

    pairs = points.where(F.col("consumption_meter_id").isNotNull() & F.col("production_meter_id").isNotNull())
    meters = pairs.select(*_METERS).distinct().select(*_METERS, F.inline(F.array(
        F.struct(F.col("consumption_meter_id").alias("meter_id"), F.lit("consumption").alias("role")),
        F.struct(F.col("production_meter_id").alias("meter_id"), F.lit("production").alias("role")))))
    readings = net_and_gross_readings(docs.where(F.col("role").isin("consumption", "production")))
    used = F.col("role") == "consumption"
    hours = (
        readings.join(meters, ["meter_id", "role"]).groupBy(*_METERS, "ts_local").agg(
            F.max(F.when(used, F.col("gross_kwh"))).alias("gross"), F.max(F.when(~used, F.col("net_kwh"))).alias("produced"))
        .where("gross IS NOT NULL AND produced IS NOT NULL")
        .join(broadcast_if_small(prices.select("ts_local", "price_cents_per_kwh")), "ts_local"))
    months = hours.groupBy(*_METERS, F.date_format("ts_local", "yyyy-MM").alias("month")).agg(F.sort_array(F.collect_list(F.struct(
        "ts_local", (F.col("produced") - F.col("gross")).alias("change"),
        ((F.col("price_cents_per_kwh") + F.lit(float(margin))) / 100).alias("price")))).alias("hours"))

    effect = F.aggregate("hours", F.struct(zero.alias("shift"), zero.alias("low"), capacity.alias("high")), lambda e, h: F.struct(
        (e["shift"] + h["change"]).alias("shift"), held(e["low"] + h["change"]).alias("low"), held(e["high"] + h["change"]).alias("high")))
    earlier = Window.partitionBy(*_METERS).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    start = F.aggregate("earlier", zero, lambda level, e: F.least(e["high"], F.greatest(e["low"], level + e["shift"])))

    def hour(run: Column, h: Column) -> Column:
        level = held(run["level"] + h["change"])
        fall = F.greatest(zero, run["level"] - level)
        return F.struct(level.alias("level"), (run["charged"] + F.greatest(zero, level - run["level"])).alias("charged"),
                        (run["discharged"] + fall).alias("discharged"), (run["saved"] + fall * h["price"]).alias("saved"))

    run = F.aggregate("hours", F.struct(F.col("start").alias("level"), zero.alias("charged"), zero.alias("discharged"), zero.alias("saved")), hour)
    monthly = (months.withColumn("effect", effect).withColumn("earlier", F.collect_list("effect").over(earlier))
               .withColumn("start", start).select(*_METERS, "month", F.size("hours").cast("bigint").alias("hours"), run.alias("run")))
    return pairs.select("customer_id", *_METERS).join(monthly, _METERS).select(
        "customer_id", "month", "hours", *[round_half_up(F.col(f"run.{value}"), 8).alias(name) for value, name in (
            ("charged", "charged_kwh"), ("discharged", "discharged_kwh"), ("saved", "saved_eur"), ("level", "level_kwh"))])
