"""What the hours with a published price will cost."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.time import instant_to_local
from spotwatt.operators.joins import broadcast_if_small
from spotwatt.operators.prices import price_interval_rows
from spotwatt.operators.profiles import weekday_hour_grid
from spotwatt.settings import DEFAULT_MARGIN, ZONE


def upcoming_intervals(responses: DataFrame) -> DataFrame:
    """The intervals that the latest response prices and that had not begun when it was fetched.

    Of intervals with one start, the first listed counts.
    """
    latest = responses.agg(F.max_by(
        F.struct("fetch_id", "fetched_at", "prices"), F.struct("fetched_at", "fetch_id")).alias("latest")).select("latest.*")
    ahead = price_interval_rows(latest).where(
        (F.col("end_ts") > F.col("start_ts")) & (F.col("start_ts") >= F.col("fetched_at")))
    return ahead.groupBy("start_ts").agg(F.min_by(F.struct("end_ts", "price"), "pos").alias("first")).select("start_ts", "first.*")


def upcoming_costs(costs: DataFrame, responses: DataFrame, margin: Decimal | str | float = DEFAULT_MARGIN,
                   zone: str = ZONE) -> DataFrame:
    """Per meter and interval still to come: energy expected from the meter's weekly pattern, and its cost.

    The pattern has every weekday and hour for every meter, so joining on these gives
    each meter all intervals.  Energy and cost are null where the meter has no such hour.
    """
    local = instant_to_local(F.col("start_ts"), zone)
    intervals = upcoming_intervals(responses).select(
        "*", F.weekday(local).alias("weekday"), F.hour(local).alias("hour"),
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 3_600_000_000).alias("length"))
    expected = F.when(F.col("samples") > 0, F.col("avg_kwh") * F.col("length"))
    return weekday_hour_grid(costs).join(broadcast_if_small(intervals), ["weekday", "hour"]).select(
        "meter_id", "start_ts", "end_ts", "price", expected.alias("expected_kwh"),
        (expected * (F.col("price") + F.lit(float(margin))) / 100).alias("expected_cost_eur"))
