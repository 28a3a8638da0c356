"""Cost reports over hourly costs: daily, monthly, yearly and whole-period views.

Every report takes a *cost frame* with the columns

    meter_id, ts (TIMESTAMP instant), ts_local (TIMESTAMP_NTZ wall time),
    consumption_kwh, price_cents_per_kwh (VAT included, no margin), cost_eur

(see :func:`costs_from_stored`) and groups on ``meter_id`` plus calendar keys
taken from the local wall time.  All groupings are hash aggregations with a
map-side partial step, so a meter holding a large share of the rows is reduced
before the shuffle; running totals are windows over the small daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.time import instant_to_local, utc_wall_time
from spotwatt.operators.dedupe import chronological
from spotwatt.settings import DEFAULT_FIXED_PRICE, VAT_RATE, ZONE


def costs_from_stored(stored: DataFrame, zone: str = ZONE) -> DataFrame:
    """Cost frame from the stored database copy (``timestamp`` instants, capitalised names)."""
    return stored.select(
        "meter_id",
        F.col("timestamp").alias("ts"),
        instant_to_local(F.col("timestamp"), zone).alias("ts_local"),
        F.col("consumption_kWh").alias("consumption_kwh"),
        F.col("price_cents_per_kWh").alias("price_cents_per_kwh"),
        F.col("cost_euros").alias("cost_eur"),
    )


# ---------------------------------------------------------------- expressions

def effective_price(total_cost: Column, total_kwh: Column) -> Column:
    """Consumption-weighted price with margin, cents/kWh; null when energy is 0."""
    return F.try_divide(total_cost * 100, total_kwh)


def fixed_cost(total_kwh: Column, fixed_price: float) -> Column:
    return total_kwh * F.lit(float(fixed_price)) / 100


def savings_percent(savings: Column, fixed: Column) -> Column:
    return F.try_divide(savings * 100, fixed)


def verdict(savings: Column) -> Column:
    """'spot' when the spot contract was strictly cheaper, else 'fixed'."""
    return F.when(savings > 0, F.lit("spot")).otherwise(F.lit("fixed"))


def trend(price: Column, fixed_price: float) -> Column:
    """'down' below the fixed price, 'up' at or above it, null for a null price."""
    return (F.when(price.isNull(), F.lit(None).cast("string"))
            .when(price < F.lit(float(fixed_price)), F.lit("down"))
            .otherwise(F.lit("up")))


def _sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("hours"),
        F.sum("consumption_kwh").alias("total_kwh"),
        F.sum("cost_eur").alias("total_cost_eur"),
        F.sum("price_cents_per_kwh").alias("price_sum"),
    ]


def _local_wall(clock: str) -> Column:
    if clock == "local":
        return F.col("ts_local")
    if clock == "utc":
        return utc_wall_time(F.col("ts"))
    raise ValueError(f"clock must be 'local' or 'utc', not {clock!r}")


# ---------------------------------------------------------------- rollups

def daily_rollup(costs: DataFrame, clock: str = "local") -> DataFrame:
    """Per meter and calendar day: hours, energy, cost and the sum of prices."""
    return costs.groupBy("meter_id", F.to_date(_local_wall(clock)).alias("date")).agg(*_sums())


def monthly_rollup(costs: DataFrame) -> DataFrame:
    """Per meter and local 'YYYY-MM' month: hours, energy, cost and the sum of prices."""
    return costs.groupBy("meter_id", F.date_format("ts_local", "yyyy-MM").alias("month")).agg(*_sums())


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Months rolled up from daily rows, with the number of days that have data."""
    return daily.groupBy("meter_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("hours").alias("hours"),
        F.sum("total_kwh").alias("total_kwh"),
        F.sum("total_cost_eur").alias("total_cost_eur"),
        F.sum("price_sum").alias("price_sum"),
        F.count(F.lit(1)).alias("days_with_data"),
    )


def meter_rollup(costs: DataFrame) -> DataFrame:
    """Per meter over all its hours: hours, energy, cost and the sum of prices."""
    return costs.groupBy("meter_id").agg(*_sums())


def _avg_price() -> Column:
    return (F.col("price_sum") / F.col("hours")).alias("avg_price")


# ---------------------------------------------------------------- daily

def daily_summary(costs: DataFrame, clock: str = "local") -> DataFrame:
    """Per meter and calendar day (local or UTC): hours, energy and cost."""
    return daily_rollup(costs, clock).select("meter_id", "date", "hours", "total_kwh", "total_cost_eur")


def daily_average_price(costs: DataFrame) -> DataFrame:
    """Per meter and local day: plain mean price of the hours with a reading."""
    return daily_rollup(costs).select("meter_id", "date", "hours", _avg_price())


def month_to_date_consumption(costs: DataFrame) -> DataFrame:
    """Daily energy and its running total, restarting each local month."""
    w = (Window.partitionBy("meter_id", F.date_format("date", "yyyy-MM"))
         .orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = daily_rollup(costs)
    return daily.select(
        "meter_id", "date", F.col("total_kwh").alias("daily_kwh"),
        F.sum("total_kwh").over(w).alias("month_to_date_kwh"),
    )


def month_to_date_price(costs: DataFrame) -> DataFrame:
    """Daily mean price and the running sum of daily means, restarting each month."""
    w = (Window.partitionBy("meter_id", F.date_format("date", "yyyy-MM"))
         .orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = daily_rollup(costs).withColumn("avg_price", _avg_price())
    return daily.select("meter_id", "date", "avg_price", F.sum("avg_price").over(w).alias("month_to_date_price"))


def year_to_date(costs: DataFrame) -> DataFrame:
    """The cumulative daily view: day sums and mean price, with year-to-date energy and cost."""
    return year_to_date_of_days(daily_rollup(costs))


def year_to_date_of_days(daily: DataFrame) -> DataFrame:
    """The cumulative daily view from the rows of :func:`daily_rollup`, computed or stored."""
    w = (Window.partitionBy("meter_id", F.year("date"))
         .orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "meter_id", "date",
        F.col("total_kwh").alias("daily_consumption_kwh"),
        (F.col("price_sum") / F.col("hours")).alias("avg_price_cents_per_kwh"),
        F.col("total_cost_eur").alias("total_daily_cost_euros"),
        F.sum("total_kwh").over(w).alias("cumulative_consumption_kwh"),
        F.sum("total_cost_eur").over(w).alias("cumulative_cost_euros"),
    )


# ---------------------------------------------------------------- monthly

def monthly_summary(costs: DataFrame) -> DataFrame:
    """Per meter and local month: hours, energy and cost."""
    return monthly_rollup(costs).select("meter_id", "month", "hours", "total_kwh", "total_cost_eur")


def monthly_averages(costs: DataFrame) -> DataFrame:
    """Per meter and local month: plain mean price and energy per day that has data."""
    monthly = monthly_from_daily(daily_rollup(costs))
    return monthly.select(
        "meter_id", "month", _avg_price(),
        F.col("days_with_data").cast("int").alias("days_with_data"),
        (F.col("total_kwh") / F.col("days_with_data")).alias("kwh_per_day"),
    )


def monthly_effective_price(costs: DataFrame) -> DataFrame:
    """Per meter and local month: the consumption-weighted price paid, margin included."""
    return monthly_rollup(costs).select(
        "meter_id", "month", "total_kwh", "total_cost_eur",
        effective_price(F.col("total_cost_eur"), F.col("total_kwh")).alias("effective_price"),
    )


def monthly_comparison(costs: DataFrame, fixed_price: float = DEFAULT_FIXED_PRICE,
                       basis: str = "effective") -> DataFrame:
    """Per meter and local month: spot cost against a fixed price, with savings and a trend.

    ``basis='effective'`` puts the weighted price with margin in ``effective_price``
    and bases the trend on it; ``basis='mean'`` reports the plain mean price as
    ``avg_price`` and bases the trend on that instead.
    """
    monthly = monthly_rollup(costs)
    fixed = fixed_cost(F.col("total_kwh"), fixed_price)
    if basis == "effective":
        price = effective_price(F.col("total_cost_eur"), F.col("total_kwh")).alias("effective_price")
    elif basis == "mean":
        price = _avg_price()
    else:
        raise ValueError(f"basis must be 'effective' or 'mean', not {basis!r}")
    out = monthly.select(
        "meter_id", "month", "total_kwh", "total_cost_eur", price,
        fixed.alias("fixed_cost_eur"),
        (fixed - F.col("total_cost_eur")).alias("savings_eur"),
    )
    price_name = "effective_price" if basis == "effective" else "avg_price"
    return out.withColumn("trend", trend(F.col(price_name), fixed_price))


def monthly_cost_at_period_mean(costs: DataFrame) -> DataFrame:
    """Each month's energy costed at the meter's whole-period plain mean price."""
    per_meter = Window.partitionBy("meter_id")
    monthly = monthly_rollup(costs).withColumn(
        "period_avg_price", F.sum("price_sum").over(per_meter) / F.sum("hours").over(per_meter))
    return monthly.select(
        "meter_id", "month", "total_kwh", "period_avg_price",
        (F.col("total_kwh") * F.col("period_avg_price") / 100).alias("cost_at_period_mean_eur"),
    )


def extended_monthly_report(costs: DataFrame, fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter and month: averages, energy per day, cost at the period mean, savings, mean-price trend."""
    per_meter = Window.partitionBy("meter_id")
    monthly = monthly_from_daily(daily_rollup(costs)).withColumn(
        "period_avg_price", F.sum("price_sum").over(per_meter) / F.sum("hours").over(per_meter))
    fixed = fixed_cost(F.col("total_kwh"), fixed_price)
    avg_price = F.col("price_sum") / F.col("hours")
    return monthly.select(
        "meter_id", "month", "hours", "total_kwh", "total_cost_eur",
        avg_price.alias("avg_price"),
        (F.col("total_kwh") / F.col("days_with_data")).alias("kwh_per_day"),
        effective_price(F.col("total_cost_eur"), F.col("total_kwh")).alias("effective_price"),
        fixed.alias("fixed_cost_eur"),
        (fixed - F.col("total_cost_eur")).alias("savings_eur"),
        (F.col("total_kwh") * F.col("period_avg_price") / 100).alias("cost_at_period_mean_eur"),
        trend(avg_price, fixed_price).alias("trend"),
    )


def _comparison_columns(fixed_price: float) -> list[Column]:
    fixed = fixed_cost(F.col("total_kwh"), fixed_price)
    savings = fixed - F.col("total_cost_eur")
    return [
        effective_price(F.col("total_cost_eur"), F.col("total_kwh")).alias("effective_price"),
        fixed.alias("fixed_cost_eur"),
        savings.alias("savings_eur"),
        savings_percent(savings, fixed).alias("savings_percent"),
    ]


def spot_vs_fixed_report(costs: DataFrame, fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter: one row per local month and one 'total' row, spot cost against a fixed price.

    The total rows are rolled up from the monthly rows, so the hourly data is
    aggregated once.
    """
    monthly = monthly_rollup(costs)
    totals = monthly.groupBy("meter_id").agg(
        F.lit("total").alias("month"),
        F.sum("hours").alias("hours"),
        F.sum("total_kwh").alias("total_kwh"),
        F.sum("total_cost_eur").alias("total_cost_eur"),
        F.sum("price_sum").alias("price_sum"),
    )
    months = monthly.select("meter_id", "month", "hours", "total_kwh", "total_cost_eur", "price_sum")
    both = months.unionByName(totals).select(
        "meter_id", F.col("month").alias("period"), "hours", "total_kwh", "total_cost_eur",
        _avg_price(), *_comparison_columns(fixed_price),
    )
    judgement = F.when(
        F.col("period") == "total", verdict(F.col("savings_eur"))
    ).otherwise(trend(F.col("effective_price"), fixed_price))
    return both.withColumn("judgement", judgement)


# ---------------------------------------------------------------- yearly and whole period

def yearly_comparison(costs: DataFrame, fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter and local calendar year: spot cost against a fixed price, savings and verdict."""
    yearly = costs.groupBy("meter_id", F.year("ts_local").alias("year")).agg(
        F.sum("consumption_kwh").alias("total_kwh"), F.sum("cost_eur").alias("total_cost_eur"))
    return yearly.select(
        "meter_id", "year", "total_kwh", "total_cost_eur", *_comparison_columns(fixed_price)
    ).withColumn("verdict", verdict(F.col("savings_eur")))


def period_totals(costs: DataFrame) -> DataFrame:
    """Per meter over all its hours: energy, cost, plain mean price and energy costed at it."""
    return meter_rollup(costs).select(
        "meter_id", "hours", "total_kwh", "total_cost_eur", _avg_price(),
        (F.col("total_kwh") * F.col("price_sum") / F.col("hours") / 100).alias("cost_at_avg_price_eur"),
    )


def compare_contracts(costs: DataFrame, fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter over its whole period: was spot cheaper than the fixed price, and by how much."""
    totals = costs.groupBy("meter_id").agg(
        F.sum("consumption_kwh").alias("total_kwh"), F.sum("cost_eur").alias("total_cost_eur"))
    return totals.select(
        "meter_id", "total_kwh", "total_cost_eur", *_comparison_columns(fixed_price)
    ).withColumn("verdict", verdict(F.col("savings_eur")))


def _peak() -> Column:
    """Aggregate of the largest hourly energy with the earliest instant that had it."""
    return F.max(F.struct(F.col("consumption_kwh").alias("kwh"), (-F.unix_micros("ts")).alias("earliest"))).alias("peak")


def _peak_columns() -> list[Column]:
    return [F.col("peak.kwh").alias("peak_kwh"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_timestamp")]


def overview(costs: DataFrame) -> DataFrame:
    """Dashboard overview per meter: totals, mean and effective price, and the peak hour."""
    return costs.groupBy("meter_id").agg(*_sums(), _peak()).select(
        "meter_id", "hours", "total_kwh", "total_cost_eur", _avg_price(),
        effective_price(F.col("total_cost_eur"), F.col("total_kwh")).alias("effective_price"), *_peak_columns(),
    )


def peak_usage(costs: DataFrame, zone: str = ZONE) -> DataFrame:
    """Per meter: the highest hourly energy and its instant; the earliest instant wins a tie."""
    return costs.groupBy("meter_id").agg(_peak()).select("meter_id", *_peak_columns()).select(
        "meter_id", "peak_kwh", "peak_timestamp",
        instant_to_local(F.col("peak_timestamp"), zone).alias("peak_local"),
    )


def last_hours(stored: DataFrame, n: int = 5) -> DataFrame:
    """Per meter: its ``n`` latest stored hours, rank 1 the newest.

    The rank filter lets Spark apply a per-task group limit before the shuffle,
    so each task ships at most ``n`` rows per meter.
    """
    ranked = chronological(stored, "timestamp", last=n)
    return ranked.select("meter_id", "rank", "timestamp", "consumption_kWh", "price_cents_per_kWh", "cost_euros")


def spot_cheaper_share(costs: DataFrame, fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per local month across meters: how many meters were cheaper on spot, and the share."""
    monthly = monthly_comparison(costs, fixed_price)
    return monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("meters"),
        F.count(F.when(F.col("savings_eur") > 0, True)).alias("spot_cheaper"),
    ).withColumn("share", F.col("spot_cheaper") / F.col("meters"))


def cheap_hour_usage(costs: DataFrame) -> DataFrame:
    """Per meter and local month: the share of energy used in each day's cheapest quarter of hours.

    A day's hours are ranked by price, equal prices by time; an hour is cheap if
    its rank is at most a quarter of the day's number of hours.  The share is null
    for a month without energy.
    """
    day = Window.partitionBy("meter_id", F.to_date("ts_local"))
    ranked = costs.select(
        "meter_id", F.date_format("ts_local", "yyyy-MM").alias("month"), "consumption_kwh",
        (4 * F.row_number().over(day.orderBy("price_cents_per_kwh", "ts")) <= F.count(F.lit(1)).over(day)).alias("cheap"))
    return ranked.groupBy("meter_id", "month").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if("cheap").alias("cheap_hours"), F.sum("consumption_kwh").alias("total_kwh"),
        F.sum(F.when(F.col("cheap"), F.col("consumption_kwh")).otherwise(0.0)).alias("cheap_kwh"),
    ).withColumn("cheap_share", F.col("cheap_kwh") / F.nullif("total_kwh", F.lit(0.0)))


def cost_breakdown(costs: DataFrame, vat_rate: float = float(VAT_RATE)) -> DataFrame:
    """Per meter and local month: what the spot bill consists of.

    ``energy_cost_eur`` is ``Σ kWh x price / 100`` with the VAT-inclusive
    price; ``spot_before_vat_eur`` is that amount without VAT, ``vat_eur`` the
    VAT in it, and ``margin_eur`` what the stored cost adds on top (cost minus
    energy cost), so no margin value has to be assumed.
    """
    energy = F.col("consumption_kwh") * F.col("price_cents_per_kwh") / 100
    monthly = costs.groupBy("meter_id", F.date_format("ts_local", "yyyy-MM").alias("month")).agg(
        F.sum("consumption_kwh").alias("total_kwh"),
        F.sum("cost_eur").alias("total_cost_eur"),
        F.sum(energy).alias("energy_cost_eur"),
    )
    before_vat = F.col("energy_cost_eur") / (1 + float(vat_rate))
    return monthly.select(
        "meter_id", "month", "total_kwh", "total_cost_eur", "energy_cost_eur",
        before_vat.alias("spot_before_vat_eur"),
        (F.col("energy_cost_eur") - before_vat).alias("vat_eur"),
        (F.col("total_cost_eur") - F.col("energy_cost_eur")).alias("margin_eur"),
    )


def top_saving_meters(costs: DataFrame, fixed_price: float = DEFAULT_FIXED_PRICE, n: int = 10) -> DataFrame:
    """Per local year: the ``n`` meters with the largest savings on spot, ties by meter id."""
    yearly = costs.groupBy("meter_id", F.year("ts_local").alias("year")).agg(
        F.sum("consumption_kwh").alias("total_kwh"), F.sum("cost_eur").alias("total_cost_eur"))
    yearly = yearly.withColumn(
        "savings_eur", fixed_cost(F.col("total_kwh"), fixed_price) - F.col("total_cost_eur"))
    w = Window.partitionBy("year").orderBy(F.col("savings_eur").desc(), F.col("meter_id").asc())
    ranked = yearly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("year", "rank", "meter_id", "total_kwh", "total_cost_eur", "savings_eur")
