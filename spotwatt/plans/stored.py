"""Reports, profiles and filters over the stored hourly-cost table.

Each job reads ``stored_costs`` from ``tables_dir`` with its declared schema and
returns a lazy DataFrame; only the columns a report uses are scanned.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import filters, forecast, profiles, reports
from spotwatt.session import use_utc
from spotwatt.settings import DEFAULT_FIXED_PRICE, DEFAULT_LOOKBACK_DAYS, DEFAULT_MARGIN
from spotwatt.sources import read_price_intervals, read_stored_costs


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_stored_costs(spark, tables_dir)


def _costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.costs_from_stored(_stored(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and local day: hours, energy and cost."""
    return reports.daily_summary(_costs(spark, tables_dir))


def daily_summary_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and UTC day: hours, energy and cost, as warehouse charts group them."""
    return reports.daily_summary(_costs(spark, tables_dir), clock="utc")


def daily_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and local day: plain mean spot price of the hours with a reading."""
    return reports.daily_average_price(_costs(spark, tables_dir))


def month_to_date_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy with its running total inside each local month."""
    return reports.month_to_date_consumption(_costs(spark, tables_dir))


def month_to_date_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean price with the running sum of daily means inside each local month."""
    return reports.month_to_date_price(_costs(spark, tables_dir))


def year_to_date_view(spark: SparkSession, tables_dir: str, view_name: str = "year_to_date") -> DataFrame:
    """The cumulative daily view, also published as a temporary view named ``view_name``."""
    out = reports.year_to_date(_costs(spark, tables_dir))
    out.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: mean energy per local hour of day."""
    return profiles.hourly_profile(_costs(spark, tables_dir))


def hourly_profile_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: mean energy per UTC hour of day."""
    return profiles.hourly_profile(_costs(spark, tables_dir), clock="utc")


def fleet_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All meters: the load shape per local hour of day."""
    return profiles.fleet_hourly_profile(_costs(spark, tables_dir))


def weekday_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: dense 7 x 24 grid of total, count and mean energy."""
    return profiles.weekday_hour_grid(_costs(spark, tables_dir))


def weekday_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: heat-map rows, Monday first, with columns h0..h23."""
    return profiles.weekday_hour_pivot(_costs(spark, tables_dir))


def peak_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: the peak hour."""
    return reports.peak_usage(_costs(spark, tables_dir))


def last_hours(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per meter: the ``n`` most recent stored hours, newest first."""
    return reports.last_hours(_stored(spark, tables_dir), n)


def overview_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: totals, mean and effective price, and the peak hour."""
    return reports.overview(_costs(spark, tables_dir))


def last_days_costs(spark: SparkSession, tables_dir: str, days: int = DEFAULT_LOOKBACK_DAYS,
                    as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Stored hours from local midnight ``days`` days before ``as_of``, with no upper bound."""
    return filters.last_days(_stored(spark, tables_dir), days, as_of)


def costs_for_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Stored hours of one local calendar year."""
    return filters.for_year(_stored(spark, tables_dir), year)


def price_consumption_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (price, energy) pair per stored hour."""
    return profiles.price_consumption_points(_stored(spark, tables_dir))


def hourly_costs_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored hour with local calendar keys."""
    return profiles.hourly_costs_calendar(_stored(spark, tables_dir))


def extended_monthly_report(spark: SparkSession, tables_dir: str,
                            fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter and month: averages, energy per day, cost at the period mean and savings."""
    return reports.extended_monthly_report(_costs(spark, tables_dir), fixed_price)


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter over all its hours: energy, cost, mean price and energy costed at it."""
    return reports.period_totals(_costs(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and local month: hours, energy and cost."""
    return reports.monthly_summary(_costs(spark, tables_dir))


def monthly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and local month: mean price and energy per day with data."""
    return reports.monthly_averages(_costs(spark, tables_dir))


def monthly_effective_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and local month: the consumption-weighted price paid."""
    return reports.monthly_effective_price(_costs(spark, tables_dir))


def compare_contracts(spark: SparkSession, tables_dir: str,
                      fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter: spot against a fixed contract over the whole stored period."""
    return reports.compare_contracts(_costs(spark, tables_dir), fixed_price)


def monthly_comparison(spark: SparkSession, tables_dir: str,
                       fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter and local month: spot against fixed, trend on the effective price."""
    return reports.monthly_comparison(_costs(spark, tables_dir), fixed_price)


def monthly_comparison_mean_basis(spark: SparkSession, tables_dir: str,
                                  fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter and local month: spot against fixed, trend on the plain mean price."""
    return reports.monthly_comparison(_costs(spark, tables_dir), fixed_price, basis="mean")


def monthly_cost_at_period_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month: energy costed at the meter's whole-period mean price."""
    return reports.monthly_cost_at_period_mean(_costs(spark, tables_dir))


def yearly_comparison(spark: SparkSession, tables_dir: str,
                      fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter and local year: spot against fixed with savings and verdict."""
    return reports.yearly_comparison(_costs(spark, tables_dir), fixed_price)


def spot_vs_fixed_report(spark: SparkSession, tables_dir: str,
                         fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per meter: monthly rows and a total row comparing spot with a fixed contract."""
    return reports.spot_vs_fixed_report(_costs(spark, tables_dir), fixed_price)


def spot_cheaper_share(spark: SparkSession, tables_dir: str,
                       fixed_price: float = DEFAULT_FIXED_PRICE) -> DataFrame:
    """Per local month: how many meters were cheaper on spot."""
    return reports.spot_cheaper_share(_costs(spark, tables_dir), fixed_price)


def cheap_hour_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and local month: how much of the energy was used in each day's cheapest hours."""
    return reports.cheap_hour_usage(_costs(spark, tables_dir))


def upcoming_cost_forecast(spark: SparkSession, tables_dir: str, margin: Decimal | str | float = DEFAULT_MARGIN) -> DataFrame:
    """Per meter and priced interval still to come: expected energy and what it will cost."""
    return forecast.upcoming_costs(_costs(spark, tables_dir), read_price_intervals(spark, tables_dir), margin)


def hourly_cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and local month: the bill split into spot energy before VAT, VAT and margin."""
    return reports.cost_breakdown(_costs(spark, tables_dir))


def top_saving_meters(spark: SparkSession, tables_dir: str,
                      fixed_price: float = DEFAULT_FIXED_PRICE, n: int = 10) -> DataFrame:
    """Per local year: the ``n`` meters that saved most on spot."""
    return reports.top_saving_meters(_costs(spark, tables_dir), fixed_price, n)
