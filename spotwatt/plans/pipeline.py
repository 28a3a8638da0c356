"""Jobs over the landed raw inputs: meter documents, spot feed, price files and intervals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.operators import costs, estimates, gaps, load_shapes, prices, readings
from spotwatt.session import shared_dir, use_utc
from spotwatt.settings import DEFAULT_MARGIN
from spotwatt.sources import (
    read_meter_documents,
    read_price_csv_lines,
    read_price_intervals,
    read_spot_feed,
)


def meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of every landed document's chosen series, with wall-clock hour and kWh."""
    use_utc(spark)
    return readings.meter_readings(read_meter_documents(spark, tables_dir))


def chosen_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and month element: netted, raw or none, and the reading count."""
    use_utc(spark)
    return readings.chosen_series(read_meter_documents(spark, tables_dir))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per meter, role and wall-clock hour, the last landed winning."""
    use_utc(spark)
    docs = read_meter_documents(spark, tables_dir)
    parts = readings.reading_parts(docs)
    return readings.latest_readings(readings.flatten_readings(docs, parts=parts), parts=parts)


def fetch_coverage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and month: raw reading count and first and last timestamps."""
    use_utc(spark)
    return readings.fetch_coverage_log(read_meter_documents(spark, tables_dir))


def production_monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production meter and local month: energy produced, from deduplicated production readings.

    Production documents are fetched alongside consumption documents; this
    report shows what a household fed into the grid each month.
    """
    use_utc(spark)
    return readings.monthly_energy(readings.production_readings(read_meter_documents(spark, tables_dir)))


def netted_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumption meter and local month: the share of hours costed on netted readings."""
    use_utc(spark)
    return readings.netted_share(read_meter_documents(spark, tables_dir))


def spot_prices_with_vat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spot feed as one VAT-inclusive price per wall-clock hour."""
    use_utc(spark)
    return prices.spot_prices_with_vat(read_spot_feed(spark, tables_dir))


def price_file_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed price files as one VAT-inclusive price per wall-clock hour."""
    use_utc(spark)
    return prices.price_file_values(read_price_csv_lines(spark, tables_dir))


def price_file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wall-clock hour: the landed price-file value against the spot feed with VAT."""
    use_utc(spark)
    return prices.price_file_drift(prices.price_file_values(read_price_csv_lines(spark, tables_dir)),
                                   prices.spot_prices_with_vat(read_spot_feed(spark, tables_dir)))


def priced_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption readings paired with their hour's price from the landed price files."""
    use_utc(spark)
    consumption = readings.consumption_readings(read_meter_documents(spark, tables_dir))
    file_prices = prices.price_file_values(read_price_csv_lines(spark, tables_dir))
    return costs.priced_readings(consumption, file_prices)


def missing_cost_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: the stretches of hours without hourly costs, and whether the reading or the price is missing."""
    use_utc(spark)
    consumption = readings.consumption_readings(read_meter_documents(spark, tables_dir))
    return gaps.missing_hours(consumption, prices.price_file_values(read_price_csv_lines(spark, tables_dir)))


def complete_hourly_costs(spark: SparkSession, tables_dir: str, margin: Decimal | str | float = DEFAULT_MARGIN) -> DataFrame:
    """Hourly costs of each meter's whole period, with estimates for the hours that it did not report."""
    use_utc(spark)
    consumption = readings.consumption_readings(read_meter_documents(spark, tables_dir))
    return estimates.complete_hourly_costs(consumption, prices.price_file_values(read_price_csv_lines(spark, tables_dir)), margin)


def load_shape_groups(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Consumption meters grouped by the shape of their daily load, each against its group.

    Writes ``shapes``, ``groups`` (each meter's) and ``centres`` as Parquet under ``output_dir``, a new folder
    beside the session's checkpoints if not given.
    """
    use_utc(spark)
    folder = (output_dir or shared_dir(spark, "load-shapes")).rstrip("/")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    shapes = stored(load_shapes.load_shapes(readings.consumption_readings(read_meter_documents(spark, tables_dir))), "shapes")
    grouped = stored(load_shapes.group_shapes(shapes), "groups")
    return load_shapes.against_centres(grouped, stored(load_shapes.group_centres(grouped), "centres"))


def combine_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts and first and last hours of deduplicated readings per meter and of prices."""
    use_utc(spark)
    consumption = readings.consumption_readings(read_meter_documents(spark, tables_dir))
    file_prices = prices.price_file_values(read_price_csv_lines(spark, tables_dir))
    per_meter = readings.reading_extents(consumption).select(
        F.lit("readings").alias("series"), "meter_id", "records", "first_ts_local", "last_ts_local")
    price_extent = file_prices.agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts_local").alias("first_ts_local"),
        F.max("ts_local").alias("last_ts_local"),
    ).select(F.lit("prices").alias("series"), F.lit(None).cast("string").alias("meter_id"),
             "records", "first_ts_local", "last_ts_local")
    return per_meter.unionByName(price_extent)


def price_interval_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-price service responses flattened to one row per interval."""
    use_utc(spark)
    return prices.price_interval_rows(read_price_intervals(spark, tables_dir))


def current_spot_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spot price in force at each document's fetch instant."""
    use_utc(spark)
    probes = read_meter_documents(spark, tables_dir).select(
        F.col("doc_id").alias("probe_id"), F.col("fetched_at").alias("at"))
    found = prices.price_in_force(probes, read_price_intervals(spark, tables_dir))
    return found.select(F.col("probe_id").alias("doc_id"), F.col("at").alias("fetched_at"), "fetch_id", "price")
