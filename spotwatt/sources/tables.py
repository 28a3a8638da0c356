"""Landed tables, read as Parquet with declared schemas.

A declared schema keeps meter ids as text (they can start with ``00``), avoids a
schema-inference pass over the data, and lets Spark prune every column a job does
not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_READING = "STRUCT<t: STRING, v: DOUBLE>"

SCHEMAS: dict[str, str] = {
    # One landed year document per fetch of a meter.
    "meter_documents": (
        "doc_id BIGINT, meter_id STRING, role STRING, year INT, fetched_at TIMESTAMP, "
        f"months ARRAY<STRUCT<month: INT, hourly_values: ARRAY<{_READING}>, "
        f"hourly_values_netted: ARRAY<{_READING}>>>"
    ),
    # One account metadata response per fetch: customer id -> metering points.
    "customer_metadata": (
        "response_id BIGINT, fetched_at TIMESTAMP, customer_datas MAP<STRING, "
        "STRUCT<meteringpoints: ARRAY<STRUCT<gsrn: STRING, type: STRING, "
        "additional_information: STRING, device: STRUCT<name: STRING>>>>>"
    ),
    # Hourly spot-price feed records before VAT.
    "spot_feed": (
        "fetch_id BIGINT, fetched_at TIMESTAMP, pos INT, timeStamp STRING, value DOUBLE, "
        "timeStampDay STRING, timeStampHour STRING, unit STRING, priceArea STRING"
    ),
    # Landed ';'-separated price files, one row per text line (line 0 is the header).
    "price_csv_lines": "file_name STRING, landed_at TIMESTAMP, line_no INT, line STRING",
    # Current-price service responses: UTC intervals, newest first.
    "price_intervals": (
        "fetch_id BIGINT, fetched_at TIMESTAMP, "
        "prices ARRAY<STRUCT<startDate: STRING, endDate: STRING, price: DOUBLE>>"
    ),
    # Landed hourly cost CSV files, one row per text line (line 0 is the header).
    "cost_csv_lines": (
        "file_name STRING, meter_id STRING, landed_at TIMESTAMP, line_no INT, line STRING"
    ),
    # The database copy of hourly costs: one row per meter and instant.
    "stored_costs": (
        "meter_id STRING, timestamp TIMESTAMP, consumption_kWh DOUBLE, "
        "price_cents_per_kWh DOUBLE, cost_euros DOUBLE"
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_meter_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_documents")


def read_customer_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_metadata")


def read_spot_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spot_feed")


def read_price_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_csv_lines")


def read_price_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_intervals")


def read_cost_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cost_csv_lines")


def read_stored_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_costs")
