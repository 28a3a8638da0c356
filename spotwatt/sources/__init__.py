"""Readers with declared schemas for landed tables and raw files."""

from spotwatt.sources.tables import (
    SCHEMAS,
    read_cost_csv_lines,
    read_customer_metadata,
    read_meter_documents,
    read_price_csv_lines,
    read_price_intervals,
    read_spot_feed,
    read_stored_costs,
    read_table,
)

__all__ = [
    "SCHEMAS",
    "read_cost_csv_lines",
    "read_customer_metadata",
    "read_meter_documents",
    "read_price_csv_lines",
    "read_price_intervals",
    "read_spot_feed",
    "read_stored_costs",
    "read_table",
]
