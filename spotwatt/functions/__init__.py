"""Column expressions used inside the table operators."""

from spotwatt.functions.numbers import parse_number, parse_price_text, round_half_up, with_vat
from spotwatt.functions.time import (
    calendar_columns,
    existing_wall_time,
    format_local_with_offset,
    instant_to_local,
    local_to_instant,
    parse_instant,
    parse_wall_time,
    utc_wall_time,
)

__all__ = [
    "calendar_columns",
    "existing_wall_time",
    "format_local_with_offset",
    "instant_to_local",
    "local_to_instant",
    "parse_instant",
    "parse_number",
    "parse_price_text",
    "parse_wall_time",
    "round_half_up",
    "utc_wall_time",
    "with_vat",
]
