"""Number parsing and price arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.settings import VAT_RATE

# Optionally signed decimal text with an optional exponent: 12, -0.5, .5, 3., 1e-05.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

_MAX_DOUBLE = 1.7976931348623157e308


def parse_number(text: Column) -> Column:
    """Decimal text as DOUBLE; blank, NaN, infinity, overflow or other text gives null."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value)


def parse_price_text(text: Column) -> Column:
    """A price field: surrounding white space removed, a decimal comma read as a point."""
    cleaned = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), ",", ".")
    return parse_number(cleaned)


def round_half_up(value: Column, digits: int) -> Column:
    """Round a DOUBLE half away from zero on its shortest decimal form."""
    return F.round(value.try_cast("decimal(38,18)"), digits).cast("double")


def with_vat(value: Column, vat_rate: Decimal | str | float = VAT_RATE) -> Column:
    """``value x (1 + vat_rate)`` rounded half away from zero to 2 decimals.

    The product is computed in decimal on the value's shortest decimal form, so
    1.00 gives 1.26 and -1.00 gives -1.26 rather than binary-float artefacts.
    """
    factor = Decimal(1) + Decimal(str(vat_rate))
    return F.round(value.try_cast("decimal(38,18)") * F.lit(factor), 2).cast("double")
