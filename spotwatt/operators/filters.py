"""Time filters on stored hours.

Cut-offs are computed once on the Spark driver as UTC instants, so the filter is a
plain comparison with a literal that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.settings import DEFAULT_LOOKBACK_DAYS, ZONE


def local_midnight_utc(day: dt.date, zone: str = ZONE) -> dt.datetime:
    """The UTC instant of local midnight at the start of ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc)


def last_days(stored: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS, as_of: dt.date | None = None,
              zone: str = ZONE, column: str = "timestamp") -> DataFrame:
    """Rows at or after local midnight ``days`` days before ``as_of`` (today by default); no upper bound."""
    if as_of is None:
        as_of = dt.datetime.now(ZoneInfo(zone)).date()
    cutoff = local_midnight_utc(as_of - dt.timedelta(days=days), zone)
    return stored.where(F.col(column) >= F.lit(cutoff))


def for_year(stored: DataFrame, year: int, zone: str = ZONE, column: str = "timestamp") -> DataFrame:
    """Rows whose instant falls in local calendar ``year``."""
    start = local_midnight_utc(dt.date(year, 1, 1), zone)
    end = local_midnight_utc(dt.date(year + 1, 1, 1), zone)
    return stored.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))
