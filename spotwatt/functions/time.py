"""Wall-clock and instant handling.

Readings and prices are keyed by Europe/Helsinki wall-clock hours written without
an offset; stored costs carry UTC instants.  Converting a wall hour to an instant
follows java.time: in the repeated autumn hour the earlier (summer) offset is
used, and a nonexistent spring hour is shifted forward by the gap, so it becomes
the same instant as the following hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.settings import ZONE

_SECONDS_TO_1970 = 62_135_596_800  # from the start of year 1

# Wall time as written in meter documents, feeds and price files.
WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

# Instant with a 'T' or a space, and an offset (+HHMM, +HH:MM, -HHMM, -HH:MM) or Z.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})\z"

# The same with optional fractional seconds, as in service responses (2025-03-01T22:00:00.000Z).
INSTANT_WITH_FRACTION_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})\z"


def parse_wall_time(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` as TIMESTAMP_NTZ; anything else (or an invalid date) is null."""
    return F.when(text.rlike(WALL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_instant(text: Column, fractional_seconds: bool = False) -> Column:
    """An instant with an offset or ``Z`` as TIMESTAMP; null when it does not parse.

    Seconds are whole unless ``fractional_seconds`` allows a fraction.
    """
    pattern = INSTANT_WITH_FRACTION_PATTERN if fractional_seconds else INSTANT_PATTERN
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def local_to_instant(wall: Column, zone: str = ZONE) -> Column:
    """Read a TIMESTAMP_NTZ wall time in ``zone``, to the second, and return the instant (TIMESTAMP).

    Every reading passes here.  With a constant zone ``to_utc_timestamp`` looks the zone's rules up once,
    where ``make_timestamp`` and ``convert_timezone`` do so for each row.
    """
    seconds = (wall - F.lit("0001-01-01").cast("timestamp_ntz")).cast("bigint") - _SECONDS_TO_1970
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def instant_to_local(ts: Column, zone: str = ZONE) -> Column:
    """The wall time (TIMESTAMP_NTZ) in ``zone`` of an instant."""
    return utc_wall_time(F.from_utc_timestamp(ts, zone))


def existing_wall_time(wall: Column, zone: str = ZONE) -> Column:
    """The wall time itself, or in the hour that a clock change leaves out, the time the clock then shows."""
    return instant_to_local(local_to_instant(wall, zone), zone)


def utc_wall_time(ts: Column) -> Column:
    """The UTC wall time (TIMESTAMP_NTZ) of an instant, whatever the session's zone."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.unix_micros(ts) * F.expr("INTERVAL '0.000001' SECOND")


def format_local_with_offset(ts: Column, zone: str = ZONE) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SS+HHMM`` with the offset in force in ``zone``."""
    local = instant_to_local(ts, zone)
    offset = F.timestamp_diff("MINUTE", utc_wall_time(ts), local)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    minutes = F.abs(offset)
    return F.concat(
        F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"),
        sign,
        F.lpad((minutes / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((minutes % 60).cast("string"), 2, "0"),
    )


def calendar_columns(wall: Column) -> dict[str, Column]:
    """Calendar keys of a wall time: year, 'YYYY-MM' month, date, hour, weekday (Monday 0), day name."""
    return {
        "year": F.year(wall),
        "month": F.date_format(wall, "yyyy-MM"),
        "date": F.to_date(wall),
        "hour": F.hour(wall),
        "weekday": F.weekday(wall),
        "day_name": F.date_format(wall, "EEEE"),
    }
