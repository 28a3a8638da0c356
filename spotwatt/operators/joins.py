"""Join helpers that broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.settings import BROADCAST_MAX_ROWS


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``side`` for broadcast if it has at most ``max_rows`` rows now.

    For hourly prices, one row per wall-clock hour: joined this way, readings are
    not shuffled.  The size decides only how the join runs, never its rows, and
    nothing is cached, so files that land later are seen by the next call.
    """
    return F.broadcast(side) if side.count() <= max_rows else side
