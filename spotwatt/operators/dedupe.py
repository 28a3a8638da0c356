"""Last-wins deduplication and chronological selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row greatest in ``order``.

    ``order`` lists the columns of the source order (for example landing time,
    then file and line), so the last record in that order wins.  The order and
    value columns are packed into one struct, order first, and the greatest
    struct is kept: unlike ``dropDuplicates`` the winner is deterministic, even
    for rows equal in every order column.  The aggregation keeps one candidate
    per key inside each task before the shuffle, so a key repeated very often
    still sends one row per task.
    """
    packed = list(dict.fromkeys([*order, *values]))  # a column that serves as both travels once
    last = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(packed)])).alias("_last"))
    return last.select(*keys, *[F.col(f"_last._{packed.index(v)}").alias(v) for v in values])


def chronological(df: DataFrame, key: str, first: int | None = None, last: int | None = None,
                  by: list[str] | None = None) -> DataFrame:
    """Rows in ascending ``key`` order, optionally only the first or last ``n`` per ``by`` group.

    With ``first`` or ``last`` each group keeps ``n`` rows ranked by ``key``
    (``rank`` 1 is the earliest for ``first`` and the latest for ``last``); the
    rank filter lets Spark cut each group to ``n`` rows inside every task before
    the shuffle.  Without a limit the result is a global sort.
    """
    by = by if by is not None else ["meter_id"]
    if first is None and last is None:
        return df.orderBy(*by, key)
    if first is not None and last is not None:
        raise ValueError("give first or last, not both")
    n = first if first is not None else last
    order = F.col(key).asc() if first is not None else F.col(key).desc()
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
