"""Spot prices: the raw feed with VAT, landed price files, and current-price intervals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import parse_price_text, with_vat
from spotwatt.functions.time import local_to_instant, parse_instant, parse_wall_time
from spotwatt.operators.dedupe import keep_last
from spotwatt.operators.joins import broadcast_if_small
from spotwatt.settings import VAT_RATE, ZONE

# Responses of the current-price service, each of a day or two of intervals, that are small enough to broadcast.
BROADCAST_RESPONSES = 10_000


def spot_prices_with_vat(feed: DataFrame, vat_rate: Decimal | str | float = VAT_RATE,
                         zone: str = ZONE) -> DataFrame:
    """One VAT-inclusive price per wall-clock hour; the last record by (fetched_at, fetch_id, pos) wins.

    Records with a null or NaN value or an unparseable ``timeStamp`` are dropped.
    """
    records = feed.select(
        "fetch_id", "fetched_at", "pos", parse_wall_time(F.col("timeStamp")).alias("ts_local"), "value",
    ).where(F.col("ts_local").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    last = keep_last(records, ["ts_local"], order=["fetched_at", "fetch_id", "pos"], values=["value", "fetch_id"])
    return last.select(
        "ts_local", local_to_instant(F.col("ts_local"), zone).alias("ts"),
        with_vat(F.col("value"), vat_rate).alias("price_cents_per_kwh"), "fetch_id",
    )


def price_file_values(lines: DataFrame) -> DataFrame:
    """Landed ';' price files read by header name: one VAT-inclusive price per wall-clock hour.

    A file is the lines sharing (file_name, landed_at); line 0 is its header.
    Lines with another field count than the header, a malformed ``timeStamp`` or
    a non-numeric ``value`` are skipped; the last line by (landed_at, file_name,
    line_no) wins an hour.
    """
    file_key = ["file_name", "landed_at"]
    headers = lines.where(F.col("line_no") == 0).select(
        *file_key, F.split("line", ";", -1).alias("header")).dropDuplicates(file_key)
    body = lines.where((F.col("line_no") > 0) & (F.col("line") != "")).select(
        *file_key, "line_no", F.split("line", ";", -1).alias("fields"))
    joined = body.join(headers, file_key)
    ts_at = F.array_position("header", "timeStamp")
    value_at = F.array_position("header", "value")
    parsed = joined.where(
        (F.size("fields") == F.size("header")) & (ts_at > 0) & (value_at > 0)
    ).select(
        *file_key, "line_no",
        parse_wall_time(F.element_at("fields", ts_at.cast("int"))).alias("ts_local"),
        parse_price_text(F.element_at("fields", value_at.cast("int"))).alias("price"),
    ).where(F.col("ts_local").isNotNull() & F.col("price").isNotNull())
    last = keep_last(parsed, ["ts_local"], order=["landed_at", "file_name", "line_no"],
                     values=["price", "file_name", "line_no"])
    return last.select("ts_local", F.col("price").alias("price_cents_per_kwh"), "file_name", "line_no")


def price_file_drift(file_prices: DataFrame, spot_prices: DataFrame) -> DataFrame:
    """Per wall-clock hour with both prices: the landed file value against the feed with VAT.

    ``difference`` is file minus feed, in cents/kWh; ``matches`` is true when
    they agree to the cent.  Both sides hold one row per hour, so the join is
    bounded by the calendar.
    """
    feed = spot_prices.select("ts_local", F.col("price_cents_per_kwh").alias("feed_price"), "fetch_id")
    joined = file_prices.select(
        "ts_local", F.col("price_cents_per_kwh").alias("file_price"), "file_name").join(feed, "ts_local")
    difference = F.col("file_price") - F.col("feed_price")
    return joined.select(
        "ts_local", "file_price", "feed_price", difference.alias("difference"),
        (F.abs(difference) < 0.005).alias("matches"), "file_name", "fetch_id",
    )


def price_interval_rows(responses: DataFrame) -> DataFrame:
    """One row per interval of every current-price response, bounds as UTC instants."""
    return responses.select(
        "fetch_id", "fetched_at", F.posexplode("prices").alias("pos", "p")
    ).select(
        "fetch_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        parse_instant(F.col("p.startDate"), fractional_seconds=True).alias("start_ts"),
        parse_instant(F.col("p.endDate"), fractional_seconds=True).alias("end_ts"),
        F.col("p.price").alias("price"),
    )


def price_in_force(probes: DataFrame, responses: DataFrame) -> DataFrame:
    """The current-price response in force at each probe instant and its price then.

    ``probes`` has ``probe_id`` and ``at``.  The response used is the latest one
    fetched at or before ``at`` (ties to the greater ``fetch_id``), however long ago; within it the
    first interval in array order with ``start <= at < end`` gives the price.
    Repeated probes count once.

    Probes are dealt out evenly, whatever their times, and every part has the fetch
    times, a row per fetch of the service, sorted in between: the last one before a probe is its response.
    """
    parts = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = probes.select("probe_id", "at", F.pmod(F.xxhash64("probe_id", "at"), F.lit(parts)).cast("int").alias("part"))
    fetched = responses.select(
        F.col("fetched_at").alias("at"), "fetch_id", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    # A probe comes after the responses of its own instant.
    in_order = (Window.partitionBy("part").orderBy("at", F.asc_nulls_last("fetch_id"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = asked.withColumn("asked", F.lit(True)).unionByName(fetched, allowMissingColumns=True)
    found = both.withColumn("fetch_id", F.last("fetch_id", ignorenulls=True).over(in_order)).where("asked")
    found = found.groupBy("part", "probe_id", "at").agg(F.max("fetch_id").alias("fetch_id"))

    intervals = F.transform("prices", lambda p: F.struct(
        parse_instant(p["startDate"], fractional_seconds=True).alias("start"),
        parse_instant(p["endDate"], fractional_seconds=True).alias("end"), p["price"].alias("price")))
    priced = keep_last(responses.select("fetch_id", "fetched_at", intervals.alias("intervals")),
                       ["fetch_id"], order=["fetched_at"], values=["intervals"])
    at = F.col("at")
    current = F.filter("intervals", lambda i: (i["start"] <= at) & (at < i["end"]))
    return (found.join(broadcast_if_small(priced, BROADCAST_RESPONSES), "fetch_id", "left")
            .select("probe_id", "at", "fetch_id", F.get(current, F.lit(0))["price"].alias("price")))
