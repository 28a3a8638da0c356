"""Meter documents -> hourly readings.

A landed document holds one meter-role-year: ``months[]`` of raw and netted
hourly arrays.  For each month element the netted series is used when it is
non-empty, else the raw series, else nothing.  Readings are keyed by wall-clock
hour; a reading without ``t`` takes the first hour of its month plus its array
position, added on the wall clock.

Documents are exploded per row, so parallelism comes from the number of
documents and no document is ever collected.  Copies of a document (same
``doc_id``) are dropped on whole documents where a query lists readings, and
are absorbed by the last-wins aggregation where readings are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.time import local_to_instant, parse_wall_time
from spotwatt.operators.dedupe import keep_last
from spotwatt.settings import ZONE

_DOC_COLUMNS = ["doc_id", "meter_id", "role", "year"]
_LANDING_ORDER = ["fetched_at", "doc_id", "month_pos", "pos"]

# Each holds up to a year of hourly readings.
DOCUMENTS_PER_TASK = 64
# Spark writes a shuffle of up to so many parts row by row; for more it gathers a task's documents in memory.
MOST_DOCUMENT_PARTS = 200


def _length(arr: Column) -> Column:
    """Number of elements, 0 for a null array (whatever the session's ANSI setting)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _non_empty(arr: Column) -> Column:
    return _length(arr) > 0


def month_elements(docs: DataFrame) -> DataFrame:
    """One row per element of ``months``: document columns, ``month_pos`` (0-based) and ``m``."""
    return docs.select(*_DOC_COLUMNS, "fetched_at", F.posexplode("months").alias("month_pos", "m"))


def _series(m: Column) -> tuple[Column, Column, Column]:
    netted, raw = m["hourly_values_netted"], m["hourly_values"]
    use_netted = _non_empty(netted)
    use_raw = ~use_netted & _non_empty(raw)
    chosen = F.when(use_netted, netted).when(use_raw, raw)
    return chosen, use_netted, use_raw


def chosen_series(docs: DataFrame) -> DataFrame:
    """Per document and month element: which series a cost run uses and how many readings it has."""
    chosen, use_netted, use_raw = _series(F.col("m"))
    out = month_elements(docs).select(
        *_DOC_COLUMNS, F.col("month_pos").cast("int").alias("month_pos"),
        F.col("m.month").alias("month"),
        F.when(use_netted, "netted").when(use_raw, "raw").otherwise("none").alias("series"),
        _length(chosen).cast("int").alias("readings"),
    )
    return out.distinct()


def _wall_hour() -> Column:
    """The wall-clock hour of reading ``r``: its own time, or its place ``pos`` in the month."""
    start_of_month = F.try_make_timestamp_ntz(
        F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(
        F.col("r.t").isNull(), start_of_month + F.make_dt_interval(F.lit(0), F.col("pos"))
    ).otherwise(parse_wall_time(F.col("r.t")))


def reading_parts(docs: DataFrame) -> int:
    """In how many parts to handle the readings of ``docs``, so that a task's share stays the same however many there are."""
    return max(docs.sparkSession.sparkContext.defaultParallelism, -(-docs.count() // DOCUMENTS_PER_TASK))


def _dealt(docs: DataFrame, parts: int | None) -> DataFrame:
    return docs.repartition(min(parts, MOST_DOCUMENT_PARTS), "doc_id") if parts else docs.repartition("doc_id")


def flatten_readings(docs: DataFrame, spread: bool = True, gross: bool = False, parts: int | None = None) -> DataFrame:
    """Every reading of every chosen series, with ``fetched_at`` kept for ordering.

    ``gross`` takes the raw series only, never the one net of own production.

    A document is one row with a year of readings, so a scan of few large row
    groups would leave millions of readings to each of a few tasks.  ``spread``
    therefore deals the documents out first, into ``parts`` if given; turn it off for
    documents that were shuffled already or come from many files.

    Document copies are *not* removed here: the last-wins step downstream keys
    on the landing order, in which copies tie and agree.
    """
    chosen, use_netted, _ = _series(F.col("m"))
    if gross:
        chosen, use_netted = F.col("m.hourly_values"), F.lit(False)
    exploded = month_elements(_dealt(docs, parts) if spread else docs).select(
        *_DOC_COLUMNS, "fetched_at", F.col("month_pos").cast("int").alias("month_pos"),
        F.col("m.month").alias("month"), use_netted.alias("netted"),
        F.posexplode(chosen).alias("pos", "r"),
    )
    # Unfolded as an array of one, so that each time is parsed once: Spark repeats a plain expression in
    # every condition on it, here and in later steps.
    typed = F.array(F.struct(_wall_hour().alias("ts_local"), (F.col("r.v") / 1000.0).alias("consumption_kwh")))
    readings = exploded.select(
        *_DOC_COLUMNS, "fetched_at", "month_pos", "month", F.col("pos").cast("int").alias("pos"), F.inline(typed), "netted")
    return readings.where(F.col("ts_local").isNotNull() & F.col("consumption_kwh").isNotNull())


def dedupe_documents(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``.

    Rows with the same ``doc_id`` are exact copies, so any one may be kept.  The
    aggregation drops copies inside each task before the shuffle, so even a
    document repeated very often sends at most one copy per task.
    """
    return docs.dropDuplicates(["doc_id"])


def meter_readings(docs: DataFrame) -> DataFrame:
    """One row per reading of each document's chosen series, copies of a document counted once.

    Copies are dropped on whole documents before flattening: one shuffle of
    documents is far cheaper than hashing every reading.
    """
    return flatten_readings(dedupe_documents(docs), spread=False).drop("fetched_at")


def _last_landed(readings: DataFrame, keys: list[str], values: list[str], parts: int | None) -> DataFrame:
    """Per ``keys`` the last reading in landing order, worked out in ``parts`` if given.

    Left to itself, Spark sizes these tasks by the compressed bytes of a shuffle, and readings take many
    times that in memory.
    """
    return keep_last(readings.repartition(parts, *keys) if parts else readings, keys, _LANDING_ORDER, values)


def latest_readings(readings: DataFrame, zone: str = ZONE, parts: int | None = None) -> DataFrame:
    """One reading per meter, role and wall-clock hour: the last in landing order.

    Landing order is (fetched_at, doc_id, month_pos, pos), so a later fetch
    corrects an earlier one and a repeated hour in one array keeps its later
    position.  ``ts`` is the hour's instant in ``zone``.  ``parts`` is the number that
    the readings were flattened with.
    """
    last = _last_landed(readings, ["meter_id", "role", "ts_local"], ["consumption_kwh", "doc_id"], parts)
    return last.select(
        "meter_id", "role", "ts_local", local_to_instant(F.col("ts_local"), zone).alias("ts"),
        "consumption_kwh", "doc_id",
    )


def consumption_readings(docs: DataFrame, zone: str = ZONE, gross: bool = False) -> DataFrame:
    """Deduplicated readings of consumption meters only; ``gross`` ignores what own production took off."""
    docs = docs.where(F.col("role") == "consumption")
    parts = reading_parts(docs)
    return latest_readings(flatten_readings(docs, gross=gross, parts=parts), zone, parts).where(F.col("role") == "consumption")


def net_and_gross_readings(docs: DataFrame) -> DataFrame:
    """Per meter, role and hour: the last reading of the chosen series and the last raw one, in one pass.

    ``net_kwh`` equals the reading that :func:`latest_readings` keeps, ``gross_kwh`` the
    one it keeps with ``gross``; either is null if the hour has none.  A raw reading
    that serves as both is unfolded once.
    """
    def placed(series: Column, net: Column, gross: Column) -> Column:
        return F.transform(series, lambda r, i: F.struct(
            i.alias("pos"), r.alias("r"), net.alias("net"), gross.alias("gross")))

    netted, raw = F.col("m.hourly_values_netted"), F.col("m.hourly_values")
    both = F.flatten(F.array_compact(F.array(
        placed(raw, ~_non_empty(netted), F.lit(True)), placed(netted, F.lit(True), F.lit(False)))))
    parts = reading_parts(docs)
    unfolded = month_elements(_dealt(docs, parts)).select(
        *_DOC_COLUMNS, "fetched_at", "month_pos", F.col("m.month").alias("month"), F.explode(both).alias("x"))
    timed = unfolded.select("*", "x.*").select(
        "meter_id", "role", _wall_hour().alias("ts_local"), "net", "gross",
        F.struct("fetched_at", "doc_id", "month_pos", "pos", (F.col("r.v") / 1000.0).alias("kwh")).alias("reading"))
    keys = ["meter_id", "role", "ts_local"]
    last = timed.where(F.col("ts_local").isNotNull() & F.col("reading.kwh").isNotNull()).repartition(parts, *keys).groupBy(*keys).agg(
        F.max(F.when(F.col("net"), F.col("reading"))).alias("net"), F.max(F.when(F.col("gross"), F.col("reading"))).alias("gross"))
    return last.select("meter_id", "role", "ts_local", F.col("net.kwh").alias("net_kwh"), F.col("gross.kwh").alias("gross_kwh"))


def netted_share(docs: DataFrame) -> DataFrame:
    """Per consumption meter and local month: how many deduplicated hours use netted readings.

    An hour is netted when its winning reading (last in landing order) came from
    a netted series, i.e. the household's own production was already
    subtracted.  ``netted_share`` is netted hours over all hours.
    """
    docs = docs.where(F.col("role") == "consumption")
    parts = reading_parts(docs)
    last = _last_landed(flatten_readings(docs, parts=parts), ["meter_id", "ts_local"], ["netted", "consumption_kwh"], parts)
    monthly = last.groupBy("meter_id", F.date_format("ts_local", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("netted"), True)).alias("netted_hours"),
        F.sum(F.when(F.col("netted"), F.col("consumption_kwh"))).alias("netted_kwh"),
        F.sum("consumption_kwh").alias("total_kwh"),
    )
    return monthly.withColumn("netted_share", F.col("netted_hours") / F.col("hours"))


def production_readings(docs: DataFrame, zone: str = ZONE) -> DataFrame:
    """Deduplicated readings of production meters only (energy fed into the grid)."""
    docs = docs.where(F.col("role") == "production")
    parts = reading_parts(docs)
    return latest_readings(flatten_readings(docs, parts=parts), zone, parts).where(F.col("role") == "production")


def monthly_energy(latest: DataFrame) -> DataFrame:
    """Per meter and local 'YYYY-MM' month: hours with a reading, energy, and first and last hour."""
    return latest.groupBy("meter_id", F.date_format("ts_local", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("consumption_kwh").alias("total_kwh"),
        F.min("ts_local").alias("first_ts_local"),
        F.max("ts_local").alias("last_ts_local"),
    )


def fetch_coverage_log(docs: DataFrame) -> DataFrame:
    """Per document and month element with raw readings: count, first and last ``t`` by position.

    Only raw values are inspected, as when a fetch is validated; the
    document-wide count is folded from the ``months`` array of the same row.
    """
    def raw_size(m: Column) -> Column:
        return _length(m["hourly_values"])

    total = F.aggregate(
        F.col("months"), F.lit(0).cast("bigint"),
        lambda acc, m: acc + F.when(raw_size(m) > 0, raw_size(m)).otherwise(0),
    )
    rows = docs.select(
        *_DOC_COLUMNS, total.alias("document_readings"), F.posexplode("months").alias("month_pos", "m"))
    raw = F.col("m.hourly_values")
    out = rows.where(_non_empty(raw)).select(
        *_DOC_COLUMNS, F.col("month_pos").cast("int").alias("month_pos"), F.col("m.month").alias("month"),
        F.size(raw).cast("int").alias("readings"),
        F.element_at(raw, 1)["t"].alias("first_t"), F.element_at(raw, -1)["t"].alias("last_t"),
        "document_readings",
    )
    return out.distinct()


def reading_extents(latest: DataFrame) -> DataFrame:
    """Per meter: number of deduplicated hours and the first and last wall-clock hour."""
    return latest.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts_local").alias("first_ts_local"),
        F.max("ts_local").alias("last_ts_local"),
    )
