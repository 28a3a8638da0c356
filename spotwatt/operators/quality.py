"""How far stored and reported figures can be trusted."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.time import instant_to_local
from spotwatt.operators.dedupe import keep_last
from spotwatt.operators.joins import broadcast_if_small
from spotwatt.operators.readings import flatten_readings, reading_parts
from spotwatt.settings import DEFAULT_MARGIN, ZONE

# Stored costs are rounded; values further apart than this differ.
KWH_TOLERANCE = 0.0005
PRICE_TOLERANCE = 0.005


def reading_revisions(docs: DataFrame, prices: DataFrame, margin: Decimal | str | float = DEFAULT_MARGIN) -> DataFrame:
    """Per consumption meter and month: energy and cost as first reported and as of the latest fetch.

    An hour's first reading is from the first document that has one, its latest from the
    last; of several in one document, the last in the document counts.  Both are costed at the same
    price, so that only readings make a difference.  Hours without a price are left
    out, and repeated documents change nothing.
    """
    value, place = F.col("consumption_kwh").alias("kwh"), ["month_pos", "pos"]
    docs = docs.where(F.col("role") == "consumption")
    parts = reading_parts(docs)
    hours = flatten_readings(docs, parts=parts).repartition(parts, "meter_id", "ts_local").groupBy("meter_id", "ts_local").agg(
        F.min(F.struct("fetched_at", "doc_id", *[(-F.col(c)).alias(c) for c in place], value)).alias("first"),
        F.max(F.struct("fetched_at", "doc_id", *place, value)).alias("latest"))
    priced = hours.join(broadcast_if_small(prices.select("ts_local", "price_cents_per_kwh")), "ts_local")
    price = (F.col("price_cents_per_kwh") + F.lit(float(margin))) / 100
    return priced.groupBy("meter_id", F.date_format("ts_local", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("first.kwh") != F.col("latest.kwh")).alias("revised_hours"),
        F.sum("first.kwh").alias("first_kwh"), F.sum("latest.kwh").alias("latest_kwh"),
        F.sum(F.col("first.kwh") * price).alias("first_cost_eur"), F.sum(F.col("latest.kwh") * price).alias("latest_cost_eur"))


def stored_costs_audit(stored: DataFrame, rebuilt: DataFrame, zone: str = ZONE) -> DataFrame:
    """Per meter and local month: how ``stored`` hourly costs compare with ``rebuilt`` ones.

    ``stored`` has the columns of stored costs, ``rebuilt`` those of
    :func:`spotwatt.operators.costs.hourly_costs`.  Hours match by instant; of two
    rebuilt hours at one instant, as in the hour that spring skips, the later by the clock counts.
    Costs are summed over the matches.
    """
    measures = ["consumption_kwh", "price_cents_per_kwh", "cost_eur"]
    ours = keep_last(rebuilt, ["meter_id", "ts"], order=["ts_local"], values=measures).select(
        "meter_id", F.col("ts").alias("timestamp"), F.struct(*measures).alias("rebuilt"))
    theirs = stored.select("meter_id", "timestamp", F.struct(
        F.col("consumption_kWh").alias("consumption_kwh"), F.col("price_cents_per_kWh").alias("price_cents_per_kwh"),
        F.col("cost_euros").alias("cost_eur")).alias("stored"))
    has_ours, has_theirs = F.col("rebuilt").isNotNull(), F.col("stored").isNotNull()
    both = has_ours & has_theirs

    def differs(measure: str, tolerance: float) -> Column:
        return F.count_if(both & (F.abs(F.col(f"stored.{measure}") - F.col(f"rebuilt.{measure}")) > tolerance))

    def cost(side: str) -> Column:
        return F.coalesce(F.sum(F.when(both, F.col(f"{side}.cost_eur"))), F.lit(0.0)).alias(f"{side}_cost_eur")

    month = F.date_format(instant_to_local(F.col("timestamp"), zone), "yyyy-MM").alias("month")
    return theirs.join(ours, ["meter_id", "timestamp"], "full_outer").groupBy("meter_id", month).agg(
        F.count_if(both).alias("matched_hours"), F.count_if(~has_theirs).alias("missing_hours"), F.count_if(~has_ours).alias("extra_hours"),
        differs("consumption_kwh", KWH_TOLERANCE).alias("kwh_differs"), differs("price_cents_per_kwh", PRICE_TOLERANCE).alias("price_differs"),
        cost("stored"), cost("rebuilt"))
