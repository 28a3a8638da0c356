"""Jobs that tell how far reported and stored figures can be trusted."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import costs, prices, quality, readings
from spotwatt.session import use_utc
from spotwatt.settings import DEFAULT_MARGIN
from spotwatt.sources import read_meter_documents, read_spot_feed, read_stored_costs


def reading_revisions(spark: SparkSession, tables_dir: str, margin: Decimal | str | float = DEFAULT_MARGIN) -> DataFrame:
    """Per meter and month: how far later fetches moved energy and cost from what was first reported."""
    use_utc(spark)
    return quality.reading_revisions(read_meter_documents(spark, tables_dir),
                                     prices.spot_prices_with_vat(read_spot_feed(spark, tables_dir)), margin)


def stored_costs_audit(spark: SparkSession, tables_dir: str, margin: Decimal | str | float = DEFAULT_MARGIN) -> DataFrame:
    """Per meter and month: stored hourly costs against costs rebuilt from documents and the spot feed."""
    use_utc(spark)
    rebuilt = costs.hourly_costs(costs.priced_readings(
        readings.consumption_readings(read_meter_documents(spark, tables_dir)),
        prices.spot_prices_with_vat(read_spot_feed(spark, tables_dir))), margin)
    return quality.stored_costs_audit(read_stored_costs(spark, tables_dir), rebuilt)
