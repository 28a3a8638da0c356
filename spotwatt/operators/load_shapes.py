"""Grouping meters by the shape of their daily load."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_GROUPS = 4
STARTS = 6  # clusterings from different first centres, of which the tightest counts


def load_shapes(readings: DataFrame) -> DataFrame:
    """Per meter: ``shape``, its mean energy at each of the 24 hours of day as shares of their sum, and ``mean_kwh``.

    Meters that lack an hour of day, or whose sum is not positive, have no shape.
    """
    hourly = readings.groupBy("meter_id", F.hour("ts_local").alias("hour")).agg(
        F.sum("consumption_kwh").alias("kwh"), F.count("consumption_kwh").alias("n"))
    meters = hourly.groupBy("meter_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", (F.col("kwh") / F.col("n")).alias("mean")))).alias("means"),
        (F.sum("kwh") / F.sum("n")).alias("mean_kwh"))
    total = F.aggregate("means", F.lit(0.0), lambda t, h: t + h["mean"])
    return (meters.withColumn("total", total).where((F.size("means") == 24) & (F.col("total") > 0))
            .select("meter_id", F.transform("means", lambda h: h["mean"] / F.col("total")).alias("shape"), "mean_kwh"))


def group_shapes(shapes: DataFrame, groups: int = DEFAULT_GROUPS, starts: int = STARTS) -> DataFrame:
    """Add ``group_id`` (from 1) to ``shapes``: k-means groups, or one per distinct shape if there are fewer.

    ``shapes`` are read many times, so pass a stored table.
    """
    few = [r["shape"] for r in shapes.select("shape").distinct().limit(groups + 1).collect()]
    if len(few) <= groups:
        group = F.array_position(F.array(*[F.lit(shape) for shape in few]), F.col("shape")) if few else F.lit(None)
        return shapes.withColumn("group_id", group.cast("int"))
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    models = [KMeans(k=groups, seed=seed, tol=0.0, maxIter=100, initSteps=8).fit(vectors) for seed in range(starts)]
    best = min(models, key=lambda m: (0 in m.summary.clusterSizes, m.summary.trainingCost))
    return best.transform(vectors).select(shapes["*"], (F.col("prediction") + 1).alias("group_id"))


def group_centres(grouped: DataFrame) -> DataFrame:
    """Per group: its number of meters, the mean of their shapes and the median of their mean energy."""
    return grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("meters"), F.array(*[F.avg(F.col("shape")[h]) for h in range(24)]).alias("centre"),
        F.median("mean_kwh").alias("group_median_kwh"))


def against_centres(grouped: DataFrame, centres: DataFrame) -> DataFrame:
    """Each meter's distance from its group's centre, and its mean energy beside the group's median."""
    apart = F.aggregate(F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, x: t + x)
    return grouped.join(F.broadcast(centres), "group_id").select(  # a row for each of the few groups
        "meter_id", "group_id", F.sqrt(apart).alias("distance"), "mean_kwh", "group_median_kwh")
