"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spotwatt") -> SparkSession:
    """A session configured the way the jobs expect: UTC session zone, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Instants are converted to and from wall-clock time with an explicit zone; the
    session zone only affects how TIMESTAMP values are rendered and cast, and UTC
    keeps those casts free of daylight-saving ambiguity.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def _set_for_a_while(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List many input files in as many tasks as run at once.

    By default Spark lists every file of a batch in a task of its own, and what tasks report to the
    driver then grows with the number of files.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _set_for_a_while(spark, name, str(min(int(spark.conf.get(name)), max(1, spark.sparkContext.defaultParallelism)))):
        yield


@contextmanager
def small_caches_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Keep cached results in as many partitions as their size needs.

    By default Spark caches a shuffled result in ``spark.sql.shuffle.partitions`` parts, however small it
    is, and every step that reads it runs as many tasks, each of which reports to the driver.
    """
    with _set_for_a_while(spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"):
        yield


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the cluster's shared checkpoint folder.

    The base is ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Only a local-mode session without one gets a private temporary base, so tests
    and single-machine runs work; on a cluster an unset base is an error, because
    a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="spotwatt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
