"""Command line: list the jobs, or run one and write its result.

    python -m spotwatt list
    python -m spotwatt run monthly_comparison /data/tables --output /shared/monthly --format parquet

Jobs are the public ``(spark, tables_dir)`` functions of the ``spotwatt.plans`` modules.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark import SparkConf

from spotwatt.plans import jobs, pipeline, publish, quality, stored, uploads

_MODULES = (stored, pipeline, uploads, jobs, publish, quality)


def available_jobs() -> dict[str, Callable]:
    """Job name -> function, for every public function of the plan modules."""
    found: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == [
                    "spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def session_options(conf: SparkConf, master: str | None) -> dict:
    """Where and how wide to run: what was asked for here, else what ``spark-submit`` was given, else local defaults."""
    return {"master": master or conf.get("spark.master", "local[*]"),
            "shuffle_partitions": int(conf.get("spark.sql.shuffle.partitions", "8"))}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spotwatt", description="Hourly electricity costing jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder with one Parquet table per landed input")
    run.add_argument("--output", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master when no session is running")
    args = parser.parse_args(argv)

    catalogue = available_jobs()
    if args.command == "list":
        for name, fn in catalogue.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {summary}")
        return 0

    if args.job not in catalogue:
        parser.error(f"unknown job {args.job!r}; see 'python -m spotwatt list'")
    from pyspark.sql import SparkSession

    from spotwatt.session import build_session

    spark = SparkSession.getActiveSession() or build_session(**session_options(SparkConf(), args.master))
    result = catalogue[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0
