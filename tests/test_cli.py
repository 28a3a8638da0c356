"""The command line lists every job and writes a job's result."""

import os
import tempfile

from spotwatt import cli
from tests.compare import data_dir


def test_runs_a_job_and_writes_it(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "monthly")
    assert cli.main(["run", "monthly_comparison", data_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert "trend" in written.columns


def test_settings_of_the_submitted_job_stay():
    from pyspark import SparkConf

    from spotwatt.cli import session_options

    given = SparkConf(loadDefaults=False).setMaster("yarn").set("spark.sql.shuffle.partitions", "900")
    assert session_options(given, None) == {"master": "yarn", "shuffle_partitions": 900}
    assert session_options(given, "local[2]")["master"] == "local[2]"
