"""Job output folders come from the session's shared checkpoint folder."""

from spotwatt.session import few_listing_tasks, shared_dir, small_caches_in_few_tasks, use_utc


def test_shared_dir_is_fresh_and_under_the_checkpoint_folder(spark):
    base = spark.sparkContext.getCheckpointDir()
    first, second = shared_dir(spark, "job"), shared_dir(spark, "job")
    assert first != second
    assert first.startswith(base.rstrip("/")) and second.startswith(base.rstrip("/"))
    assert first.rsplit("/", 1)[1].startswith("job-")


def test_use_utc_pins_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
        use_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_files_are_listed_in_few_tasks_for_a_while(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.txt").write_text("made up\n")
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(name)) <= spark.sparkContext.defaultParallelism
        assert spark.read.text([str(tmp_path / f"{i}.txt") for i in range(40)]).count() == 40
    assert spark.conf.get(name) == before


def test_a_small_cached_result_has_few_parts_for_a_while(spark):
    name = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(name)
    with small_caches_in_few_tasks(spark):
        cached = spark.range(100).selectExpr("id % 50 AS k").groupBy("k").count().persist()
        try:
            assert cached.count() == 50
            assert cached.rdd.getNumPartitions() == 1
        finally:
            cached.unpersist()
    assert spark.conf.get(name) == before
