"""Load-shape groups: their laws on whole tables, and small cases by hand."""

import datetime as dt
from itertools import product

import numpy as np
import pytest

from spotwatt.operators import load_shapes
from spotwatt.plans import pipeline, pipeline_sql
from tests.compare import assert_frames_match, data_dir, duckdb_frame


def test_each_meter_is_nearest_to_its_own_centre(spark, tmp_path):
    rows = pipeline.load_shape_groups(spark, data_dir("sf0.01"), str(tmp_path / "out")).collect()
    shapes = {r["meter_id"]: np.array(r["shape"]) for r in spark.read.parquet(str(tmp_path / "out/shapes")).collect()}
    centres = {r["group_id"]: np.array(r["centre"]) for r in spark.read.parquet(str(tmp_path / "out/centres")).collect()}
    assert sorted(r["meter_id"] for r in rows) == sorted(shapes)
    assert sorted(centres) == [1, 2, 3, 4]
    for group, centre in centres.items():
        members = [r for r in rows if r["group_id"] == group]
        assert np.allclose(centre, np.mean([shapes[r["meter_id"]] for r in members], axis=0))
        assert members[0]["group_median_kwh"] == pytest.approx(np.median([r["mean_kwh"] for r in members]))
    for r in rows:
        apart = {g: np.linalg.norm(shapes[r["meter_id"]] - c) for g, c in centres.items()}
        assert r["distance"] == pytest.approx(apart[r["group_id"]])
        assert r["distance"] <= min(apart.values()) + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_meters_in_groups_as_tight_as_those_of_the_reference_sql(spark, tmp_path, scale):
    found = pipeline.load_shape_groups(spark, data_dir(scale), str(tmp_path / "out"))
    expected = duckdb_frame(data_dir(scale), pipeline_sql.LOAD_SHAPE_GROUPS_SQL)
    assert found.columns == list(expected.columns)
    assert_frames_match(found.select("meter_id", "mean_kwh"), expected[["meter_id", "mean_kwh"]], ["meter_id"])
    assert sorted(set(expected["group_id"])) == [1, 2, 3, 4]
    tightest = (expected["distance"] ** 2).sum()
    assert tightest / 1.3 <= sum(r["distance"] ** 2 for r in found.collect()) <= 1.3 * tightest


def test_groups_are_as_tight_as_the_best_of_all_groupings(spark):
    points = np.random.default_rng(1).random((9, 3)).round(3)
    table = spark.createDataFrame([(str(i), p.tolist()) for i, p in enumerate(points)], "meter_id STRING, shape ARRAY<DOUBLE>")

    def spread(groups):
        groups = np.array(groups)
        return sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in set(groups.tolist()))

    found = {r["meter_id"]: r["group_id"] for r in load_shapes.group_shapes(table, groups=3).collect()}
    best = min(spread(groups) for groups in product(range(3), repeat=9))
    assert spread([found[str(i)] for i in range(9)]) <= 1.3 * best


def test_fewer_shapes_than_groups_and_meters_without_a_shape(spark):
    def meter(name, hours, kwh):
        return [(name, dt.datetime(2025, 1, 1, h), kwh(h)) for h in hours]

    rows = [*meter("a", range(24), lambda h: 1.0), *meter("b", range(24), lambda h: 3.0), *meter("c", range(24), lambda h: float(h)),
            *meter("gap", range(23), lambda h: 1.0), *meter("zero", range(24), lambda h: 0.0)]
    shapes = load_shapes.load_shapes(spark.createDataFrame(rows, "meter_id STRING, ts_local TIMESTAMP_NTZ, consumption_kwh DOUBLE"))
    groups = {r["meter_id"]: r["group_id"] for r in load_shapes.group_shapes(shapes).collect()}
    assert set(groups) == {"a", "b", "c"} and groups["a"] == groups["b"] != groups["c"]
    assert load_shapes.group_shapes(shapes.limit(0)).count() == 0
