"""The fast paths for many small markets produce the same percentiles and forests as the general paths."""

from __future__ import annotations

import numpy as np

from bidsieve.model import trees
from bidsieve.operators.percentiles import small_group_percentiles
from bidsieve.session import HOT_KEY_ROWS
from tests.support import LARGE_INPUT_SPARK_CONF, spark_settings


def test_histograms_are_built_only_for_hot_keys(spark, written):
    df = spark.range(106).selectExpr("id < 101 AS large", "double(id) AS value")
    with spark_settings(spark, LARGE_INPUT_SPARK_CONF):
        assert 5 < HOT_KEY_ROWS.of(spark) < 101
        actual = small_group_percentiles(df, "value", [25, 50], ["large"]).collect()
    assert sorted(actual) == [(False, 5, 102.0, 103.0), (True, 101, 25.0, 50.0)]
    histograms = [
        written_table
        for written_table in written
        if "_cell" in written_table.column_names
    ]
    assert {
        is_large
        for histogram in histograms
        for is_large in histogram["large"].to_pylist()
    } == {True}


def test_precomputing_comparisons_for_small_pool_builds_same_forest():
    points = np.random.default_rng(0).integers(0, 3, (80, 6)).astype(float)
    precomputed = trees.grow_forest(points[:40], 20, 64, 1)
    on_demand = trees.grow_forest(points, 20, 64, 1, rows=40)
    np.testing.assert_equal(precomputed, on_demand)
