"""Test exact percentiles against a sort-based reference implementation."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidsieve.operators.percentiles import compute_column_percentiles, exact_percentiles
from bidsieve.plans.features import with_price_category
from bidsieve.session import TINY_TABLE_BYTES
from tests.support import column, make_contract, spark_settings, table

PERCENTS = (0, 1, 10, 25, 30, 50, 70, 75, 99, 100)
NO_BROADCAST_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TINY_TABLE_BYTES.key: "-1",
}


def compute_reference_percentile(values: list[float], percent: int) -> float:
    sorted_values = sorted(values)
    lower, hundredths = divmod((len(sorted_values) - 1) * percent, 100)
    upper = lower + (hundredths > 0)
    return sorted_values[lower] + (sorted_values[upper] - sorted_values[lower]) * (
        hundredths / 100
    )


def assert_exact_percentiles(spark, groups: list[list[float]]) -> None:
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    expected = [
        (
            key,
            len(values),
            *(compute_reference_percentile(values, percent) for percent in PERCENTS),
        )
        for key, values in enumerate(groups)
        if values
    ]
    for spark_conf in ({}, NO_BROADCAST_SPARK_CONF):
        with spark_settings(spark, spark_conf):
            actual_df = exact_percentiles(
                table(spark, rows, "key int, value double"), "value", PERCENTS, ["key"]
            )
            assert sorted(map(tuple, actual_df.collect())) == expected


def test_edge_case_distributions(spark, any_plan):
    rng = random.Random(2)
    assert_exact_percentiles(
        spark,
        [
            [rng.lognormvariate(12, 2) for _ in range(5000)],
            [1 - rng.randrange(3000) * math.ulp(0.5) for _ in range(3000)],
            [rng.uniform(480_000, 480_001) for _ in range(3000)],
            [5000.0] * 2000 + [rng.uniform(4990, 5010) for _ in range(1000)],
            [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(999)],
            [float(value) for value in range(91)],
            [5e-324, 1e308],
            [7.0],
            [],
        ],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.floats(-1e300, 1e300) | st.floats(1, 1.01)), min_size=10))
def test_arbitrary_groups(spark, groups):
    assert_exact_percentiles(spark, groups)


def test_percentiles_for_multiple_columns(spark):
    df = spark.range(101).selectExpr("double(id) AS up", "double(-2 * id) AS down")
    actual_df = compute_column_percentiles(df, ["up", "down"], [25]).select(
        "column_name", "p25"
    )
    assert dict(actual_df.collect()) == {"up": 25, "down": -150}


def test_rejects_fractional_percents(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        exact_percentiles(spark.range(3), "id", [0.5])


@pytest.mark.parametrize(
    ("amounts", "categories"),
    [
        (range(1, 12), [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]),
        ([1] * 6 + [2, 3, 4, 5, 6], [0] * 7 + [1, 2, 3, 4]),
        ([1] * 20 + [2], [0] * 21),
        (range(1, 92), [0] + [decile for decile in range(10) for _ in range(9)]),
        ([0.1] * 3, [None] * 3),
    ],
)
def test_deciles_are_right_inclusive_and_merge_duplicate_edges(
    spark, amounts, categories
):
    rows = [
        make_contract(index, contract_sum=float(amount))
        for index, amount in enumerate(amounts)
    ]
    assert (
        column(with_price_category(table(spark, rows)), "price_category") == categories
    )
