"""Point-in-time totals and bands for each arrival need only one shuffle for non-skewed keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidsieve.config import SplittingRules
from bidsieve.operators.history_as_of import pair_history_as_of
from bidsieve.operators.running_totals import RunningMeasure, running_totals
from tests.support import column, table
from tests.test_plans_at_scale import get_physical_plan


def test_non_skewed_keys_are_not_split_into_blocks(spark, grid):
    arrivals_df = grid.selectExpr("*", "row_id + 1 AS arrival")
    initial_df = table(spark, [(0, 100)], "provider_bin long, seen long")
    df = running_totals(
        arrivals_df, initial_df, ["provider_bin"], {"seen": RunningMeasure(F.lit(1))}
    )(arrivals_df)
    assert get_physical_plan(df).count("Exchange") == 1
    assert column(df, "seen") == [n // 12 + (1 if n % 12 else 101) for n in range(144)]


def test_non_skewed_pairs_are_not_split_into_periods(grid):
    arrivals_df = grid.selectExpr("*", "row_id + 1 AS arrival").withColumn(
        "row_id", F.col("row_id") + 144
    )
    df = pair_history_as_of(grid, arrivals_df, SplittingRules())
    assert get_physical_plan(df).count("Exchange") == 2
    assert column(df, "band_count") == [2] * 144
