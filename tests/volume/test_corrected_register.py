"""Applying corrections does not shuffle the whole register."""

from __future__ import annotations

from bidsieve.jobs.corrections import apply_corrections
from bidsieve.sources.dataset import CORRECTIONS_SCHEMA
from tests.support import (
    LARGE_INPUT_SPARK_CONF,
    column,
    make_contract,
    day,
    spark_settings,
    table,
)
from tests.test_plans_at_scale import get_physical_plan


def test_uncorrected_rows_are_not_shuffled(spark, grid):
    corrections = [
        make_contract(n, correction_id=n, issued_at=day(0), withdrawn=n == 0)
        for n in (0, 1, 500)
    ]
    with spark_settings(spark, LARGE_INPUT_SPARK_CONF):
        corrected_df = apply_corrections(
            grid, table(spark, corrections, CORRECTIONS_SCHEMA)
        )
        assert "Exchange" not in get_physical_plan(corrected_df).partition("Scan")[0]
        assert column(corrected_df, "contract_sum") == [
            101.0,
            *(n + 0.5 for n in range(2, 144)),
            101.0,
        ]
