"""The full export sorts only the columns that it cannot derive afterwards."""

from __future__ import annotations

from bidsieve.jobs import exports
from bidsieve.schema import SCORES
from tests.test_plans_at_scale import get_physical_plan


def test_year_month_is_derived_after_sort(spark, grid, tmp_path, monkeypatch):
    path = str(tmp_path / "scores")
    grid.selectExpr(
        "*", *(f"0D AS {name}" for name in SCORES), "'GREEN' AS risk_level"
    ).write.parquet(path)
    monkeypatch.setattr(exports, "write_csv", lambda df, *_: get_physical_plan(df))
    post_shuffle, _, pre_shuffle = exports.export_analysis(
        spark.read.parquet(path), path
    ).partition("Exchange")
    assert "year_month" in post_shuffle and "year_month" not in pre_shuffle
