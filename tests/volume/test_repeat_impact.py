"""Comparing scores before and after deduplication materializes only the data that the rules read."""

from __future__ import annotations

from bidsieve.plans.scenarios import compute_duplicate_impact


def test_deduplicated_table_is_the_only_large_write_and_omits_unused_columns(
    grid, written
):
    assert compute_duplicate_impact(grid).collect() == []
    (deduplicated_table,) = (
        written_table for written_table in written if written_table.num_rows >= 144
    )
    assert not {"lot_id", "paid_sum"} & set(deduplicated_table.column_names)
