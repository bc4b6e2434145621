"""The feature table is built without materializing all customer-provider pairs."""

from __future__ import annotations

from bidsieve import contract_features


def test_only_hot_party_keys_are_materialized(grid, written):
    row = contract_features(grid).filter("row_id = 0").first()
    assert (row.provider_median_value, row.customer_median_value) == (66.5, 6.0)
    assert (
        row.provider_unique_customers,
        row.customer_unique_methods,
        row.cp_contracts,
    ) == (12, 1, 1)
    assert max(written_table.num_rows for written_table in written) <= 24
