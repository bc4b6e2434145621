"""Risk propagation materializes each edge once and matches the naive iteration for any number of steps."""

from __future__ import annotations

import numpy as np
import pytest

from bidsieve.plans.network import propagate_risk


@pytest.mark.parametrize("steps", [0, 3])
def test_alternating_updates_match_simultaneous_updates(grid, written, steps):
    weights = np.arange(144).reshape(12, 12) + 0.5
    risk = np.arange(144).reshape(12, 12) / 1000
    customer_risk, provider_risk = risk.mean(1), risk.mean(0)
    for _ in range(steps):
        customer_risk, provider_risk = (
            (risk.mean(1) + weights @ provider_risk / weights.sum(1)) / 2,
            (risk.mean(0) + customer_risk @ weights / weights.sum(0)) / 2,
        )
    actual_df = propagate_risk(
        grid.selectExpr("*", "row_id / 1000 AS risk_score"), steps
    )
    expected = {f"c{n}": customer_risk[n] for n in range(12)} | {
        str(n): provider_risk[n] for n in range(12)
    }
    assert {
        row.party_id: row.network_risk for row in actual_df.collect()
    } == pytest.approx(expected, rel=1e-12)
    assert max(written_table.num_rows for written_table in written) == 144
