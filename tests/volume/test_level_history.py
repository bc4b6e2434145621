"""The risk level history replicates contracts only within the tasks that score them."""

from __future__ import annotations

from bidsieve.operators import sizing
from bidsieve.plans.as_of import build_level_history
from bidsieve.plans.scoring import score_by_rules
from tests.support import column, make_contract, table


def test_does_not_materialize_a_row_per_pair_and_cutoff(grid, written):
    quarterly_df = grid.selectExpr(
        "*", "timestampadd(QUARTER, row_id % 5, accept_date) AS received_at"
    )
    assert build_level_history(quarterly_df).filter("valid_to IS NULL").count() == 144
    assert max(written_table.num_rows for written_table in written) <= 144


def test_provider_stats_join_to_contracts_with_more_than_64_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    # Each method has a single provider, so only the win rate rule fires.
    rows = [
        make_contract(
            n, customer_bin=f"c{n}", provider_bin=n % 50, order_method_id=100 + n % 50
        )
        for n in range(150)
    ]
    assert column(score_by_rules(table(spark, rows)), "low_competition") == [0.6] * 150
