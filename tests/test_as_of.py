"""Test point-in-time scores (per arrival or quarter) against a full recompute of each register snapshot."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest

from bidsieve.config import DEFAULTS, SplittingRules
from bidsieve.operators.cleaning import clean_contracts
from bidsieve.operators.history_as_of import pair_history_as_of
from bidsieve.plans.as_of import compute_factors_as_of_arrival, build_level_history
from bidsieve.queries import forest, scores, scores_sql
from bidsieve.sources.dataset import REGISTER_SCHEMA, received_before, register
from bidsieve.streaming import tables_sql
from tests.support import (
    CONTRACT_SCHEMA,
    assert_same_rows,
    column,
    make_contract,
    day,
    run_sql,
    table,
)
from tests.test_pair_history import (
    generate_edge_case_pairs,
    compute_reference_histories,
)


def test_factors_match_register_snapshot_at_each_arrival(spark, odd_dir, any_plan):
    contracts = clean_contracts(register(spark, odd_dir))
    actual = compute_factors_as_of_arrival(
        contracts.where(received_before()), contracts.where(~received_before())
    )
    assert_same_rows(actual, run_sql(scores_sql.FACTORS_ON_ARRIVAL, odd_dir))


def test_band_stats_exclude_later_arrivals_and_preserve_precision(spark, any_plan):
    rows = [
        row
        for row in generate_edge_case_pairs(30)
        if row["customer_bin"] != "crowded" or row["row_id"] % 4 == 0
    ]
    random.Random(0).shuffle(rows)
    arrivals = table(
        spark,
        [row | {"arrival": n} for n, row in enumerate(rows[9:], 1)],
        f"{CONTRACT_SCHEMA}, arrival long",
    )
    actual = {
        row.row_id: row
        for row in pair_history_as_of(
            table(spark, rows[:9]), arrivals, SplittingRules()
        ).collect()
    }
    assert len(actual) == len(rows) - 9
    for count, row in enumerate(rows[9:], 10):
        pair_rows = [
            other
            for other in rows[:count]
            if other["customer_bin"] == row["customer_bin"]
        ]
        row_id, _, _, gap_days, onward_count, *band_stats = compute_reference_histories(
            pair_rows, 30
        )[-1]
        assert list(actual[row_id][1:4]) == pytest.approx(band_stats, rel=1e-9, abs=0)
        assert actual[row_id].days_since_last == (
            0 if gap_days is not None and gap_days < 7 else None
        )
        assert min(actual[row_id].onward_count, 6) == min(onward_count, 6)


def test_screening_combines_saved_price_model_with_factors_as_of_arrival(
    spark, data_dir
):
    actual = scores.screen_new_contracts(spark, data_dir)
    price_cols = ["row_id", "statistical_score", "price_extreme"]
    assert_same_rows(
        actual.select(price_cols),
        run_sql(tables_sql.PRICE_SCREEN, data_dir).select(price_cols),
    )
    assert column(actual, "ml_risk") == column(
        forest.forest_score_new_arrivals(spark, data_dir), "ml_risk"
    )

    actual_pdf = actual.toPandas().set_index("row_id").sort_index()
    factors = (
        run_sql(scores_sql.FACTORS_ON_ARRIVAL, data_dir)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    price_factor = np.maximum(
        actual_pdf.statistical_score / 2 + actual_pdf.ml_risk / 2,
        0.8 * actual_pdf.price_extreme,
    )
    np.testing.assert_array_equal(actual_pdf[factors.columns], factors.round(3))
    np.testing.assert_allclose(
        actual_pdf.risk_score,
        price_factor / 4 + factors @ [0.3, 0.2, 0.25],
        atol=0.00051,
    )


@pytest.mark.parametrize("history_end", ["1900-01-01", "2200-01-01"])
def test_screening_returns_no_rows_without_history_or_arrivals(
    spark, odd_dir, history_end
):
    assert (
        scores.screen_new_contracts(spark, odd_dir, history_end=history_end).count()
        == 0
    )


def test_reverting_to_previous_risk_level_starts_new_interval(spark):
    # Provider 1's share of the customer's contracts goes from 100% to 1/2, 2/3 and then 3/4.
    arrivals = [(1, 0), (2, 90), (1, 300), (1, 365)]
    rows = [
        make_contract(
            row_id, provider_bin=provider, received_at=day(offset), order_method_id=None
        )
        for row_id, (provider, offset) in enumerate(arrivals)
    ]
    settings = DEFAULTS.changed(levels={"green_up_to": 0.19})
    intervals = (
        build_level_history(table(spark, rows, REGISTER_SCHEMA), settings)
        .where("row_id = 0")
        .drop("row_id")
    )
    assert sorted(intervals.collect()) == [
        (datetime(2023, 4, 1), datetime(2023, 7, 1), "YELLOW", 0.3),
        (datetime(2023, 7, 1), datetime(2024, 1, 1), "GREEN", 0.18),
        (datetime(2024, 1, 1), None, "YELLOW", 0.2),
    ]
