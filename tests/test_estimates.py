"""Test that estimates stay within their error bounds, using enough rows to trigger sketch compression."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from bidsieve.plans import estimates
from bidsieve.queries import common_sql
from bidsieve.queries.estimates import approx_score_contracts
from bidsieve.schema import SCORE_COLUMNS
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def many(spark):
    """Generate 200,000 valid contracts. One provider has a third of them, and one customer ID is empty."""
    return spark.range(0, 200_000, numPartitions=4).selectExpr(
        "id AS row_id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 3300 THEN 1 ELSE 2 + pmod(hash(id), 40000) END::long"
        " AS provider_bin",
        "IF(id % 5 = 0, '', string(pmod(hash(id, 1), 30000))) AS customer_bin",
        "IF(id % 7 = 0, 5000D, round(exp(9 + hash(id, 2) / 1e9), 2)) AS contract_sum",
        "TIMESTAMP_NTZ '2021-01-01' + make_dt_interval(int(id % 900)) AS accept_date",
        "nullif(id % 11 DIV 4, 2) AS order_method_id",
    )


@pytest.fixture(scope="module")
def truth(many) -> pd.DataFrame:
    return many.toArrow().to_pandas()


def assert_near_rank(estimate: float, amounts: pd.Series, percentile: int) -> None:
    rank_tolerance = 0.001 * len(amounts) + 1
    assert amounts.min() <= estimate <= amounts.max()
    assert (amounts < estimate).sum() <= percentile / 100 * len(
        amounts
    ) + rank_tolerance
    assert (amounts <= estimate).sum() >= percentile / 100 * len(
        amounts
    ) - rank_tolerance


def test_price_cutoffs(many, truth):
    actual = sorted(estimates.price_cutoffs(many).collect())
    assert [row.percent for row in actual] == [10, 20, 30, 40, 50, 60, 70, 80, 90, 99]
    for percentile, count, cutoff in actual:
        assert count == len(truth)
        assert_near_rank(cutoff, truth.contract_sum, percentile)


def test_method_quartiles_and_exact_count_above_upper_fence(many, truth):
    actual = estimates.method_price_stats(many).collect()
    assert len(actual) == 2
    for row in actual:
        amounts = truth.contract_sum[truth.order_method_id == row.order_method_id]
        for percentile in (25, 50, 75):
            assert_near_rank(row[f"p{percentile}"], amounts, percentile)
        assert row.upper_fence == row.p75 + 1.5 * (row.p75 - row.p25)
        assert (row.method_contracts, row.above_fence) == (
            len(amounts),
            sum(amounts > row.upper_fence),
        )


def test_trailing_year_competition(many, truth):
    month = truth.accept_date.dt.to_period("M")
    actual = estimates.method_competition(many).collect()
    assert len(actual) == truth.groupby(["order_method_id", month]).ngroups
    for row in actual:
        end_month = pd.Period(row.year_month)
        window_rows = truth[
            (truth.order_method_id == row.order_method_id)
            & month.between(end_month - 11, end_month)
        ]
        assert row.method_contracts == len(window_rows)
        assert row.method_unique_providers == pytest.approx(
            window_rows.provider_bin.nunique(), rel=0.05
        )
        assert row.thin_method == (
            row.method_unique_providers / row.method_contracts < 0.2
        )


def test_partner_counts(many, truth):
    actual = (
        estimates.partner_counts(many)
        .toArrow()
        .to_pandas()
        .set_index(["party_type", "party_id"])
    )
    for party, partner in [("customer", "provider"), ("provider", "customer")]:
        expected = truth.groupby(truth[f"{party}_bin"].astype(str))[
            f"{partner}_bin"
        ].agg(["size", "nunique"])
        party_counts = actual.loc[party].sort_index()
        np.testing.assert_array_equal(party_counts.contracts, expected["size"])
        np.testing.assert_allclose(
            party_counts.partners, expected["nunique"], rtol=0.05
        )


@pytest.mark.parametrize("order", ["row_id", "contract_sum"])
def test_dominant_providers_in_any_row_order(many, truth, order):
    shares = truth.groupby("provider_bin").contract_sum.sum() / truth.contract_sum.sum()
    actual = sorted(
        estimates.dominant_providers(many.sortWithinPartitions(order)).collect()
    )
    assert (
        [row.provider_bin for row in actual]
        == list(shares.index[shares >= 0.01])
        == [0, 1]
    )
    assert [row.market_dominance for row in actual] == [True, False]
    for provider, share, _ in actual:
        assert shares[provider] - 0.001 <= share <= shares[provider]


@pytest.mark.parametrize(
    "estimate",
    [
        estimates.price_cutoffs,
        estimates.method_price_stats,
        estimates.method_competition,
        estimates.partner_counts,
        estimates.dominant_providers,
    ],
)
def test_empty_input_returns_no_estimates(many, estimate):
    assert estimate(many.where("row_id < 0")).isEmpty()


def test_approx_scores_match_reference_sql_given_same_quantiles(
    spark, odd_dir, tmp_path
):
    approx_score_contracts(spark, odd_dir).write.parquet(f"{tmp_path}/found")
    estimates_sql = (
        f"SELECT row_id, p25, p50, p75, price_cutoff FROM '{tmp_path}/found/*.parquet'"
    )
    exact_sql = common_sql.features_sql(common_sql.VALID_CONTRACTS)
    features_sql = f"""FROM (SELECT * EXCLUDE (p25, p50, p75, price_cutoff) FROM ({exact_sql}))
        JOIN ({estimates_sql}) USING (row_id)"""
    expected = run_sql(
        common_sql.published_scores_sql(common_sql.rules_sql(features_sql)), odd_dir
    )

    columns = ["row_id", *SCORE_COLUMNS]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/found").select(columns),
        expected.select(columns),
    )
    expected_pdf = expected.to_pandas()
    assert_near_rank(
        expected_pdf.price_cutoff.unique().item(), expected_pdf.contract_sum, 99
    )
    for _, method_rows in expected_pdf.groupby("order_method_id"):
        assert_near_rank(method_rows.p50.unique().item(), method_rows.contract_sum, 50)
