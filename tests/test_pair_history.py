"""Test time band statistics and splitting rules against a brute-force pairwise reference."""

from __future__ import annotations

import statistics
from datetime import datetime, timedelta

import pytest

from bidsieve.config import SplittingRules
from bidsieve.operators.pair_history import materialize_dense_rows, with_pair_history
from bidsieve.plans.detectors import contract_splitting
from bidsieve.plans.market import materialize_pair_totals
from bidsieve.plans.watchlists import splitting_episodes
from bidsieve.session import DENSE_PAIR_ROWS
from tests.support import (
    assert_same_rows,
    column,
    make_contract,
    day,
    generate_random_contracts,
    spark_settings,
    table,
)

HISTORY_SCHEMA = (
    "row_id bigint, sequence_no bigint, prev_date timestamp_ntz, days_since_last bigint, "
    "onward_count bigint, band_count bigint, band_cv double, band_round_share double"
)


def compute_reference_histories(rows: list[dict], band_days: int) -> list[tuple]:
    band_radius = timedelta(days=band_days)
    histories = []
    for row in rows:
        date = row["accept_date"]
        pair_rows = [
            other
            for other in rows
            if all(other[key] == row[key] for key in ("customer_bin", "provider_bin"))
        ]
        prior_dates = [
            other["accept_date"]
            for other in pair_rows
            if (other["accept_date"], other["row_id"]) < (date, row["row_id"])
        ]
        band_amounts = [
            other["contract_sum"]
            for other in pair_rows
            if abs(other["accept_date"] - date) <= band_radius
        ]
        histories.append(
            (
                row["row_id"],
                len(prior_dates) + 1,
                max(prior_dates, default=None),
                (date - max(prior_dates)).days if prior_dates else None,
                sum(other["accept_date"] >= date - band_radius for other in pair_rows),
                len(band_amounts),
                statistics.pstdev(band_amounts)
                / (statistics.mean(band_amounts) + 1e-6),
                sum(amount % 1000 == 0 for amount in band_amounts) / len(band_amounts),
            )
        )
    return histories


def generate_edge_case_pairs(band_days: int) -> list[dict]:
    """Generate dates within a microsecond of band boundaries, high-volume days and precision-sensitive amounts."""
    origin = datetime(1969, 12, 15, 2, 30)
    boundary_cases = [
        (
            "edges",
            origin + timedelta(days=band_days * step, microseconds=offset_us),
            1000.0 + step,
        )
        for step in range(4)
        for offset_us in (-1, 0, 0, 1)
    ]
    outlier_cases = [("giant", day(0), 1e15)]
    equal_cases = [
        ("giant", day(band_days + 0.5 + index / 3), 0.1) for index in range(15)
    ]
    near_equal_cases = [
        ("close", day(index / 2), 1e9 + index % 3 / 4) for index in range(30)
    ]
    duplicate_cases = [("copies", day(70.1), 123.45)] * 50
    dense_cases = [
        (
            "crowded",
            day(band_days * (index % 3) + index * 7 % 50 / 50),
            500.0 * (1 + index % 11),
        )
        for index in range(120)
    ]
    cases = (
        boundary_cases
        + outlier_cases
        + equal_cases
        + near_equal_cases
        + duplicate_cases
        + dense_cases
    )
    return [
        make_contract(
            10**6 + index, customer_bin=customer, accept_date=date, contract_sum=amount
        )
        for index, (customer, date, amount) in enumerate(cases)
    ]


@pytest.mark.parametrize("band_days", [30, 1])
def test_history_matches_brute_force(spark, any_plan, band_days):
    rows = generate_random_contracts(600) + generate_edge_case_pairs(band_days)
    expected_df = table(
        spark, compute_reference_histories(rows, band_days), HISTORY_SCHEMA
    )
    actual_df = with_pair_history(
        table(spark, rows), SplittingRules(band_days=band_days), numbered=True
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    assert set(
        column(actual_df.filter("contract_sum IN (0.1D, 123.45D)"), "band_cv")
    ) == {0.0}


def test_pair_density_depends_on_row_count_times_band_size(spark):
    pair_specs = {
        "crowded": (4900, 60),
        "spread out": (4000, 1500),
        "small": (900, 1),
        "large": (5100, 1500),
    }
    rows = [
        make_contract(
            10**4 * pair_index + index,
            customer_bin=name,
            accept_date=day(days * index / count),
        )
        for pair_index, (name, (count, days)) in enumerate(pair_specs.items())
        for index in range(count)
    ]
    contracts = table(
        spark,
        [
            *rows,
            make_contract(-1, customer_bin="crowded", accept_date=datetime(1970, 1, 1)),
        ],
    )
    dense_rows = materialize_dense_rows(
        contracts, materialize_pair_totals(contracts), SplittingRules(), ()
    )
    assert set(column(dense_rows.stored, "customer_bin")) == {"crowded", "large"}


WEEKLY_OFFSETS = [0, 7, 14, 21, 28]
SPLITTING_CASES = {
    "day 30 is inside": ([0, 7, 14, 21, 30], [101] * 5, [0.625] * 5),
    "day 31 is outside": ([0, 7, 14, 21, 31], [101] * 5, [0, 0.625, 0.625, 0.625, 0]),
    "near-equal is capped": (range(9), [101] * 9, [0.95] * 9),
    "similar amounts": (WEEKLY_OFFSETS, [101, 101, 101, 201, 201], [5 / 12] * 5),
    "population deviation": (WEEKLY_OFFSETS, [100, 100, 100, 145, 145], [0.625] * 5),
    "round sums": (WEEKLY_OFFSETS, [1000, 2000, 5000, 9000, 20000], [0.7] * 5),
    "four fifths round": (WEEKLY_OFFSETS, [1000, 2000, 5000, 9000, 20001], [0] * 5),
    "the future counts": ([0, 1, 100, 200, 300, 400], [101] * 6, [0, 0.6, 0, 0, 0, 0]),
    "a week is not rapid": ([0, 7, 100, 200, 300, 400], [101] * 6, [0] * 6),
    "elapsed days": ([0.75, 7.25, 100, 200, 300, 400], [101] * 6, [0, 0.6, 0, 0, 0, 0]),
    "ties go by row id": ([0] * 6, [1, 10, 100, 1001, 10001, 100001], [0] + [0.6] * 5),
}


@pytest.mark.parametrize("dense_above", ["0", "5000"])
def test_splitting_scores_at_threshold_boundaries(spark, dense_above):
    rows = [
        make_contract(
            100 * case_index + index,
            customer_bin=name,
            accept_date=day(offset),
            contract_sum=amount,
        )
        for case_index, (name, (offsets, amounts, _)) in enumerate(
            SPLITTING_CASES.items()
        )
        for index, (offset, amount) in enumerate(zip(offsets, amounts))
    ]
    with spark_settings(spark, {DENSE_PAIR_ROWS.key: dense_above}):
        scored_rows = sorted(contract_splitting(table(spark, rows)).collect())
    for name, (_, _, expected) in SPLITTING_CASES.items():
        assert [
            row.contract_splitting for row in scored_rows if row.customer_bin == name
        ] == expected, name


def test_episode_ends_only_when_gap_exceeds_thirty_days(spark):
    offsets = [offset for start in (0, 30, 60, 90.001) for offset in [start] * 5]
    rows = [
        make_contract(index, accept_date=day(offset))
        for index, offset in enumerate(offsets)
    ]
    assert column(
        splitting_episodes(table(spark, rows)), "contracts", "first_date"
    ) == [15, 5]


@pytest.mark.parametrize(
    ("first_day", "days", "is_dense"),
    [(0, 1460, False), (100, 1, True), (420, 20, True), (777, 60, True)],
)
def test_burst_among_sparse_dates_marks_pair_as_dense(spark, first_day, days, is_dense):
    offset_expr = f"IF(id < 48, id * 30, {first_day} + id % {days})"
    contracts = spark.range(4048).selectExpr(
        "id AS row_id",
        "'c' AS customer_bin",
        "1L AS provider_bin",
        "5D AS contract_sum",
        f"CAST(date_add('2021-01-01', int({offset_expr})) AS timestamp_ntz) AS accept_date",
    )
    assert (
        bool(
            materialize_dense_rows(
                contracts, materialize_pair_totals(contracts), SplittingRules(), ()
            )
        )
        == is_dense
    )
