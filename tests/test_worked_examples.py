"""Queries on a register of a few made-up contracts, against results worked out by hand.

The valid contracts, with their rule factors (price, concentration, splitting, competition)::

    row  lot  provider  customer  amount  method   factors                  risk
    1    A    1         a         100     7        0,   0.75, 0, 0.6        0.375  YELLOW
    2    A    1         a         100     7        a copy of row 1
    3    B    1         a         400     2        0.1179, 0.75, 0, 0.6     0.404  YELLOW
    4    B    1         b         1000    2        0.8, 1,    0, 0.6        0.65   YELLOW
    5    C    2         a         400     none     0,   0,    0, 0          0      GREEN
"""

from __future__ import annotations

from datetime import datetime
from math import log, sqrt

import pytest
from pyspark.sql import DataFrame

from bidsieve.plans import network, reports, scenarios, watchlists
from bidsieve.queries import corrections, detectors, profiles, scores, validation
from bidsieve.sources import dataset
from tests.support import make_contract, table
from tests.test_reports import SCORED_SCHEMA, make_scored_contract

MONDAY = datetime(2023, 1, 2, 18)
SUNDAY = datetime(2023, 1, 8, 6)
AUTUMN = datetime(2024, 10, 1)

REGISTER = [
    (1, "A", 1, "a", 100.0, 50.0, MONDAY, 7, AUTUMN),
    (2, "A", 1, "a", 100.0, 50.0, MONDAY, 7, AUTUMN),
    (3, "B", 1, "a", 400.0, None, SUNDAY, 2, AUTUMN),
    (4, "B", 1, "b", 1000.0, -2000.0, AUTUMN, 2, AUTUMN),
    (5, "C", 2, "a", 400.0, 400.0, AUTUMN, None, AUTUMN),
    (6, "C", 2, "a", 0.0, 0.0, AUTUMN, 1, AUTUMN),
]

# Two corrections of row 4 are issued at once, so the higher id wins. Row 5's later one withdraws it.
CORRECTIONS = [
    (11, 4, MONDAY, False, "B", 3, "a", 400.0, 0.0, AUTUMN, None),
    (10, 4, MONDAY, True, *[None] * 7),
    (12, 5, SUNDAY, True, *[None] * 7),
    (13, 5, MONDAY, False, "C", 2, "a", 9.0, 0.0, AUTUMN, None),
    (14, 6, MONDAY, False, "C", 2, None, 100.0, 0.0, AUTUMN, 6),
]

EXPORT = [
    (1, "NA", "7.0", " ", "inf", "", "31.02.2023", "1.5", None),
    (2, "na", "x", None, "-5", " 0 ", "28.02.2023", "#N/A", None),
]

EXPECTED = {
    profiles.row_features: [
        (1, 2023, 1, 1, 0, 0.5, log(101)),
        (2, 2023, 1, 1, 0, 0.5, log(101)),
        (3, 2023, 1, 1, 6, 0, log(401)),
        (4, 2024, 10, 4, 1, -2, log(1001)),
        (5, 2024, 10, 4, 1, 1, log(401)),
    ],
    profiles.provider_profile: [
        (1, 4, 1600, 400, sqrt(180_000), 250, 2, 2),
        (2, 1, 400, 400, None, 400, 1, 0),
    ],
    profiles.customer_profile: [
        ("a", 4, 1000, 250, 250, 2, 2),
        ("b", 1, 1000, 1000, 1000, 1, 1),
    ],
    profiles.pair_profile: [
        ("a", 1, 3, 600, 200, MONDAY, SUNDAY, 5),
        ("a", 2, 1, 400, 400, AUTUMN, AUTUMN, 0),
        ("b", 1, 1, 1000, 1000, AUTUMN, AUTUMN, 0),
    ],
    profiles.method_profile: [
        (2, 2, 1, 700, sqrt(180_000), 0.5),
        (7, 2, 1, 100, 0, 0.5),
    ],
    validation.repeated_lots: [("A", 2, 1, 1, 200, 100), ("B", 2, 1, 2, 1400, 0)],
    validation.field_quality: [
        ("accept_date", 0, 1, 1),
        ("contract_sum", 0, 1, 1),
        ("customer_bin", 1, 0, 1),
        ("lot_id", 1, 0, 1),
        ("order_method_id", 1, 1, 0),
        ("paid_sum", 1, 0, 1),
        ("provider_bin", 0, 1, 1),
    ],
    # The second setting leaves rows 1 to 3 only market dominance, and makes both methods thin.
    scores.threshold_scenarios_rules: [
        (1, 4, 0, 4, 0, 4, 1, (0.375 + 0.375 + 0.404 + 0.65) / 5),
        (2, 4, 1, 4, 1, 3, 1, (0.355 + 0.355 + 0.384 + 0.815 + 0.025) / 5),
    ],
    corrections.merge_corrections: [
        *((*row[:-1], None) for row in REGISTER[:3]),
        (4, "B", 3, "a", 400, 0, AUTUMN, None, 11),
        (6, "C", 2, None, 100, 0, AUTUMN, 6, 14),
    ],
    corrections.refresh_pair_profile: [
        ("a", 1, 3, 600, 200, MONDAY, SUNDAY, 5),
        ("a", 3, 1, 400, 400, AUTUMN, AUTUMN, 0),
        ("nan", 2, 1, 100, 100, AUTUMN, AUTUMN, 0),
    ],
    corrections.rescore_after_corrections: [
        (4, "lowered", True, 0.65, "YELLOW", 0.18, "GREEN"),
        (5, "removed", True, 0, "GREEN", None, None),
        (6, "added", True, None, None, 0.45, "YELLOW"),
    ],
}


def assert_rows(frame: DataFrame, expected: list[tuple]) -> None:
    found = sorted(frame.collect())
    assert [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in found
    ] == expected


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    tables = {
        "contract_register": (REGISTER, dataset.REGISTER_SCHEMA),
        "contract_corrections": (CORRECTIONS, dataset.CORRECTIONS_SCHEMA),
        "contract_export": (EXPORT, dataset.EXPORT_SCHEMA),
        "threshold_settings": (
            [(1, None, None, None), (2, 0.8, 1, 0.6)],
            dataset.THRESHOLD_SETTINGS_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_whole_results(spark, folder, side_by_side):
    def check(query, expected: list[tuple]) -> None:
        assert_rows(query(spark, folder), expected)

    side_by_side(
        check,
        {query.__name__: (query, expected) for query, expected in EXPECTED.items()},
    )


def test_all_features_of_one_contract(spark, folder):
    # The distinct decile edges are 100, 160, 280, 400, 520, 760 and 1000, and a bin includes its top.
    own = (3, "B", 1, "a", 400, 0, SUNDAY, 2, 2023, 1, 1, 6, 0, log(401), 2)
    parties = (4, 1600, 400, sqrt(180_000), 250, 2, 2, 4, 1000, 250, 250, 2, 2)
    pair_and_method = (3, 600, 200, MONDAY, SUNDAY, 5, 2, 1, 700, sqrt(180_000), 0.5)
    shares = (0.75, 0.6, 0.75, 0.75, 0.8)
    assert_rows(
        profiles.contract_features(spark, folder).filter("row_id = 3"),
        [own + parties + pair_and_method + shares],
    )


def test_rule_coverage(spark, folder):
    assert_rows(
        detectors.rule_coverage(spark, folder).filter("contracts > 0"),
        [
            ("count_concentration", 4, 1, 1600, 0, 80),
            ("high_win_rate", 4, 1, 1600, 0, 80),
            ("market_dominance", 4, 1, 1600, 0, 80),
            ("price_extreme", 1, 1, 1000, 0, 20),
            ("single_source", 2, 1, 200, 0, 40),
            ("spend_concentration", 1, 1, 1000, 0, 20),
        ],
    )


def make_contracts_df(spark, *runs: tuple) -> DataFrame:
    """For each run of count, customer, provider, amount and method, that many equal contracts."""
    names = ("customer_bin", "provider_bin", "contract_sum", "order_method_id")
    rows = [dict(zip(names, values)) for count, *values in runs for _ in range(count)]
    return table(
        spark,
        [make_contract(row_id, lot_id="L", **row) for row_id, row in enumerate(rows)],
    )


def test_a_captive_providers_main_customer_is_the_smallest_on_a_tie(spark):
    rows = make_contracts_df(
        spark, (6, "b", 1, 10.0, 1), (6, "B", 1, 20.0, 1), (10, "B", 2, 10.0, 1)
    )
    assert_rows(watchlists.captive_providers(rows), [(1, 12, 2, 180, "B", 0.5, 6 / 16)])


def test_a_limited_customers_contracts_without_a_method_count_only_in_the_denominator(
    spark,
):
    rows = make_contracts_df(
        spark, (11, "a", 5, 10.0, 6), (11, "a", 4, 30.0, None), (20, "b", 4, 10.0, 7)
    )
    assert_rows(
        watchlists.limited_provider_customers(rows), [("a", 22, 2, 440, 4, 0.75, 0.5)]
    )


def test_copies_that_look_like_splitting_raise_a_level(spark):
    # Five copies score 0.3 for concentration and 0.2 * 5 / 8 for splitting; one alone only the former.
    rows = make_contracts_df(spark, (5, "a", 1, 10.0, None), (2, "b", 1, 10.0, None))
    assert_rows(
        scenarios.compute_duplicate_impact(rows),
        [(0, 5, 0.425, "YELLOW", 0.3, "GREEN")],
    )


def test_value_at_risk_adds_up_by_method_and_year(spark):
    rows = [
        make_scored_contract(1, 0.9, "RED", contract_sum=10.0),
        make_scored_contract(2, 0.1, "GREEN", contract_sum=20.0, order_method_id=None),
        make_scored_contract(3, 0.9, "RED", contract_sum=40.0, accept_date=AUTUMN),
    ]
    assert_rows(
        reports.value_at_risk(table(spark, rows, SCORED_SCHEMA)),
        [
            ("2023", "1", 1, 10, 1, 10),
            ("2023", "all", 2, 30, 1, 10),
            ("2023", "none", 1, 20, 0, 0),
            ("2024", "1", 1, 40, 1, 40),
            ("2024", "all", 1, 40, 1, 40),
            ("all", "all", 3, 70, 2, 50),
        ],
    )


def test_risk_spreads_among_three_parties_by_their_money(spark):
    rows = [
        make_scored_contract(1, 0.8, "RED", contract_sum=300.0),
        make_scored_contract(2, 0.0, "GREEN", contract_sum=100.0, provider_bin=2),
        make_scored_contract(3, 1.0, "RED", customer_bin="nan"),
    ]
    # From 0.4, 0.8 and 0, the first step gives 0.5, 0.6 and 0.2.
    assert_rows(
        network.propagate_risk(table(spark, rows, SCORED_SCHEMA), steps=2),
        [
            ("customer", "c", 0.4, 0.45),
            ("provider", "1", 0.8, 0.65),
            ("provider", "2", 0, 0.25),
        ],
    )
