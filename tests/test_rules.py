"""Test each rule at its threshold boundaries, and how factor scores combine into a risk level."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Weights
from bidsieve.functions.risk import risk_level, round_score
from bidsieve.functions.rules import competition, concentration, price
from bidsieve.plans.detectors import price_statistics
from bidsieve.plans.scoring import publish
from bidsieve.schema import FACTORS
from tests.support import column, make_contract, table

BASELINE_FEATURES = {
    "provider_concentration": 0.1,
    "value_concentration": 0.1,
    "provider_market_share": 0.01,
    "provider_contracts": 5,
    "provider_unique_customers": 9,
    "cp_duration_days": 0,
    "order_method_id": 1,
    "method_contracts": 40,
    "method_unique_providers": 30,
    "method_competition_ratio": 0.75,
    "customer_contracts": 10,
    "customer_unique_providers": 9,
}


def make_single_row_df(spark, values: dict):
    return table(spark, [values], ", ".join(f"{name} double" for name in values))


def apply_rules(spark, rule_result, features: dict) -> tuple[float, list[str]]:
    row = (
        make_single_row_df(spark, BASELINE_FEATURES | features)
        .select(rule_result.score, *rule_result.flags.values())
        .first()
    )
    assert None not in row
    return row[0], [name for name, fired in zip(rule_result.flags, row[1:]) if fired]


@pytest.mark.parametrize(
    ("features", "score", "fired"),
    [
        ({"provider_concentration": 0.5}, 0, []),
        ({"provider_concentration": 0.55}, 0.55, ["count_concentration"]),
        ({"provider_unique_customers": 2, "provider_contracts": 10}, 0, []),
        ({"provider_unique_customers": 3, "provider_contracts": 11}, 0, []),
        (
            {"provider_unique_customers": 2, "provider_contracts": 11},
            0.85,
            ["captive_provider"],
        ),
        ({"value_concentration": 0.7}, 0, []),
        ({"value_concentration": 0.75}, 0.75, ["spend_concentration"]),
        (
            {"provider_concentration": 1, "cp_duration_days": 365},
            1,
            ["count_concentration"],
        ),
        (
            {"provider_concentration": 0.8, "cp_duration_days": 366},
            0.8,
            ["count_concentration"],
        ),
        (
            {"provider_concentration": 1, "cp_duration_days": 366},
            0.9,
            ["count_concentration", "long_term_exclusive"],
        ),
        ({"provider_market_share": 0.2}, 0, []),
        (
            {"provider_market_share": 0.21, "provider_concentration": 0.55},
            0.6,
            ["count_concentration", "market_dominance"],
        ),
    ],
)
def test_concentration(spark, features, score, fired):
    assert apply_rules(
        spark, concentration.verdict(DEFAULTS.concentration), features
    ) == (score, fired)


@pytest.mark.parametrize(
    ("features", "score", "fired"),
    [
        ({"method_competition_ratio": 0.2}, 0, []),
        ({"method_competition_ratio": 0.19}, 0.7, ["thin_method"]),
        ({"order_method_id": 6}, 0.5, ["single_source"]),
        (
            {"order_method_id": 7, "provider_contracts": 120},
            0.6,
            ["single_source", "high_win_rate"],
        ),
        ({"provider_contracts": 20}, 0, []),
        ({"customer_unique_providers": 3, "customer_contracts": 20}, 0, []),
        ({"customer_unique_providers": 4, "customer_contracts": 21}, 0, []),
        (
            {"customer_unique_providers": 3, "customer_contracts": 21},
            0.8,
            ["limited_providers"],
        ),
        ({"method_unique_providers": 4, "method_contracts": 50}, 0, []),
        ({"method_unique_providers": 5, "method_contracts": 51}, 0, []),
        (
            {"method_unique_providers": 4, "method_contracts": 51},
            0.9,
            ["closed_market"],
        ),
        ({name: None for name in BASELINE_FEATURES if "method" in name}, 0, []),
    ],
)
def test_competition(spark, features, score, fired):
    assert apply_rules(
        spark, competition.evaluate_rules(DEFAULTS.competition), features
    ) == (score, fired)


def test_statistical_price_scores_per_method(spark):
    cases = {
        1: ([10, 20, 30, 40, 1000], [0.015284, 0.007642, 0, 0.007642, 0.741290]),
        2: ([10, 20, 30, 40, 70], [0.289581, 0.144791, 0, 0.144791, 0.579163]),
        3: ([10, 20, 30, 40, 71], [0.284707, 0.142354, 0, 0.142354, 0.7]),
        4: ([100] * 9 + [101], [0] * 9 + [1]),
        5: ([0.1] * 7, [0] * 7),
        6: ([5], [0]),
        None: ([1, 2, 3, 4, 10**9], [0] * 5),
    }
    method_amounts = [
        (method, amount) for method, (values, _) in cases.items() for amount in values
    ]
    rows = [
        make_contract(index, order_method_id=method, contract_sum=amount)
        for index, (method, amount) in enumerate(method_amounts)
    ]
    expected = [score for _, scores in cases.values() for score in scores]
    actual = column(price_statistics(table(spark, rows)), "statistical_score")
    assert actual == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    ("statistical", "ml_risk", "extreme", "expected"),
    [(0.5, 0.25, False, 0.375), (0.5, 0.25, True, 0.8), (1.0, 0.75, True, 0.875)],
)
def test_extreme_price_score_floor_applies_after_blending(
    spark, statistical, ml_risk, extreme, expected
):
    df = table(
        spark,
        [(statistical, extreme)],
        "statistical_score double, price_extreme boolean",
    )
    assert (
        df.select(price.price_anomaly(F.lit(ml_risk), DEFAULTS.price)).first()[0]
        == expected
    )


def test_risk_level_uses_unrounded_score(spark):
    risk_df = table(spark, [(0.30,), (0.3004,), (0.65,), (0.6504,)], "risk double")
    actual_df = risk_df.select(
        round_score(F.col("risk")), risk_level(F.col("risk"), DEFAULTS.levels)
    )
    assert actual_df.collect() == [
        (0.3, "GREEN"),
        (0.3, "YELLOW"),
        (0.65, "YELLOW"),
        (0.65, "RED"),
    ]


def test_scores_round_half_even_to_three_decimals(spark):
    rounded_df = spark.range(10_001).select(
        "id", round_score(F.col("id") / 10_000).alias("score")
    )
    assert column(rounded_df, "score", "id") == list(
        np.round(np.arange(10_001) / 10_000, 3)
    )


def test_weights_are_normalised_before_blending(spark):
    factors_df = make_single_row_df(spark, dict(zip(FACTORS, [0.8, 0.9, 0.95, 0.8])))
    assert publish(factors_df).select("risk_score", "risk_level").first() == (
        0.86,
        "RED",
    )
    two_factor_config = DEFAULTS.changed(
        weights={"price": 3, "concentration": 1, "splitting": 0, "competition": 0}
    )
    assert publish(factors_df, two_factor_config).first().risk_score == 0.825
    assert Weights().normalised() == (0.25, 0.30, 0.20, 0.25)


@pytest.mark.parametrize(
    "weights", [(0, 0, 0, 0), (1, -0.1, 1, 1), (1, float("nan"), 1, 1)]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights must be"):
        Weights(*weights)


def test_rejects_unknown_config_keys():
    with pytest.raises(ValueError, match="wieghts"):
        DEFAULTS.changed(wieghts={})
    with pytest.raises(TypeError, match="band_dyas"):
        DEFAULTS.changed(splitting={"band_dyas": 3})
