"""Contract splitting rules: detect a single purchase split into multiple contracts.

The features come from :mod:`bidsieve.operators.pair_history`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsieve.config import SplittingRules
from bidsieve.functions.rules import FactorResult, max_triggered_score


def _has_min_band_contracts(rules: SplittingRules) -> Column:
    return F.col("band_count") >= rules.band_contracts


def has_near_equal_amounts(rules: SplittingRules) -> Column:
    """Check whether the time window has many contracts with nearly equal amounts."""
    return _has_min_band_contracts(rules) & (F.col("band_cv") < rules.near_equal_cv)


def has_similar_amounts(rules: SplittingRules) -> Column:
    """Check whether the time window has many contracts with similar, but not nearly equal, amounts."""
    band_cv = F.col("band_cv")
    return (
        _has_min_band_contracts(rules)
        & (band_cv >= rules.near_equal_cv)
        & (band_cv < rules.similar_cv)
    )


def has_round_amounts(rules: SplittingRules) -> Column:
    """Check whether the time window has many contracts, mostly with round amounts."""
    return _has_min_band_contracts(rules) & (
        F.col("band_round_share") > rules.round_share
    )


def is_rapid_sequence(rules: SplittingRules) -> Column:
    """Check whether the contract closely follows another, in a pair with many recent or later contracts."""
    has_short_gap = F.col("days_since_last") < rules.rapid_gap_days
    return has_short_gap & (F.col("onward_count") > rules.rapid_contracts)


def verdict(rules: SplittingRules) -> FactorResult:
    """Evaluate the four splitting rules and score the factor. Similarity scores scale with contract count."""
    near_equal = has_near_equal_amounts(rules)
    similar = has_similar_amounts(rules)
    round_amounts = has_round_amounts(rules)
    rapid = is_rapid_sequence(rules)
    band_count = F.col("band_count")
    score = max_triggered_score(
        (
            near_equal,
            F.least(band_count / rules.near_equal_divisor, F.lit(rules.near_equal_cap)),
        ),
        (
            similar,
            F.least(band_count / rules.similar_divisor, F.lit(rules.similar_cap)),
        ),
        (round_amounts, rules.round_score),
        (rapid, rules.rapid_score),
    )
    conditions = {
        "split_near_equal": near_equal,
        "split_similar": similar,
        "split_round_amounts": round_amounts,
        "split_rapid_sequence": rapid,
    }
    return FactorResult(conditions, score)
