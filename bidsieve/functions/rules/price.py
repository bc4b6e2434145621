"""Price anomaly rules: detect outliers per method, across the market and with the isolation forest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsieve.config import PriceRules
from bidsieve.functions.rules import FactorResult
from bidsieve.schema import AMOUNT


def upper_fence(rules: PriceRules) -> Column:
    """Compute Tukey's upper fence from the method's quartiles ``p25`` and ``p75``."""
    return F.col("p75") + (F.col("p75") - F.col("p25")) * rules.fence_iqrs


def price_deviation(rules: PriceRules) -> Column:
    """Return the absolute deviation from the method's median, scaled to the range 0 to 1."""
    stddev = F.col("method_std_value")
    deviation = (
        F.abs(F.col(AMOUNT) - F.col("p50")) / stddev / rules.full_score_deviations
    )
    return F.when(stddev > 0, F.least(deviation, F.lit(1.0))).otherwise(0.0)


def exceeds_iqr_fence(rules: PriceRules) -> Column:
    """Check whether the amount exceeds its method's upper fence. There is no lower fence."""
    return F.col(AMOUNT) > upper_fence(rules)


def price_extreme() -> Column:
    """Check whether the amount exceeds the market-wide ``price_cutoff``."""
    return F.col(AMOUNT) > F.col("price_cutoff")


def verdict(rules: PriceRules) -> FactorResult:
    """Evaluate both price rules and compute the statistical (model-independent) part of the factor."""
    exceeds_fence = exceeds_iqr_fence(rules)
    score = F.greatest(price_deviation(rules), F.when(exceeds_fence, rules.fence_score))
    return FactorResult(
        {"price_iqr_fence": exceeds_fence, "price_extreme": price_extreme()}, score
    )


def price_anomaly(ml_risk: Column, rules: PriceRules) -> Column:
    """Return the weighted mean of ``statistical_score`` and ``ml_risk``, with a floor if ``price_extreme``."""
    weighted_score = (
        F.col("statistical_score") * (1 - rules.model_weight)
        + ml_risk * rules.model_weight
    )
    return F.greatest(
        weighted_score, F.when(F.col("price_extreme"), rules.extreme_score)
    )
