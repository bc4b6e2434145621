"""Supplier concentration rules: detect excessive dependence between a customer and a provider.

All features used here are constant per customer-provider pair, so the rules apply to both pair-level
and contract-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsieve.config import ConcentrationRules
from bidsieve.functions.rules import FactorResult, max_triggered_score


def count_concentration(rules: ConcentrationRules) -> Column:
    """Check whether the provider's share of the customer's contracts exceeds the threshold."""
    return F.col("provider_concentration") > rules.count_share


def captive_provider(rules: ConcentrationRules) -> Column:
    """Check whether the provider wins many contracts from very few customers."""
    has_few_customers = F.col("provider_unique_customers") <= rules.captive_customers
    return has_few_customers & (F.col("provider_contracts") > rules.captive_contracts)


def spend_concentration(rules: ConcentrationRules) -> Column:
    """Check whether the provider's share of the customer's spend exceeds the threshold."""
    return F.col("value_concentration") > rules.value_share


def long_term_exclusive(rules: ConcentrationRules) -> Column:
    """Check whether the customer has bought almost exclusively from this provider over a long period."""
    is_long_term = F.col("cp_duration_days") > rules.exclusive_days
    return is_long_term & (F.col("provider_concentration") > rules.exclusive_share)


def market_dominance(rules: ConcentrationRules) -> Column:
    """Check whether the provider's market share by contract value exceeds the threshold."""
    return F.col("provider_market_share") > rules.dominant_share


def verdict(rules: ConcentrationRules) -> FactorResult:
    """Evaluate the five concentration rules and compute the factor score.

    A long-term exclusive relationship gets a fixed score, even if the shares alone would score
    higher. Market dominance sets a minimum score in either case.
    """
    count_concentrated = count_concentration(rules)
    captive = captive_provider(rules)
    spend_concentrated = spend_concentration(rules)
    exclusive = long_term_exclusive(rules)
    dominant = market_dominance(rules)
    pair_score = F.when(exclusive, rules.exclusive_score).otherwise(
        max_triggered_score(
            (count_concentrated, F.col("provider_concentration")),
            (captive, rules.captive_score),
            (spend_concentrated, F.col("value_concentration")),
        )
    )
    conditions = {
        "count_concentration": count_concentrated,
        "captive_provider": captive,
        "spend_concentration": spend_concentrated,
        "long_term_exclusive": exclusive,
        "market_dominance": dominant,
    }
    return FactorResult(
        conditions, F.greatest(pair_score, F.when(dominant, rules.dominant_score))
    )
