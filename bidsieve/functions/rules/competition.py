"""Low competition rules: detect contracts awarded with few competing providers.

A contract without a method has null method features, so it can only trigger ``limited_providers``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsieve.config import CompetitionRules
from bidsieve.functions.rules import FactorResult, max_triggered_score
from bidsieve.schema import METHOD


def provider_win_rate() -> Column:
    """Return the ratio of the provider's total contract count to this method's count. It can exceed 1."""
    return F.col("provider_contracts") / F.col("method_contracts")


def thin_method(rules: CompetitionRules) -> Column:
    """Check whether the method has few providers relative to its contract count."""
    return F.col("method_competition_ratio") < rules.thin_ratio


def single_source(rules: CompetitionRules) -> Column:
    """Check whether the method awards contracts without competitive bidding."""
    return F.col(METHOD).isin(list(rules.single_source_methods))


def limited_providers(rules: CompetitionRules) -> Column:
    """Check whether the customer awards many contracts to few distinct providers."""
    has_few_providers = F.col("customer_unique_providers") <= rules.limited_providers
    return has_few_providers & (F.col("customer_contracts") > rules.limited_contracts)


def high_win_rate(rules: CompetitionRules) -> Column:
    """Check whether :func:`provider_win_rate` exceeds the threshold."""
    return provider_win_rate() > rules.win_rate


def closed_market(rules: CompetitionRules) -> Column:
    """Check whether a high-volume method has few distinct providers."""
    has_few_providers = F.col("method_unique_providers") < rules.closed_providers
    return has_few_providers & (F.col("method_contracts") > rules.closed_contracts)


def evaluate_rules(rules: CompetitionRules) -> FactorResult:
    """Evaluate the five competition rules. The factor score is the highest triggered rule score."""
    scored_rules = {
        "thin_method": (thin_method(rules), rules.thin_score),
        "single_source": (single_source(rules), rules.single_source_score),
        "limited_providers": (limited_providers(rules), rules.limited_score),
        "high_win_rate": (high_win_rate(rules), rules.win_rate_score),
        "closed_market": (closed_market(rules), rules.closed_score),
    }
    conditions = {name: condition for name, (condition, _) in scored_rules.items()}
    return FactorResult(conditions, max_triggered_score(*scored_rules.values()))
