"""Aggregate statistics of a set of contracts, used as the baseline for scoring each contract.

Each table is computed once and can then be joined to any DataFrame, so the rules, the forest's
training sample and the forest's scoring pass all share one computation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.config import PriceRules
from bidsieve.functions.amounts import DECILE_PERCENTS, inner_bin_edges, total
from bidsieve.operators.lookup import Transform, build_lookup, build_stored_lookup
from bidsieve.operators.percentiles import Percentiles, exact_percentiles
from bidsieve.operators.profiles import (
    QUARTILES,
    aggregate_customer_totals,
    method_profile,
    aggregate_pair_totals,
    aggregate_provider_totals,
    filter_known_method,
)
from bidsieve.schema import AMOUNT, CUSTOMER, METHOD, PAIR, PROVIDER, Scope
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize


def customer_shares() -> dict[str, Column]:
    """Return a pair's shares of its customer's contract count and value; exactly 1 for a sole provider."""
    value_share = F.least(
        F.col("cp_total_value") / F.col("customer_total_value"), F.lit(1.0)
    )
    is_sole_provider = F.col("customer_unique_providers") == 1
    return {
        "provider_concentration": F.col("cp_contracts") / F.col("customer_contracts"),
        "value_concentration": F.when(is_sole_provider, 1.0).otherwise(value_share),
    }


def pair_shares() -> dict[str, Column]:
    """Return :func:`customer_shares` plus the pair's share of its provider's contracts under two aliases."""
    dependency = F.col("cp_contracts") / F.col("provider_contracts")
    return customer_shares() | {
        "provider_dependency": dependency,
        "customer_loyalty": dependency,
    }


def market_lookup(market: DataFrame, scope: Scope = ()) -> Transform:
    """Build a lookup transform from a table with one row per scope."""
    return build_lookup(market, scope, "market_contracts")


def method_lookup(methods: DataFrame, scope: Scope = ()) -> Transform:
    """Build a lookup transform from a table with one row per method."""
    return build_lookup(methods, [*scope, METHOD], "method_contracts")


def customer_lookup(customers: DataFrame, scope: Scope = ()) -> Transform:
    """Build a lookup transform from a table with one row per customer."""
    return build_lookup(customers, [*scope, CUSTOMER], "customer_contracts")


def provider_lookup(providers: DataFrame, scope: Scope = ()) -> Transform:
    """Build a lookup transform from a table with one row per provider."""
    return build_lookup(providers, [*scope, PROVIDER], "provider_contracts")


def pair_lookup(pairs: DataFrame, scope: Scope = ()) -> Transform:
    """Build a lookup transform from a table with one row per customer-provider pair."""
    return build_lookup(pairs, [*scope, *PAIR], "cp_contracts")


def with_market_share(
    providers: DataFrame, market: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Add ``provider_market_share`` to provider totals, given the output of :func:`aggregate_market_totals`."""
    share = F.least(F.col("provider_total_value") / F.col("market_value"), F.lit(1.0))
    with_market = market_lookup(market, scope)
    return with_market(providers).select(
        *providers.columns, share.alias("provider_market_share")
    )


def aggregate_market_totals(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return the contract count and total value per scope."""
    return contracts.groupBy(*scope).agg(
        F.count("*").alias("market_contracts"),
        total(F.col(AMOUNT)).alias("market_value"),
    )


def materialize_pair_totals(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Materialize the pair totals, keeping only the columns needed for scoring."""
    return materialize(
        aggregate_pair_totals(contracts, scope).drop(
            "cp_avg_value", "cp_first_date", "cp_last_date"
        )
    )


def roll_up_market_totals(pairs: DataFrame, scope: Scope = ()) -> DataFrame:
    """Roll up pair totals into the same result as :func:`aggregate_market_totals`."""
    return pairs.groupBy(*scope).agg(
        F.sum("cp_contracts").alias("market_contracts"),
        total(F.col("cp_total_value")).alias("market_value"),
    )


@dataclass(frozen=True)
class PartyTotals:
    """Totals per pair, per customer and per provider, all from one aggregation of the contracts."""

    pairs: DataFrame
    with_customer: Transform
    with_provider: Transform

    @classmethod
    def of(cls, contracts: DataFrame, scope: Scope = ()) -> PartyTotals:
        """Materialize the pair totals and roll them up into customer and provider lookups."""
        return cls.of_pairs(materialize_pair_totals(contracts, scope), scope)

    @classmethod
    def of_pairs(cls, pairs: DataFrame, scope: Scope = ()) -> PartyTotals:
        """Build the customer and provider lookups from the output of :func:`materialize_pair_totals`."""
        market = roll_up_market_totals(pairs, scope)
        customers = aggregate_customer_totals(pairs, scope)
        providers = aggregate_provider_totals(pairs, scope)
        with_customer, with_provider = run_concurrently(
            pairs.sparkSession,
            lambda: customer_lookup(customers, scope),
            lambda: provider_lookup(with_market_share(providers, market, scope), scope),
        )
        return cls(pairs, with_customer, with_provider)

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Enrich rows of the pair table with customer totals, provider totals and shares."""
        return self.with_provider(self.with_customer(pairs)).withColumns(pair_shares())

    def relationships(self) -> DataFrame:
        """Return every pair with the columns required by the concentration rules."""
        return self.describe(self.pairs)


def price_levels(
    contracts: DataFrame, rules: PriceRules, scope: Scope = (), deciles: bool = False
) -> DataFrame:
    """Return the ``price_cutoff`` for extreme amounts and, optionally, the ``price_edges`` per scope."""
    percentiles_df = exact_percentiles(
        contracts, AMOUNT, _get_price_level_percents(rules, deciles), scope
    )
    return _select_price_levels(percentiles_df, rules, scope, deciles)


def _get_price_level_percents(
    rules: PriceRules, deciles: bool, *extra_percents: int
) -> list[int]:
    return sorted(
        {rules.extreme_percent, *(DECILE_PERCENTS if deciles else ()), *extra_percents}
    )


def _select_price_levels(
    percentiles_df: DataFrame, rules: PriceRules, scope: Scope, deciles: bool
) -> DataFrame:
    level_cols = [F.col(f"p{rules.extreme_percent}").alias("price_cutoff")]
    if deciles:
        edges = inner_bin_edges([F.col(f"p{percent}") for percent in DECILE_PERCENTS])
        level_cols.append(edges.alias("price_edges"))
    return percentiles_df.select(
        *scope, F.col("value_count").alias("market_contracts"), *level_cols
    )


def benchmark_lookup(
    contracts: DataFrame,
    rules: PriceRules,
    scope: Scope = (),
    percentile_fn: Percentiles = exact_percentiles,
    deciles: bool = False,
) -> Transform:
    """Build a lookup transform that adds each method's profile and the :func:`price_lookup` columns."""
    with_prices, with_profile = run_concurrently(
        contracts.sparkSession,
        lambda: price_lookup(contracts, rules, scope, percentile_fn, deciles),
        lambda: method_lookup(method_profile(contracts, scope), scope),
    )
    return lambda df: with_prices(with_profile(df))


def price_lookup(
    contracts: DataFrame,
    rules: PriceRules,
    scope: Scope,
    percentile_fn: Percentiles,
    deciles: bool,
) -> Transform:
    """Build a lookup transform that adds each method's quartiles and the :func:`price_levels` columns.

    Each amount is stacked into a method group and a market-wide group, so both share the same scans.
    """
    method_keys = [*scope, METHOD]
    stack_expr = f"stack(2, true, {METHOD}, false, 0L) AS (of_method, {METHOD})"
    amounts = filter_known_method(contracts.selectExpr(*scope, AMOUNT, stack_expr))
    percents = _get_price_level_percents(rules, deciles, *QUARTILES)
    prices = materialize(
        percentile_fn(amounts, AMOUNT, percents, [*method_keys, "of_method"])
    )
    quartiles = prices.filter("of_method").select(
        *method_keys, "value_count", "p25", "p50", "p75"
    )
    levels = _select_price_levels(prices.filter("NOT of_method"), rules, scope, deciles)
    with_quartiles = build_stored_lookup(quartiles, method_keys, "value_count")
    with_levels = build_stored_lookup(levels, scope, "market_contracts")
    return lambda df: with_levels(with_quartiles(df).drop("value_count"))
