"""Feature tables: valid contracts enriched with price, party and method features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.amounts import log_sum, payment_ratio, price_category, total
from bidsieve.functions.dates import calendar_features
from bidsieve.functions.rules.competition import high_win_rate, provider_win_rate
from bidsieve.functions.rules.concentration import market_dominance
from bidsieve.operators import profiles
from bidsieve.operators.lookup import Transform
from bidsieve.operators.party_features import with_party_features
from bidsieve.plans import market
from bidsieve.schema import AMOUNT, DATE, METHOD, PROVIDER, Scope
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize


def with_row_features(contracts: DataFrame) -> DataFrame:
    """Add row-level features: calendar fields, payment ratio and log amount."""
    amount_features = {"payment_ratio": payment_ratio(), "log_sum": log_sum()}
    return contracts.withColumns(calendar_features(F.col(DATE)) | amount_features)


def with_price_category(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Add ``price_category``, the exact zero-based decile of the contract's value."""
    return _build_price_category_transform(contracts, scope)(contracts)


def _build_price_category_transform(contracts: DataFrame, scope: Scope) -> Transform:
    levels = market.price_levels(contracts, DEFAULTS.price, scope, deciles=True)
    with_edges = market.market_lookup(levels, scope)
    category = price_category(F.col("price_edges")).alias("price_category")
    return lambda df: with_edges(df).select(*df.columns, category)


def contract_features(contracts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Add all 36 features: calendar, price, provider, customer, pair, method and shares.

    The contracts are shuffled once per party type. Only the provider features are carried through a
    shuffle; all others are added after the second one.
    """
    party_features, with_category, with_method, market_totals = run_concurrently(
        contracts.sparkSession,
        lambda: with_party_features(contracts, scope),
        lambda: _build_price_category_transform(contracts, scope),
        lambda: market.method_lookup(profiles.method_profile(contracts, scope), scope),
        lambda: materialize(market.aggregate_market_totals(contracts, scope)),
    )
    shares = market.pair_shares()
    enriched = with_category(
        with_row_features(
            market.with_market_share(party_features, market_totals, scope)
        )
    )
    joined = with_method(enriched).withColumns(shares)
    return joined.select(
        *with_row_features(contracts).columns,
        "price_category",
        *profiles.PROVIDER_FEATURES,
        *profiles.CUSTOMER_FEATURES,
        *profiles.PAIR_FEATURES,
        *profiles.METHOD_FEATURES,
        *shares,
        "provider_market_share",
    )


def market_shares(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each provider's total value, market share and market dominance flag."""
    provider_totals = contracts.groupBy(PROVIDER).agg(
        total(F.col(AMOUNT)).alias("provider_total_value")
    )
    shares = market.with_market_share(
        provider_totals, market.aggregate_market_totals(contracts)
    )
    return shares.withColumn(
        "market_dominance", market_dominance(settings.concentration)
    )


def provider_win_rates(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return wins per provider and method, and the provider's contract count relative to the method's."""
    wins = materialize(
        contracts.groupBy(PROVIDER, METHOD).agg(F.count("*").alias("wins"))
    )
    known_method_wins = profiles.filter_known_method(wins)
    provider_totals = wins.groupBy(PROVIDER).agg(
        F.sum("wins").alias("provider_contracts")
    )
    method_totals = known_method_wins.groupBy(METHOD).agg(
        F.sum("wins").alias("method_contracts")
    )
    return market.method_lookup(method_totals)(
        market.provider_lookup(provider_totals)(known_method_wins)
    ).select(
        *wins.columns,
        "provider_contracts",
        "method_contracts",
        provider_win_rate().alias("provider_win_rate"),
        high_win_rate(settings.competition).alias("high_win_rate"),
    )
