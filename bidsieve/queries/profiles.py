"""Feature and profile queries for contracts, providers, customers, pairs and procurement methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.operators import profiles
from bidsieve.plans import features, market
from bidsieve.schema import AMOUNT, FIELDS, PAIR, ROW_ID
from bidsieve.sources.dataset import valid_contracts


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date parts, payment ratio and log amount of each contract."""
    return features.with_row_features(valid_contracts(spark, data_dir)).drop(*FIELDS)


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contract to its exact decile by amount."""
    contracts = features.with_price_category(valid_contracts(spark, data_dir))
    return contracts.select(ROW_ID, AMOUNT, "price_category")


def contract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid contract with all 36 features."""
    return features.contract_features(valid_contracts(spark, data_dir))


def provider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contract and customer counts, value statistics and the most common method per provider."""
    return profiles.provider_profile(valid_contracts(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending statistics and contract, provider and method counts per customer."""
    return profiles.customer_profile(valid_contracts(spark, data_dir))


def pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contract count, value and relationship duration per customer-provider pair."""
    return profiles.pair_profile(valid_contracts(spark, data_dir))


def method_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contract and provider counts, value statistics and the competition ratio per method."""
    return profiles.method_profile(valid_contracts(spark, data_dir))


def method_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price statistics per procurement method."""
    return profiles.method_price_stats(valid_contracts(spark, data_dir))


def market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's share of total contract value and flag market dominance."""
    return features.market_shares(valid_contracts(spark, data_dir))


def pair_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count concentration, value concentration and dependency per customer-provider pair."""
    pairs = market.PartyTotals.of(valid_contracts(spark, data_dir)).relationships()
    return pairs.select(*PAIR, *market.pair_shares())


def provider_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's total contract count relative to that of each method it has won under."""
    return features.provider_win_rates(valid_contracts(spark, data_dir))
