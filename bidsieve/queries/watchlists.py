"""Watchlist queries that flag customers, providers and their relationships for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.plans import network, watchlists
from bidsieve.queries.scores import score_contracts_rules
from bidsieve.schema import AMOUNT, CUSTOMER, LOT, PROVIDER, ROW_ID
from bidsieve.sources.dataset import valid_contracts


def top_concentrated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customer-provider pairs with the highest supplier concentration."""
    return watchlists.top_concentrated_pairs(valid_contracts(spark, data_dir))


def captive_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers that win many contracts from only one or two customers."""
    return watchlists.captive_providers(valid_contracts(spark, data_dir))


def limited_provider_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that award many contracts to at most three providers."""
    return watchlists.limited_provider_customers(valid_contracts(spark, data_dir))


def splitting_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize contracts flagged for splitting and total the value of each suspected split purchase."""
    return watchlists.splitting_episodes(valid_contracts(spark, data_dir))


def provider_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers by RED contract count, using rule-based scores."""
    return watchlists.provider_risk_ranking(score_contracts_rules(spark, data_dir))


def customer_review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top ten YELLOW or RED contracts by rule-based risk score."""
    return watchlists.customer_review_lists(
        score_contracts_rules(spark, data_dir)
    ).select(
        CUSTOMER, "risk_rank", ROW_ID, LOT, PROVIDER, AMOUNT, "risk_score", "risk_level"
    )


def concentration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of high-concentration customer-provider pairs."""
    return network.concentration_clusters(valid_contracts(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's risk before and after propagation through the customer-provider graph."""
    return network.propagate_risk(score_contracts_rules(spark, data_dir))
