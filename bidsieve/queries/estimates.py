"""Approximate queries that trade a small, bounded error for fewer scans or smaller shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.operators.percentiles import estimated_percentiles
from bidsieve.plans import estimates, scoring
from bidsieve.schema import ROW_ID, SCORE_COLUMNS
from bidsieve.sources.dataset import valid_contracts


def approx_price_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate decile boundaries and 99th percentile of contract value."""
    return estimates.price_cutoffs(valid_contracts(spark, data_dir))


def approx_method_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each method's approximate quartiles and IQR fence, and the contracts above that fence."""
    return estimates.method_price_stats(valid_contracts(spark, data_dir))


def approx_method_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate trailing-year competition ratio per method and month."""
    return estimates.method_competition(valid_contracts(spark, data_dir))


def approx_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct partner count for each customer and each provider."""
    return estimates.partner_counts(valid_contracts(spark, data_dir))


def approx_dominant_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers with about 1% or more of total contract value, and their estimated shares."""
    return estimates.dominant_providers(valid_contracts(spark, data_dir))


def approx_score_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based scores along with the approximate price percentiles used to compute them."""
    contracts = valid_contracts(spark, data_dir)
    scores = scoring.publish(
        scoring.rule_factors(contracts, percentiles=estimated_percentiles)
    )
    return scores.select(ROW_ID, "p25", "p50", "p75", "price_cutoff", *SCORE_COLUMNS)
