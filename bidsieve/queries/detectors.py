"""Queries for individual risk factors and their underlying features and rule hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.operators.pair_history import with_pair_history
from bidsieve.plans import detectors
from bidsieve.schema import AMOUNT, FIELDS, PROVIDER, ROW_ID
from bidsieve.sources.dataset import valid_contracts
from bidsieve.sources.published import publish_parquet
from bidsieve.sources.scratch import new_scratch_path


def price_statistical_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistical outlier score of each contract's amount within its procurement method."""
    return detectors.price_statistics(valid_contracts(spark, data_dir)).drop(*FIELDS)


def extreme_price_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose value exceeds the exact 99th percentile."""
    extreme_contracts = detectors.filter_extreme_prices(
        valid_contracts(spark, data_dir)
    )
    return extreme_contracts.select(ROW_ID, PROVIDER, AMOUNT, "price_cutoff")


def detect_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's price factor, based on per-method statistics and the isolation forest."""
    return detectors.price_anomaly(valid_contracts(spark, data_dir))


def detect_supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's concentration factor and rule flags."""
    return detectors.supplier_concentration(valid_contracts(spark, data_dir)).drop(
        *FIELDS
    )


def detect_contract_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's splitting factor and rule flags."""
    return detectors.contract_splitting(valid_contracts(spark, data_dir)).drop(*FIELDS)


def detect_low_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's competition factor and rule flags."""
    return detectors.low_competition(valid_contracts(spark, data_dir)).drop(*FIELDS)


def pair_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's sequence number, previous date, gap and ``onward_count`` within its pair."""
    history = with_pair_history(valid_contracts(spark, data_dir), numbered=True)
    return history.select(
        ROW_ID, "sequence_no", "prev_date", "days_since_last", "onward_count"
    )


def pair_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair's count, coefficient of variation and round-amount share within 30 days of each contract."""
    history = with_pair_history(valid_contracts(spark, data_dir))
    return history.select(ROW_ID, "band_count", "band_cv", "band_round_share")


def rule_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a table with one row per contract and triggered rule."""
    hits = detectors.rule_hits(valid_contracts(spark, data_dir))
    return publish_parquet(hits, output or new_scratch_path(spark))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage metrics for each of the sixteen rules, including how often it is the only hit."""
    return detectors.rule_coverage(valid_contracts(spark, data_dir))
