"""Queries for contract risk scoring and what-if analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.jobs import backfill, screening, uploads
from bidsieve.jobs.saved_model import SavedModel
from bidsieve.operators.cleaning import clean_contracts
from bidsieve.plans import as_of, scenarios, scoring
from bidsieve.schema import AMOUNT, LOT, ROW_ID, SCORE_COLUMNS, SCORES
from bidsieve.sources import dataset
from bidsieve.sources.dataset import valid_contracts
from bidsieve.sources.published import publish_parquet
from bidsieve.sources.scratch import new_scratch_path
from bidsieve.sources.uploads import RECORD_NO, UPLOAD_ID


def score_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid contract with its four risk factors, risk score and risk level."""
    return scoring.score_contracts(valid_contracts(spark, data_dir))


def score_contracts_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule-based scores, omitting the isolation forest so an auditor can reproduce them."""
    return scoring.score_by_rules(valid_contracts(spark, data_dir))


def score_years_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute rule-based scores independently per calendar year and write them partitioned by year."""
    return backfill.score_years(
        valid_contracts(spark, data_dir), output or new_scratch_path(spark)
    )


def risk_level_history_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the quarterly history (SCD Type 2) of each contract's rule-based risk level."""
    contracts = clean_contracts(dataset.register(spark, data_dir))
    return publish_parquet(
        as_of.build_level_history(contracts), output or new_scratch_path(spark)
    )


def screen_new_contracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    history_end: str = dataset.HISTORY_END,
) -> DataFrame:
    """Save a model trained on contracts received before ``history_end``; score the rest as of arrival."""
    path = output or new_scratch_path(spark)
    is_history = dataset.received_before(history_end)
    contracts = clean_contracts(dataset.register(spark, data_dir))
    history = contracts.filter(is_history)
    new_contracts = contracts.filter(~is_history)
    SavedModel.train(history, f"{path}/model")
    return screening.score_new_contracts(
        history,
        new_contracts,
        SavedModel.load(spark, f"{path}/model"),
        f"{path}/scores",
    )


def score_uploads_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule-based scores for all uploaded records using per-file statistics."""
    scores = uploads.score_uploads_by_rules(
        dataset.read_contract_uploads(spark, data_dir)
    )
    records = scores.withColumnRenamed(ROW_ID, RECORD_NO)
    return records.select(UPLOAD_ID, RECORD_NO, LOT, AMOUNT, *SCORE_COLUMNS)


def analyze_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each uploaded file with its own isolation forest, and return its status and summary."""
    files = dataset.read_contract_uploads(spark, data_dir)
    return uploads.analyze_uploads(files, output or new_scratch_path(spark)).select(
        UPLOAD_ID,
        "status",
        "valid_contracts",
        "first_date",
        "last_date",
        "red_contracts",
        "yellow_contracts",
        "green_contracts",
        *(f"avg_{name}" for name in SCORES),
    )


def risk_level_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's minimum and maximum risk over all possible isolation forest scores."""
    return scenarios.risk_level_bounds(
        scoring.rule_factors(valid_contracts(spark, data_dir))
    )


def reweight_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write contract risk scores for each analyst's weight setting, and return a summary per setting."""
    factors = scoring.risk_factors(valid_contracts(spark, data_dir))
    weights = dataset.weight_settings(spark, data_dir)
    reweighted = publish_parquet(
        scenarios.reweight(factors, weights), output or new_scratch_path(spark)
    )
    return scenarios.reweighting_summary(reweighted, weights)


def weight_scenarios_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract count and value by risk level transition for each weight setting."""
    factors = scoring.rule_factors(valid_contracts(spark, data_dir))
    return scenarios.weight_scenarios(factors, dataset.weight_settings(spark, data_dir))


def threshold_scenarios_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts for each set of detector thresholds."""
    thresholds = dataset.threshold_settings(spark, data_dir)
    return scenarios.threshold_scenarios(valid_contracts(spark, data_dir), thresholds)


def repeat_impact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts whose risk level changes when the input is deduplicated."""
    return scenarios.compute_duplicate_impact(valid_contracts(spark, data_dir))
