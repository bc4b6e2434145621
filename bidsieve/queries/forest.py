"""Queries for isolation forest features, trees, scores and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.jobs.saved_model import SavedModel
from bidsieve.model.inputs import FEATURE_COLUMNS
from bidsieve.operators.cleaning import clean_contracts
from bidsieve.plans import outliers
from bidsieve.schema import ROW_ID
from bidsieve.sources.dataset import (
    HISTORY_END,
    received_before,
    register,
    valid_contracts,
)
from bidsieve.sources.scratch import new_scratch_path


def model_inputs_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six model features per contract, robust-scaled using exact quartiles."""
    return outliers.scaled_model_inputs(valid_contracts(spark, data_dir))


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the register and return its tree nodes."""
    return outliers.forest_nodes(valid_contracts(spark, data_dir))


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's mean path length, anomaly score and model risk."""
    return outliers.with_forest_scores(
        outliers.build_forest_inputs(valid_contracts(spark, data_dir))
    )


def forest_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most anomalous 10% of contracts according to the isolation forest."""
    return outliers.forest_outliers(valid_contracts(spark, data_dir))


def forest_outlier_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each outlier's six features by their contribution to the anomaly."""
    return outliers.explain_outliers(valid_contracts(spark, data_dir))


def forest_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each contract's risk and level vary across five independently seeded forests."""
    return outliers.seed_stability(valid_contracts(spark, data_dir))


def forest_score_new_arrivals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    history_end: str = HISTORY_END,
) -> DataFrame:
    """Train and save a model on contracts received before ``history_end``, then score the later ones."""
    model_path = output or new_scratch_path(spark)
    contracts = clean_contracts(register(spark, data_dir))
    SavedModel.train(contracts.filter(received_before(history_end)), model_path)
    scored = SavedModel.load(spark, model_path).score(
        contracts.filter(~received_before(history_end))
    )
    return scored.select(ROW_ID, *FEATURE_COLUMNS, "anomaly_score", "ml_risk")
