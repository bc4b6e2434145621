"""Readers for a procurement data folder, which holds one Parquet table per input type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.operators.cleaning import clean_contracts
from bidsieve.schema import (
    CONTRACT_COLUMNS,
    FIELD_TYPES,
    FIELDS,
    RECEIVED_AT,
    require_columns,
)

# Default cutoff: contracts received before this date form the baseline for scoring later ones.
HISTORY_END = "2024-01-01"

_TYPED_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in FIELD_TYPES.items())
_TEXT_FIELDS = ", ".join(f"{name} string" for name in FIELDS)

REGISTER_SCHEMA = f"row_id bigint, {_TYPED_FIELDS}, {RECEIVED_AT} timestamp_ntz"
EXPORT_SCHEMA = f"row_id bigint, {_TEXT_FIELDS}, lot_title string"
UPLOADS_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string"
)
CORRECTIONS_SCHEMA = (
    "correction_id bigint, row_id bigint, issued_at timestamp_ntz, withdrawn boolean, "
    f"{_TYPED_FIELDS}"
)
WEIGHT_SETTINGS_SCHEMA = (
    "setting_id bigint, price_weight double, concentration_weight double, "
    "splitting_weight double, competition_weight double"
)
THRESHOLD_SETTINGS_SCHEMA = (
    "setting_id bigint, concentration_threshold double, splitting_contracts bigint, "
    "competition_ratio double"
)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, unvalidated contracts with their ingestion timestamps."""
    return _read_table(spark, data_dir, "contract_register")


def received_before(cutoff: str = HISTORY_END) -> Column:
    """Return a predicate for register rows ingested before an ISO date or timestamp."""
    return F.col(RECEIVED_AT) < F.lit(cutoff).cast("timestamp_ntz")


def valid_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register's valid rows, with ``row_id`` and the seven cleaned fields."""
    df = register(spark, data_dir)
    require_columns(df.columns, CONTRACT_COLUMNS, "the register")
    return clean_contracts(df.select(*CONTRACT_COLUMNS))


def read_contract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fields of a CSV export as raw strings."""
    return _read_table(spark, data_dir, "contract_export")


def read_contract_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files, one file per row."""
    return _read_table(spark, data_dir, "contract_uploads")


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections issued for the register."""
    return _read_table(spark, data_dir, "contract_corrections")


def weight_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst-defined weights for the four factors."""
    return _read_table(spark, data_dir, "weight_settings")


def threshold_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst-defined values for the three configurable thresholds."""
    return _read_table(spark, data_dir, "threshold_settings")
