"""Input validation and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.operators.cleaning import rejected_contracts
from bidsieve.plans import quality
from bidsieve.schema import AMOUNT, DATE, PROVIDER, ROW_ID
from bidsieve.sources import dataset, uploads
from bidsieve.sources.published import publish_parquet
from bidsieve.sources.scratch import new_scratch_path


def clean_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register's valid contracts, the input to all profiling and scoring."""
    return dataset.valid_contracts(spark, data_dir)


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine export rows that cannot be scored, and return them with per-field error flags."""
    rejected = rejected_contracts(dataset.read_contract_export(spark, data_dir))
    return publish_parquet(rejected, output or new_scratch_path(spark)).select(
        ROW_ID, PROVIDER, AMOUNT, DATE, "bad_provider", "bad_amount", "bad_date"
    )


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and parseable values for each export field."""
    return quality.field_quality(dataset.read_contract_export(spark, data_dir))


def dataset_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and valid row counts, and the date range and distinct party counts of valid rows."""
    return quality.dataset_extent(dataset.register(spark, data_dir))


def repeated_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lot IDs and the value contributed by their exact duplicate rows."""
    return quality.find_duplicate_lots(dataset.valid_contracts(spark, data_dir))


def check_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded file is well-formed CSV with the seven required columns."""
    return uploads.check_uploads(dataset.read_contract_uploads(spark, data_dir))


def read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid uploads into one DataFrame of raw strings, regardless of each file's layout."""
    return uploads.read_uploads(dataset.read_contract_uploads(spark, data_dir))
