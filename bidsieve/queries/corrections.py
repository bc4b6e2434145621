"""Queries that apply corrections to stored tables and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.jobs import corrections
from bidsieve.operators.profiles import pair_profile
from bidsieve.schema import PAIR
from bidsieve.sources import dataset
from bidsieve.sources.scratch import new_scratch_path
from bidsieve.sources.tables import KeyedTable


def merge_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge contract updates, inserts and deletes into the stored register and return it."""
    stored_register = corrections.StoredRegister(
        spark, output or new_scratch_path(spark)
    )
    stored_register.create(dataset.register(spark, data_dir))
    stored_register.merge(dataset.read_corrections(spark, data_dir))
    return stored_register.read()


def refresh_pair_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored pair profiles affected by the corrections and return the full table."""
    profiles = KeyedTable(spark, output or new_scratch_path(spark), PAIR)
    if not profiles.exists():
        profiles.replace(pair_profile(dataset.valid_contracts(spark, data_dir)))
    register = dataset.register(spark, data_dir)
    changes = dataset.read_corrections(spark, data_dir)
    corrections.refresh_pair_profile(profiles, register, changes)
    return profiles.read()


def rescore_after_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return contracts whose rule-based risk level was added, removed or changed by the corrections."""
    register = dataset.register(spark, data_dir)
    changes = dataset.read_corrections(spark, data_dir)
    return corrections.rescore_after_corrections(
        register, changes, output or new_scratch_path(spark)
    )
