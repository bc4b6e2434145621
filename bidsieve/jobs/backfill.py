"""Yearly audits: score each calendar year's contracts against that year's statistics."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.plans.scoring import score_by_rules
from bidsieve.schema import CONTRACT_COLUMNS, DATE, RESULT_TYPES, ROW_ID, SCORE_COLUMNS
from bidsieve.sources.scratch import scratch_scope
from bidsieve.sources.tables import PartitionedTable

YEAR = "year"
_YEARLY_SCORE_TYPES = {
    ROW_ID: "bigint",
    YEAR: "int",
    **{name: RESULT_TYPES[name] for name in SCORE_COLUMNS},
}


def get_yearly_scores_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table that :func:`score_years` maintains at ``path``."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _YEARLY_SCORE_TYPES.items())
    return PartitionedTable(spark, path, YEAR, schema)


def score_years(
    contracts: DataFrame,
    path: str,
    years: Collection[int] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write rule-based scores to a table partitioned by year and return its contents.

    If ``years`` is given, only those partitions are overwritten. Otherwise, missing partitions are
    filled in, which resumes an interrupted backfill. All years are scored in a single pass.
    """
    spark = contracts.sparkSession
    table = get_yearly_scores_table(spark, path)
    year = F.year(DATE)
    year_filter = (
        ~year.isin(list(table.partitions()))
        if years is None
        else year.isin(list(years))
    )
    contracts_to_score = contracts.filter(year_filter).select(
        *CONTRACT_COLUMNS, year.alias(YEAR)
    )
    with scratch_scope(spark):
        scores = score_by_rules(contracts_to_score, settings, [YEAR])
        table.replace_partitions(scores.select(*_YEARLY_SCORE_TYPES), years or ())
    return table.read()
