"""File exports for a scoring run. Each writer returns its output folder.

Pass in the result of :func:`~bidsieve.plans.scoring.score_contracts`. It is materialized, so all
exports reflect the same run and none recomputes it.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.functions.dates import year_month
from bidsieve.plans.reports import HIGH_RISK_EXPORT_ROWS, high_risk_contracts
from bidsieve.plans.text_report import risk_report
from bidsieve.schema import DATE, RESULT_TYPES, ROW_ID
from bidsieve.sources.exports import read_csv, write_csv, write_text

ANALYSIS_TYPES = {**RESULT_TYPES, "year_month": "string"}
HIGH_RISK_TYPES = {**ANALYSIS_TYPES, "risk_indicators": "string"}


def _write_in_input_order(
    scores: DataFrame,
    columns: Iterable[str | Column],
    path: str,
    date_format: str | None,
) -> str:
    """Write CSV sorted by row id. Dates default to ISO, omitting the time if no contract has one."""
    has_time = F.expr(f"{DATE} != CAST(date({DATE}) AS timestamp_ntz)")
    if not date_format and scores.filter(has_time).isEmpty():
        date_format = "yyyy-MM-dd"
    return write_csv(scores.orderBy(ROW_ID).select(*columns), path, date_format)


def write_scores(scores: DataFrame, path: str, date_format: str | None = None) -> str:
    """Write the 13 result columns as CSV in input order, with an optional Spark date pattern."""
    return _write_in_input_order(scores, RESULT_TYPES, path, date_format)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest :func:`write_scores` output with its schema. Requires ISO dates."""
    return read_csv(spark, path, RESULT_TYPES)


def export_analysis(
    scores: DataFrame, path: str, date_format: str | None = None
) -> str:
    """Write the same CSV as :func:`write_scores`, with a trailing ``year_month`` column."""
    month = year_month(F.col(DATE)).alias("year_month")
    return _write_in_input_order(scores, [*RESULT_TYPES, month], path, date_format)


def read_analysis(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest :func:`export_analysis` output with its schema. Requires ISO dates."""
    return read_csv(spark, path, ANALYSIS_TYPES)


def export_high_risk(
    scores: DataFrame, path: str, limit: int = HIGH_RISK_EXPORT_ROWS
) -> str:
    """Write the riskiest RED contracts and their risk indicators to one CSV file in rank order."""
    return write_ranked(high_risk_contracts(scores, limit), path)


def write_ranked(ranked: DataFrame, path: str) -> str:
    """Write already selected and ranked contracts in the :func:`export_high_risk` format."""
    return write_csv(
        ranked.coalesce(1).sortWithinPartitions("risk_rank").select(*HIGH_RISK_TYPES),
        path,
    )


def export_report(
    scores: DataFrame, path: str, generated_at: datetime | None = None
) -> str:
    """Write the summary report to a single text file."""
    return write_text(risk_report(scores, generated_at), path)
