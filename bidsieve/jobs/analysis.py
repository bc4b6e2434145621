"""Score contract CSV files, write the results as CSV and log a summary."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.labels import LEVEL_LABELS
from bidsieve.jobs import exports
from bidsieve.operators.cleaning import clean_contracts
from bidsieve.plans.reports import dashboard_panels, risk_summary, top_risks
from bidsieve.plans.scoring import score_contracts
from bidsieve.session import run_concurrently
from bidsieve.sources.csv_files import load_contracts
from bidsieve.sources.exports import write_csv
from bidsieve.sources.scratch import working_tables

DEFAULT_OUTPUT = "risk_analysis_results"

log = logging.getLogger(__name__)


def run_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str = DEFAULT_OUTPUT,
    settings: Settings = DEFAULTS,
    id_column: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Validate and score the CSV input, publish the results as CSV, and return them.

    Missing columns and malformed files fail the job before any scoring. Invalid rows are dropped, and
    an input without valid rows gives an empty result. Only the table backing the result is kept in the
    scratch folder. For ``id_column`` see :func:`~bidsieve.sources.csv_files.read_contracts`.
    """
    with working_tables(spark) as keep_only:
        raw_contracts = load_contracts(spark, input_path, id_column)
        contracts = clean_contracts(
            raw_contracts, settings.input.pool_unknown_customers
        )
        log.info("%s holds %s valid contracts", input_path, f"{contracts.count():,}")
        scores = score_contracts(contracts, settings)
        keep_only(scores)
    folder, summary = run_concurrently(
        spark,
        lambda: exports.write_scores(scores, output_path, date_format),
        lambda: format_summary_lines(scores),
    )
    log.info("Wrote the scores to %s", folder)
    for line in summary:
        log.info("%s", line)
    return scores


def format_summary_lines(scores: DataFrame) -> list[str]:
    """Format log lines with the totals, risk level distribution, mean risk and ten riskiest contracts."""
    summary = risk_summary(scores).first()
    lines = [f"Contracts scored: {summary.total_contracts:,}"]
    if summary.total_contracts:
        for level, label in LEVEL_LABELS.items():
            count, percent = (
                summary[f"{level.lower()}_{metric}"]
                for metric in ("contracts", "percent")
            )
            lines.append(f"{label} ({level}): {count:,} ({percent:.1f}%)")
        lines += [f"Mean risk score: {summary.avg_risk_score:.3f}", "Highest risks:"]
        lines += [row.line for row in top_risks(scores).select("line").collect()]
    return lines


def write_dashboard(scores: DataFrame, path: str) -> list[str]:
    """Publish the chart data and the three exports for a run, and return their folders."""
    panels = (
        dashboard_panels(scores).repartition(1).sortWithinPartitions("panel", "label")
    )
    return run_concurrently(
        scores.sparkSession,
        lambda: write_csv(panels, f"{path}/panels"),
        lambda: exports.export_analysis(scores, f"{path}/full_analysis"),
        lambda: exports.export_high_risk(scores, f"{path}/high_risk"),
        lambda: exports.export_report(scores, f"{path}/report", datetime.now()),
    )
