"""Queries that summarise, rank and export scored contracts.

Queries ending in ``_rules`` use rule-based scores; the others also include the isolation forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.jobs import downloads, exports
from bidsieve.jobs.uploads import UPLOAD_SCOPE, score_uploads
from bidsieve.plans import reports
from bidsieve.plans.text_report import risk_report
from bidsieve.queries.scores import score_contracts, score_contracts_rules
from bidsieve.schema import AMOUNT, CUSTOMER, LOT, PROVIDER, ROW_ID
from bidsieve.sources import dataset
from bidsieve.sources.exports import write_text
from bidsieve.sources.scratch import materialize, new_scratch_path
from bidsieve.sources.uploads import RECORD_NO, UPLOAD_ID

_LISTING_COLUMNS = (LOT, PROVIDER, CUSTOMER, AMOUNT, "risk_score")


def risk_summary_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total contract count, counts and percentages per risk level, and mean risk score."""
    return reports.risk_summary(score_contracts_rules(spark, data_dir))


def level_distribution_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts per risk level, ranked by descending count."""
    return reports.level_distribution(score_contracts_rules(spark, data_dir))


def score_histogram_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts in each of 50 equal-width risk score bins."""
    return reports.score_histogram(score_contracts_rules(spark, data_dir))


def factor_means_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each of the four risk factors."""
    return reports.factor_means(score_contracts_rules(spark, data_dir))


def factor_prevalence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of RED contracts flagged by each risk factor."""
    return reports.factor_prevalence(score_contracts_rules(spark, data_dir))


def monthly_levels_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts per month and risk level."""
    return reports.monthly_levels(score_contracts_rules(spark, data_dir))


def value_at_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the value of RED contracts by year and method, by year, and overall."""
    return reports.value_at_risk(score_contracts_rules(spark, data_dir))


def top_risks_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk contracts, each with a formatted log line."""
    top_contracts = reports.top_risks(score_contracts_rules(spark, data_dir))
    return top_contracts.select(
        "risk_rank", ROW_ID, *_LISTING_COLUMNS, "risk_level", "line"
    )


def high_risk_contracts_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all RED contracts ranked by risk score, with the factors that flagged them."""
    review_queue = reports.review_queue(score_contracts_rules(spark, data_dir))
    return review_queue.select(
        ROW_ID, "risk_rank", *_LISTING_COLUMNS, "risk_indicators"
    )


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics from a single scoring run over the register."""
    return reports.dashboard_panels(score_contracts(spark, data_dir))


def export_full_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all scored contracts as CSV, then read back and return the exported rows."""
    path = output or new_scratch_path(spark)
    exports.export_analysis(score_contracts(spark, data_dir), path)
    return exports.read_analysis(spark, path)


def export_high_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the 50 highest-risk RED contracts as one CSV file, and return them with their ranks."""
    ranked = materialize(reports.high_risk_contracts(score_contracts(spark, data_dir)))
    exports.write_ranked(ranked, output or new_scratch_path(spark))
    return ranked


def export_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the plain-text summary report, and return its lines."""
    lines = materialize(risk_report(score_contracts(spark, data_dir)))
    write_text(lines, output or new_scratch_path(spark))
    return lines


def upload_dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics per uploaded file, scoring each file independently."""
    return reports.dashboard_panels(
        score_uploads(dataset.read_contract_uploads(spark, data_dir)), UPLOAD_SCOPE
    )


def upload_high_risk_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk RED contracts per uploaded file, with the factors that flagged them."""
    scores = score_uploads(dataset.read_contract_uploads(spark, data_dir))
    ranked = reports.high_risk_contracts(scores, scope=UPLOAD_SCOPE)
    records = ranked.withColumnRenamed(ROW_ID, RECORD_NO)
    return records.select(
        UPLOAD_ID, "risk_rank", RECORD_NO, *_LISTING_COLUMNS, "risk_indicators"
    )


def upload_summary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary report lines for each uploaded file."""
    return risk_report(
        score_uploads(dataset.read_contract_uploads(spark, data_dir)),
        scope=UPLOAD_SCOPE,
    )


def export_upload_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each upload's full analysis, high-risk list and report, then read back and return them."""
    path = output or new_scratch_path(spark)
    downloads.export_downloads(dataset.read_contract_uploads(spark, data_dir), path)
    return downloads.read_downloads(spark, path)
