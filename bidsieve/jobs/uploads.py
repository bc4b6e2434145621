"""Check, validate and score many uploaded CSV files in one run, treating each as a separate market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.csv_text import EMPTY, MALFORMED, MISSING_COLUMNS
from bidsieve.plans.reports import aggregate_overview
from bidsieve.plans.scoring import score_by_rules, score_contracts
from bidsieve.schema import FIELDS
from bidsieve.session import run_concurrently
from bidsieve.sources.published import read_published, publish_parquet
from bidsieve.sources.scratch import scratch_scope
from bidsieve.sources.uploads import UPLOAD_ID, load_uploads, open_uploads

UPLOAD_SCOPE = (UPLOAD_ID,)


def score_uploads(uploads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score the valid records of each file using that file's own statistics and forest.

    ``row_id`` is the record number within the file.
    """
    return score_contracts(load_uploads(uploads), settings, UPLOAD_SCOPE)


def score_uploads_by_rules(
    uploads: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score uploads like :func:`score_uploads`, using only the rules and no forests."""
    return score_by_rules(load_uploads(uploads), settings, UPLOAD_SCOPE)


def with_error_message(checks: DataFrame) -> DataFrame:
    """Add an ``error`` column that tells the uploader what to fix in each invalid file."""
    status = F.col("status")
    reason = (
        F.when(status == EMPTY, "The file is empty")
        .when(
            status == MISSING_COLUMNS,
            F.concat(F.lit("The header lacks "), "missing_columns"),
        )
        .when(
            status == MALFORMED,
            "A quote is not closed, or a record is longer than the header",
        )
    )
    format_hint = (
        f". Expected comma-separated text with the columns {', '.join(FIELDS)}."
    )
    return checks.withColumn("error", F.concat(reason, F.lit(format_hint)))


def summarize_uploads(checks: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each file's checks to its score metrics. Unscored files get zero totals and null means."""
    metrics = aggregate_overview(scores, UPLOAD_SCOPE).withColumnRenamed(
        "total_contracts", "valid_contracts"
    )
    count_columns = [name for name, dtype in metrics.dtypes if dtype == "bigint"]
    summary = checks.join(metrics, UPLOAD_ID, "left").fillna(
        0, [*count_columns, "value_at_risk"]
    )
    return summary.withColumn(
        "rejected_records", F.zeroifnull("records") - F.col("valid_contracts")
    )


def analyze_uploads(
    uploads: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the ``checks`` and ``scores`` tables under ``path`` and return one summary row per file."""
    with scratch_scope(uploads.sparkSession):
        parsed = open_uploads(uploads)

        def publish_scores() -> DataFrame:
            # Sort so that reading one upload can skip most of the table using Parquet statistics.
            scored = score_contracts(parsed.contracts, settings, UPLOAD_SCOPE)
            return publish_parquet(
                scored.sortWithinPartitions(UPLOAD_ID), f"{path}/scores"
            )

        checks, scores = run_concurrently(
            uploads.sparkSession,
            lambda: publish_parquet(
                with_error_message(parsed.checks), f"{path}/checks"
            ),
            publish_scores,
        )
    return summarize_uploads(checks, scores)


def read_upload_scores(spark: SparkSession, path: str, upload_id: int) -> DataFrame:
    """Read one upload's scored contracts, as published by :func:`analyze_uploads` under ``path``."""
    return read_published(spark, f"{path}/scores").filter(F.col(UPLOAD_ID) == upload_id)
