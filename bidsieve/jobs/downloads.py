"""Export three downloads for each uploaded file, at paths derived from its ``upload_id``::

    <output>/current/full_analysis/<upload_id>.csv
    <output>/current/high_risk/<upload_id>.csv
    <output>/current/summary_report/<upload_id>.txt
    <output>/current/without_downloads/*.csv          uploads with no downloads, and the reason

Each run atomically replaces all files of the previous run; see :mod:`bidsieve.sources.published`.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions import csv_text
from bidsieve.functions.dates import year_month
from bidsieve.jobs.exports import ANALYSIS_TYPES, HIGH_RISK_TYPES
from bidsieve.jobs.uploads import UPLOAD_SCOPE, with_error_message
from bidsieve.operators.projection import with_columns_no_pushdown
from bidsieve.plans.reports import high_risk_contracts
from bidsieve.plans.scoring import score_contracts
from bidsieve.plans.text_report import risk_report
from bidsieve.schema import DATE, ROW_ID, SCORE_COLUMNS
from bidsieve.session import run_concurrently
from bidsieve.sources import folders
from bidsieve.sources.exports import CSV_OPTIONS, format_csv_line
from bidsieve.sources.named_files import write_named_files
from bidsieve.sources.published import get_current_folder, publish
from bidsieve.sources.scratch import scratch_scope
from bidsieve.sources.uploads import (
    UPLOAD_ID,
    open_uploads,
    upload_id_from_file_name,
    read_whole_files,
)

FULL_ANALYSIS = "full_analysis"
HIGH_RISK = "high_risk"
SUMMARY_REPORT = "summary_report"
WITHOUT_DOWNLOADS = "without_downloads"

_NAME_PATTERNS = {
    FULL_ANALYSIS: f"{FULL_ANALYSIS}/%s.csv",
    HIGH_RISK: f"{HIGH_RISK}/%s.csv",
    SUMMARY_REPORT: f"{SUMMARY_REPORT}/%s.txt",
}


def get_download_path(path: str, upload_id: int, kind: str) -> str:
    """Return the path of an upload's download of the given ``kind`` under the output ``path``."""
    return f"{get_current_folder(path)}/{_NAME_PATTERNS[kind] % upload_id}"


def export_downloads(
    uploads: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
    generated_at: datetime | None = None,
) -> str:
    """Score each upload with its own forest, publish the downloads and return their folder."""
    with scratch_scope(uploads.sparkSession):
        checks, contracts = open_uploads(uploads)
        scores = score_contracts(contracts, settings, UPLOAD_SCOPE)
        return write_downloads(with_error_message(checks), scores, path, generated_at)


def write_downloads(
    checks: DataFrame,
    scores: DataFrame,
    path: str,
    generated_at: datetime | None = None,
) -> str:
    """Publish the downloads from materialized ``checks`` (with an ``error`` column) and ``scores``."""
    spark = scores.sparkSession
    scored_ids = scores.select(UPLOAD_ID).distinct()

    def build_lines(
        df: DataFrame, kind: str, position: Column, text: Column
    ) -> DataFrame:
        file_name = F.format_string(_NAME_PATTERNS[kind], UPLOAD_ID)
        return df.select(
            file_name.alias("name"),
            position.cast("long").alias("place"),
            text.alias("text"),
        )

    # Computing and formatting scores in one step would generate a method too large for the JVM to compile.
    score_columns = {name: F.col(name) for name in SCORE_COLUMNS}
    with_month = with_columns_no_pushdown(
        scores, score_columns | {"year_month": year_month(F.col(DATE))}
    )
    ranked = high_risk_contracts(scores, scope=UPLOAD_SCOPE)
    report = risk_report(scores, generated_at, UPLOAD_SCOPE)
    line_dfs = [
        build_lines(
            scored_ids, FULL_ANALYSIS, F.lit(0), F.lit(",".join(ANALYSIS_TYPES) + "\n")
        ),
        build_lines(
            with_month, FULL_ANALYSIS, F.col(ROW_ID), format_csv_line(ANALYSIS_TYPES)
        ),
        build_lines(
            scored_ids, HIGH_RISK, F.lit(0), F.lit(",".join(HIGH_RISK_TYPES) + "\n")
        ),
        build_lines(
            ranked, HIGH_RISK, F.col("risk_rank"), format_csv_line(HIGH_RISK_TYPES)
        ),
        build_lines(
            report, SUMMARY_REPORT, F.col("line_no"), F.concat("line", F.lit("\n"))
        ),
    ]
    reason = F.coalesce("error", F.lit("The file has no valid contract.")).alias(
        "reason"
    )
    unscored = checks.join(scored_ids, UPLOAD_ID, "left_anti").select(
        UPLOAD_ID, "status", reason
    )

    def write_files(folder: str) -> None:
        run_concurrently(
            spark,
            lambda: write_named_files(reduce(DataFrame.union, line_dfs), folder),
            lambda: unscored.write.options(**CSV_OPTIONS).csv(
                f"{folder}/{WITHOUT_DOWNLOADS}"
            ),
        )
        for kind in _NAME_PATTERNS:
            folders.create_marker(spark, f"{folder}/{kind}/_SUCCESS")

    return publish(spark, path, write_files)


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read all full analysis rows and their ``position`` in each file, using only the published files.

    Rows that also appear in the high-risk file take ``risk_rank`` and ``risk_indicators`` from it.
    The first row of each upload holds the summary text in ``report``.
    """

    def read_texts(kind: str) -> DataFrame:
        return read_whole_files(spark, f"{get_current_folder(path)}/{kind}").select(
            upload_id_from_file_name(), "text"
        )

    def read_records(kind: str) -> DataFrame:
        # The files have no row ids, so duplicate rows are matched in order of occurrence.
        occurrence = F.row_number().over(
            Window.partitionBy(UPLOAD_ID, "values").orderBy("place")
        )
        return (
            read_texts(kind)
            .select(
                UPLOAD_ID,
                F.posexplode(csv_text.records(F.col("text"))).alias("place", "record"),
            )
            .filter("place > 0")
            .withColumn("cells", csv_text.cells(F.col("record")))
            .withColumn("values", F.slice("cells", 1, len(ANALYSIS_TYPES)))
            .withColumn("copy", occurrence)
        )

    join_keys = [UPLOAD_ID, "values", "copy"]
    ranks = read_records(HIGH_RISK).selectExpr(
        *join_keys, "place AS risk_rank", "element_at(cells, -1) AS risk_indicators"
    )
    reports = read_texts(SUMMARY_REPORT).selectExpr(
        UPLOAD_ID, "1 AS place", "text AS report"
    )
    typed_columns = (
        F.nullif(F.col("values")[index], F.lit("")).cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(ANALYSIS_TYPES.items())
    )
    return (
        read_records(FULL_ANALYSIS)
        .join(ranks, join_keys, "left")
        .join(reports, [UPLOAD_ID, "place"], "left")
        .withColumn("position", F.col("place").cast("long"))
        .select(
            UPLOAD_ID,
            "position",
            *typed_columns,
            "risk_rank",
            "risk_indicators",
            "report",
        )
    )
