"""Command-line interface to score or audit CSV files, analyse uploads, run a query or start a stream."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from bidsieve.config import DEFAULTS, Settings
from bidsieve.jobs.analysis import DEFAULT_OUTPUT, run_analysis, write_dashboard
from bidsieve.jobs.audit import audit_folder
from bidsieve.jobs.downloads import write_downloads
from bidsieve.jobs.uploads import analyze_uploads
from bidsieve.queries import get_query_catalogue
from bidsieve.schema import MissingColumnsError
from bidsieve.session import session_builder
from bidsieve.sources.csv_files import MalformedCsvError
from bidsieve.sources.published import get_current_folder, publish, read_published
from bidsieve.sources.uploads import read_files_as_uploads
from bidsieve.streaming import intake, monitors

log = logging.getLogger("bidsieve")

_INPUT_ERRORS = (
    MissingColumnsError,
    MalformedCsvError,
    FileNotFoundError,
    FileExistsError,
    AnalysisException,
)

STREAMING_JOBS = {
    "validate-export": intake.ValidateExport,
    "upload-inbox": intake.UploadInbox,
    "apply-corrections": intake.ApplyCorrections,
    "method-months": monitors.MonthlyMethodMonitor,
    "pair-concentration": monitors.PairConcentrationMonitor,
    "splitting-alerts": monitors.ContractSplittingMonitor,
    "price-screen": monitors.PriceScreeningMonitor,
    "rescore": monitors.RiskScoreMonitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Input errors are logged without a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "stream"
        and bool(options.baseline) != STREAMING_JOBS[options.name].needs_baseline
    ):
        parser.error(
            f"{options.name} {'takes no' if options.baseline else 'needs a'} --baseline"
        )
    if getattr(options, "drop_unknown_customers", False):
        options.settings = options.settings.changed(
            input={"pool_unknown_customers": False}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder(f"bidsieve {options.command}").getOrCreate()
    try:
        options.run(spark, options)
    except _INPUT_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _run_analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    scores = run_analysis(
        spark,
        options.input,
        options.output,
        options.settings,
        options.id_column,
        options.date_format,
    )
    if options.dashboard:
        for folder in write_dashboard(scores, options.dashboard):
            log.info("Wrote %s", folder)


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    audit_folder(
        spark, options.input, options.output, options.settings, options.date_format
    )
    log.info("Wrote %s", get_current_folder(options.output))


def _run_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    files = read_files_as_uploads(spark, options.input)
    outcomes = analyze_uploads(files, options.output, options.settings)
    file_outcomes = files.select("upload_id", "file_name").join(outcomes, "upload_id")
    log.info(
        "Wrote %s",
        publish(spark, f"{options.output}/outcomes", file_outcomes.write.parquet),
    )
    if options.downloads:
        checks, scores = (
            read_published(spark, f"{options.output}/{name}")
            for name in ("checks", "scores")
        )
        log.info(
            "Wrote %s",
            write_downloads(
                checks, scores, f"{options.output}/downloads", datetime.now()
            ),
        )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_query_catalogue()[options.name]
    writes_output = options.output and "output" in inspect.signature(query).parameters
    result = query(
        spark,
        options.data_dir,
        *([f"{options.output}/stored"] if writes_output else []),
    )
    if options.output:
        log.info(
            "Wrote %s", publish(spark, f"{options.output}/result", result.write.parquet)
        )
    else:
        result.show(truncate=60)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAMING_JOBS[options.name](spark, options.output, options.settings)
    if options.baseline:
        job.set_baseline(spark.read.parquet(options.baseline))
    job.start(
        job.read_inbox(options.inbox, options.files), options.every
    ).awaitTermination()


def _settings(path: str) -> Settings:
    try:
        return DEFAULTS.changed(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bidsieve", description="Screen public contracts for risk."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--settings",
        type=_settings,
        default=DEFAULTS,
        help="JSON file of weights and thresholds",
    )
    scoring_parser = argparse.ArgumentParser(add_help=False, parents=[settings_parser])
    scoring_parser.add_argument(
        "--drop-unknown-customers", action="store_true", help="instead of pooling them"
    )
    export_parser = argparse.ArgumentParser(add_help=False, parents=[scoring_parser])
    export_parser.add_argument(
        "--date-format", help='pattern for written dates, such as "dd.MM.yyyy HH:mm:ss"'
    )

    analyze = commands.add_parser(
        "analyze", parents=[export_parser], help="score CSV files together"
    )
    analyze.add_argument("input", help="a CSV file, a folder of them or a pattern")
    analyze.add_argument(
        "output", nargs="?", default=DEFAULT_OUTPUT, help="folder for the scores"
    )
    analyze.add_argument(
        "--id-column", help="column of unique whole numbers that orders the rows"
    )
    analyze.add_argument(
        "--dashboard", help="folder for the chart figures, exports and report"
    )
    analyze.set_defaults(run=_run_analyze)

    audit = commands.add_parser(
        "audit", parents=[export_parser], help="like analyze, setting bad files aside"
    )
    audit.add_argument(
        "input", help="a folder of CSV files named like 42.csv, or a pattern"
    )
    audit.add_argument(
        "output", help="folder for the scores and the list of files set aside"
    )
    audit.set_defaults(run=_run_audit)

    uploads = commands.add_parser(
        "uploads", parents=[scoring_parser], help="score CSV files one by one"
    )
    uploads.add_argument("input", help="a folder of CSV files, or a pattern")
    uploads.add_argument("output", help="folder for the checks, scores and outcomes")
    uploads.add_argument(
        "--downloads",
        action="store_true",
        help="also write each file's three downloads",
    )
    uploads.set_defaults(run=_run_uploads)

    query = commands.add_parser("query", help="run a ready-made query on a data folder")
    query.add_argument(
        "name",
        choices=sorted(get_query_catalogue()),
        metavar="name",
        help="%(choices)s",
    )
    query.add_argument(
        "data_dir", help="folder with contract_register.parquet and so on"
    )
    query.add_argument(
        "output", nargs="?", help="folder for the result; without it, a preview"
    )
    query.set_defaults(run=_run_query)

    stream = commands.add_parser(
        "stream", parents=[settings_parser], help="keep tables current"
    )
    stream.add_argument(
        "name", choices=STREAMING_JOBS, metavar="name", help="%(choices)s"
    )
    stream.add_argument("inbox", help="folder in which Parquet files arrive")
    stream.add_argument("output", help="folder for the tables and the checkpoint")
    stream.add_argument(
        "--every", help='interval such as "5 minutes"; without it, stop when done'
    )
    stream.add_argument("--files", type=int, help="the most files to take in one batch")
    stream.add_argument(
        "--baseline", help="Parquet contracts that the stream starts from"
    )
    stream.set_defaults(run=_run_stream)
    return parser
