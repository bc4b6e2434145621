"""Read contracts from comma-separated UTF-8 files, resolving columns from each file's own header.

Spark's CSV reader applies one file's header to all files, supports only one record separator, and
reads each file in a single task when fields may contain line breaks. Files are therefore read through
:mod:`bidsieve.sources.csv_records`, with the same parsing rules and validation statuses as uploads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidsieve.functions import csv_text
from bidsieve.functions.csv_text import EMPTY, MALFORMED, MISSING_COLUMNS, OK
from bidsieve.operators.cleaning import clean_contracts, parse_contracts
from bidsieve.operators.lookup import build_stored_lookup
from bidsieve.operators.numbering import with_exclusive_prefix_sum
from bidsieve.schema import (
    CONTRACT_COLUMNS,
    FIELDS,
    ROW_ID,
    MissingColumnsError,
    require_columns,
)
from bidsieve.sources.csv_records import FILE_ID, RECORD_NO, read_records
from bidsieve.sources.scratch import materialize, working_tables


class MalformedCsvError(ValueError):
    """Raised when a file's field or record boundaries are ambiguous."""


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files and their validation results.

    ``checks`` is a materialized table with one row per file that has any lines: ``file_id``, ``file_name``,
    ``digest``, ``unclosed`` and the columns of :func:`~bidsieve.functions.csv_text.with_file_validation`.
    """

    checks: DataFrame
    records: DataFrame
    columns: Sequence[str]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = FIELDS,
        fail_early: bool = False,
    ) -> CsvFiles:
        """Read a file, folder or glob. With ``fail_early``, validate one header before the full scan."""
        first_line = _inspect_first_line(spark, path)
        if fail_early and first_line and first_line.is_header:
            require_columns(first_line.names, columns, first_line.file_path)
        line_end = (
            _detect_line_separator(spark, path)
            if first_line and first_line.is_split
            else "\n"
        )
        files, records = read_records(spark, path, line_end)
        header = F.col("header")
        is_malformed = F.col("unclosed") | (F.col("widest") > F.size(header))
        checks = csv_text.with_file_validation(
            files, header, is_malformed, F.col("last_record"), columns
        )
        return cls(
            materialize(checks.drop("header", "widest", "last_record")),
            records,
            columns,
        )

    def require_all_good(self, source: str) -> None:
        """Raise for the first file that is missing columns or is malformed, or if all files are empty."""
        status = F.col("status")
        first_check = (
            self.checks.filter(status != EMPTY)
            .orderBy(status == OK, "file_name")
            .first()
        )
        if not first_check:
            raise MissingColumnsError(self.columns, source)
        if first_check.status == MISSING_COLUMNS:
            raise MissingColumnsError(
                first_check.missing_columns.split(","), first_check.file_name
            )
        if first_check.status == MALFORMED:
            reason = (
                "a quote that is never closed"
                if first_check.unclosed
                else "a record longer than its header"
            )
            raise MalformedCsvError(f"{first_check.file_name} has {reason}")

    def cells(self, valid_files: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``record_no`` and the raw columns for a materialized subset of ``checks`` with status ok."""
        files = valid_files.select(FILE_ID, "records", "places", *passthrough_cols)
        joined = build_stored_lookup(files, [FILE_ID], "records")(self.records)
        fields = csv_text.extract_named_fields(
            F.col("cells"), F.col("places"), self.columns
        )
        data_rows = joined.filter(F.col("records").isNotNull() & (F.col(RECORD_NO) > 0))
        return data_rows.select(*passthrough_cols, RECORD_NO, *fields)


def read_contracts(
    spark: SparkSession, path: str, id_column: str | None = None
) -> DataFrame:
    """Read ``row_id`` and the seven raw fields from a CSV file, folder or glob.

    Columns may be in any order; extra columns and empty files are ignored. Records are never
    dropped: if a file lacks required columns, :class:`~bidsieve.schema.MissingColumnsError` lists them
    all, and an unclosed quote or a record with too many fields raises :class:`MalformedCsvError`.

    ``id_column`` names a column of unique integers to use as ``row_id``; without it, records are
    numbered from 1 in file-name order.
    """
    files = CsvFiles.read(
        spark, path, [*FIELDS, id_column] if id_column else FIELDS, fail_early=True
    )
    files.require_all_good(path)
    if id_column:
        df = files.cells(files.checks).toDF(RECORD_NO, *FIELDS, ROW_ID)
        return df.select(F.col(ROW_ID).cast("bigint"), *FIELDS)
    offsets = materialize(
        with_exclusive_prefix_sum(files.checks, ["file_name"], "records", "earlier")
    )
    return files.cells(offsets, "earlier").select(
        (F.col("earlier") + F.col(RECORD_NO)).alias(ROW_ID), *FIELDS
    )


def load_contracts(
    spark: SparkSession, path: str, id_column: str | None = None
) -> DataFrame:
    """Return the valid, typed rows of :func:`read_contracts`, materialized to avoid reparsing."""
    with working_tables(spark) as keep_only:
        typed = materialize(parse_contracts(read_contracts(spark, path, id_column)))
        keep_only(typed)
    return clean_contracts(typed).select(*CONTRACT_COLUMNS)


def _inspect_first_line(spark: SparkSession, path: str) -> Row | None:
    """Return header and split metadata for the first line Spark reads, from one of the largest files."""
    line = F.col("value")
    metadata = F.col("_metadata")
    lines = spark.read.text(path).filter(line != "")
    return lines.select(
        metadata["file_path"].alias("file_path"),
        csv_text.cells(line).alias("names"),
        (
            (metadata["file_block_start"] == 0) & ~csv_text.has_unclosed_quote(line)
        ).alias("is_header"),
        (metadata["file_block_length"] < metadata["file_size"]).alias("is_split"),
    ).first()


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the line separator: LF, unless a sample of leading fields mostly uses bare CRs."""
    sample = "".join(row.value for row in spark.read.text(path, lineSep=",").take(1000))
    return "\r" if sample.count("\r") > 2 * sample.count("\n") else "\n"
