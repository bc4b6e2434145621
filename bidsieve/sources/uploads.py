"""Parse a table of whole CSV files (``upload_id``, ``csv_text``), using each file's own header.

An invalid file never fails the job; it is assigned a status from :mod:`bidsieve.functions.csv_text`.
Files are validated and split into records in the task that reads them. The records are then
repartitioned across all tasks, so a large file's fields are parsed in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidsieve.functions import csv_text
from bidsieve.operators.cleaning import clean_contracts, parse_contracts
from bidsieve.operators.sizing import spread, get_cpu_bound_partition_count
from bidsieve.schema import FIELDS, ROW_ID
from bidsieve.session import create_local_dataframe
from bidsieve.sources.csv_records import RECORD_NO
from bidsieve.sources.scratch import materialize

UPLOAD_ID = "upload_id"

_CHECK_COLUMNS = ("status", "missing_columns", "records")


class ParsedUploads(NamedTuple):
    """The results of :func:`check_uploads` and :func:`load_uploads`, backed by one materialized table."""

    checks: DataFrame
    contracts: DataFrame


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return every ``file_name`` at a path, including zero-byte files, which Spark lists but does not read."""
    uris = spark.read.format("binaryFile").load(path).inputFiles()
    names = [(uri.replace(":///", ":/", 1),) for uri in uris]
    return create_local_dataframe(spark, names, StructType().add("file_name", "string"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_name`` and UTF-8 ``text`` of every non-empty file at a path."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        "_metadata.file_path AS file_name", "make_valid_utf8(string(content)) AS text"
    )


def read_files_as_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files in a folder as uploads. Each ``upload_id`` is a hash of the file's URI."""
    contents = read_whole_files(spark, path).withColumnRenamed("text", "csv_text")
    empty_files = list_files(spark, path).join(contents, "file_name", "left_anti")
    uploads = contents.unionByName(empty_files, allowMissingColumns=True)
    return uploads.select(F.xxhash64("file_name").alias(UPLOAD_ID), "*")


def upload_id_from_file_name() -> Column:
    """Extract the integer ID from a ``file_name`` such as ``inbox/42.csv``, or null if there is none."""
    return (
        F.regexp_extract("file_name", r"/(-?[0-9]+)(\.[^/]*)?\z", 1)
        .try_cast("bigint")
        .alias(UPLOAD_ID)
    )


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Validate each file, returning its ``status``, any ``missing_columns`` and, if ok, its ``records`` count."""
    return _inspect_files(uploads).select(UPLOAD_ID, *_CHECK_COLUMNS)


def read_uploads(uploads: DataFrame) -> DataFrame:
    """Return the seven raw fields of every record in the valid files. Empty fields are null."""
    return _parse_records(uploads).filter(F.col(RECORD_NO) > 0).drop("_check")


def open_uploads(uploads: DataFrame) -> ParsedUploads:
    """Validate the files and parse their records in a single pass."""
    parsed = materialize(
        parse_contracts(_parse_records(uploads).withColumnRenamed(RECORD_NO, ROW_ID))
    )
    checks = parsed.filter(F.col(ROW_ID) == 0).select(UPLOAD_ID, "_check.*")
    return ParsedUploads(
        checks, clean_contracts(parsed.filter(F.col(ROW_ID) > 0).drop("_check"))
    )


def load_uploads(uploads: DataFrame) -> DataFrame:
    """Return valid, typed records with the record number as ``row_id``, materialized to avoid reparsing."""
    return open_uploads(uploads).contracts


def _inspect_files(uploads: DataFrame) -> DataFrame:
    """Split each file into ``_records`` and apply :func:`~bidsieve.functions.csv_text.with_file_validation`."""
    text = csv_text.strip_bom(F.col("csv_text"))
    records = F.col("_records")
    header = F.col("_header")
    files = (
        spread(uploads.select(UPLOAD_ID, "csv_text"), UPLOAD_ID)
        .select(UPLOAD_ID, csv_text.records(text).alias("_records"))
        .withColumn("_header", csv_text.cells(F.get(records, 0)))
    )
    has_extra_fields = F.exists(
        records, lambda record: csv_text.field_count(record) > F.size(header)
    )
    unclosed = csv_text.has_unclosed_quote(F.try_element_at(records, F.lit(-1)))
    return csv_text.with_file_validation(
        files, header, unclosed | has_extra_fields, F.size(records) - 1, FIELDS
    )


def _parse_records(uploads: DataFrame) -> DataFrame:
    """Return the raw records of valid files, plus a record 0 for every file holding its ``_check`` result."""
    valid_records = F.when(F.col("status") == csv_text.OK, F.col("_records")).otherwise(
        F.array(F.lit(""))
    )
    records = _inspect_files(uploads).select(
        UPLOAD_ID,
        "places",
        *_CHECK_COLUMNS,
        F.posexplode(valid_records).alias("_index", "_record"),
    )
    check = F.when(F.col("_index") == 0, F.struct(*_CHECK_COLUMNS))
    fields = csv_text.extract_named_fields(F.col("_cells"), F.col("places"), FIELDS)
    return (
        records.withColumns({RECORD_NO: F.col("_index").cast("long"), "_check": check})
        .repartition(get_cpu_bound_partition_count(uploads), UPLOAD_ID, RECORD_NO)
        .withColumn("_cells", csv_text.cells(F.col("_record")))
        .select(UPLOAD_ID, RECORD_NO, "_check", *fields)
    )
