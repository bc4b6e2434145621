"""Central audit job: score all contracts in a folder of CSV files as a single market.

Each file is parsed using its own header. Invalid and duplicate files are skipped entirely, and the
remaining files are scored::

    <output>/current/*.csv              the scored contracts
    <output>/set_aside/current/*.csv    each skipped file, with the reason
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.csv_text import EMPTY, OK
from bidsieve.operators.cleaning import parse_contracts
from bidsieve.operators.lookup import build_lookup, build_stored_lookup
from bidsieve.operators.numbering import with_row_number
from bidsieve.plans.scoring import score_contracts
from bidsieve.schema import FIELDS, RESULT_TYPES, ROW_ID
from bidsieve.session import run_concurrently
from bidsieve.sources.csv_files import CsvFiles
from bidsieve.sources.exports import write_csv
from bidsieve.sources.scratch import materialize, working_tables
from bidsieve.sources.uploads import (
    RECORD_NO,
    UPLOAD_ID,
    list_files,
    upload_id_from_file_name,
)

RESENT = "resent"

# A row ID packs the file number into the high bits and the record number into this many low bits.
_RECORD_BITS = 38


def audit_folder(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: Settings = DEFAULTS,
    date_format: str | None = None,
) -> DataFrame:
    """Publish and return ``upload_id``, ``record_no``, the fields and the scores of each valid record.

    ``upload_id`` is parsed from file names such as ``42.csv``. Files are ordered by that ID; files with
    other names have a null ID and sort last, by name. Byte-identical files are deduplicated, keeping
    the first. ``settings`` controls whether contracts without a customer are dropped, and
    ``date_format`` is a Spark datetime pattern for the dates in the output.
    """
    with working_tables(spark) as keep_only:
        files = CsvFiles.read(spark, input_path)
        checks = materialize(
            _mark_resent_files(files.checks.select("*", upload_id_from_file_name()))
        )
        valid_files = checks.filter(F.col("status") == OK)
        numbered_files = materialize(
            with_row_number(
                valid_files, [F.asc_nulls_last(UPLOAD_ID), "file_name"], "file_no"
            )
        )

        row_id = (F.shiftleft("file_no", _RECORD_BITS) + F.col(RECORD_NO)).alias(ROW_ID)
        contracts = materialize(
            parse_contracts(
                files.cells(numbered_files, "file_no").select(row_id, *FIELDS)
            )
        )
        lineage = {
            "file_no": F.shiftright(ROW_ID, _RECORD_BITS),
            RECORD_NO: F.col(ROW_ID) % 2**_RECORD_BITS,
        }
        with_upload_id = build_stored_lookup(
            numbered_files.select("file_no", UPLOAD_ID, "records"),
            ["file_no"],
            "records",
        )
        scores = with_upload_id(
            score_contracts(contracts, settings).withColumns(lineage)
        )

        columns = [UPLOAD_ID, RECORD_NO, *RESULT_TYPES]
        skipped_files = _get_skipped_files(list_files(spark, input_path), checks)
        run_concurrently(
            spark,
            lambda: write_csv(skipped_files, f"{output_path}/set_aside"),
            lambda: write_csv(
                scores.orderBy(ROW_ID).select(*columns), output_path, date_format
            ),
        )
        keep_only(scores)
    return scores.select(*columns)


def _mark_resent_files(checks: DataFrame) -> DataFrame:
    """Mark duplicates of an earlier valid file as ``resent`` and set ``copy_of`` to the original's name."""
    first_file = F.min(F.struct(F.isnull(UPLOAD_ID), UPLOAD_ID, "file_name"))[
        "file_name"
    ]
    originals = checks.groupBy("digest").agg(
        first_file.alias("original"), F.count("*").alias("copies")
    )
    is_duplicate = (F.col("status") == OK) & (F.col("original") != F.col("file_name"))
    updates = {
        "status": F.when(is_duplicate, RESENT).otherwise(F.col("status")),
        "copy_of": F.when(is_duplicate, F.col("original")),
    }
    return build_lookup(originals.filter("copies > 1"), ["digest"], "copies")(
        checks
    ).withColumns(updates)


def _get_skipped_files(all_files: DataFrame, checks: DataFrame) -> DataFrame:
    reason = F.coalesce("status", F.lit(EMPTY)).alias("reason")
    files = all_files.join(checks, "file_name", "full").select(
        "file_name", reason, "missing_columns", "copy_of"
    )
    return files.filter(F.col("reason") != OK)
