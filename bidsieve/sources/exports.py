"""CSV and text exports for users and downstream tools.

Each export replaces the previous one in the ``current`` folder under its path; see
:mod:`bidsieve.sources.published`. The writers return that folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.sources.published import get_current_folder, publish

# RFC 4180 quoting. Spark would otherwise treat backslashes and NULs as escapes, and trim the fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, date_format: str | None = None) -> str:
    """Write the DataFrame as UTF-8 CSV, one file with a header per partition, preserving row order.

    ``date_format`` is a Spark pattern such as ``dd.MM.yyyy HH:mm:ss``. Timestamps default to ISO format.
    """
    options = CSV_OPTIONS | ({"timestampNTZFormat": date_format} if date_format else {})
    columns = (
        (
            F.col(name)
            if date_format and dtype == "timestamp_ntz"
            else _format_value(name, dtype).alias(name)
        )
        for name, dtype in df.dtypes
    )
    return publish(
        df.sparkSession, path, df.select(*columns).write.options(**options).csv
    )


def read_csv(spark: SparkSession, path: str, dtypes: Mapping[str, str]) -> DataFrame:
    """Read the current export at ``path`` with the given column types. Empty strings are preserved."""
    raw = (
        spark.read.options(**CSV_OPTIONS, multiLine="true", lineSep="\n")
        .schema(", ".join(f"{name} string" for name in dtypes))
        .csv(get_current_folder(path))
    )
    typed = raw.select(*(F.col(name).cast(dtype) for name, dtype in dtypes.items()))
    return typed.fillna("")


def write_text(lines: DataFrame, path: str) -> str:
    """Write a short report, given as ``line_no`` and ``line``, to a single UTF-8 file."""
    ordered = lines.repartition(1).sortWithinPartitions("line_no").select("line")
    return publish(lines.sparkSession, path, ordered.write.text)


def format_csv_line(dtypes: Mapping[str, str]) -> Column:
    """Serialize the given columns as a newline-terminated CSV line, matching :func:`write_csv`."""

    def format_field(name: str, dtype: str) -> Column:
        text = _format_value(name, dtype)
        if dtype == "string":
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            text = F.when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text)
        return F.coalesce(text, F.lit(""))

    return F.concat(
        F.concat_ws(
            ",", *(format_field(name, dtype) for name, dtype in dtypes.items())
        ),
        F.lit("\n"),
    )


def _format_value(name: str, dtype: str) -> Column:
    """Format a value at full precision, avoiding scientific notation for magnitudes from 1e7 to 1e16."""
    text = F.col(name).cast("string")
    if dtype != "double":
        return text
    fixed_point = F.regexp_replace(
        text.cast("decimal(38,10)").cast("string"), r"(\.\d+?)0*$", "$1"
    )
    return F.when(F.abs(name).between(1e7, 1e16), fixed_point).otherwise(text)
