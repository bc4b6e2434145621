"""Parse CSV content in a string column into records and fields.

Fields are comma-delimited, records end with LF, CRLF or CR, and empty lines are skipped. A field that
starts with a double quote extends to its closing quote and may contain commas, line breaks and
doubled quotes. Other quotes and backslashes are treated as literals.

``from_csv`` needs one record per value and one schema for all rows, so it cannot parse whole files
that each have their own header. All quantifiers here are possessive, so matching takes linear time
and constant stack space regardless of field or file length.

A file's status is the first of these that applies:

* ``empty``: no content or no records;
* ``missing_columns``: the header lacks a required column; names must match exactly;
* ``malformed``: a quote is unclosed, or a record has more fields than the header;
* ``ok``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
MALFORMED = "malformed"
OK = "ok"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
UNTERMINATED_RECORD_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to UTF-8 files."""
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def records(text: Column) -> Column:
    """Split CSV text into an ordered array of records, including the header."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def cells(record: Column) -> Column:
    """Split a record into field values, stripping enclosing quotes and unescaping doubled quotes."""
    unquoted_fields = F.transform(_split_raw_fields(record), _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def field_count(record: Column) -> Column:
    """Count the fields in a record."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(_split_raw_fields(record))).otherwise(
        comma_count + 1
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the last field has an opening quote but no closing quote."""
    return record.contains('"') & record.rlike(rf"\A{UNTERMINATED_RECORD_PATTERN}\z")


def with_file_validation(
    files: DataFrame,
    header: Column,
    is_malformed: Column,
    record_count: Column,
    required: Sequence[str],
) -> DataFrame:
    """Add ``status``, any ``missing_columns``, column indices (``places``) and, if valid, ``records``."""
    missing = F.array_except(F.lit(list(required)), header)
    lacks_columns = F.size(missing) > 0
    status = (
        F.when(header.isNull(), EMPTY)
        .when(lacks_columns, MISSING_COLUMNS)
        .when(is_malformed, MALFORMED)
    )
    checks = {
        "status": status.otherwise(OK),
        "missing_columns": F.when(lacks_columns, F.array_join(missing, ",")),
        "places": F.array(
            *((F.array_position(header, name) - 1).cast("int") for name in required)
        ),
    }
    return files.withColumns(checks).withColumn(
        "records", F.when(F.col("status") == OK, record_count).cast("long")
    )


def extract_named_fields(
    values: Column, indices: Column, names: Sequence[str]
) -> list[Column]:
    """Extract the values at ``indices``, aliased to ``names``. Empty or missing fields become null."""
    return [
        F.nullif(F.get(values, indices[i]), F.lit("")).alias(name)
        for i, name in enumerate(names)
    ]


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.regexp_extract(cell, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(cell, _QUOTED_FIELD_PATTERN, 2)
    return F.when(cell.startswith('"'), F.concat(content, suffix)).otherwise(cell)
