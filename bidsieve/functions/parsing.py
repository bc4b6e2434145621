"""Parse string fields into typed values. Invalid values become null."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsieve.functions.amounts import is_finite
from bidsieve.schema import FIELD_TYPES

# Null markers used by spreadsheets and data tools. Matching is exact and case-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Limit years to the nanosecond timestamp range for compatibility with downstream tools.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})"
_ISO_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def is_missing(cell: Column) -> Column:
    """Check whether the value is null, an empty string or a missing-value marker."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def parse_text(cell: Column) -> Column:
    """Return the string with whitespace and leading zeros preserved, or null if it is missing."""
    return F.when(~is_missing(cell), cell)


def parse_number(cell: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, rejecting digit separators and units."""
    text = F.trim(cell)
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def parse_whole_number(cell: Column) -> Column:
    """Parse an integer in the bigint range, accepting forms such as ``07``, ``7.0`` or ``0.7E+1``.

    Integrality is checked on the digits, since a double would lose precision, making long IDs
    collide and hiding small fractional parts.
    """
    text = F.trim(cell)
    digits = F.regexp_replace(text, r"[eE].*|[^0-9]", "")
    significant_length = F.length(F.regexp_extract(digits, r"\A.*[1-9]", 0))
    trailing_zeros = F.length(digits) - significant_length
    decimal_places = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.coalesce(
        F.regexp_substr(text, F.lit("(?<=[eE]).+")).try_cast("double"), F.lit(0)
    )
    return (
        F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(significant_length == 0, 0)
        .when(
            exponent + trailing_zeros >= decimal_places,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )


def parse_date(cell: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` or ``DD.MM.YYYY`` date with an optional ``HH:MM:SS`` time."""
    iso = F.regexp_replace(F.trim(cell), _DOTTED_DATE_PATTERN, "$3-$2-$1")
    in_range = F.substring(iso, 1, 4).between(str(FIRST_YEAR), str(LAST_YEAR))
    return F.when(
        iso.rlike(_ISO_TIMESTAMP_PATTERN) & in_range, iso.try_cast("timestamp_ntz")
    )


_PARSERS = {
    "string": parse_text,
    "bigint": parse_whole_number,
    "double": parse_number,
    "timestamp_ntz": parse_date,
}


@cache
def parse_field(name: str) -> Column:
    """Parse one of the seven contract fields from the string column of the same name."""
    return _PARSERS[FIELD_TYPES[name]](F.col(name))
