"""The validation queries in DuckDB SQL."""

from __future__ import annotations

from bidsieve import schema
from bidsieve.functions.parsing import MISSING_MARKERS
from bidsieve.queries.common_sql import FIELDS, VALID_CONTRACTS, valid_contracts_sql

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME_PATTERN = "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _is_missing(cell: str) -> str:
    return f"({cell} IS NULL OR {cell} IN {MISSING_MARKERS})"


def _parse_text(cell: str) -> str:
    return f"IF({_is_missing(cell)}, NULL, {cell})"


def _parse_number(cell: str) -> str:
    value = f"try_cast(trim({cell}, ' ') AS DOUBLE)"
    return f"IF(trim({cell}, ' ') SIMILAR TO '{_NUMBER_PATTERN}' AND isfinite({value}), {value}, NULL)"


def _parse_integer(cell: str) -> str:
    value = f"try_cast(trim({cell}, ' ') AS DECIMAL(38, 18))"
    return f"""IF(trim({cell}, ' ') SIMILAR TO '{_NUMBER_PATTERN}' AND {value} = floor({value}),
        try_cast({value} AS BIGINT), NULL)"""


def _parse_date(cell: str) -> str:
    trimmed = f"trim({cell}, ' ')"
    timestamp = f"""try_strptime(replace({trimmed}, 'T', ' '),
        ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d.%m.%Y', '%d.%m.%Y %H:%M:%S'])"""
    return rf"""IF({trimmed} SIMILAR TO '(\d{{4}}-\d\d-\d\d|\d\d\.\d\d\.\d{{4}}){_TIME_PATTERN}'
        AND year({timestamp}) BETWEEN 1678 AND 2261, {timestamp}, NULL)"""


_PARSERS = {
    "string": _parse_text,
    "double": _parse_number,
    "bigint": _parse_integer,
    "timestamp_ntz": _parse_date,
}
_PARSED_FIELDS = {
    name: _PARSERS[data_type](name) for name, data_type in schema.FIELD_TYPES.items()
}


def parse_fields_sql(source_sql: str) -> str:
    """Build a query that parses the seven required fields from raw strings into their schema types."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in _PARSED_FIELDS.items())
    return f"SELECT * REPLACE ({fields}) FROM ({source_sql})"


CLEAN_REGISTER = f"SELECT row_id, {FIELDS} FROM ({VALID_CONTRACTS})"

VALID_EXPORT_ROWS = f"SELECT row_id, {FIELDS} FROM ({valid_contracts_sql(parse_fields_sql('FROM contract_export'))})"

REJECTED_ROWS = f"""
SELECT row_id, provider_bin, contract_sum, accept_date,
    {_PARSED_FIELDS["provider_bin"]} IS NULL AS bad_provider,
    coalesce({_PARSED_FIELDS["contract_sum"]}, 0) <= 0 AS bad_amount,
    {_PARSED_FIELDS["accept_date"]} IS NULL AS bad_date
FROM contract_export
WHERE bad_provider OR bad_amount OR bad_date"""

FIELD_QUALITY = " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name,
        count(*) FILTER ({_is_missing(name)}) AS missing_cells,
        count(*) FILTER (NOT {_is_missing(name)} AND {expr} IS NULL) AS junk_cells,
        count({expr}) AS readable_cells
    FROM contract_export""" for name, expr in _PARSED_FIELDS.items())

DATASET_EXTENT = f"""
SELECT (SELECT count(*) FROM contract_register) AS raw_rows, count(*) AS valid_contracts,
    min(accept_date) AS first_date, max(accept_date) AS last_date,
    count(DISTINCT customer_bin) AS customers, count(DISTINCT provider_bin) AS providers
FROM ({VALID_CONTRACTS})"""

REPEATED_LOTS = f"""
SELECT lot_id, count(*) AS contracts, count(DISTINCT provider_bin) AS providers,
    count(*) FILTER (copy_no = 1) AS versions, fsum(contract_sum) AS total_value,
    fsum(IF(copy_no > 1, contract_sum, 0)) AS repeated_value
FROM (SELECT *, row_number() OVER (PARTITION BY {FIELDS}) AS copy_no FROM ({VALID_CONTRACTS}))
WHERE lot_id != 'nan'
GROUP BY lot_id
HAVING count(*) > 1"""

_QUOTED_PATTERN = '"(?:[^"]|"")*'
_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}"?)?[^,\r\n]*'


def _unquote(cell: str) -> str:
    quoted = f"regexp_extract({cell}, '^{_QUOTED_PATTERN}')"
    return f"""IF(starts_with({cell}, '"'),
        replace(substr({quoted}, 2), '""', '"') || substr({cell}, length({quoted}) + 2), {cell})"""


_UPLOAD_FILES = f"""
WITH split AS (
    SELECT upload_id, [regexp_extract_all(',' || record, ',({_CELL_PATTERN})', 1)
        FOR record IN regexp_extract_all(
            regexp_replace(csv_text, '^' || chr(65279), ''), '{_CELL_PATTERN}(?:,{_CELL_PATTERN})*')
        IF record != ''] AS lines
    FROM contract_uploads),
headed AS (SELECT *, [{_unquote("cell")} FOR cell IN lines[1]] AS names FROM split),
checked AS (
    SELECT *, [field FOR field IN {list(schema.FIELDS)} IF NOT list_contains(names, field)] AS absent
    FROM headed)
SELECT *, CASE WHEN names IS NULL THEN 'empty'
    WHEN len(absent) > 0 THEN 'missing_columns'
    WHEN lines[-1][-1] SIMILAR TO '{_QUOTED_PATTERN}' THEN 'malformed'
    WHEN list_max([len(line) FOR line IN lines]) > len(names) THEN 'malformed'
    ELSE 'ok' END AS status
FROM checked"""

CHECK_UPLOAD_FILES = f"""
SELECT upload_id, status,
    IF(status = 'missing_columns', array_to_string(absent, ','), NULL) AS missing_columns,
    IF(status = 'ok', len(lines) - 1, NULL) AS records
FROM ({_UPLOAD_FILES})"""

_UPLOAD_CELLS = ", ".join(
    f"""nullif({_unquote(f"cells[list_position(names, '{name}')]")}, '') AS {name}"""
    for name in schema.FIELDS
)

READ_UPLOAD_RECORDS = f"""
SELECT upload_id, record_no, {_UPLOAD_CELLS}
FROM (
    SELECT upload_id, names, unnest(lines) AS cells, unnest(range(len(lines))) AS record_no
    FROM ({_UPLOAD_FILES}) WHERE status = 'ok')
WHERE record_no > 0"""
