"""Parse, clean and validate raw or typed contracts for scoring.

Rows are validated independently and are not deduplicated. Columns other than the seven contract
fields pass through unchanged.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.functions.amounts import is_finite
from bidsieve.functions.parsing import parse_field
from bidsieve.operators.projection import with_columns_no_pushdown
from bidsieve.schema import (
    AMOUNT,
    CUSTOMER,
    DATE,
    FIELD_TYPES,
    FIELDS,
    LOT,
    PAID,
    PROVIDER,
    UNKNOWN_ID,
    require_columns,
)

# With more fields, Spark's generated method can exceed the JVM's 8,000-byte limit for JIT compilation.
_FIELDS_PER_STEP = 4


def _validation_rules(
    provider: Column, amount: Column, date: Column
) -> dict[str, Column]:
    """Return the conditions a valid contract must meet, keyed by the error flag set on failure."""
    return {
        "bad_provider": provider.isNotNull(),
        "bad_amount": (amount > 0) & (amount < float("inf")),
        "bad_date": date.isNotNull(),
    }


def is_valid() -> Column:
    """Return a predicate matching typed rows with a provider, a date and a finite, positive amount."""
    return reduce(
        and_, _validation_rules(F.col(PROVIDER), F.col(AMOUNT), F.col(DATE)).values()
    )


def fill_missing_values(typed: DataFrame) -> DataFrame:
    """Fill null lot and customer ids with ``UNKNOWN_ID``, and null or non-finite payments with 0."""
    require_columns(typed.columns)
    fields = {
        name: F.col(name).try_cast(data_type) for name, data_type in FIELD_TYPES.items()
    }
    fields[PAID] = F.when(is_finite(fields[PAID]), fields[PAID]).otherwise(0.0)
    for name in (LOT, CUSTOMER):
        fields[name] = F.coalesce(fields[name], F.lit(UNKNOWN_ID))
    return typed.withColumns(fields)


def clean_contracts(typed: DataFrame, pool_unknown_customers: bool = True) -> DataFrame:
    """Fill missing values and drop invalid rows from a typed DataFrame. This is idempotent.

    Contracts without a customer are kept under ``UNKNOWN_ID`` unless ``pool_unknown_customers`` is false.
    """
    valid_df = fill_missing_values(typed).filter(is_valid())
    return (
        valid_df
        if pool_unknown_customers
        else valid_df.filter(F.col(CUSTOMER) != UNKNOWN_ID)
    )


def parse_contracts(raw: DataFrame) -> DataFrame:
    """Parse the seven string fields into their types. All rows are kept; unparseable values become null."""
    require_columns(raw.columns)
    typed = raw
    for names in batched(FIELDS, _FIELDS_PER_STEP):
        typed = with_columns_no_pushdown(
            typed, {name: parse_field(name) for name in names}
        )
    return typed


def validate_contracts(raw: DataFrame) -> DataFrame:
    """Parse string fields, as read from CSV, and return the cleaned, valid rows."""
    return clean_contracts(parse_contracts(raw))


def rejected_contracts(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`validate_contracts` drops, with an error flag for each rule."""
    require_columns(raw.columns)
    rules = _validation_rules(
        parse_field(PROVIDER), parse_field(AMOUNT), parse_field(DATE)
    )
    error_flags = {
        name: ~F.coalesce(condition, F.lit(False)) for name, condition in rules.items()
    }
    return with_columns_no_pushdown(raw, error_flags).filter(
        reduce(or_, map(F.col, error_flags))
    )
