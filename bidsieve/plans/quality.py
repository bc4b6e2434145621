"""Data quality reports: input profiling, validation counts and duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.functions.amounts import total
from bidsieve.functions.parsing import is_missing, parse_field
from bidsieve.operators.cleaning import fill_missing_values, is_valid
from bidsieve.schema import (
    AMOUNT,
    CUSTOMER,
    DATE,
    FIELDS,
    LOT,
    PROVIDER,
    ROW_ID,
    UNKNOWN_ID,
    require_columns,
)


def field_quality(raw_df: DataFrame) -> DataFrame:
    """Count the missing, unparseable and parseable values in each field of a raw table, in one scan."""
    require_columns(raw_df.columns)

    def profile_field(name: str) -> Column:
        missing_count = F.count_if(is_missing(F.col(name)))
        parsed_count = F.count(parse_field(name))
        return F.struct(
            F.lit(name).alias("field_name"),
            missing_count.alias("missing_cells"),
            (F.count("*") - missing_count - parsed_count).alias("junk_cells"),
            parsed_count.alias("readable_cells"),
        )

    return raw_df.agg(F.array(*map(profile_field, FIELDS)).alias("fields")).select(
        F.inline("fields")
    )


def dataset_extent(typed_df: DataFrame) -> DataFrame:
    """Return one row with the total and valid row counts, and the valid rows' date range and party counts."""
    valid = is_valid()
    return fill_missing_values(typed_df).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(valid).alias("valid_contracts"),
        F.min(F.when(valid, F.col(DATE))).alias("first_date"),
        F.max(F.when(valid, F.col(DATE))).alias("last_date"),
        F.count_distinct(F.when(valid, F.col(CUSTOMER))).alias("customers"),
        F.count_distinct(F.when(valid, F.col(PROVIDER))).alias("providers"),
    )


def deduplicate_contracts(contracts: DataFrame) -> DataFrame:
    """Deduplicate valid rows on all seven fields, keeping the lowest ``row_id`` and counting ``copies``."""
    return contracts.groupBy(*FIELDS).agg(
        F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("copies")
    )


def find_duplicate_lots(contracts: DataFrame) -> DataFrame:
    """Return the known lots that occur more than once, with the value added by exact duplicates."""
    deduplicated = deduplicate_contracts(contracts.filter(F.col(LOT) != UNKNOWN_ID))
    copies, amount = F.col("copies"), F.col(AMOUNT)
    lots = deduplicated.groupBy(LOT).agg(
        F.sum(copies).alias("contracts"),
        F.count_distinct(PROVIDER).alias("providers"),
        F.count("*").alias("versions"),
        total(amount * copies).alias("total_value"),
        total(amount * (copies - 1)).alias("repeated_value"),
    )
    return lots.filter("contracts > 1")
