"""Prevent Spark from re-evaluating an expensive expression each time it is referenced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown inlines a projection's expressions into the filter. For cell parsing or rule
    evaluation, this duplicates work and makes the generated method too large for the JVM to compile.
    The single-row generator used here acts as a pushdown barrier. The new columns come last.
    """
    passthrough_columns = (f"`{name}`" for name in df.columns if name not in columns)
    return df.withColumns(columns).select(
        *passthrough_columns, F.inline(F.array(F.struct(*columns)))
    )
