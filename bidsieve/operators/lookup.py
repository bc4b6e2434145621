"""Many-to-one left joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.operators.sizing import fits_broadcast
from bidsieve.schema import ROW_ID
from bidsieve.session import HOT_KEY_ROWS
from bidsieve.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Caps the hot-key broadcast. Any key beyond the cap holds under 1/10,000 of the rows and falls back
# to the shuffle join, where adaptive query execution can still split it.
MAX_HOT_KEYS = 10_000


def build_lookup(table: DataFrame, keys: Sequence[str], count_col: str) -> Transform:
    """Evaluate ``table`` eagerly and return a transform that left-joins it to a DataFrame.

    ``table`` has one row per key, and ``count_col`` estimates how many input rows have that key.
    Unmatched rows, including those with null keys, get nulls. The join strategy depends on the table's size:

    * without keys, its single row is added as literals;
    * if its files are within the session's broadcast threshold, it is broadcast;
    * otherwise it uses a shuffle join, with a bounded broadcast join for any hot keys.
    """
    return build_stored_lookup(materialize(table) if keys else table, keys, count_col)


def build_stored_lookup(
    table: DataFrame, keys: Sequence[str], count_col: str
) -> Transform:
    """Like :func:`build_lookup`, for a table that is read directly from files."""
    keys = list(keys)
    if not keys:
        return _build_literal_lookup(table)
    if fits_broadcast(table):
        return lambda rows: rows.join(F.broadcast(table), keys, "left")
    hot_entries = table.filter(F.col(count_col) > HOT_KEY_ROWS.of(table.sparkSession))
    if not hot_entries.count():
        return lambda rows: _shuffle_join(rows, table, keys, F.lit(False))
    return _build_salted_lookup(
        table, hot_entries.orderBy(F.desc(count_col), *keys).limit(MAX_HOT_KEYS), keys
    )


def _build_literal_lookup(table: DataFrame) -> Transform:
    values = table.first() or [None] * len(table.columns)
    # Pass timestamps as strings, because a datetime literal would shift from Python's time zone to the session's.
    values = [
        value.isoformat() if isinstance(value, datetime) else value for value in values
    ]
    literals = {
        field.name: F.lit(value).cast(field.dataType)
        for field, value in zip(table.schema, values)
    }
    return lambda rows: rows.withColumns(literals)


def _shuffle_join(
    rows: DataFrame, table: DataFrame, keys: list[str], already_matched: Column
) -> DataFrame:
    """Shuffle join, salting ``already_matched`` and null-key rows so they spread evenly and match nothing.

    Those rows get an odd salt, and the table's salt is even. The salt is an expression on both sides
    because the optimizer would fold a constant out of the shuffle key.
    """
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    hash_cols = [ROW_ID] if ROW_ID in rows.columns else rows.columns
    salt = F.when(
        already_matched | has_null_key, F.hash(*hash_cols).bitwiseOR(1)
    ).otherwise(0)
    salted_table = table.withColumn("_salt", F.when(has_null_key, 2).otherwise(0))
    joined = rows.withColumn("_salt", salt).join(salted_table, [*keys, "_salt"], "left")
    return joined.drop("_salt")


def _build_salted_lookup(
    table: DataFrame, hot_entries: DataFrame, keys: list[str]
) -> Transform:
    value_cols = [name for name in table.columns if name not in keys]
    hot_table = hot_entries.select(*keys, F.struct(*value_cols).alias("_hot"))

    def apply_lookup(rows: DataFrame) -> DataFrame:
        broadcast_joined = rows.join(F.broadcast(hot_table), keys, "left")
        joined = _shuffle_join(broadcast_joined, table, keys, F.col("_hot").isNotNull())
        merged_cols = {
            name: F.coalesce(F.col("_hot")[name], F.col(name)) for name in value_cols
        }
        return joined.withColumns(merged_cols).drop("_hot")

    return apply_lookup
