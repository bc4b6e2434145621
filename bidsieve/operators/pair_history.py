"""Compute history features for each contract within its customer-provider pair.

Adds these columns, computed from the contracts of the same pair:

* ``prev_date`` and ``days_since_last``: based on the previous contract by date, then row id;
* ``onward_count``: the number of contracts from ``band_days`` before this one to the end of the data;
* ``band_count``, ``band_cv`` and ``band_round_share``: the number of contracts within ``band_days`` on
  either side, the population coefficient of variation of their amounts, and the share of round amounts.

Non-dense pairs use window frames and cost one shuffle. Counts are differences of running totals, but a
standard deviation would lose precision that way, so Spark recomputes it over each row's band. A pair
is dense if its row count times its band size makes that expensive, or if it is too large for one task.
Dense pairs are handled by :mod:`bidsieve.operators.dense_history`, which runs in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, SplittingRules
from bidsieve.functions.amounts import EPSILON, is_round_amount
from bidsieve.functions.dates import (
    MICROS_PER_DAY,
    estimate_active_days,
    epoch_micros,
    full_days_between,
)
from bidsieve.operators.dense_history import build_history_lookup, with_sequence_no
from bidsieve.operators.key_filter import KeyFilter
from bidsieve.operators.lookup import Transform, build_lookup
from bidsieve.schema import AMOUNT, DATE, PAIR, ROW_ID, Scope
from bidsieve.session import DENSE_PAIR_ROWS, run_concurrently
from bidsieve.sources.scratch import materialize

# Aggregating a band of this many rows costs about as much as processing a row via the daily aggregates.
_BREAK_EVEN_BAND = 200


class DenseRows(NamedTuple):
    """The key filter for the dense pairs, and a materialized table with at least all their contracts."""

    pairs: KeyFilter
    stored: DataFrame


def _is_dense(spark: SparkSession, rules: SplittingRules) -> Column:
    row_count = F.col("cp_contracts")
    threshold = DENSE_PAIR_ROWS.of(spark)
    estimated_band_size = row_count * F.least(
        2 * rules.band_days / F.col("cp_busy_days"), F.lit(1.0)
    )
    return (row_count > threshold) | (
        row_count * estimated_band_size > threshold * _BREAK_EVEN_BAND
    )


def get_dense_pair_row_threshold(spark: SparkSession) -> int:
    """Return the contract count at or below which a pair is never dense, regardless of dates."""
    threshold = max(DENSE_PAIR_ROWS.of(spark), 0)
    return min(threshold, isqrt(threshold * _BREAK_EVEN_BAND))


def materialize_dense_rows(
    contracts: DataFrame, pairs: DataFrame, rules: SplittingRules, scope: Scope
) -> DenseRows | None:
    """Materialize the contracts of dense pairs, or return ``None`` if the materialized ``pairs`` have none."""
    dense_pairs = pairs.filter(_is_dense(contracts.sparkSession, rules))
    if not dense_pairs.count():
        return None
    dense_filter = KeyFilter(dense_pairs, [*scope, *PAIR])
    return DenseRows(dense_filter, materialize(dense_filter.matching(contracts)))


def with_pair_history(
    contracts: DataFrame,
    rules: SplittingRules = DEFAULTS.splitting,
    scope: Scope = (),
    *,
    numbered: bool = False,
) -> DataFrame:
    """Add the history columns to every contract and, if ``numbered``, a 1-based ``sequence_no``."""
    counts = contracts.groupBy(*scope, *PAIR).agg(
        F.count("*").alias("cp_contracts"),
        estimate_active_days(F.col(DATE)).alias("cp_busy_days"),
    )
    pairs = materialize(counts.filter(_is_dense(contracts.sparkSession, rules)))
    dense = materialize_dense_rows(contracts, pairs, rules, scope)
    return build_pair_history(contracts, pairs, dense, rules, scope, numbered=numbered)


def build_pair_history(
    contracts: DataFrame,
    pairs: DataFrame,
    dense: DenseRows | None,
    rules: SplittingRules,
    scope: Scope,
    *,
    numbered: bool = False,
    describe: Transform | None = None,
) -> DataFrame:
    """Like :func:`with_pair_history`, given already materialized ``pairs`` and ``dense`` rows.

    The pair-level columns produced by ``describe`` are also joined to the contracts, without
    shuffling the contracts again.
    """
    keys = [*scope, *PAIR]

    def compute_windowed_history(df: DataFrame) -> DataFrame:
        history = compute_history_with_windows(df, keys, rules)
        if not numbered:
            history = history.drop("sequence_no")
        return history.join(describe(pairs), keys, "left") if describe else history

    def compute_dense_history(df: DataFrame, dense_pairs: DataFrame) -> DataFrame:
        builders = [lambda: build_history_lookup(df, keys, rules)]
        if describe:
            builders.append(
                lambda: build_lookup(describe(dense_pairs), keys, "cp_contracts")
            )
        lookups = run_concurrently(df.sparkSession, *builders)
        return reduce(
            DataFrame.transform, lookups, with_sequence_no(df, keys) if numbered else df
        )

    if dense:
        dense_history = compute_dense_history(
            dense.pairs.matching(dense.stored), dense.pairs.matching(pairs)
        )
        enriched = compute_windowed_history(dense.pairs.others(contracts)).unionByName(
            dense_history
        )
    else:
        enriched = compute_windowed_history(contracts)
    return with_days_since_last(enriched)


def with_days_since_last(contracts: DataFrame) -> DataFrame:
    """Add ``days_since_last`` to contracts that already have ``prev_date``."""
    return contracts.withColumn(
        "days_since_last", full_days_between(F.col("prev_date"), F.col(DATE))
    )


def compute_history_with_windows(
    contracts: DataFrame,
    keys: list[str],
    rules: SplittingRules,
    totals_fn: Callable[[WindowSpec], dict[str, Column]] | None = None,
) -> DataFrame:
    """Compute the history and ``sequence_no`` of non-dense pairs, plus any pair totals from ``totals_fn``."""
    band_micros = rules.band_days * MICROS_PER_DAY
    by_time = Window.partitionBy(*keys).orderBy("_micros")
    band = by_time.rangeBetween(-band_micros, band_micros)
    before_band = by_time.rangeBetween(Window.unboundedPreceding, -band_micros - 1)
    pair_window = by_time.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    to_band_end = by_time.rangeBetween(Window.unboundedPreceding, band_micros)
    count = F.count("*")
    round_count = F.count_if(is_round_amount(rules.round_unit))

    def count_in_band(count_expr: Column) -> Column:
        return count_expr.over(to_band_end) - count_expr.over(before_band)

    metrics = {
        "onward_count": count.over(pair_window) - count.over(before_band),
        "band_count": count_in_band(count),
        "band_cv": F.stddev_pop(AMOUNT).over(band)
        / (F.avg(AMOUNT).over(band) + EPSILON),
        "band_round_share": count_in_band(round_count) / count_in_band(count),
        **(totals_fn(pair_window) if totals_fn else {}),
    }
    sequence_window = by_time.orderBy("_micros", ROW_ID)
    sequence_cols = {
        "sequence_no": F.row_number().over(sequence_window).cast("long"),
        "prev_date": F.lag(DATE).over(sequence_window),
    }
    return (
        contracts.withColumn("_micros", epoch_micros(F.col(DATE)))
        .withColumns(sequence_cols)
        .withColumns(metrics)
        .drop("_micros")
    )
