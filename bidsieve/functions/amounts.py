"""Column expressions and aggregates for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from bidsieve.schema import AMOUNT, PAID

# Added to denominators to avoid division by zero.
EPSILON = 1e-6

DECILE_PERCENTS = tuple(range(0, 101, 10))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def total(amount: Column, window: WindowSpec | None = None) -> Column:
    """Return a numerically stable sum that does not depend on row order or partitioning.

    Integers sum exactly in doubles (up to 2**53), so they are summed separately from the fractional
    parts, whose rounding errors are then too small to affect the result. Shares are compared with
    thresholds and means feed the isolation forest, so floating-point drift could change a score.
    """
    integer_part = F.rint(amount)
    return _apply_window(F.sum(integer_part), window) + _apply_window(
        F.sum(amount - integer_part), window
    )


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum the amounts of rows matching the condition, or return 0 if none match."""
    return F.coalesce(total(F.when(condition, amount)), F.lit(0.0))


def mean(amount: Column, window: WindowSpec | None = None) -> Column:
    """Return the mean, with no rounding error when all amounts are equal."""
    minimum, maximum, count = (
        _apply_window(agg_fn(amount), window) for agg_fn in (F.min, F.max, F.count)
    )
    return F.when(minimum == maximum, minimum).otherwise(total(amount, window) / count)


def sample_stddev(amount: Column, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation: null for one row and exactly 0 for equal amounts."""
    minimum, maximum, count = (
        _apply_window(agg_fn(amount), window) for agg_fn in (F.min, F.max, F.count)
    )
    return F.when(minimum < maximum, _apply_window(F.stddev_samp(amount), window)).when(
        count > 1, 0.0
    )


def is_round_amount(unit: int) -> Column:
    """Check whether the contract amount is an exact multiple of ``unit``."""
    return F.col(AMOUNT) % unit == 0


def payment_ratio() -> Column:
    """Return the paid share of a contract. Refunds can make it negative and overpayments greater than 1."""
    return F.col(PAID) / (F.col(AMOUNT) + EPSILON)


def log_sum() -> Column:
    """Return the log-transformed contract amount, ``log(1 + amount)``."""
    return F.log1p(AMOUNT)


def inner_bin_edges(deciles: list[Column]) -> Column:
    """Return the bin edges between price categories, given the percentiles 0, 10, ..., 100.

    Duplicate edges are dropped. The result is null if all percentiles are equal, as there are no bins.
    """
    edges = F.array_distinct(F.array(*deciles))
    return F.when(F.size(edges) > 1, F.slice(edges, 2, F.size(edges) - 2))


def price_category(edges: Column) -> Column:
    """Return the amount's zero-based bin index, given :func:`inner_bin_edges`. Bins are right-inclusive."""
    amount = F.col(AMOUNT)
    category = F.when(edges.isNull(), None)
    for index in reversed(range(len(DECILE_PERCENTS) - 2)):
        category = category.when(F.get(edges, index) < amount, index + 1)
    return category.otherwise(0)
