"""The pair history of :mod:`bidsieve.operators.pair_history` for pairs too large for one task.

Each pair is partitioned by day. A contract's band consists of a partial day, a run of full days and
another partial day::

    day - 30        day - 29 ... day ... day + 29        day + 30
    |     [=====|===================x===================|=====]     |
         "start"                 "inner"                 "end"

Full days come from daily aggregates. The two partial days are running totals over that day's distinct
timestamps, and high-volume days are split further into time slices. The cost is linear in the number
of contracts. Amount sums are never subtracted, so a huge amount outside a band cannot cause precision
loss inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.config import SplittingRules
from bidsieve.functions.amounts import EPSILON, is_round_amount, mean
from bidsieve.functions.dates import MICROS_PER_DAY, epoch_day, epoch_micros
from bidsieve.operators.lookup import Transform, build_lookup, build_stored_lookup
from bidsieve.operators.numbering import with_row_number
from bidsieve.schema import AMOUNT, DATE, ROW_ID
from bidsieve.session import HOT_KEY_ROWS, run_concurrently
from bidsieve.sources.scratch import materialize

_TERMS = ("rows", "round_rows", "offsets", "squares")
_START_TERMS = [f"_start_{term}" for term in _TERMS]
_END_TERMS = [f"_end_{term}" for term in _TERMS]


def build_history_lookup(
    contracts: DataFrame, keys: list[str], rules: SplittingRules
) -> Transform:
    """Compute the history per distinct timestamp and return a transform that joins it to contracts."""
    timestamp_stats = contracts.groupBy(*keys, DATE).agg(
        _amount_summary(rules).alias("_summary"), F.min(ROW_ID).alias("_first_row")
    )
    materialized_stats, daily_stats = run_concurrently(
        contracts.sparkSession,
        lambda: materialize(timestamp_stats),
        lambda: materialize(_aggregate_daily(contracts, keys, rules)),
    )
    exploded = _explode_to_day_slices(materialized_stats, daily_stats, keys, rules)
    if daily_stats.filter("_slices > 1").count():
        exploded = exploded.unionByName(
            _summarize_other_slices(exploded, keys), allowMissingColumns=True
        )
    join_history = build_lookup(
        _compute_timestamp_history(exploded, keys), [*keys, DATE], "_rows"
    )

    is_first = F.col(ROW_ID) == F.col("_first_row")
    prev_date = F.when(is_first, F.col("prev_date")).otherwise(F.col(DATE))
    return (
        lambda df: join_history(df)
        .withColumn("prev_date", prev_date)
        .drop("_rows", "_first_row")
    )


def with_sequence_no(contracts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``sequence_no`` using a range-partitioned sort, which can split even a single hot timestamp."""
    numbered = with_row_number(contracts, [*keys, DATE, ROW_ID], "_place")
    pair_offsets = numbered.groupBy(*keys).agg(
        F.min("_place").alias("_start"), F.count("*").alias("_rows")
    )
    sequence_no = (F.col("_place") - F.col("_start") + 1).alias("sequence_no")
    return build_lookup(pair_offsets, keys, "_rows")(numbered).select(
        *contracts.columns, sequence_no
    )


def _amount_summary(rules: SplittingRules) -> Column:
    """Aggregate a group into its row count, round-amount count, mean and sum of squared deviations."""
    amount = F.col(AMOUNT)
    sum_squared_deviations = F.when(
        F.min(amount) < F.max(amount), F.var_pop(amount) * F.count("*")
    ).otherwise(0.0)
    return F.struct(
        F.count("*").alias("rows"),
        F.count_if(is_round_amount(rules.round_unit)).alias("round_rows"),
        mean(amount).alias("mean"),
        sum_squared_deviations.alias("scatter"),
    )


def _additive_terms(summary: Column) -> list[Column]:
    """Convert a summary to four additive terms, with amounts centered on ``_pivot``.

    The pivot is an amount inside the band, so the variance is numerically stable and is exactly 0
    when all amounts are equal.
    """
    count = summary["rows"]
    offset = summary["mean"] - F.col("_pivot")
    return [
        count,
        summary["round_rows"],
        count * offset,
        summary["scatter"] + count * offset * offset,
    ]


def _add_summary(sums: Column, summary: Column) -> Column:
    return F.struct(
        *(
            (sums[name] + term).alias(name)
            for name, term in zip(_TERMS, _additive_terms(summary))
        )
    )


def _aggregate_daily(
    contracts: DataFrame, keys: list[str], rules: SplittingRules
) -> DataFrame:
    """Compute the statistics for each pair and day that do not depend on the time of day."""
    daily_stats = contracts.groupBy(*keys, epoch_day(F.col(DATE)).alias("_day")).agg(
        _amount_summary(rules).alias("_summary"),
        F.min(AMOUNT).alias("_pivot"),
        F.max(DATE).alias("_latest"),
    )
    by_day = Window.partitionBy(*keys).orderBy("_day")
    band_days = rules.band_days

    def count_in_day_range(start: int, end: int) -> Column:
        return F.zeroifnull(
            F.sum("_summary.rows").over(by_day.rangeBetween(start, end))
        )

    total_count = count_in_day_range(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = daily_stats.select(
        *keys,
        "_day",
        "_pivot",
        F.collect_list("_summary")
        .over(by_day.rangeBetween(1 - band_days, band_days - 1))
        .alias("_inner"),
        (total_count - count_in_day_range(Window.unboundedPreceding, -band_days)).alias(
            "_rows_from_inner"
        ),
        sum(
            count_in_day_range(offset, offset) for offset in (-band_days, 0, band_days)
        ).alias("_visitors"),
        F.lag("_latest").over(by_day).alias("_before_day"),
    )
    zero_sums = F.expr(
        "named_struct('rows', 0L, 'round_rows', 0L, 'offsets', 0D, 'squares', 0D)"
    )
    num_slices = F.ceil(F.col("_visitors") / HOT_KEY_ROWS.of(contracts.sparkSession))
    return windowed.withColumns(
        {
            "_inner": F.aggregate("_inner", zero_sums, _add_summary),
            "_slices": num_slices,
        }
    )


def _explode_to_day_slices(
    timestamp_stats: DataFrame,
    daily_stats: DataFrame,
    keys: list[str],
    rules: SplittingRules,
) -> DataFrame:
    """Replicate each distinct timestamp to three days and assign each copy a slice by time of day.

    These are its own day (``_side`` 0), the day whose bands start on it (-1) and the day whose bands
    end on it (1). The first copy holds ``_own_date``; the other two hold the additive terms.
    """
    side, date = F.col("_side"), F.col(DATE)
    exploded = (
        timestamp_stats.withColumn(
            "_time", F.pmod(epoch_micros(date), F.lit(MICROS_PER_DAY))
        )
        .withColumn("_side", F.explode(F.lit([-1, 0, 1])))
        .withColumn("_day", epoch_day(date) - side * rules.band_days)
    )
    joined = build_stored_lookup(daily_stats, [*keys, "_day"], "_visitors")(
        exploded
    ).filter("_pivot IS NOT NULL")
    terms = _additive_terms(F.col("_summary"))
    return joined.withColumns(
        {
            "_slice": F.expr(f"_time * _slices DIV {MICROS_PER_DAY}"),
            "_rows": F.col("_summary.rows"),
            "_own_date": F.when(side == 0, date),
            **{
                name: F.when(side == -1, term).otherwise(0)
                for name, term in zip(_START_TERMS, terms)
            },
            **{
                name: F.when(side == 1, term).otherwise(0)
                for name, term in zip(_END_TERMS, terms)
            },
        }
    )


def _summarize_other_slices(exploded: DataFrame, keys: list[str]) -> DataFrame:
    """For each slice of a split day, return one row without ``_time`` that aggregates the other slices."""
    slice_totals = (
        exploded.filter("_slices > 1")
        .groupBy(*keys, "_day", "_slice")
        .agg(
            *(F.sum(name).alias(name) for name in _START_TERMS + _END_TERMS),
            F.max("_own_date").alias("_own_date"),
        )
    )
    preceding = Window.partitionBy(*keys, "_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_slices = preceding.orderBy("_slice")
    later_slices = preceding.orderBy(F.desc("_slice"))
    return slice_totals.withColumns(
        {
            **{name: F.sum(name).over(later_slices) for name in _START_TERMS},
            **{name: F.sum(name).over(earlier_slices) for name in _END_TERMS},
            "_own_date": F.max("_own_date").over(earlier_slices),
        }
    )


def _compute_timestamp_history(exploded: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the history columns for the first row of each pair and distinct timestamp."""
    slice_window = Window.partitionBy(*keys, "_day", "_slice")
    up_to_time = slice_window.orderBy(F.asc_nulls_first("_time"))
    from_time = slice_window.orderBy(F.desc_nulls_first("_time"))
    before_time = up_to_time.rangeBetween(Window.unboundedPreceding, -1)
    running_totals = exploded.withColumns(
        {
            **{name: F.sum(name).over(from_time) for name in _START_TERMS},
            **{name: F.sum(name).over(up_to_time) for name in _END_TERMS},
            "_before_time": F.max("_own_date").over(before_time),
        }
    ).filter("_side = 0")

    count, round_count, sum_offsets, sum_squares = (
        F.expr(f"_start_{term} + _inner.{term} + _end_{term}") for term in _TERMS
    )
    mean_offset = sum_offsets / count
    variance = F.greatest(sum_squares / count - mean_offset * mean_offset, F.lit(0.0))
    return running_totals.select(
        *keys,
        F.col("_own_date").alias(DATE),
        "_first_row",
        "_rows",
        F.coalesce("_before_time", "_before_day").alias("prev_date"),
        (F.col("_start_rows") + F.col("_rows_from_inner")).alias("onward_count"),
        count.alias("band_count"),
        (F.sqrt(variance) / (F.col("_pivot") + mean_offset + EPSILON)).alias("band_cv"),
        (round_count / count).alias("band_round_share"),
    )
