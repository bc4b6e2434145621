"""Per-group percentiles that scale to any group size and number of groups.

Spark's ``percentile`` collects all values of a group in one task. The exact operator here uses
histograms instead to find the two ranks on either side of each percentile's position:

1. A histogram with logarithmic buckets gives each bucket's row count, minimum and maximum, which
   locates the bucket containing each target rank. This resolves any rank at either end of its bucket
   or in a bucket of equal values, which covers nearly all ranks in small groups.
2. Only the values in unresolved target buckets are read again. If such a bucket is small enough,
   they are ranked directly. Otherwise they are first split into finer buckets.

This takes two scans for up to a few hundred million rows per group, and never more than four. A table
that is small enough to broadcast and within the row limit for a single bucket is ranked directly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.operators.key_filter import detect_hot_keys
from bidsieve.operators.lookup import build_stored_lookup
from bidsieve.operators.sizing import fits_broadcast
from bidsieve.session import HOT_KEY_ROWS
from bidsieve.sources.scratch import materialize

# Takes a DataFrame, value column, integer percents and grouping columns; returns ``p25`` etc. per group.
Percentiles = Callable[[DataFrame, str, Sequence[int], Sequence[str]], DataFrame]

# Bounds the sketch's rank error to 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000

# Buckets per unit of the natural logarithm. The finest bucket spans at most 2**21 distinct doubles.
_RESOLUTIONS = (2**6, 2**19, 2**32)


def exact_percentiles(
    rows: DataFrame, value: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with ``value_count`` and each ``p<percent>``, interpolated between ranks.

    Null values are ignored. The grouping columns must not contain nulls.
    """
    return compute_column_percentiles(rows, [value], percents, by).drop("column_name")


def small_group_percentiles(
    rows: DataFrame, value: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`exact_percentiles` when most groups are too small to benefit from a histogram.

    Small groups are ranked directly. Only hot keys, detected with one extra scan, use histograms.
    """
    (hot_keys,) = detect_hot_keys(rows, by).hot
    values = (
        (hot_keys.others(rows) if hot_keys else rows)
        .withColumnRenamed(value, "_value")
        .dropna(subset="_value")
    )
    ranked = _percentiles_from_sorted_arrays(values, list(by), percents)
    return (
        ranked.unionByName(
            exact_percentiles(hot_keys.matching(rows), value, percents, by)
        )
        if hot_keys
        else ranked
    )


def estimated_percentiles(
    rows: DataFrame, value: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`exact_percentiles` in a single scan using a bounded-size sketch."""
    fractions = [percent / 100 for percent in percents]
    sketch = F.percentile_approx(value, fractions, SKETCH_ACCURACY)
    return rows.groupBy(*by).agg(
        F.count(value).alias("value_count"),
        *(sketch[index].alias(f"p{percent}") for index, percent in enumerate(percents)),
    )


def compute_column_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact percentiles of several columns in shared scans, one row per group and ``column_name``."""
    if not all(
        isinstance(percent, int) and 0 <= percent <= 100 for percent in percents
    ):
        raise ValueError(f"Percents must be whole numbers from 0 to 100: {percents}")
    keys = [*by, "column_name"]
    values = rows.unpivot(list(by), list(columns), "column_name", "_value").dropna(
        subset="_value"
    )
    has_target_rank = _contains_percentile_rank_sql(
        percents, "_before", "_before + _size - 1"
    )
    has_interior_rank = _contains_percentile_rank_sql(
        percents, "_before + 1", "_before + _size - 2"
    )
    is_unresolved = f"_size > 2 AND _low < _high AND {has_interior_rank}"
    # Numeric values are much narrower than contract rows, so a task can handle many more of them.
    max_sort_rows = 10 * HOT_KEY_ROWS.of(rows.sparkSession)
    if fits_broadcast(rows) and rows.count() <= max_sort_rows:
        return _percentiles_from_sorted_arrays(values, keys, percents)

    resolved_dfs = []
    resolutions = iter(_RESOLUTIONS)
    resolution = next(resolutions)
    buckets = _build_histogram(
        _assign_buckets(values, resolution), keys
    ).withColumnRenamed("_all", "value_count")
    while resolution:
        buckets = materialize(
            buckets.filter(has_target_rank).withColumn("_open", F.expr(is_unresolved))
        )
        (max_bucket_size,) = buckets.filter("_open").agg(F.max("_size")).first()
        if not max_bucket_size:
            break
        resolved_dfs.append(buckets.filter("NOT _open"))
        candidates = _filter_to_buckets(
            buckets.filter("_open"), _assign_buckets(values, resolution), keys
        )
        if max_bucket_size <= max_sort_rows:
            resolution = None
            candidates = candidates.repartition(*keys, "_start")
        else:
            resolution = next(resolutions, None)
        buckets = _build_histogram(
            _assign_buckets(candidates, resolution), [*keys, "value_count", "_start"]
        )
        buckets = buckets.withColumn("_before", F.col("_start") + F.col("_before"))

    bucket_columns = [*keys, "value_count", "_before", "_low", "_high"]
    combined = reduce(
        DataFrame.union, (df.select(*bucket_columns) for df in [*resolved_dfs, buckets])
    )
    value_sql = (
        "max(CASE WHEN _before = {rank} THEN _low WHEN _before < {rank} THEN _high END)"
    )
    return combined.groupBy(*keys, "value_count").agg(
        *(_interpolate_percentile(percent, value_sql) for percent in percents)
    )


def _percentiles_from_sorted_arrays(
    values: DataFrame, keys: list[str], percents: Sequence[int]
) -> DataFrame:
    sorted_arrays = values.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.sort_array(F.collect_list("_value")).alias("_sorted"),
    )
    return sorted_arrays.select(
        *keys,
        "value_count",
        *(_interpolate_percentile(percent, "_sorted[{rank}]") for percent in percents),
    )


def _contains_percentile_rank_sql(
    percents: Sequence[int], first_rank: str, last_rank: str
) -> str:
    """Build a SQL predicate testing whether any rank in the range is less than 1 from a percentile's position.

    Positions use integer hundredths because, in floating point, 90 * 0.7 falls just below rank 63.
    """
    in_range = f"(value_count - 1) * percent BETWEEN ({first_rank}) * 100 - 99 AND ({last_rank}) * 100 + 99"
    return f"exists(array({', '.join(map(str, percents))}), percent -> {in_range})"


def _interpolate_percentile(percent: int, value_sql: str) -> Column:
    """Interpolate a percentile, given a SQL template for the group's value at ``{rank}``."""
    position = f"(value_count - 1) * {percent}"
    lower, upper = (
        value_sql.format(rank=f"({position} + {offset}) DIV 100") for offset in (0, 99)
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * ({position} % 100 / 100) AS p{percent}"
    )


def _assign_buckets(values: DataFrame, resolution: int | None) -> DataFrame:
    """Add ``_cell``, an order-preserving bucket ID. Without a resolution, the ID is the value itself."""
    # The logarithm of the smallest double is -744.4, so the magnitude is always positive.
    magnitude = f"(ln(abs(_value)) + 750) * {resolution}"
    bucket_sql = (
        f"IF(_value = 0, 0, rint(signum(_value) * {magnitude}))"
        if resolution
        else "_value"
    )
    return values.withColumn("_cell", F.expr(bucket_sql))


def _build_histogram(values: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the row count, min, max, preceding row count and group row count per group and bucket."""
    buckets = values.groupBy(*keys, "_cell").agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    running_window = Window.partitionBy(*keys).orderBy("_cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("_size")
    return buckets.withColumns(
        {
            "_before": row_count.over(running_window) - F.col("_size"),
            "_all": row_count.over(group_window),
        }
    )


def _filter_to_buckets(
    buckets: DataFrame, values: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter values to the given buckets and add each bucket's starting rank."""
    bucket_starts = buckets.selectExpr(
        *keys, "_cell", "value_count", "_size", "_before AS _start"
    )
    # Rows with equal values are identical, so a salted join needs the partition ID to distinguish them.
    candidates = values.withColumn("_task", F.spark_partition_id())
    return build_stored_lookup(bucket_starts, [*keys, "_cell"], "_size")(
        candidates
    ).filter("_start IS NOT NULL")
