"""Global ranks, row numbers and prefix sums without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidsieve.operators.lookup import build_stored_lookup
from bidsieve.session import create_local_dataframe
from bidsieve.sources.scratch import materialize

_READ_ORDER = "_read_order"


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Range-partition and sort the rows, and add each partition's offsets.

    ``_before`` is the total weight of all earlier partitions, and ``_first`` is the partition's lowest
    read order. Only one row per shuffle partition is collected. The rows are materialized first, so
    that recomputation cannot invalidate those totals.
    """
    partitioned = df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    materialized = materialize(
        partitioned.withColumn(_READ_ORDER, F.monotonically_increasing_id())
    )
    partition_stats = materialized.groupBy("_range").agg(
        F.count("*").alias("_rows"),
        F.min(_READ_ORDER).alias("_first"),
        F.zeroifnull(F.sum(weight)).alias("_before"),
    )
    stats_rows = sorted(partition_stats.collect())
    totals = accumulate((row[-1] for row in stats_rows), initial=0)
    offsets = create_local_dataframe(
        df.sparkSession,
        [(*row[:-1], n) for row, n in zip(stats_rows, totals)],
        partition_stats.schema,
    )
    return build_stored_lookup(offsets, ["_range"], "_rows")(materialized)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties."""
    row_number = F.col("_before") + F.col(_READ_ORDER) - F.col("_first") + 1
    return _range_partition_with_offsets(df, order_by, F.lit(1)).select(
        *df.columns, row_number.alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], count_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``count_col`` over all preceding rows. ``order_by`` must have no ties."""
    preceding = (
        Window.partitionBy("_range")
        .orderBy(_READ_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.col("_before") + F.zeroifnull(F.sum(count_col).over(preceding))
    return _range_partition_with_offsets(df, order_by, F.col(count_col)).select(
        *df.columns, total.alias(output_col)
    )


def with_shared_rank(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank all rows by ``count_col`` in descending order. Ties share a rank and leave a gap.

    Only the distinct counts are ranked. Counts that sum to n have at most about sqrt(2n) distinct
    values, so they are safe to collect to the driver.
    """
    materialized = materialize(df)
    histogram = materialized.groupBy(count_col).agg(F.count("*").alias("_rows"))
    histogram_rows = sorted(histogram.collect(), reverse=True)
    ranks = accumulate((row["_rows"] for row in histogram_rows), initial=1)
    ranked = [(*row, rank) for row, rank in zip(histogram_rows, ranks)]
    schema = StructType([*histogram.schema]).add(output_col, "long")
    join_rank = build_stored_lookup(
        create_local_dataframe(df.sparkSession, ranked, schema), [count_col], "_rows"
    )
    return join_rank(materialized).select(*df.columns, output_col)


def get_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, overall or per group, with a 1-based rank as the first column.

    In both cases each task emits only its local top rows, so a large group is never sorted in full.
    """
    if partition_by:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return df.select(rank.alias(rank_col), "*").filter(F.col(rank_col) <= n)
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias(rank_col), "*"
    )
