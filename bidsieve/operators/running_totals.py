"""Skew-tolerant running totals per key, in arrival order.

A regular key is aggregated in a single window partition. A hot key's rows are split into blocks of
bounded size. Each block's starting totals come from per-block aggregates, so a window never spans
more than one block's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.functions.amounts import total
from bidsieve.operators.key_filter import detect_hot_keys
from bidsieve.operators.lookup import Transform
from bidsieve.session import HOT_KEY_ROWS

# A row's sequence number in arrival order, starting at 1 with no gaps.
ARRIVAL = "arrival"


class RunningMeasure(NamedTuple):
    """A per-row expression and the aggregate function (sum, min or max) that accumulates it."""

    step: Column
    combine: Callable[[Column], Column] = F.sum


def running_totals(
    arrivals: DataFrame,
    initial_totals: DataFrame,
    keys: Sequence[str],
    measures: dict[str, RunningMeasure],
) -> Transform:
    """Build a transform that adds each measure's running value, including the current row, to ``arrivals``.

    ``initial_totals`` holds each key's values before the first arrival, in columns named after the measures.
    """
    step_columns = {name: measure.step for name, measure in measures.items()}
    block_id = F.floor(F.col(ARRIVAL) / HOT_KEY_ROWS.of(arrivals.sparkSession))
    columns = [*keys, "_block", *measures]
    seed_rows = initial_totals.withColumn("_block", F.lit(-1)).select(*columns)
    contributions = (
        arrivals.withColumns(step_columns | {"_block": block_id})
        .select(*columns)
        .union(seed_rows)
    )

    def build_block_aggregate(name: str) -> Column:
        is_amount_sum = (
            measures[name].combine is F.sum
            and dict(contributions.dtypes)[name] == "double"
        )
        return (total if is_amount_sum else measures[name].combine)(F.col(name)).alias(
            name
        )

    def build_window_aggregates(window: Window) -> dict[str, Column]:
        return {
            name: measure.combine(F.col(name)).over(window)
            for name, measure in measures.items()
        }

    (hot_keys,) = detect_hot_keys(arrivals, keys).hot
    if hot_keys:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        blocks = (
            hot_keys.matching(contributions)
            .groupBy(*keys, "_block")
            .agg(*map(build_block_aggregate, measures))
        )
        seed_rows = hot_keys.others(seed_rows).union(
            blocks.withColumns(build_window_aggregates(preceding_window)).filter(
                "_block >= 0"
            )
        )
    running_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first(ARRIVAL)
    )

    def with_running_totals(df: DataFrame) -> DataFrame:
        flagged = (
            hot_keys.marked(df, "_hot")
            if hot_keys
            else df.withColumn("_hot", F.lit(False))
        )
        steps = flagged.withColumns(
            step_columns | {"_block": F.when(F.col("_hot"), block_id).otherwise(-1)}
        )
        seeded = steps.drop("_hot").unionByName(seed_rows, allowMissingColumns=True)
        return (
            seeded.withColumns(build_window_aggregates(running_window))
            .filter(F.col(ARRIVAL).isNotNull())
            .drop("_block")
        )

    return with_running_totals
