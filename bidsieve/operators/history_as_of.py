"""Point-in-time features for the splitting rules, computed as of each contract's arrival.

A window frame cannot express this, because rows are bounded both by date and by arrival order. A non-hot
pair forms a single cell, which :mod:`bidsieve.operators.range_sums` processes. A hot pair's history is split
into periods as long as the rules' longest lookback, and each period forms a cell with its two neighbours. Large
cells are split into tiles, each holding a subset of the query rows (arrivals) and a subset of the data rows
(the contracts they aggregate).
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.config import SplittingRules
from bidsieve.functions.amounts import EPSILON, is_round_amount
from bidsieve.functions.dates import MICROS_PER_DAY, epoch_day, epoch_micros
from bidsieve.operators import range_sums
from bidsieve.operators.key_filter import detect_hot_keys
from bidsieve.operators.lookup import build_stored_lookup
from bidsieve.operators.numbering import get_top_n
from bidsieve.operators.range_sums import compute_range_sums_as_of
from bidsieve.operators.running_totals import ARRIVAL
from bidsieve.operators.sizing import (
    get_cpu_bound_partition_count,
    get_sort_partition_count,
)
from bidsieve.schema import AMOUNT, DATE, PAIR, ROW_ID
from bidsieve.session import HOT_KEY_ROWS
from bidsieve.sources.scratch import materialize

# Pickle range_sums by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(range_sums)

_CELL_KEYS = [*PAIR, "_period"]
_SUMS = ("rows", "round_rows", "offsets", "squares", "recent", "onward")


def pair_history_as_of(
    history: DataFrame, arrivals: DataFrame, rules: SplittingRules
) -> DataFrame:
    """Compute the pair history per arrival ``row_id``, over ``history`` and the arrivals up to and including it.

    The band metrics match those of :mod:`bidsieve.operators.pair_history`. The other two are only as
    precise as the rules need: ``days_since_last`` is 0 if the gap is short enough to be rapid and null
    otherwise, and ``onward_count`` may undercount once it exceeds the rules' threshold.
    """
    band_micros = rules.band_days * MICROS_PER_DAY
    gap_micros = ceil(rules.rapid_gap_days) * MICROS_PER_DAY

    def compute_partial_sums(group: pa.Table) -> pa.Table:
        # Sort a contract's query row before its data row, so that it is not counted as its own predecessor.
        sort_keys = (*_CELL_KEYS, "_tile", "_micros", ROW_ID, "_counts")
        group = group.sort_by([(name, "ascending") for name in sort_keys])
        is_tile_start = np.any(
            [
                pc.not_equal(group[key][1:], group[key][:-1])
                for key in (*_CELL_KEYS, "_tile")
            ],
            0,
        )
        tile = np.append(0, np.cumsum(is_tile_start))
        time, arrival, amount = (
            group[name].to_numpy() for name in ("_micros", ARRIVAL, AMOUNT)
        )
        query_idx = np.flatnonzero(group["_asks"])
        unique_times = np.unique(time)
        keys = tile * (len(unique_times) + 1) + np.searchsorted(unique_times, time)

        def lower_bound(start: np.ndarray) -> np.ndarray:
            return np.searchsorted(
                keys,
                tile[query_idx] * (len(unique_times) + 1)
                + np.searchsorted(unique_times, start),
            )

        band = (
            lower_bound(time[query_idx] - band_micros),
            lower_bound(time[query_idx] + band_micros + 1),
        )
        recent = (lower_bound(time[query_idx] - gap_micros + 1), query_idx)
        onward = (band[0], lower_bound(unique_times[-1] + 1))
        visible_from = np.where(group["_counts"], arrival, arrival.max() + 1)
        queries = np.tile(query_idx, 3)
        bounds = np.hstack([band, recent, onward])
        sums = compute_range_sums_as_of(
            visible_from,
            amount,
            group["_round"].to_numpy(),
            queries,
            arrival[queries],
            bounds,
        )
        band_sums, recent_sums, onward_sums = np.hsplit(sums, 3)
        columns = [
            group[ROW_ID].take(query_idx),
            amount[query_idx],
            *band_sums,
            recent_sums[0],
            onward_sums[0],
        ]
        return pa.table(columns, [ROW_ID, AMOUNT, *_SUMS])

    contracts = arrivals.unionByName(
        history.withColumn(ARRIVAL, F.lit(0)), allowMissingColumns=True
    ).select(
        ROW_ID,
        *PAIR,
        F.floor(
            epoch_day(F.col(DATE)) / (max(band_micros, gap_micros) // MICROS_PER_DAY)
        ).alias("_period"),
        ARRIVAL,
        AMOUNT,
        epoch_micros(F.col(DATE)).alias("_micros"),
        is_round_amount(rules.round_unit).alias("_round"),
    )
    schema = ", ".join(
        [f"{ROW_ID} long", *(f"{name} double" for name in (AMOUNT, *_SUMS))]
    )
    row_count, (hot_filter,) = detect_hot_keys(contracts, PAIR)
    non_hot_rows = hot_filter.others(contracts) if hot_filter else contracts
    partial_sums = (
        _assign_one_tile_per_pair(non_hot_rows, row_count)
        .groupBy("_group")
        .applyInArrow(compute_partial_sums, schema)
    )
    if hot_filter:
        hot_rows = materialize(hot_filter.matching(contracts))
        cell_stats = materialize(_compute_cell_stats(hot_rows, rules))
        tile_sums = (
            _assign_tiles(hot_rows, cell_stats)
            .groupBy("_group")
            .applyInArrow(compute_partial_sums, schema)
        )
        hot_arrivals = build_stored_lookup(cell_stats, _CELL_KEYS, "_visitors")(
            hot_rows.filter(F.col(ARRIVAL) > 0)
        )
        later_counts = hot_arrivals.selectExpr(
            ROW_ID, f"size(filter(_later, place -> place < {ARRIVAL})) AS onward"
        )
        partial_sums = partial_sums.union(tile_sums).unionByName(
            later_counts, allowMissingColumns=True
        )

    count, round_count, sum_offsets, sum_squares, recent_count, onward_count = map(
        F.sum, _SUMS
    )
    mean_offset = sum_offsets / count
    stddev = F.sqrt(
        F.greatest(sum_squares / count - mean_offset * mean_offset, F.lit(0.0))
    )
    return partial_sums.groupBy(ROW_ID).agg(
        count.cast("long").alias("band_count"),
        (stddev / (F.max(AMOUNT) + mean_offset + EPSILON)).alias("band_cv"),
        (round_count / count).alias("band_round_share"),
        F.when(recent_count > 0, 0).alias("days_since_last"),
        onward_count.cast("long").alias("onward_count"),
    )


def _assign_one_tile_per_pair(contracts: DataFrame, row_count: int) -> DataFrame:
    """Like :func:`_assign_tiles`, with a single tile per pair, for at most ``row_count`` contracts."""
    spark = contracts.sparkSession
    num_partitions = get_sort_partition_count(spark, row_count)
    num_groups = num_partitions * max(
        1, ceil(row_count / (num_partitions * HOT_KEY_ROWS.of(spark)))
    )
    grouped = contracts.withColumn("_group", F.pmod(F.hash(*PAIR), F.lit(num_groups)))
    replicated = grouped.repartitionById(num_partitions, "_group").withColumn(
        "_asks", F.explode(F.lit([False, True]))
    )
    tile_cols = {"_period": F.lit(0), "_tile": F.lit(0), "_counts": ~F.col("_asks")}
    return replicated.filter(f"NOT _asks OR {ARRIVAL} > 0").withColumns(tile_cols)


def _compute_cell_stats(contracts: DataFrame, rules: SplittingRules) -> DataFrame:
    """Compute cell statistics for each period that has arrivals.

    ``_visitors`` is the cell's row count, and ``_later`` holds the lowest arrival numbers among the
    contracts dated after the cell.
    """
    limit = max(int(rules.rapid_contracts), 1)
    period_stats = contracts.groupBy(*_CELL_KEYS).agg(
        F.count("*").alias("_rows"), F.max(ARRIVAL).alias("_last")
    )
    first_arrivals = get_top_n(
        contracts.select(*_CELL_KEYS, ARRIVAL), [ARRIVAL], limit, "_place", _CELL_KEYS
    )
    by_period = Window.partitionBy(*PAIR).orderBy(F.desc("_period"))
    later_period_arrivals = F.collect_list("_firsts").over(
        by_period.rangeBetween(Window.unboundedPreceding, -2)
    )
    return (
        period_stats.join(
            first_arrivals.groupBy(*_CELL_KEYS).agg(
                F.collect_list(ARRIVAL).alias("_firsts")
            ),
            _CELL_KEYS,
        )
        .withColumn("_visitors", F.sum("_rows").over(by_period.rangeBetween(-1, 1)))
        .withColumn(
            "_later", F.slice(F.sort_array(F.flatten(later_period_arrivals)), 1, limit)
        )
        .filter("_last > 0")
        .select(*_CELL_KEYS, "_visitors", "_later")
    )


def _assign_tiles(contracts: DataFrame, cell_stats: DataFrame) -> DataFrame:
    """Replicate each contract to its tiles and hash the tiles into groups.

    Each copy is either a data row (``_counts``) or a query row (``_asks``) in its ``_tile``.
    """
    rows_per_tile = HOT_KEY_ROWS.of(contracts.sparkSession)
    grid_size = F.ceil(F.col("_visitors") / rows_per_tile)
    (replicated_count,) = cell_stats.agg(F.sum(F.col("_visitors") * grid_size)).first()
    num_groups = max(
        get_cpu_bound_partition_count(contracts),
        ceil((replicated_count or 0) / rows_per_tile),
    )

    exploded = contracts.withColumn("_step", F.explode(F.lit([-1, 0, 1])))
    exploded = exploded.withColumn("_period", F.expr("_period + _step"))
    cell_rows = build_stored_lookup(cell_stats.drop("_later"), _CELL_KEYS, "_visitors")(
        exploded
    ).filter("_visitors IS NOT NULL")
    # A cell is a square grid of tiles. Data is replicated along one grid row, and queries down one grid column.
    bucket = F.pmod(F.xxhash64(ROW_ID), grid_size)
    copy_idx = F.col("_copy")
    is_query = (F.col("_step") == 0) & (F.col(ARRIVAL) > 0)
    tile_cols = {
        "_tile": F.when(copy_idx < grid_size, bucket * grid_size + copy_idx).otherwise(
            (copy_idx - grid_size) * grid_size + bucket
        ),
        "_counts": copy_idx < grid_size,
        "_asks": copy_idx >= grid_size,
    }
    last_copy_idx = F.when(is_query, 2 * grid_size).otherwise(grid_size) - 1
    replicated = cell_rows.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), last_copy_idx))
    )
    tiled = replicated.withColumns(tile_cols).drop("_step", "_visitors", "_copy")
    grouped = tiled.withColumn(
        "_group", F.pmod(F.hash(*_CELL_KEYS, "_tile"), F.lit(num_groups))
    )
    return grouped.repartitionById(get_cpu_bound_partition_count(contracts), "_group")
