"""Broadcast and partitioning decisions based on DataFrame size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from bidsieve.schema import ROW_ID
from bidsieve.session import TINY_TABLE_BYTES

# This many enriched contract rows take about 100 MB, which a task can sort without spilling.
ROWS_PER_TASK = 500_000


def _estimate_size_bytes(frame: DataFrame) -> int:
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(frame: DataFrame):
    return frame.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``.

    ``TINY_TABLE_BYTES`` is used as the limit instead if it is larger.
    """
    threshold = _get_sql_conf(frame).autoBroadcastJoinThreshold()
    return _estimate_size_bytes(frame) <= max(
        threshold, TINY_TABLE_BYTES.of(frame.sparkSession)
    )


def spread(frame: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores for CPU-bound work if the input is too small for one file split per core.

    Larger inputs are returned unchanged, without a shuffle.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if (
        _estimate_size_bytes(frame)
        >= cores * _get_sql_conf(frame).filesMaxPartitionBytes()
    ):
        return frame
    return frame.repartition(cores, *(unique_key or [ROW_ID]))


def get_sort_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the partition count for sorting this many rows in memory, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(rows / (cores * ROWS_PER_TASK)))


def get_cpu_bound_partition_count(frame: DataFrame) -> int:
    """Return the partition count for a CPU-bound shuffle, which must not be coalesced by size."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return max(cores, _get_sql_conf(frame).numShufflePartitions())
