"""Spark session setup, tuning thresholds and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TuningThreshold:
    """A Spark config threshold that selects an execution plan without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = TuningThreshold("spark.bidsieve.hotKeyRows", 50_000)

# Bands are computed from daily aggregates for pairs above this contract count, or below it if bands are dense.
DENSE_PAIR_ROWS = TuningThreshold("spark.bidsieve.densePairRows", 5_000)

# Tables up to this size in bytes are broadcast even when automatic broadcast joins are disabled.
TINY_TABLE_BYTES = TuningThreshold("spark.bidsieve.tinyTableBytes", 32_768)


def session_builder(app_name: str = "bidsieve") -> SparkSession.Builder:
    """Return a session builder with recommended settings. The library also runs on any other session.

    The master, memory and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps that submit Spark jobs concurrently, and return their results in order.

    Overlapping one step's short final stages with another's scans avoids idling the cluster.
    Each step inherits the caller's job group, tags and scratch directory.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
