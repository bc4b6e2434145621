"""Intermediate tables, materialized as Parquet under the shared ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
planner accurate size statistics for choosing join strategies. Tables are stored in a per-run folder
that is deleted when Python exits, or earlier at the end of a :func:`scratch_scope`. Long-running
jobs use :func:`working_tables` to delete tables they no longer need.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from bidsieve.sources.folders import allocate_temp_path, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Compression codec for internal tables. IDs and amounts compress much better than with Snappy.
CODEC = "zstd"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_table_cleanups: ContextVar[dict[str, Callable[[], None]] | None] = ContextVar(
    "tables_made", default=None
)
_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_at_exit = ExitStack()


@atexit.register
def _remove_run_folders() -> None:
    # If the JVM has already shut down, cleanup is left to the checkpoint folder's retention policy.
    with suppress(Py4JError, ConnectionError):
        _at_exit.close()


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def _get_or_create_run_folder(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    with _run_folders_lock:
        if root not in _run_folders:
            _run_folders[root] = _at_exit.enter_context(temporary_folder(spark, root))
        return _run_folders[root]


def _allocate_scratch_path(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    return allocate_temp_path(
        spark, _scope_folder.get() or _get_or_create_run_folder(spark)
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the current scratch folder."""
    return _allocate_scratch_path(spark)[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    DataFrames built inside the block must not be used after it, so write the results first.
    """
    with temporary_folder(spark, get_shared_root(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that deletes tables created in the block, except those the given DataFrames read."""
    cleanups: dict[str, Callable[[], None]] = {}

    def keep_only(*dfs: DataFrame) -> None:
        referenced = {file.split("/")[-2] for df in dfs for file in df.inputFiles()}
        for path in [
            path for path in cleanups if path.split("/")[-1] not in referenced
        ]:
            cleanup = cleanups.pop(path)
            cleanup()

    outer_cleanups = _table_cleanups.get()
    token = _table_cleanups.set(cleanups)
    try:
        yield keep_only
    finally:
        _table_cleanups.reset(token)
        if outer_cleanups is not None:
            outer_cleanups.update(cleanups)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path, cleanup = _allocate_scratch_path(spark)
    writer = df.write.option("compression", CODEC)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    if (cleanups := _table_cleanups.get()) is not None:
        cleanups[path] = cleanup
    return spark.read.schema(df.schema).parquet(path)
