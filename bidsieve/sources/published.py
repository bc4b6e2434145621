"""Publish results for downstream tools at a stable location: ``current`` under the output path.

A result is written to a staging folder and renamed into place once complete, so any reader of
``current`` sees exactly one result, and an interrupted run leaves the previous one intact::

    results/current/            the latest complete result
    results/_archive/<run>/     the result that this run replaced
    results/_drafts/<run>/      staged output of an in-progress or interrupted run

Nothing is deleted, and other files under the output path are not modified. ``current`` is missing only
between the two renames. Only one job at a time may write to a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bidsieve.sources import folders

_MARKER = "_PUBLISHED"


def get_current_folder(path: str) -> str:
    """Return the folder that holds the current result for an output path."""
    return f"{path.rstrip('/')}/current"


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Call ``write`` on a staging folder, promote it to ``current``, and return the published path."""
    current_path = get_current_folder(path)
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{path}/_drafts/{run_id}"
    archive_path = f"{path}/_archive/{run_id}"
    has_previous = folders.exists(spark, current_path)
    if has_previous and not folders.exists(spark, f"{current_path}/{_MARKER}"):
        raise FileExistsError(
            f"{current_path} is not an earlier result, so it will not be replaced"
        )
    write(staging_path)
    folders.create_marker(spark, f"{staging_path}/{_MARKER}")
    try:
        if has_previous:
            folders.rename(spark, current_path, archive_path)
        folders.rename(spark, staging_path, current_path)
    finally:
        if has_previous and not folders.exists(spark, current_path):
            folders.rename(spark, archive_path, current_path)
    return current_path


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Publish the DataFrame as Parquet and return a DataFrame that reads the published files."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(publish(spark, path, df.write.parquet))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest result written by :func:`publish_parquet`."""
    return spark.read.parquet(get_current_folder(path))
