"""Versioned Parquet tables maintained by batch and streaming jobs. Every write is atomic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsieve.sources import folders
from bidsieve.sources.scratch import CODEC
from bidsieve.sources.versions import DELTA, FULL, Version, VersionedFolder

NUM_BUCKETS = 16

# An append table compacts its latest versions once this many are of similar size.
COMPACTION_FAN_IN = 8


class Table(VersionedFolder):
    """A table that is overwritten in full.

    If ``bucketed_by`` is set, each version has one folder per hash bucket of those columns, so a
    lookup scans only the matching buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucketed_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.bucketed_by = list(bucketed_by)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot isolated from later writes, optionally pruned to the buckets of ``near``."""
        return self._scan(self.current_paths(), self._folders(near))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> str:
        """Overwrite the table with ``rows`` and return the new version's folder."""
        return self.publish(partial(self._write, rows), FULL, batch_id)

    def compact(self) -> None:
        """Compact the table into a single version, preserving its rows and last batch ID."""
        self.replace(self.read(), self.last_batch())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucketed_by), F.lit(NUM_BUCKETS))

    def _write(self, rows: DataFrame, path: str) -> None:
        if not self.bucketed_by:
            rows.write.option("compression", CODEC).parquet(path)
            return
        # An empty file provides the schema even when a read matches no buckets.
        rows.limit(0).write.parquet(f"{path}/columns")
        bucketed = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        bucketed.write.option("compression", CODEC).partitionBy("bucket").parquet(
            f"{path}/rows"
        )

    def _folders(self, near: DataFrame | None) -> str:
        """Return the glob suffix that selects a version's bucket folders for the rows in ``near``."""
        if near is None or not self.bucketed_by:
            return ""
        buckets = near.select(self._bucket()).distinct().collect()
        return (
            "/{"
            + ",".join(["columns", *(f"rows/bucket={bucket}" for (bucket,) in buckets)])
            + "}"
        )

    def _scan(self, versions: Sequence[str], pattern: str = "") -> DataFrame:
        return self.spark.read.parquet(
            *(version + pattern for version in versions), recursiveFileLookup=True
        )


class AppendTable(Table):
    """A table that grows by appending batches of rows.

    Size-tiered compaction merges similarly sized versions as they accumulate, so the version count
    and write amplification grow only logarithmically with the number of batches.
    """

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` to the table."""
        while to_compact := self._due_for_merging():
            write_compacted = partial(
                self._write, self._scan([version.path for version in to_compact])
            )
            self.publish(write_compacted, DELTA, self.last_batch(), to_compact[0].first)
        self.publish(partial(self._write, rows), DELTA, batch_id)

    def last_written(self) -> DataFrame:
        """Return only the rows from the latest write."""
        return self._scan(self.current_paths()[-1:])

    def _due_for_merging(self) -> list[Version]:
        latest = [version for version in self.current() if version.kind == DELTA][
            -COMPACTION_FAN_IN:
        ]
        write_counts = [version.number - version.first + 1 for version in latest]
        return (
            latest
            if len(latest) == COMPACTION_FAN_IN
            and write_counts[0] < 4 * write_counts[-1]
            else []
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A merge writes only the changed rows, which readers apply on top of the last full version. After
    ``max_deltas`` merges the table is rewritten in full to keep reads cheap. It may be bucketed by
    a subset of its key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_deltas: int = 16,
        bucketed_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, bucketed_by)
        self.key = list(key)
        self.max_deltas = max_deltas

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot isolated from later writes, optionally pruned to the buckets of ``near``."""
        (base_path, *delta_paths), pattern = self.current_paths(), self._folders(near)
        rows = self._scan([base_path], pattern)
        if not delta_paths:
            return rows
        changes = self._scan(delta_paths, pattern)
        latest_changes = changes
        if len(delta_paths) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_merge"))
            )
            latest_changes = changes.withColumn("_age", recency_rank).filter("_age = 1")
        return self._overlay(rows, changes, latest_changes)

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key."""
        if self.exists():
            self._commit(rows.withColumn("_kept", F.lit(True)), batch_id)
        else:
            self.replace(rows, batch_id)

    def restate(
        self,
        rows: DataFrame,
        select_subset: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        near: DataFrame | None = None,
    ) -> None:
        """Replace the subset of the table returned by ``select_subset`` with the recomputed ``rows``.

        Keys in the subset that are missing from ``rows`` are deleted. Unchanged rows are not rewritten.
        With ``near``, the subset is selected only from the buckets that :meth:`read` scans for it.
        """
        if not self.exists():
            self.replace(rows, batch_id)
            return
        payload = F.struct(*rows.drop(*self.key).columns)
        existing = select_subset(self.read(near)).select(
            *self.key, payload.alias("_before")
        )
        joined = rows.withColumn("_kept", F.lit(True)).join(existing, self.key, "full")
        changes = joined.filter(
            F.col("_kept").isNull() | ~payload.eqNullSafe(F.col("_before"))
        )
        self._commit(changes.drop("_before"), batch_id)

    def _commit(self, changes: DataFrame, batch_id: int | None) -> None:
        """Commit changed rows. Rows where ``_kept`` is not true are tombstones."""
        merge_number = len(self.current())
        if merge_number > self.max_deltas:
            self.replace(self._overlay(self.read(), changes, changes), batch_id)
        else:
            self.publish(
                partial(self._write, changes.withColumn("_merge", F.lit(merge_number))),
                DELTA,
                batch_id,
            )

    def _overlay(
        self, rows: DataFrame, changes: DataFrame, latest_changes: DataFrame
    ) -> DataFrame:
        unchanged = rows.join(changes.select(*self.key), self.key, "left_anti")
        return unchanged.select(*rows.columns).union(
            latest_changes.filter("_kept").select(*rows.columns)
        )


class PartitionedTable(VersionedFolder):
    """A table partitioned by an integer column, whose partitions are overwritten individually."""

    def __init__(
        self, spark: SparkSession, path: str, column: str, schema: str
    ) -> None:
        super().__init__(spark, path)
        self.column = column
        self.schema = schema

    def partitions(self) -> dict[int, str]:
        """Map each partition value to the version folder that holds its current rows."""
        prefix = f"{self.column}="
        return {
            int(name.removeprefix(prefix)): version.path
            for version in self.current()
            for name in folders.list_child_names(self.spark, version.path)
            if name.startswith(prefix)
        }

    def read(self) -> DataFrame:
        """Read the current snapshot. Filtering on the partition column enables partition pruning."""
        paths_by_version = defaultdict(list)
        for value, version in self.partitions().items():
            paths_by_version[version].append(f"{version}/{self.column}={value}")
        version_dfs = (
            self.spark.read.schema(self.schema)
            .option("basePath", version)
            .parquet(*paths)
            for version, paths in paths_by_version.items()
        )
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        return reduce(DataFrame.unionByName, version_dfs, empty_df)

    def replace_partitions(self, rows: DataFrame, values: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``values``."""

        def write(path: str) -> None:
            rows.write.partitionBy(self.column).parquet(path)
            for value in set(values):
                folders.create_marker(
                    self.spark, f"{path}/{self.column}={value}/_REPLACED"
                )

        self.publish(write, DELTA)
