"""Versioned storage with atomic commits for tables managed by batch and streaming jobs.

Each write goes to a new numbered folder under the output path and is committed by adding an empty
marker file. Readers use the latest committed folders, so a rerun replaces earlier output
atomically, and an interrupted run leaves it untouched. Nothing is overwritten in place::

    scores/v000001-full/            superseded by v000003
    scores/v000002-full/            no commit marker: interrupted run, ignored
    scores/v000003-full/_COMMITTED  current

Each output supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bidsieve.sources import folders

# A FULL version is a complete snapshot. A DELTA applies on top of earlier versions, and may
# supersede the most recent ones, starting from a given version number.
FULL, DELTA = "full", "delta"

_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(
    rf"v(\d+)-({FULL}|{DELTA})(?:-from(\d+))?(?:-batch(\d+))?"
)


@dataclass(frozen=True)
class Version:
    """Metadata for one write: version number, first version it covers, kind, batch ID and path."""

    number: int
    first: int
    kind: str
    batch_id: int | None
    path: str


class VersionedFolder:
    """The version history of one output path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(
        self,
        write_fn: Callable[[str], None],
        kind: str = FULL,
        batch_id: int | None = None,
        from_version: int = 0,
    ) -> str:
        """Call ``write_fn`` with a new version folder, commit the version, and return its path."""
        number = max((version.number for version in self._started()), default=0) + 1
        suffix = (f"-from{from_version}" if from_version else "") + (
            "" if batch_id is None else f"-batch{batch_id}"
        )
        path = f"{self.path}/v{number:06d}-{kind}{suffix}"
        write_fn(path)
        folders.create_marker(self.spark, f"{path}/{_MARKER}")
        return path

    def current(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first. Empty before the first commit."""
        versions = []
        for version in self._committed():
            versions.insert(0, version)
            if version.kind == FULL:
                break
        return versions

    def current_paths(self) -> list[str]:
        """Return the paths of :meth:`current`, or raise ``FileNotFoundError`` if there are none."""
        paths = [version.path for version in self.current()]
        if not paths:
            raise FileNotFoundError(f"Nothing has been published under {self.path}")
        return paths

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self._committed(), None) is not None

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed micro-batch, if any."""
        batch_ids = (version.batch_id for version in self._committed())
        return next((batch_id for batch_id in batch_ids if batch_id is not None), None)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must be skipped on replay."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer use, for a retention job to expire."""
        current_numbers = {version.number for version in self.current()}
        older_versions = (
            version
            for version in self._started()
            if version.number < max(current_numbers, default=0)
        )
        return [
            version.path
            for version in older_versions
            if version.number not in current_numbers
        ]

    def _started(self) -> list[Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            folders.list_child_names(self.spark, self.path),
        )
        versions = [
            Version(
                int(number),
                int(first or number),
                kind,
                batch_id and int(batch_id),
                f"{self.path}/{match[0]}",
            )
            for match in filter(None, matches)
            for number, kind, first, batch_id in [match.groups()]
        ]
        return sorted(versions, key=lambda version: version.number)

    def _committed(self) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping those covered by a later version."""
        upper_bound = math.inf
        for version in reversed(self._started()):
            if version.number < upper_bound and folders.exists(
                self.spark, f"{version.path}/{_MARKER}"
            ):
                upper_bound = version.first
                yield version
