"""Helpers for code that runs on Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Texts are processed in slices of about this size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 << 20


class WorkerCachedValue:
    """A value that each Python worker builds once from broadcast data and caches across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., Any], *data: Any
    ) -> None:
        self._build = build
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return the cached value, building it on first use. Call this inside a task."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]

    def release(self) -> None:
        """Destroy the broadcast. Call this only when no DataFrame that uses it will be recomputed."""
        self._shared.destroy()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` exceeds ``SLICE_BYTES`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their offsets; string i spans ``offsets[i]:offsets[i + 1]``."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array of the slices of ``data`` between consecutive offsets."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )
