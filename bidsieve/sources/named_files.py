"""Write any number of text files with custom file names, which Spark's writers do not support."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bidsieve.operators.sizing import get_cpu_bound_partition_count
from bidsieve.sources import folders


def write_named_files(chunks: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per relative path ``name``, concatenating its ``text`` in ``place`` order.

    Tasks stream the files through PyArrow, which must have access to the folder's file system. Each
    file is renamed into place only when complete, so a retried task cannot leave a partial file.
    """
    uri = folders.qualify_path(chunks.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/_attempt-{TaskContext.get().taskAttemptId()}"
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["text"].to_pylist())
        )
        for name, file_chunks in groupby(rows, itemgetter(0)):
            file_system.create_dir(f"{root}/{name}".rpartition("/")[0])
            with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as file:
                for _, text in file_chunks:
                    file.write(text.encode())
            file_system.move(temp_path, f"{root}/{name}")
        return iter(())

    ordered = chunks.repartition(
        get_cpu_bound_partition_count(chunks), "name"
    ).sortWithinPartitions("name", "place")
    ordered.select("name", "text").mapInArrow(write_partition, "name string").collect()
