"""Parse CSV files of any size into records in a single pass, processing input splits in parallel.

The grammar is defined in :mod:`bidsieve.functions.csv_text`. Each split is parsed for both initial
quote states (see :mod:`bidsieve.sources.csv_splits`). One summary row per split then determines its
actual state and record offset. Only records at block boundaries are shuffled, to be reassembled
from their fragments.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidsieve.functions import csv_text
from bidsieve.operators.lookup import build_stored_lookup
from bidsieve.sources import csv_splits
from bidsieve.sources.scratch import materialize

# Serialize the split parser with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_splits)

FILE_ID = "file_id"
RECORD_NO = "record_no"


class CsvRecords(NamedTuple):
    """File metadata and parsed records for files with at least one line.

    ``records`` has ``file_id``, a zero-based ``record_no`` and ``cells``. ``files`` has ``file_id``,
    ``file_name``, ``digest`` (a content hash, comparable within one read), ``header``, ``widest`` (the
    maximum field count), ``last_record`` and ``unclosed`` (whether the file ends inside quotes).
    """

    files: DataFrame
    records: DataFrame


def read_records(spark: SparkSession, path: str, line_end: str = "\n") -> CsvRecords:
    """Read a file, folder or glob. ``line_end`` (LF or CR) controls splitting but not the results."""
    lines = spark.read.text(path, lineSep=line_end).selectExpr(
        f"xxhash64(_metadata.file_path) AS {FILE_ID}",
        "_metadata.file_block_start AS offset",
        "_metadata.file_path AS file_name",
        "_metadata.file_size",
        "binary(value) AS line",
    )
    raw_segments = lines.mapInArrow(
        partial(csv_splits.cut_into_pieces, line_end=line_end),
        from_arrow_schema(csv_splits.FRAGMENT_SCHEMA),
    )
    tokenized = raw_segments.withColumn("cells", csv_text.cells(F.col("record"))).drop(
        "record"
    )
    segments = materialize(tokenized.withColumn("width", F.array_size("cells")))
    summaries = segments.where("summary IS NOT NULL").select(
        FILE_ID, "offset", "summary.*"
    )
    splits = materialize(_resolve_split_states(summaries))

    split_states = splits.select(
        FILE_ID, "offset", "starts_inside", "before", "own", "unclosed_record"
    )
    numbered = (
        build_stored_lookup(split_states, [FILE_ID, "offset"], "own")(
            segments.drop("summary")
        )
        .withColumn(
            RECORD_NO, F.expr("before + IF(starts_inside, if_inside, if_outside) - 1")
        )
        .where(F.col(RECORD_NO).isNotNull())
    )
    complete_records = numbered.where("width IS NOT NULL").select(
        FILE_ID, RECORD_NO, "cells", "width"
    )
    records = _merge_fragments(numbered).unionByName(
        complete_records, allowMissingColumns=True
    )
    split_metadata = splits.select(
        FILE_ID, "offset", "file_name", "digest", "unclosed_record"
    )
    files = (
        split_metadata.unionByName(records.drop("cells"), allowMissingColumns=True)
        .groupBy(FILE_ID)
        .agg(
            F.get(
                F.collect_list(F.when(F.col("offset") == 0, F.col("file_name"))), 0
            ).alias("file_name"),
            F.get(F.collect_list("header"), 0).alias("header"),
            F.expr("array(bit_xor(digest[0]), bit_xor(digest[1])) AS digest"),
            F.max("unclosed_record").isNotNull().alias("unclosed"),
            F.max("width").alias("widest"),
            F.max(RECORD_NO).alias("last_record"),
        )
    )
    return CsvRecords(files, records.select(FILE_ID, RECORD_NO, "cells"))


def _resolve_split_states(splits: DataFrame) -> DataFrame:
    """Add each split's quote state (``starts_inside``), record count (``own``) and offset (``before``)."""
    running = Window.partitionBy(FILE_ID).orderBy("offset")
    whole_file = running.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A split preserves the incoming quote state, inverts it, or ends in a fixed state regardless of it.
    reset_state = F.expr(
        "IF(left_open[0] = left_open[1], int(left_open[0]) + flips, NULL)"
    )
    ends_inside = (
        F.last(reset_state, ignorenulls=True).over(running) + F.col("flips")
    ) % 2 == 1
    unclosed_record = F.when(
        F.last("ends_inside").over(whole_file), F.sum("own").over(whole_file) - 1
    )
    return (
        splits.withColumn(
            "flips", F.expr("count_if(left_open[0] AND NOT left_open[1])").over(running)
        )
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(running))
        .withColumn("own", F.expr("started[int(starts_inside)]"))
        .withColumns(
            {
                "before": F.sum("own").over(running) - F.col("own"),
                "unclosed_record": unclosed_record,
            }
        )
    )


def _merge_fragments(segments: DataFrame) -> DataFrame:
    """Reassemble records at block boundaries. An unterminated record keeps only its first fragment."""
    is_unclosed_tail = F.col("continues") & F.col(RECORD_NO).eqNullSafe(
        F.col("unclosed_record")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("offset", "block", "fragment"))
    )["fragment"]
    return (
        segments.where(F.col("fragment").isNotNull() & ~is_unclosed_tail)
        .groupBy(FILE_ID, RECORD_NO)
        .agg(F.array_join(sorted_fragments, "").alias("record"))
        .select(FILE_ID, RECORD_NO, csv_text.cells(F.col("record")).alias("cells"))
        .selectExpr(
            "*", "size(cells) AS width", f"IF({RECORD_NO} = 0, cells, NULL) AS header"
        )
    )
