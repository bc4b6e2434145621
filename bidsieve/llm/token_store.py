"""Store token ids as Parquet list columns that support selective reads.

A store is a directory with two tables:

``tokens``
    One row per document, sorted by ``doc_id`` within and across files: ``doc_id``, ``part`` (file
    index), ``part_start`` and ``part_end`` (token offsets within that file) and ``token_ids``. Token
    ids are dictionary-encoded, the ascending columns are delta-encoded, and every page is indexed.
``parts``
    One row per file, with the total token count of all preceding files. It is written last, so its
    presence marks the store as complete.

Filters on ``doc_id`` or token offsets use Parquet statistics to skip row groups and pages, and
column pruning avoids reading ``token_ids`` in queries that do not need it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsieve.llm.repeats import select_texts_with_duplicate_index
from bidsieve.llm.tokenizer import broadcast_tokenizer
from bidsieve.llm.workers import slice_text_batches
from bidsieve.operators.lookup import build_stored_lookup
from bidsieve.operators.sizing import get_cpu_bound_partition_count

_TOKENS_SCHEMA = (
    "doc_id long, part int, part_start long, part_end long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, documents long, tokens long, tokens_before long"
_PARTS_PER_BLOCK = 4096


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Smaller row groups and pages improve data skipping but compress less."""

    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 1024
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int]:
        """Return the Parquet writer options. The v2 writer delta-encodes non-dictionary integer columns."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": "true",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store at ``path``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` per document."""
        return self._placed(self._tokens())

    def metadata(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``n_tokens`` without reading the token pages."""
        return self.documents().drop("token_ids")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the documents overlapping the global token range ``[start, end)``, trimmed to that range."""
        part_offset = F.col("tokens_before")
        matching_parts = self._parts().filter(
            (part_offset < end) & (part_offset + F.col("tokens") > start)
        )
        part_info = F.struct("part", "tokens_before")
        first, last = matching_parts.agg(F.min(part_info), F.max(part_info)).first()
        if first is None or start >= end:
            return self.documents().limit(0)
        part = F.col("part")
        overlaps_range = (
            part.between(first.part, last.part)
            & ((part > first.part) | (F.col("part_end") > start - first.tokens_before))
            & ((part < last.part) | (F.col("part_start") < end - last.tokens_before))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return self._placed(self._tokens().filter(overlaps_range)).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.path}/parts")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        return build_stored_lookup(self._parts(), ["part"], "documents")(
            tokens
        ).selectExpr(
            "doc_id",
            "tokens_before + part_start AS start",
            "part_end - part_start AS n_tokens",
            "token_ids",
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Encode each full text with a ``.json`` tokenizer, append ``end_id``, and write a new store.

    Texts are range-partitioned and sorted before encoding, so token ids are never shuffled. One file
    is written per shuffle partition. The write fails if a store already exists at ``path``.

    A null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort first. Rows with a
    duplicate ``doc_id`` are all kept, ordered by the CRC-32 of their text, and may span several
    files. Empty input produces an empty store. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_text_batches(batches):
            ids, offsets = tokenizer.get().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "part_start": token_offset + offsets[:-1],
                    "part_end": token_offset + offsets[1:],
                    "token_ids": pa.ListArray.from_arrays(
                        offsets, ids.astype(np.int32)
                    ),
                }
            )
            token_offset += len(ids)

    sort_keys = ("doc_id", "checksum", "repeat")
    texts = select_texts_with_duplicate_index(docs).withColumn(
        "checksum", F.crc32(F.col("text").cast("binary"))
    )
    sorted_df = texts.repartitionByRange(
        get_cpu_bound_partition_count(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys, "text")
    encoded_df = sorted_df.mapInArrow(encode_partition, _TOKENS_SCHEMA)
    encoded_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
    store = TokenStore(docs.sparkSession, path)
    _compute_part_offsets(store._tokens()).write.parquet(f"{path}/parts")
    return store


def _compute_part_offsets(tokens: DataFrame) -> DataFrame:
    """Compute each file's token offset with a two-level prefix sum, within and then across blocks of files."""
    parts = tokens.groupBy("part").agg(
        F.count("*").alias("documents"), F.max("part_end").alias("tokens")
    )
    parts = parts.withColumn("block", F.floor(F.col("part") / _PARTS_PER_BLOCK))
    blocks = parts.groupBy("block").agg(F.sum("tokens").alias("tokens"))
    block_offset = F.sum("tokens").over(Window.orderBy("block")) - F.col("tokens")
    offset_in_block = F.sum("tokens").over(
        Window.partitionBy("block").orderBy("part")
    ) - F.col("tokens")
    return parts.join(
        blocks.select("block", block_offset.alias("base")), "block"
    ).select(
        "part",
        "documents",
        "tokens",
        (F.col("base") + offset_in_block).alias("tokens_before"),
    )
