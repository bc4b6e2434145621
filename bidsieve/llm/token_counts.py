"""Exact token counts, with large documents tokenized in parallel as overlapping chunks.

A large text is split into chunks that overlap their neighbours, and each is encoded with offsets.
Tokens near a split point can be wrong, but two encodings of the same text must agree after a *stable
boundary*: a tokenizer split point that no token spans. Adjacent chunks are therefore resynchronised at
the first stable boundary at or after their split point, and each counts the tokens between its two sync
points. If a chunk's overlap ends before the next sync point, it is retried with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsieve.llm.corpus import select_id_and_text
from bidsieve.llm.tokenizer import (
    JsonTokenizer,
    SentencePieceTokenizer,
    broadcast_tokenizer,
)
from bidsieve.llm.workers import WorkerCachedValue, slice_text_batches
from bidsieve.operators.sizing import spread, get_cpu_bound_partition_count
from bidsieve.sources.scratch import materialize

OVERLAP_GROWTH_FACTOR = 8

_CHUNK_SCHEMA = "row long, cut long, text_start long, is_last boolean, text string"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, matching the tokenizer library's counts.

    The tokenizer is a tokenizers ``.json`` or a sentencepiece ``.model`` file. BOS, EOS and padding
    tokens are not counted. Chunk and overlap sizes never affect the counts. A span with no stable
    boundary is encoded in one piece, regardless of its length.

    Null and empty texts have 0 bytes and 0 tokens. Rows with null or duplicate ids are counted
    individually. Empty input returns an empty result. Other columns are ignored.
    """
    if chunk_chars < 1 or overlap_chars < 2:
        raise ValueError("chunk_chars must be at least 1 and overlap_chars at least 2")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens_per_doc(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            counts = pa.array(tokenizer.get().count(batch["text"]))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    def with_byte_count(df: DataFrame) -> DataFrame:
        return select_id_and_text(df).withColumn(
            "n_bytes", F.octet_length("text").cast("long")
        )

    is_large = F.col("n_bytes") > chunk_chars
    small_docs = with_byte_count(spread(docs, "doc_id")).filter(~is_large)
    large_docs = materialize(
        with_byte_count(docs)
        .filter(is_large)
        .withColumn("row", F.monotonically_increasing_id())
    )
    totals_df = _count_tokens_chunked(large_docs, tokenizer, chunk_chars, overlap_chars)
    return small_docs.mapInArrow(
        count_tokens_per_doc, "doc_id long, n_bytes long, n_tokens long"
    ).unionByName(
        large_docs.join(totals_df, "row").select("doc_id", "n_bytes", "n_tokens")
    )


def _count_tokens_chunked(
    large_docs: DataFrame, tokenizer: WorkerCachedValue, chunk_chars: int, overlap: int
) -> DataFrame:
    def count_tokens_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            counts = [
                _count_chunk_tokens(tokenizer.get(), chunk, chunk_chars)
                for chunk in batch.to_pylist()
            ]
            yield batch.select(["row", "cut"]).append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )

    pending_df = large_docs.select(
        "row", "text", F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    )
    attempts = []
    while True:
        chunks_df = _split_into_chunks(
            pending_df.toDF("row", "text", "cuts"), chunk_chars, overlap
        )
        partitioned_df = chunks_df.repartition(
            get_cpu_bound_partition_count(large_docs), "row", "cut"
        )
        attempts.append(
            materialize(
                partitioned_df.mapInArrow(
                    count_tokens_per_chunk, "row long, cut long, n_tokens long"
                )
            )
        )
        failed_df = attempts[-1].filter("n_tokens IS NULL")
        if failed_df.isEmpty():
            return (
                reduce(DataFrame.union, attempts)
                .groupBy("row")
                .agg(F.sum("n_tokens").alias("n_tokens"))
            )
        pending_df = large_docs.select("row", "text").join(
            failed_df.groupBy("row").agg(F.collect_list("cut")), "row"
        )
        overlap *= OVERLAP_GROWTH_FACTOR


def _split_into_chunks(
    pending_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return one chunk for each start offset in ``cuts``, extended by the overlap on both sides."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunks = [
                {
                    "row": row["row"],
                    "cut": offset,
                    "text_start": max(offset - overlap, 0),
                    "is_last": offset + chunk_chars + overlap >= len(row["text"]),
                    "text": row["text"][
                        max(offset - overlap, 0) : offset + chunk_chars + overlap
                    ],
                }
                for row in batch.to_pylist()
                for offset in row["cuts"]
            ]
            yield pa.RecordBatch.from_pylist(chunks)

    return pending_df.mapInArrow(split_texts, _CHUNK_SCHEMA)


def _count_chunk_tokens(
    tokenizer: JsonTokenizer | SentencePieceTokenizer, chunk: dict, chunk_chars: int
) -> int | None:
    """Count the tokens between a chunk's two sync points, or return None if its overlap ends before the second."""
    boundaries, tokens_before, total_tokens = _find_stable_boundaries(
        tokenizer, chunk["text"]
    )
    start = chunk["cut"] - chunk["text_start"]
    end = min(start + chunk_chars, len(chunk["text"]))
    if chunk["cut"] == 0:
        boundaries = np.append(0, boundaries)
        tokens_before = np.append(0, tokens_before)
    if chunk["is_last"]:
        boundaries = np.append(boundaries, len(chunk["text"]))
        tokens_before = np.append(tokens_before, total_tokens)
    start_idx, end_idx = np.searchsorted(boundaries, [start, end])
    if start_idx == end_idx:
        # The chunk contains no stable boundary, so an earlier chunk counts all of its tokens.
        return 0
    return (
        int(tokens_before[end_idx] - tokens_before[start_idx])
        if end_idx < len(boundaries)
        else None
    )


def _find_stable_boundaries(
    tokenizer: JsonTokenizer | SentencePieceTokenizer, text: str
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the character offsets of stable boundaries, the token count before each, and the total count."""
    starts, ends = np.array(tokenizer.spans(text), np.int64).reshape(-1, 2).T
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    character_starts = np.flatnonzero(text_bytes & 0xC0 != 0x80)
    split_points = np.searchsorted(character_starts, tokenizer.seams(text_bytes))
    tokens_before = np.searchsorted(starts, split_points)
    is_stable = np.append(0, ends)[tokens_before] <= split_points
    return split_points[is_stable], tokens_before[is_stable], len(starts)
