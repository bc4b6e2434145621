"""Predefined corpus queries. Each applies one operator to a corpus directory with production settings.

Vocabulary files are loaded from ``TOKENIZER_DIR``. Large operator outputs are reported as checksums
so that runs can be compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.llm.corpus import read_table, text_or_empty
from bidsieve.llm.decontamination import find_contamination
from bidsieve.llm.impact_search import (
    build_impact_index,
    quantize_embeddings,
    search_top_k,
)
from bidsieve.llm.licenses import scan_licenses
from bidsieve.llm.packing import pack_documents
from bidsieve.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from bidsieve.llm.sharding import shard_documents
from bidsieve.llm.simhash import find_near_duplicate_groups
from bidsieve.llm.token_counts import count_tokens
from bidsieve.llm.token_store import write_token_store
from bidsieve.llm.tokenizer import TOKEN_ID_DTYPE, resolve_tokenizer_path
from bidsieve.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SHARDS = 24
TOKEN_LIMIT = 512
NEIGHBOURS, QUERY_EVERY = 5, 50


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out to evaluate the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back to report each one's offset and checksum."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype(TOKEN_ID_DTYPE))
                for ids in batch["token_ids"]
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    docs = read_table(spark, data_dir, "documents")
    path = output_path or new_scratch_path(spark)
    store = write_token_store(
        docs, path, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    return store.documents().mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five embeddings by integer inner product for each id divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search_top_k(build_impact_index(vectors), queries, NEIGHBOURS)


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for 24 byte-balanced shards. Null text is treated as empty and has checksum 0."""
    return shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to the documents that contain at least 80% of its five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices and licence texts in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID
    )
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, flagging those with more than 512 tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
