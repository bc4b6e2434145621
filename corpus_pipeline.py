"""Convert the documents in a corpus directory into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the
previous stage's full output. The first three only filter ``docs``, preserving any extra columns.
Every stage treats null text as an empty string and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsieve.llm.corpus import read_table
from bidsieve.llm.decontamination import decontaminate
from bidsieve.llm.packing import pack_documents
from bidsieve.llm.quality import fit_quality_model, filter_by_quality
from bidsieve.llm.queries import WORD_END_ID, WORD_TOKENIZER, read_training_labels
from bidsieve.llm.simhash import drop_near_duplicates
from bidsieve.llm.tokenizer import resolve_tokenizer_path
from bidsieve.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality classifier. Identical texts get the same result; without labels, keep all rows."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster, and only one if that ID is duplicated."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are always kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, chunking long ones. Return one row per chunk."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
