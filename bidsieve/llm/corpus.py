"""Corpus table access and the schema conventions shared by all document operators.

A document table has an integer ``doc_id`` and a ``text``. Operators read only these two columns, so
other columns may have any name. Ids may be null or duplicated, so results are joined back to their
rows on a composite key of the id and a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsieve.operators.sizing import spread

# The key's type when read from a stored table. Joining on a different type would shuffle twice.
KEY_TYPE = "struct<doc_id long, text_hash long>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_text() -> Column:
    """Return :func:`text_or_empty` as valid UTF-8, which Python workers require."""
    return F.make_valid_utf8(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`valid_text`."""
    return docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))


def document_key() -> Column:
    """Return the composite key of id and text hash. It is never null and is equal only for duplicates."""
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's :func:`document_key` as ``key`` and its ``text``, distributed across all cores."""
    return spread(docs, "doc_id").select(
        document_key().alias("key"), valid_text().alias("text")
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``key`` in ``selected_keys``.

    Ties between duplicates are broken by a hash of the other columns, so the result is deterministic
    across task retries. The join and the deduplication share one shuffle.
    """
    key_col = get_unused_column_name(docs, "key")
    rank_col = get_unused_column_name(docs, "place")
    metadata = F.struct("*").dropFields("text")
    rank = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.xxhash64(metadata.cast("string")))
    )
    deduped = (
        docs.select("*", document_key().alias(key_col))
        .withColumn(rank_col, rank)
        .filter(F.col(rank_col) == 1)
    )
    return deduped.join(
        selected_keys.select(F.col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col, rank_col)
