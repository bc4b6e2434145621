"""Index duplicate rows so that they can be distributed across tasks to avoid skew.

Identical rows have the same hash and sort key, so no shuffle can separate them. An index based on input
position could, but it might change when a task is retried. Instead, duplicates are counted map-side
and regenerated from that count, each with its own deterministic index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsieve.llm.corpus import select_id_and_text
from bidsieve.operators.key_filter import KeyFilter
from bidsieve.operators.sizing import get_cpu_bound_partition_count
from bidsieve.sources.scratch import materialize


def with_duplicate_index(
    docs: DataFrame, index_col: str, max_rows_per_id: int = 1
) -> DataFrame:
    """Add a zero-based index within each group of rows that are identical in all columns, including nulls.

    If a ``doc_id`` has at most ``max_rows_per_id`` rows, they may all get index 0. If no id exceeds that
    threshold, the cost is one scan of the ids. Otherwise the input is read twice, and the rows of ids
    above the threshold are shuffled. No Python UDFs are used.
    """
    zero_index = F.lit(0).cast("long").alias(index_col)
    duplicate_ids_df = materialize(
        docs.groupBy("doc_id").count().filter(F.col("count") > max_rows_per_id)
    )
    if duplicate_ids_df.isEmpty():
        return docs.select("*", zero_index)
    duplicate_filter = KeyFilter(duplicate_ids_df, ["doc_id"])
    return (
        duplicate_filter.others(docs)
        .select("*", zero_index)
        .union(_index_duplicates(duplicate_filter.matching(docs)))
    )


def select_texts_with_duplicate_index(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (with null treated as empty) and the duplicate index as ``repeat``."""
    return with_duplicate_index(select_id_and_text(docs), "repeat")


def _index_duplicates(docs: DataFrame) -> DataFrame:
    """Index n duplicates with two explodes separated by a shuffle, limiting fan-out per row to about sqrt(n)."""
    count = F.col("count")
    # Not every type supports grouping. Hash both encodings: JSON rounds timestamps, and a cast conflates null with "null".
    row_hash = F.sha2(
        F.concat(F.to_json("row"), F.col("row").cast("string")), 256
    ).alias("identity")
    grouped = docs.select(F.struct("*").alias("row")).groupBy(row_hash)
    counts_df = grouped.agg(
        F.any_value("row").alias("row"), F.count("*").alias("count")
    )
    num_salts = F.ceil(F.sqrt(count))
    salted_df = counts_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    duplicate_index = F.explode(F.sequence("lane", count - 1, num_salts))
    return salted_df.repartition(
        get_cpu_bound_partition_count(docs), "identity", "lane"
    ).select("row.*", duplicate_index)
