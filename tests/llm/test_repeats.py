"""Tests that duplicate rows get contiguous indices and that no rows are dropped or added."""

from __future__ import annotations

from collections import Counter

import pytest

from bidsieve.llm.repeats import select_texts_with_duplicate_index, with_duplicate_index
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    get_physical_plan,
)

# Use counts at, just below and just above perfect squares, where the two-stage explode could drop a row.
DUPLICATE_DOCUMENTS = [
    (100 + count, "Again.")
    for count in (2, 3, 4, 5, 8, 9, 10, 1000)
    for _ in range(count)
]


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_DOCUMENTS, *DUPLICATE_DOCUMENTS, (None, ""), (None, None)]]
)
def test_duplicate_indices_are_contiguous_from_zero(spark, any_plan, rows):
    counts = Counter((doc_id, text or "") for doc_id, text in rows)
    expected = Counter(
        (*row, index) for row, count in counts.items() for index in range(count)
    )
    assert (
        collect_row_counts(select_texts_with_duplicate_index(documents(spark, rows)))
        == expected
    )


def test_similar_rows_are_not_treated_as_duplicates(spark):
    docs = spark.range(32).selectExpr(
        "1 AS doc_id",
        "IF(id & 1 = 0, NULL, 'null') AS note",
        "timestamp_micros(id & 2) AS seen",
        "map('k', id & 4) AS tags",
        "parse_json(string(id & 8)) AS extra",
    )
    columns = ("note", "unix_micros(seen)", "tags.k", "to_json(extra)")
    expected = {
        (*row, index): 1
        for row in collect_row_counts(docs.selectExpr(*columns))
        for index in (0, 1)
    }
    assert len(expected) == 32
    assert (
        collect_row_counts(
            with_duplicate_index(docs, "repeat").selectExpr(*columns, "repeat")
        )
        == expected
    )


def test_texts_with_unique_ids_are_not_shuffled(spark):
    indexed_df = select_texts_with_duplicate_index(
        spark.range(50).selectExpr("id AS doc_id", "'The same text.' AS text")
    )
    assert "Exchange" not in get_physical_plan(indexed_df)
    assert collect_row_counts(indexed_df, "repeat") == {(0,): 50}
