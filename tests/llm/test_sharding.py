"""Tests for histogram sort, checked against a plain sort with cumulative sums."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from bidsieve.llm import sharding
from bidsieve.llm.sharding import histogram_sort, shard_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support import table


def assert_contiguous_slots(rows: list) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize(("shards", "tolerance"), [(1, 0), (3, 0), (11, 0.05)])
def test_shard_boundaries_are_within_tolerance_or_optimal(
    spark, monkeypatch, shards, tolerance
):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 16)
    rng = random.Random(shards)
    keys = {*(rng.randint(-(10**36), 10**36) for _ in range(600)), *range(1000)}
    df = table(
        spark,
        [(str(key), rng.randint(0, 500)) for key in keys],
        "key string, size long",
    )
    sharded_rows = histogram_sort(
        df, F.col("key"), F.col("size"), shards, tolerance
    ).collect()
    sharded_rows.sort(key=lambda row: (row.shard, row.slot))
    assert [int(row.key) for row in sharded_rows] == sorted(keys)
    assert_contiguous_slots(sharded_rows)
    totals = list(accumulate((row.size for row in sharded_rows), initial=0))
    for shard in range(1, shards):
        target = totals[-1] * shard / shards
        error = abs(sum(row.size for row in sharded_rows if row.shard < shard) - target)
        assert error <= max(
            tolerance * totals[-1] / shards,
            min(abs(total - target) for total in totals),
        )


def test_shards_are_balanced_with_skewed_text(spark):
    rows = [
        (doc_id, generate_text(20, doc_id if doc_id % 3 else 0))
        for doc_id in range(3000)
    ]
    sizes = dict(
        shard_documents(documents(spark, rows), 24)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) / min(sizes.values()) < 1.02


@pytest.mark.parametrize("different_sources", [1, 1000])
def test_shards_are_balanced_with_many_duplicates(spark, different_sources):
    rows = [(doc_id, generate_text(20, doc_id), 0) for doc_id in range(2000)]
    rows += [
        (None, generate_text(20, 0), index % different_sources) for index in range(1000)
    ]
    sharded_rows = shard_documents(
        table(spark, rows, "doc_id long, text string, source int"), 24
    ).collect()
    assert Counter(row[:3] for row in sharded_rows) == Counter(rows)
    assert_contiguous_slots(sharded_rows)
    sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(24)
    ]
    assert max(sizes) < 1.02 * min(sizes)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    sharded_df = shard_documents(docs, 24)
    assert sharded_df.columns == docs.columns
    assert collect_row_counts(
        sharded_df, "doc_id", "text", "size", "key", "range"
    ) == Counter(
        (doc_id, text, len((text or "").encode()) + 8, "other", "other")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.shard < 24 for row in sharded_df.collect())
    assert_contiguous_slots(sharded_df.collect())


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(shard_documents(documents(spark, EDGE_CASE_DOCUMENTS), 4))
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_empty_input_returns_no_shards(spark):
    assert shard_documents(documents(spark, []), 24).count() == 0
