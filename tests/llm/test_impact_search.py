"""Test impact-ordered search against a brute-force top-k search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from bidsieve.llm.impact_search import (
    _build_shard,
    _Shard,
    build_impact_index,
    quantize_embeddings,
    search_top_k,
)
from tests.llm.support import with_conflicting_columns
from tests.support import table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    def get_top_hits(qid: int) -> list[tuple]:
        scores = {
            i: sum(a * b for a, b in zip(vectors[qid], vector))
            for i, vector in vectors.items()
            if i != qid
        }
        return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]

    return [
        (qid, rank, *hit)
        for qid in sorted(query_ids)
        for rank, hit in enumerate(get_top_hits(qid), 1)
    ]


def build_local_shard(matrix: np.ndarray) -> _Shard:
    columns = {
        "shard": [0] * len(matrix),
        "vec_id": np.arange(len(matrix)),
        "vector": matrix.tolist(),
    }
    return _Shard(_build_shard(pa.table(columns)))


@pytest.mark.parametrize("kind", ["dense", "sparse", "tied", "huge", "uneven", "zero"])
def test_shard_top_k_matches_brute_force(kind):
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(2000, 24))
    matrix = {
        "dense": 40 * samples,
        "sparse": 1000 * samples * (rng.random(samples.shape) < 0.1),
        "tied": samples,
        "huge": 1e8 * samples,
        "uneven": samples * rng.lognormal(3, 2, (2000, 1)),
        "zero": 0 * samples,
    }[kind].astype(np.int64)
    query_ids = np.arange(0, 2000, 100)
    actual = build_local_shard(matrix).top_k(query_ids, matrix[query_ids], 5).T.tolist()
    expected = brute_force_top_k(
        dict(enumerate(matrix.tolist())), query_ids.tolist(), 5
    )
    assert actual == [[qid, vec_id, score] for qid, _, vec_id, score in expected]


def test_pruning_leaves_few_candidates_to_rescore():
    matrix = np.random.default_rng(1).normal(0, 32, (4000, 64)).astype(np.int64)
    shard = build_local_shard(matrix)
    impacts = [abs(impact) for impact, _, _ in shard.segments]
    assert impacts == sorted(impacts, reverse=True)
    assert shard.possible_members(np.arange(50), matrix[:50], 5).mean() < 0.08


def test_raises_on_int64_score_overflow():
    matrix = np.full((9, 4), 2**40)
    with pytest.raises(OverflowError):
        build_local_shard(matrix).top_k(np.arange(1), matrix[:1], 5)


def test_top_k_across_shards_and_query_blocks_matches_brute_force(spark):
    matrix = np.random.default_rng(2).normal(0, 0.2, (1500, 16))
    matrix[::3] = matrix[0]
    vectors = quantize_embeddings(table(spark, enumerate(matrix.tolist()), SCHEMA))
    index = build_impact_index(vectors, shard_vectors=400)
    result_df = search_top_k(
        index, vectors.filter("vec_id % 50 = 0"), 5, block_queries=8
    )
    quantized = dict(enumerate(np.floor(256 * matrix).astype(int).tolist()))
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        quantized, list(range(0, 1500, 50)), 5
    )


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (None, [1.0]),
        (10, None),
        (11, [None, 1.0]),
        (12, [float("nan")]),
        (13, [float("-inf")]),
    ]
    rows = [
        *invalid_rows,
        (-1, [-0.001, 1.0]),
        (1, []),
        (2, [0.5]),
        (2, [0.5]),
        (3, [0.0, 9.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors = quantize_embeddings(with_conflicting_columns(table(spark, rows, SCHEMA)))
    quantized = {-1: [-1, 256], 1: [], 2: [128], 3: [256, 256, 256]}
    result_df = search_top_k(build_impact_index(vectors, shard_vectors=1), vectors, 5)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        quantized, list(quantized), 5
    )


def test_deduplicates_vectors_by_id(spark):
    rows = [(0, [i % 7 / 256, 1.0]) for i in range(3000)] + [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
    ]
    vectors = quantize_embeddings(table(spark, rows, SCHEMA))
    quantized = {0: [6, 256], 1: [256, 0], 2: [0, 256]}
    result_df = search_top_k(
        build_impact_index(vectors, shard_vectors=1000), vectors, 5
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        quantized, list(quantized), 5
    )


def test_empty_input_returns_no_neighbors(spark):
    vectors = quantize_embeddings(table(spark, [], SCHEMA))
    assert search_top_k(build_impact_index(vectors), vectors, 5).count() == 0
