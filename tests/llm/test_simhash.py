"""Tests for SimHash fingerprints and groups against bit-by-bit and all-pairs reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bidsieve.llm import popcount_grid, simhash
from bidsieve.llm.popcount_grid import find_spanning_edges
from bidsieve.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support import LARGE_INPUT_SPARK_CONF, spark_settings, table


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_connected_components(nodes: set[int], edges: list[tuple]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def compute_reference_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, int]:
    values = np.array(list(fingerprints))
    adjacency = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return find_connected_components(
        fingerprints, values[np.argwhere(adjacency)].tolist()
    )


def compute_reference_duplicate_groups(rows: list[tuple]) -> Counter:
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = compute_reference_components(set(fingerprints), 3)
    min_doc_ids = {}
    for doc_id, bits in sorted(
        (row[0], bits) for row, bits in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(components[bits], doc_id)
    return Counter(
        (row[0], bits, min_doc_ids.get(components[bits]))
        for row, bits in zip(rows, fingerprints)
    )


def generate_random_walk_fingerprints() -> set[int]:
    """Generate fingerprints from random walks that flip one to six bits per step, plus one dense cluster."""
    rng, fingerprints = random.Random(0), set()

    def flip_random_bits(bits: int, count: int, num_high_bits: int = 64) -> int:
        return bits ^ sum(
            1 << bit for bit in rng.sample(range(64 - num_high_bits, 64), count)
        )

    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]:
        for _ in range(20):
            fingerprints.add(bits)
            bits = flip_random_bits(bits, rng.randint(1, 6))
    fingerprints |= {flip_random_bits(bits, 5, num_high_bits=22) for _ in range(500)}
    return {bits - (bits >> 63 << 64) for bits in fingerprints}


def test_fingerprints_match_reference(monkeypatch):
    monkeypatch.setattr(simhash, "_HASHES_AT_ONCE", 1000)
    for _, text in [*EDGE_CASE_DOCUMENTS, (0, "a b c d"), (0, "É\x1cb\x85C d e")]:
        assert fingerprint((text or "").encode()) == compute_reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "tile_points"), [(3, 1024), (3, 2), (0, 4), (1, 4), (4, 16)]
)
def test_grid_components_match_brute_force(spark, monkeypatch, distance, tile_points):
    monkeypatch.setattr(popcount_grid, "LINKS_IN_MEMORY", 300 * tile_points)
    fingerprints = generate_random_walk_fingerprints()
    edges = find_spanning_edges(
        table(spark, zip(fingerprints), "fingerprint long"), distance, tile_points
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, distance)


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    cluster_df = spark.range(4096).toDF("fingerprint")
    assert find_spanning_edges(cluster_df, 3, tile_points=64).count() == 4095


def generate_near_duplicates() -> list[tuple]:
    rng, rows = random.Random(1), []
    for doc_id in range(100, 250):
        words = generate_text(400, doc_id % 10 if doc_id % 3 else 0).split()
        for _ in range(rng.choice([0, 0, 1, 3, 9])):
            words[rng.randrange(len(words))] = "changed"
        rows.append((doc_id, " ".join(words)))
    return [*EDGE_CASE_DOCUMENTS, *rows]


@pytest.mark.usefixtures("any_plan")
def test_groups_match_brute_force(spark):
    rows = generate_near_duplicates()
    assert collect_row_counts(
        find_near_duplicate_groups(documents(spark, rows))
    ) == compute_reference_duplicate_groups(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs)
    duplicate_rows = {
        (2, ""),
        EDGE_CASE_DOCUMENTS[2],
        (None, None),
        (8, generate_text(60, 6)),
    }
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_DOCUMENTS) - duplicate_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_deduplication_shuffles_texts_once(spark):
    with spark_settings(spark, LARGE_INPUT_SPARK_CONF):
        plan = get_physical_plan(
            drop_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
        )
    assert plan.partition("LocalTableScan")[0].count("Exchange") == 1
