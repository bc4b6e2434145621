"""Test containment search against a brute-force comparison of all documents and benchmark items."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bidsieve.llm.decontamination import (
    ContainmentIndex,
    ContainmentSettings,
    decontaminate,
    find_contamination,
)
from bidsieve.llm.words import extract_normalized_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
)
from tests.support import table

ITEM_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    *(
        (item_id, generate_text(5 + 3 * item_id, 1000 + item_id))
        for item_id in range(40)
    ),
    (0, generate_text(5, 1000)),
    (None, generate_text(20, 1005)),
    (50, None),
    (51, "?!"),
    (52, "Two words."),
]


def generate_contaminated_documents() -> list[tuple]:
    """Embed benchmark items in other text: verbatim, uppercased, split, truncated or with words replaced."""
    rng, rows = random.Random(0), []
    for doc_id in range(100, 400):
        words = BENCHMARK_ITEMS[doc_id % 40][1].split()
        midpoint = len(words) // 2
        passage = rng.choice(
            [
                words,
                [f"{word.upper()}!!" for word in words],
                [*words[midpoint:], generate_text(50, -doc_id), *words[:midpoint]],
                words[: round(len(words) * rng.uniform(0.6, 1))],
                ["other" if rng.random() < 0.04 else word for word in words],
            ]
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(rng.choice([0, 30, 3000]), doc_id),
                        *passage,
                        generate_text(9, 3),
                    ]
                ),
            )
        )
    return rows


def compute_reference_overlaps(docs: list[tuple], items: list[tuple]) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = extract_normalized_words(text or "")
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    item_sets = [(item_id, extract_shingles(text)) for item_id, text in set(items)]
    return Counter(
        (
            doc_id,
            item_id,
            len(item_set & doc_set),
            len(item_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in (
            (doc_id, extract_shingles(text)) for doc_id, text in docs
        )
        for item_id, item_set in item_sets
        if item_set and 5 * len(item_set & doc_set) >= 4 * len(item_set)
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 8000])
def test_find_contamination_matches_brute_force(spark, index_bytes):
    contaminated_docs = generate_contaminated_documents()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *contaminated_docs,
        *contaminated_docs[:5],
        (None, BENCHMARK_ITEMS[9][1]),
    ]
    settings = ContainmentSettings(index_bytes=index_bytes)
    expected = compute_reference_overlaps(rows, BENCHMARK_ITEMS)
    assert 150 < len(expected) < 300
    assert (
        collect_row_counts(
            find_contamination(
                documents(spark, rows),
                table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
                settings,
            )
        )
        == expected
    )


def test_common_phrase_produces_no_candidates():
    prefix = "which of the following is"
    index = ContainmentIndex(
        [f"{prefix} {generate_text(30, seed)}" for seed in range(200)],
        ContainmentSettings(),
    )
    assert (
        len(
            index.candidates(
                extract_normalized_words(f"{generate_text(5000, 999)} {prefix} it")
            )
        )
        == 0
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 8000])
def test_decontaminate_preserves_clean_documents_and_columns(spark, index_bytes):
    contaminated_docs = [
        (30, BENCHMARK_ITEMS[20][1]),
        (None, BENCHMARK_ITEMS[21][1]),
        (7, BENCHMARK_ITEMS[22][1]),
    ]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *contaminated_docs])
    clean_docs = decontaminate(
        docs,
        table(spark, BENCHMARK_ITEMS[:40], ITEM_SCHEMA),
        ContainmentSettings(index_bytes=index_bytes),
    )
    assert clean_docs.columns == docs.columns
    assert collect_row_counts(clean_docs, "doc_id", "text") == Counter(
        EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (EDGE_CASE_DOCUMENTS, [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert (
        find_contamination(
            documents(spark, rows), table(spark, items, ITEM_SCHEMA)
        ).count()
        == 0
    )
