"""Integration tests for the built-in corpus queries and pipeline on a realistic corpus."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bidsieve.llm import queries, queries_sql
from bidsieve.llm.corpus import read_table
from bidsieve.sources.scratch import materialize
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_DOCUMENTS,
    WORD_BPE,
    collect_row_counts,
    documents,
    get_reference_token_ids,
)
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_simhash import compute_reference_duplicate_groups
from tests.support import assert_same_rows, run_sql, table


@pytest.fixture(scope="module")
def corpus_dir(data_dir) -> str:
    return str(Path(data_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_token_ids_and_counts_match_reference_tokenizer(spark, corpus_dir, texts):
    ids = get_reference_token_ids(BYTE_BPE, texts.values())
    starts = accumulate((len(tokens) + 1 for tokens in ids), initial=0)
    expected_rows = [
        (i, start, len(tokens) + 1, checksum([*tokens, 0]))
        for i, start, tokens in zip(texts, starts, ids)
    ]
    assert collect_row_counts(queries.stored_token_ids(spark, corpus_dir)) == Counter(
        expected_rows
    )
    expected_counts = [
        (i, len(texts[i].encode()), len(tokens), len(tokens) > 512)
        for i, tokens in zip(texts, ids)
    ]
    assert collect_row_counts(
        queries.document_token_counts(spark, corpus_dir)
    ) == Counter(expected_counts)


def test_nearest_neighbours_and_contamination_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.nearest_embeddings(spark, corpus_dir),
        run_sql(queries_sql.NEAREST_EMBEDDINGS, corpus_dir),
    )
    expected_contamination = run_sql(queries_sql.BENCHMARK_CONTAMINATION, corpus_dir)
    assert len(expected_contamination) > 10
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir), expected_contamination
    )


def test_shards_contain_all_documents_and_are_byte_balanced(spark, corpus_dir, texts):
    rows = sorted(queries.byte_balanced_shards(spark, corpus_dir).collect())
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for i, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert_contiguous_slots(rows)
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 24 and np.abs(sizes - sizes.mean()).max() <= max(
        row.size for row in rows
    )


def test_detected_licenses_match_document_notices(spark, corpus_dir, texts):
    license_by_keyword = {
        "mit": "MIT",
        "gnu": "GPL-3.0",
        "apache": "Apache-2.0",
        "by-nc": "CC-BY-NC-4.0",
    }
    expected = set()
    for doc_id, text in texts.items():
        for line in text.lower().splitlines():
            expected |= {
                (doc_id, name)
                for word, name in license_by_keyword.items()
                if word in line and "license" in line
            }
            expected |= (
                {(doc_id, "All-Rights-Reserved")} if "reserved" in line else set()
            )
    licenses_df = queries.document_licenses(spark, corpus_dir).selectExpr(
        "doc_id", "explode(matches.license)"
    )
    assert set(collect_row_counts(licenses_df)) == expected


def test_classifier_is_accurate_on_held_out_labels(spark, corpus_dir):
    scores_df = queries.quality_scores(spark, corpus_dir)
    labelled = scores_df.join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in labelled
    )
    assert queries.read_training_labels(spark, corpus_dir).count() == sum(
        not row.held_out for row in labelled
    )
    assert (
        np.mean([row.predicted == row.quality for row in labelled if row.held_out])
        > 0.97
    )


def test_simhash_groups_match_brute_force(spark, corpus_dir, texts):
    groups = compute_reference_duplicate_groups(list(texts.items()))
    expected = Counter(
        (doc_id, f"{bits % 2**64:016x}", component)
        for doc_id, bits, component in groups
    )
    assert collect_row_counts(queries.simhash_groups(spark, corpus_dir)) == expected


def test_packed_pieces_cover_documents_with_low_padding(spark, corpus_dir, texts):
    tokens_by_doc = {
        i: [*tokens, 1]
        for i, tokens in zip(texts, get_reference_token_ids(WORD_BPE, texts.values()))
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(queries.packed_sequences(spark, corpus_dir).collect()):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == checksum(
            tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 2048
        and sequence_lengths.total() / (2048 * len(sequence_lengths)) >= 0.99
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, corpus_dir, texts):
    docs, ids_by_stage = read_table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert collect_row_counts(docs) < collect_row_counts(input_docs)
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    high_quality_ids, deduplicated_ids, decontaminated_ids = ids_by_stage

    assert high_quality_ids == {
        row.doc_id
        for row in queries.quality_scores(spark, corpus_dir).collect()
        if row.predicted
    }
    assert deduplicated_ids == {
        group[2]
        for group in compute_reference_duplicate_groups(
            [(i, texts[i]) for i in high_quality_ids]
        )
    }
    assert decontaminated_ids == deduplicated_ids - set(
        run_sql(queries_sql.BENCHMARK_CONTAMINATION, corpus_dir)["doc_id"].to_pylist()
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == decontaminated_ids


@pytest.mark.parametrize(
    ("rows", "documents_left"), [(EDGE_CASE_DOCUMENTS, 10), ([], 0)]
)
def test_all_stages_handle_edge_case_and_empty_inputs(
    spark, tmp_path, rows, documents_left
):
    table(spark, [(None, None)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [(None, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert docs.filter("start = 0").count() == documents_left
