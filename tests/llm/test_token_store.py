"""Tests for token store round trips, Parquet layout and selective reads."""

from __future__ import annotations

from itertools import accumulate, chain
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from bidsieve.llm.token_store import StorageLayout, write_token_store
from bidsieve.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_DOCUMENTS,
    documents,
    get_reference_token_ids,
    get_physical_plan,
    generate_text,
)

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, generate_text(150, doc_id)) for doc_id in range(1500, 100, -1)),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    layout = StorageLayout(row_group_bytes=16 << 10, page_bytes=2 << 10, page_rows=16)
    return write_token_store(
        documents(spark, ROWS), path, resolve_tokenizer_path(BYTE_BPE), 0, layout
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    rows = sorted(
        ROWS,
        key=lambda row: (row[0] is not None, row[0], crc32((row[1] or "").encode())),
    )
    ids = [
        [*tokens, 0]
        for tokens in get_reference_token_ids(BYTE_BPE, (text for _, text in rows))
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids)
    ]


def test_token_ids_round_trip_in_document_order(store, expected):
    assert (
        sorted(map(tuple, store.documents().collect()), key=lambda row: row[1])
        == expected
    )


def test_files_are_ordered_encoded_and_indexed(store, expected):
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(store.path, "tokens").glob("*.parquet"))
    ]
    assert [i for file in files for i in file.read(["doc_id"])[0].to_pylist()] == [
        row[0] for row in expected
    ]
    assert len(files) > 1
    metadata = files[len(files) // 2].metadata
    assert metadata.num_row_groups > 1
    doc_id, *_, token_ids = map(
        metadata.row_group(0).column, range(metadata.num_columns)
    )
    assert "DELTA_BINARY_PACKED" in doc_id.encodings
    assert "RLE_DICTIONARY" in token_ids.encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in (doc_id, token_ids)
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [(0, 3), (40_000, 200_000), (500_000, 10**9), (9, 9), (10**9, 10**10)],
)
def test_token_range_matches_corpus_slice(store, expected, start, end):
    pieces = sorted(store.token_range(start, end).collect(), key=lambda row: row.start)
    corpus = list(chain.from_iterable(row[3] for row in expected))
    assert [token for piece in pieces for token in piece.token_ids] == corpus[start:end]


def test_reads_use_column_pruning_and_predicate_pushdown(store):
    assert "token_ids" not in get_physical_plan(store.metadata())
    assert "EqualTo(doc_id,700)" in get_physical_plan(
        store.documents().filter("doc_id = 700")
    )


@pytest.mark.parametrize("different_texts", [1, 2000])
def test_skewed_doc_id_is_distributed_across_files(spark, tmp_path, different_texts):
    docs = documents(
        spark, [(7, f"Text {index % different_texts}.") for index in range(2000)]
    )
    metadata_rows = sorted(
        write_token_store(docs, str(tmp_path), resolve_tokenizer_path(BYTE_BPE), 0)
        .metadata()
        .collect()
    )
    assert [row.start for row in metadata_rows] == [
        0,
        *accumulate(row.n_tokens for row in metadata_rows[:-1]),
    ]
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("tokens/*.parquet")
    ]
    assert sum(row_counts) == 2000
    assert max(row_counts) < 500


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_BPE), 0)
    assert write_token_store(*args).documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)
