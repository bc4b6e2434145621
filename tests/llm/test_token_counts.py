"""Tests that chunked token counts match the counts from tokenizing each text in full."""

from __future__ import annotations

from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bidsieve.llm.token_counts import _count_chunk_tokens, count_tokens
from bidsieve.llm.tokenizer import (
    JsonTokenizer,
    SentencePieceTokenizer,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_DOCUMENTS,
    PIECE_BPE,
    WORD_BPE,
    collect_row_counts,
    documents,
    get_reference_token_ids,
    generate_text,
)
from tests.llm.test_tokenizer import TEXTS

# Include long spans with no stable token boundary, so the initial chunk overlaps are too small.
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (20, f"{generate_text(200, 1)} {'ab' * 900} {generate_text(200, 2)}"),
    (21, f"start{' ' * 2000}end"),
    (22, "世界😀" * 700),
    (23, "<|endoftext|> " * 300),
]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
def test_counts_match_reference_with_small_chunks_and_overlaps(spark, name):
    texts = [text or "" for _, text in ROWS]
    if name == PIECE_BPE:
        ids = SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode(
            texts
        )
    else:
        ids = get_reference_token_ids(name, texts)
    counts_df = count_tokens(
        documents(spark, ROWS),
        resolve_tokenizer_path(name),
        chunk_chars=500,
        overlap_chars=50,
    )
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert collect_row_counts(counts_df) == Counter(
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(ROWS, texts, ids)
    )


@cache
def local_tokenizer(name: str) -> JsonTokenizer | SentencePieceTokenizer:
    return (SentencePieceTokenizer if name == PIECE_BPE else JsonTokenizer)(
        Path(resolve_tokenizer_path(name)).read_bytes()
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
@settings(max_examples=400, deadline=None)
@given(text=TEXTS, size=st.integers(1, 12))
def test_chunk_counts_sum_to_full_text_count(name, text, size):
    tokenizer = local_tokenizer(name)

    def count_with_retry(offset: int, overlap: int = 2) -> int:
        start = max(offset - overlap, 0)
        end = offset + size + overlap
        chunk = {
            "cut": offset,
            "text_start": start,
            "is_last": end >= len(text),
            "text": text[start:end],
        }
        num_tokens = _count_chunk_tokens(tokenizer, chunk, size)
        return (
            count_with_retry(offset, 2 * overlap) if num_tokens is None else num_tokens
        )

    assert sum(map(count_with_retry, range(0, len(text), size))) == len(
        tokenizer.spans(text)
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(BYTE_BPE)).count()
        == 0
    )
