"""Tests that word-by-word encoding matches the tokenizers library's full-text encoding."""

from __future__ import annotations

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidsieve.llm import tokenizer, workers
from bidsieve.llm.tokenizer import JsonTokenizer, resolve_tokenizer_path
from tests.llm.support import BYTE_BPE, WORD_BPE, generate_text

FRAGMENTS = [
    *"aZ9é世 \n\t\r.,'s!<|\x1c\x85\xa0᠎  　́Σİ😀",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@cache
def both(name: str) -> tuple[JsonTokenizer, Tokenizer]:
    source = Path(resolve_tokenizer_path(name)).read_bytes()
    return JsonTokenizer(source), Tokenizer.from_buffer(source)


def assert_same_ids(
    json_tokenizer: JsonTokenizer, reference: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = json_tokenizer.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=600, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_token_ids_match_reference_tokenizer(name, texts):
    assert_same_ids(*both(name), texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 200)
    json_tokenizer, reference = both.__wrapped__(BYTE_BPE)
    for seed in range(20):
        assert_same_ids(json_tokenizer, reference, [generate_text(80, seed)])
        assert len(json_tokenizer._remembered) <= 200


def test_encodes_full_text_when_split_boundaries_are_unknown():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    source = json.dumps(config).encode()
    assert_same_ids(
        JsonTokenizer(source),
        Tokenizer.from_buffer(source),
        ["one,two.\nthree four", ""],
    )


def test_batch_slicing_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["", "abcd", "x" * 35, "", "abcdefghi", "z"]})
    slices = [
        rows["text"].to_pylist()
        for rows in workers.slice_text_batches([batch, batch.slice(0, 0)])
    ]
    assert slices == [["", "abcd", "x" * 35], ["", "abcdefghi"], ["z"]]
