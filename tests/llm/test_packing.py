"""Tests that sequence packing keeps each token exactly once, respects capacity and limits padding."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from bidsieve.llm.packing import (
    PackingSettings,
    _plan_packing,
    assemble_sequences,
    balance_windows,
    assign_windows,
    pack_documents,
)
from bidsieve.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_BPE,
    collect_row_counts,
    documents,
    get_reference_token_ids,
    generate_text,
)

SMALL_PACKING_SETTINGS = PackingSettings(
    capacity=256, smallest_filler=4, pool_bytes=100_000
)
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, generate_text(doc_id % 170, doc_id)) for doc_id in range(100, 500)),
]


def test_karmarkar_karp_matches_textbook_example():
    # 8 - 7 = 1, 6 - 5 = 1, 4 - 1 = 3, 3 - 1 = 2. Greedy largest-first would leave a difference of 4.
    window_ids, max_load = balance_windows([8, 7, 6, 5, 4], 2)
    assert max_load == 16
    assert (
        window_ids[0]
        == window_ids[2]
        != window_ids[1]
        == window_ids[3]
        == window_ids[4]
    )


@given(sizes=st.lists(st.integers(1, 1000), min_size=2, max_size=40))
def test_two_window_imbalance_matches_reference_differencing(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    window_ids, max_load = balance_windows(sizes, 2)
    assert (
        np.bincount(window_ids, sizes).max()
        == max_load
        == (sum(sizes) + remaining[0]) / 2
    )


@given(lengths=st.lists(st.integers(1, 20), min_size=1, max_size=60).map(np.array))
def test_no_window_is_empty_or_over_capacity(lengths):
    loads = np.bincount(assign_windows(lengths, 20), lengths)
    assert 0 < loads.min() <= loads.max() <= 20


def test_window_count_increases_until_pieces_fit():
    assert sorted(assign_windows(np.array([11] * 7), 20)) == list(range(7))


def test_splits_documents_only_to_reduce_padding():
    unsplit_lengths, _ = _plan_packing(np.full(400, 512), PackingSettings())
    assert len(unsplit_lengths) == 400
    lengths, windows = _plan_packing(np.full(400, 1100), PackingSettings())
    assert lengths.sum() / (2048 * (windows.max() + 1)) > 0.98


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    packed_df = pack_documents(
        documents(spark, ROWS),
        resolve_tokenizer_path(WORD_BPE),
        1,
        SMALL_PACKING_SETTINGS,
    )
    pieces = packed_df.collect()
    ids = [
        [*tokens, 1]
        for tokens in get_reference_token_ids(WORD_BPE, (text for _, text in ROWS))
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_bytes, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (row[0], len(tokens), *entry)
        for row, tokens in zip(ROWS, ids)
        for entry in enumerate(tokens)
    )

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in assemble_sequences(packed_df).collect():
        sequence_pieces = sequences[sequence.sequence_id]
        *offsets, total = accumulate(sequence.piece_lengths, initial=0)
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert sequence.token_bytes == b"".join(
            piece.token_bytes for piece in sequence_pieces
        )
        assert (
            len(sequence.token_bytes)
            == 4 * total
            <= 4 * SMALL_PACKING_SETTINGS.capacity
        )
    assert (
        sum(map(len, ids)) / (len(sequences) * SMALL_PACKING_SETTINGS.capacity) > 0.98
    )


def test_packing_is_independent_of_row_order(spark):
    forward_df, reversed_df = (
        pack_documents(
            documents(spark, rows),
            resolve_tokenizer_path(WORD_BPE),
            1,
            SMALL_PACKING_SETTINGS,
        )
        for rows in (ROWS, ROWS[::-1])
    )
    assert collect_row_counts(forward_df) == collect_row_counts(reversed_df)


def test_duplicate_rows_do_not_skew_pools(spark):
    rows = [(1, generate_text(100, 1))] * 1000 + [
        (doc_id, generate_text(100, doc_id)) for doc_id in range(2, 500)
    ]
    packed_df = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(WORD_BPE),
        1,
        SMALL_PACKING_SETTINGS,
    )
    first_pieces = packed_df.filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in first_pieces)
    assert len(pool_sizes) > 8
    assert max(pool_sizes.values()) < 1.5 * len(rows) / len(pool_sizes)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(WORD_BPE), 1
        ).count()
        == 0
    )
