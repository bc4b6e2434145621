"""Pack documents into training sequences by Karmarkar-Karp multiway differencing.

See Karmarkar and Karp, "The Differencing Method of Set Partitioning", 1982. Documents are
hash-partitioned into pools of a few megabytes, and each pool is tokenized, split and packed by one
task. The texts are therefore shuffled once, and the result does not depend on the input partitioning.
Duplicate rows are distributed round-robin across pools to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsieve.llm.corpus import valid_text
from bidsieve.llm.repeats import select_texts_with_duplicate_index
from bidsieve.llm.tokenizer import broadcast_tokenizer
from bidsieve.llm.workers import to_binary_array
from bidsieve.operators.sizing import get_cpu_bound_partition_count

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_bytes binary"

# Fractions of a pool's documents whose remainders are split into filler pieces, tried in this order.
_FILLER_SHARES = (0, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, padding threshold for further splitting, minimum filler length and pool size."""

    capacity: int = 2048
    max_padding: float = 0.01
    smallest_filler: int = 32
    pool_bytes: int = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Encode each text with a ``.json`` tokenizer, append ``eos_token_id``, and pack into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, without gaps) and ``token_bytes``
    (token ids as little-endian unsigned 32-bit integers). Sequence ids are unique but not consecutive.

    A document is split at each multiple of the capacity. Only if padding then exceeds ``max_padding``
    are the remainders of the longest documents halved repeatedly to fill gaps in other windows.

    A null or empty text encodes to just the EOS token. Rows with null or duplicate ids are packed as
    separate documents. Empty input gives an empty result. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_bounds = tokenizer.get().encode(
            pool["text"].combine_chunks(), eos_token_id
        )
        doc_tokens = np.diff(doc_bounds)
        lengths, windows = _plan_packing(doc_tokens, settings)
        piece_bounds = np.append(0, np.cumsum(lengths))
        doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
        pieces = {
            "doc_id": pool["doc_id"].take(doc_indices),
            "start": piece_bounds[:-1] - doc_bounds[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": pool["pool"][0].as_py() << 32 | windows,
            "offset": _compute_piece_offsets(lengths, windows),
            "token_bytes": to_binary_array(token_ids, piece_bounds).cast(pa.binary()),
        }
        return pa.table(pieces).take(np.argsort(windows, kind="stable"))

    # Add a fixed per-row overhead so that a pool of empty texts is bounded too.
    total_bytes = docs.agg(F.sum(F.octet_length(valid_text()) + 64)).first()[0] or 1
    num_pools = F.lit(ceil(total_bytes / settings.pool_bytes))
    pool_id = (
        F.pmod(F.xxhash64("doc_id", "text"), num_pools) + F.col("repeat")
    ) % num_pools
    pooled = select_texts_with_duplicate_index(docs).select(
        "doc_id", "text", pool_id.cast("int").alias("pool")
    )
    return (
        pooled.repartitionById(get_cpu_bound_partition_count(docs), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``token_bytes`` and ``piece_lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_bytes"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ),
            "pieces.length",
        )
        .toDF("sequence_id", "token_bytes", "piece_lengths")
    )


def _plan_packing(
    doc_tokens: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece lengths in document order and the window assigned to each piece."""
    capacity = settings.capacity
    total_tokens = int(doc_tokens.sum())
    target_windows = max(
        ceil(total_tokens / capacity),
        int(total_tokens / capacity / (1 - settings.max_padding)),
    )
    rank_by_length = np.argsort(np.argsort(-doc_tokens, kind="stable"))
    for fraction in _FILLER_SHARES:
        min_lengths = np.where(
            rank_by_length < fraction * len(doc_tokens),
            settings.smallest_filler,
            capacity,
        )
        split_specs = zip(doc_tokens.tolist(), min_lengths.tolist())
        lengths = np.array(
            [
                size
                for num_tokens, min_length in split_specs
                for size in _split_into_pieces(num_tokens, capacity, min_length)
            ]
        )
        windows = assign_windows(lengths, capacity)
        if windows.max() < target_windows:
            break
    return lengths, windows


def _split_into_pieces(num_tokens: int, capacity: int, min_length: int) -> list[int]:
    """Return piece lengths: full windows, then the remainder, halved while both halves reach ``min_length``."""
    num_full, remainder = divmod(num_tokens, capacity)
    lengths = [capacity] * num_full
    while remainder >= 2 * min_length:
        lengths.append(remainder - remainder // 2)
        remainder //= 2
    return [*lengths, remainder] if remainder else lengths


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign pieces to windows, numbered consecutively from 0, so that no window exceeds the capacity.

    The window count starts at its lower bound and grows, by at least one and in proportion to the
    overflow, while the maximum load exceeds the capacity. Pieces that fill a window need no balancing.
    """
    is_partial = lengths < capacity
    sizes = lengths[is_partial].tolist()
    labels = np.arange(len(lengths))
    num_windows = ceil(sum(sizes) / capacity)
    while sizes:
        roots, max_load = balance_windows(sizes, num_windows)
        if max_load <= capacity:
            labels[is_partial] = labels[is_partial][roots]
            break
        num_windows += ceil(num_windows * (max_load - capacity) / capacity / 4)
    return np.unique(labels, return_inverse=True)[1]


def balance_windows(sizes: Sequence[int], num_windows: int) -> tuple[list[int], int]:
    """Balance pieces across ``num_windows`` windows and return each piece's window and the maximum load.

    Each piece starts as its own partial partition. The two with the largest imbalance are merged
    repeatedly, pairing the heavy windows of one with the light windows of the other. A partition
    stores only its non-empty windows, as a heap of ``(load, root)``, where ``root`` is the index of
    the piece that identifies the window.
    """
    partitions = [
        (-size, piece, size, [(size, piece)]) for piece, size in enumerate(sizes)
    ]
    heapify(partitions)
    merges = []
    while len(partitions) > 1:
        (_, partition_id, left_max, left), (_, _, right_max, right) = heappop(
            partitions
        ), heappop(partitions)
        small_heap, large_heap = sorted((left, right), key=len)
        overlap = range(len(small_heap) + len(large_heap) - num_windows)
        ascending = [heappop(large_heap) for _ in overlap]
        descending = [heappop(small_heap) for _ in overlap][::-1]
        max_load = max(left_max, right_max)
        for (parent_load, parent), (child_load, child) in zip(ascending, descending):
            small_heap.append((parent_load + child_load, parent))
            merges.append((parent, child))
            max_load = max(max_load, parent_load + child_load)
        for window in small_heap:
            heappush(large_heap, window)
        min_load = large_heap[0][0] if len(large_heap) == num_windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, large_heap))
    roots = list(range(len(sizes)))
    for parent, child in reversed(merges):
        roots[child] = roots[parent]
    return roots, partitions[0][2]


def _compute_piece_offsets(lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return each piece's start offset within its window, preserving piece order."""
    order = np.argsort(windows, kind="stable")
    global_offsets = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(lengths)
    offsets[order] = (
        global_offsets - global_offsets[np.searchsorted(windows[order], windows[order])]
    )
    return offsets
