"""Near-duplicate detection with SimHash.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC 2002. Finding the
groups reads the texts once and never shuffles them. Fingerprints are deduplicated before the search,
so any number of exact duplicates is searched as a single point.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bidsieve.llm.corpus import KEY_TYPE, select_keyed_texts, select_one_row_per_key
from bidsieve.llm.popcount_grid import find_spanning_edges
from bidsieve.llm.words import shingles
from bidsieve.llm.workers import slice_text_batches
from bidsieve.operators.components import connected_components
from bidsieve.operators.lookup import build_lookup
from bidsieve.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_HASHES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Returns a signed 64-bit integer.
    """
    shingle_bytes = map(b" ".join, shingles(text.lower().split(), shingle_words))
    hashes = map(xxh64_intdigest, shingle_bytes, repeat(HASH_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _HASHES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and ``component_id`` is the
    smallest document id in each connected component.

    A text with too few words forms one shingle. Null, empty and blank texts have fingerprint 0, which
    is matched like any other. Duplicate rows are preserved. ``component_id`` is null only if all ids
    in the component are null. Empty input returns an empty result. Other columns are ignored.
    """
    groups_df = _with_canonical_key(docs, shingle_words, max_distance)
    return groups_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per group from :func:`find_near_duplicate_groups`, choosing the smallest id."""
    return select_one_row_per_key(
        docs,
        _with_canonical_key(docs, shingle_words, max_distance).filter("key = leader"),
    )


def _with_canonical_key(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its component's canonical (first) key as ``leader``."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = [fingerprint(text, shingle_words) for text in texts]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    fingerprints_df = materialize(
        select_keyed_texts(docs).mapInArrow(
            compute_fingerprints, f"key {KEY_TYPE}, fingerprint long"
        )
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "first"
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            min_key, F.count("*").alias("documents")
        )
    )
    joined_df = build_lookup(
        _find_canonical_keys(distinct_df, max_distance), ["fingerprint"], "documents"
    )(fingerprints_df)
    return joined_df.select(
        "key", "fingerprint", F.coalesce("leader", "key").alias("leader")
    )


def _find_canonical_keys(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the canonical key (``leader``) for each fingerprint with multiple documents or a near duplicate."""
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    joined_df = distinct_df.join(components_df, "fingerprint", "left")
    duplicates_df = materialize(
        joined_df.filter("documents > 1 OR component IS NOT NULL")
    )
    component_keys_df = (
        duplicates_df.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("best"), F.count("*").alias("size"))
    )
    canonical_key = F.coalesce("best", "first")["key"].alias("leader")
    return build_lookup(component_keys_df, ["component"], "size")(duplicates_df).select(
        "fingerprint", "documents", canonical_key
    )
