"""Find benchmark items inside documents by size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of its distinct word shingles that also
occur in the document. Jaccard similarity is a poor proxy when the document is much longer than the
item. Following Zhu et al., "LSH Ensemble", VLDB 2016, the indexed sets are therefore partitioned by
size, and each partition is searched with its own parameters.

Items are indexed by their bottom-k MinHash sketches. A partition's upper size bound limits how many
shingles a contained item can be missing, and its sketches are a few hashes longer than that limit.
A contained item must share at least that many extra hashes with the document, so there are no false
negatives at any document length. For each partition, a document's sketch consists of its hashes up
to the partition's maximum hash. Candidates are then verified against the actual shingles.

The index is broadcast to the workers, so the search does not shuffle the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bidsieve.llm.corpus import select_id_and_text, valid_text
from bidsieve.llm.words import extract_normalized_words, shingles
from bidsieve.llm.workers import WorkerCachedValue, slice_text_batches
from bidsieve.operators.sizing import spread
from bidsieve.sources.scratch import materialize

# Minimum number of sketch hashes that a contained item must share with the document.
GUARANTEED_HITS = 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCH_COLUMNS = ("doc_id", "item_id", "shared_shingles", "item_shingles")


@dataclass(frozen=True)
class ContainmentSettings:
    """Match criteria and the amount of benchmark text to index per pass over the corpus."""

    shingle_words: int = 5
    threshold: float = 0.8
    index_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")

    def may_lack(self, size: int) -> int:
        """Return how many of an item's ``size`` shingles can be missing from a matching document."""
        return size - ceil(round(self.threshold * size, 9))


class _SketchPartition(NamedTuple):
    """Sorted sketch hashes for one size partition, with the item index of each hash."""

    hashes: np.ndarray
    items: np.ndarray


class ContainmentIndex:
    """MinHash index for finding the benchmark texts contained in a document."""

    def __init__(self, texts: list[str], settings: ContainmentSettings) -> None:
        self._texts, self._settings = texts, settings
        self._needed_hits = np.zeros(len(texts), np.int64)
        sketches_by_size = defaultdict(dict)
        for item, text in enumerate(texts):
            words = extract_normalized_words(text)
            shingle_hashes = dict(
                zip(shingles(words, settings.shingle_words), self._hashes(words))
            )
            if size := len(shingle_hashes):
                upper_size = 1 << (size - 1).bit_length()
                sketch = sorted(shingle_hashes.values())[
                    : settings.may_lack(upper_size) + GUARANTEED_HITS
                ]
                sketches_by_size[upper_size][item] = np.array(sketch)
                self._needed_hits[item] = len(sketch) - settings.may_lack(size)
        self._partitions = [
            self._partition(sketches) for sketches in sketches_by_size.values()
        ]

    @staticmethod
    def _partition(sketches: dict[int, np.ndarray]) -> _SketchPartition:
        hashes = np.concatenate(list(sketches.values()))
        items = np.repeat(list(sketches), [len(sketch) for sketch in sketches.values()])
        order = np.argsort(hashes)
        return _SketchPartition(hashes[order], items[order])

    def _hashes(self, words: list[str]) -> np.ndarray:
        """Return one hash per shingle, in text order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, " ".join(words).encode().split()),
            np.uint64,
            len(words),
        )
        width = min(self._settings.shingle_words, len(words))
        hashes = word_hashes[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        return hashes

    def candidates(self, words: list[str]) -> np.ndarray:
        """Return the items that share enough sketch hashes with a document, with no false negatives."""
        hashes, hits = self._hashes(words), []
        for indexed_hashes, items in self._partitions:
            sketch = hashes[hashes <= indexed_hashes[-1]]
            for shared_hash in set(
                sketch[indexed_hashes[indexed_hashes.searchsorted(sketch)] == sketch]
            ):
                hits.append(
                    items[
                        indexed_hashes.searchsorted(
                            shared_hash
                        ) : indexed_hashes.searchsorted(shared_hash, "right")
                    ]
                )
        if not hits:
            return np.empty(0, np.int64)
        items, counts = np.unique(np.concatenate(hits), return_counts=True)
        return items[counts >= self._needed_hits[items]]

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the index, shared shingle count and total shingle count of each item in the text."""
        words = extract_normalized_words(text)
        width = self._settings.shingle_words
        candidate_shingles = {
            item: set(shingles(extract_normalized_words(self._texts[item]), width))
            for item in self.candidates(words)
        }
        shared_shingles = (
            set()
            .union(*candidate_shingles.values())
            .intersection(shingles(words, width))
            if candidate_shingles
            else set()
        )
        for item, item_shingles in candidate_shingles.items():
            if len(item_shingles - shared_shingles) <= self._settings.may_lack(
                len(item_shingles)
            ):
                yield item, len(item_shingles & shared_shingles), len(item_shingles)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``.
    Case, punctuation and spacing are ignored. A benchmark larger than ``index_bytes`` is indexed in
    chunks, with one pass over the documents per chunk.

    Null, empty and wordless texts match nothing. An item shorter than a shingle matches only a
    document with exactly the same words. Null ids are reported as null. Duplicate documents each
    produce their own rows, while benchmark items are deduplicated. If either input is empty, so is
    the result. Other columns are ignored.
    """
    texts = select_id_and_text(spread(docs, "doc_id"))
    match_dfs = []
    for index in _build_indexes(benchmark, settings):
        match_dfs.append(materialize(_find_matches(texts, index)))
        index.release()
    return reduce(DataFrame.union, match_dfs).selectExpr(
        "*", "shared_shingles / item_shingles AS containment"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would match, preserving all columns."""
    clean_docs, previous_index = docs, None
    for index in _build_indexes(benchmark, settings):
        if previous_index:
            clean_docs = materialize(clean_docs)
            previous_index.release()
        clean_docs = clean_docs.filter(_is_uncontaminated(index))
        previous_index = index
    return clean_docs


def _build_indexes(
    benchmark: DataFrame, settings: ContainmentSettings
) -> Iterator[WorkerCachedValue]:
    """Yield a worker-cached index and its item ids for each benchmark chunk, sized by ``index_bytes``."""

    def build_index(table: pa.Table) -> tuple[ContainmentIndex, pa.Array]:
        return (
            ContainmentIndex(table["text"].to_pylist(), settings),
            table["item_id"].combine_chunks(),
        )

    items = benchmark.select(
        F.col("item_id").cast("long"), valid_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    num_chunks = ceil(total_bytes / settings.index_bytes)
    for chunk_id in range(num_chunks):
        chunk_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        )
        yield WorkerCachedValue(
            benchmark.sparkSession, build_index, chunk_items.toArrow()
        )


def _find_matches(texts: DataFrame, cached_index: WorkerCachedValue) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            index, item_ids = cached_index.get()
            documents = enumerate(batch["text"].to_pylist())
            if matches := [
                (row_idx, *match)
                for row_idx, text in documents
                for match in index.search(text)
            ]:
                row_indices, item_indices, shared_counts, item_sizes = map(
                    pa.array, zip(*matches)
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(row_indices),
                        item_ids.take(item_indices),
                        shared_counts,
                        item_sizes,
                    ],
                    _MATCH_COLUMNS,
                )

    return texts.mapInArrow(
        search_batches, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )


def _is_uncontaminated(cached_index: WorkerCachedValue) -> Column:
    @F.arrow_udf("boolean")
    def contains_no_item(texts: pa.Array) -> pa.Array:
        index, _ = cached_index.get()
        return pa.array(
            [not any(index.search(text.as_py())) for text in texts], pa.bool_()
        )

    return contains_no_item(valid_text())
