"""Find licence notices and texts in documents by the Dice coefficient over word bigrams.

For a passage with ``p`` bigrams and a template with ``t``, whose multiset intersection has size
``s``, the coefficient is ``2s / (p + t)``. To reach a threshold ``d``, both ``s`` and ``p`` must be
at least ``t * d / (2 - d)``, and ``p`` at most ``t * (2 - d) / d``. The first bound prunes nearly
every template at the document level. The others leave few passages to compare exactly.

Licences share text, so a passage may match several templates. The one with the highest *agreement*
is selected: the number of matched bigrams in the passage and template, minus the number of unmatched
ones. A lightly edited licence thus outranks a shorter one that it contains verbatim.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidsieve.llm.corpus import select_id_and_text
from bidsieve.llm.license_templates import TEMPLATES, LicenseTemplate
from bidsieve.llm.words import extract_normalized_words
from bidsieve.llm.workers import WorkerCachedValue, slice_text_batches
from bidsieve.operators.sizing import spread

type Bigram = tuple[str, str]

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int64(),
        "words": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


class LicenseMatch(NamedTuple):
    """A passage that matches a template. Its offset and length are measured in normalized words."""

    license: str
    category: str
    dice: float
    first_word: int
    words: int


class _CompiledTemplate(NamedTuple):
    template: LicenseTemplate
    name_words: frozenset[str]
    bigrams: Counter[Bigram]
    size: int
    smallest: int
    largest: int


class LicenseMatcher:
    """Matches text against licence templates using an inverted index of bigrams."""

    def __init__(self, templates: Sequence[tuple], threshold: float) -> None:
        self._threshold = threshold
        self._patterns = []
        self._holders = defaultdict(list)
        ratio = threshold / (2 - threshold)
        for template_idx, template in enumerate(map(LicenseTemplate._make, templates)):
            bigrams = Counter(pairwise(extract_normalized_words(template.text)))
            size = bigrams.total()
            name_words = frozenset(extract_normalized_words(template.must_name))
            bounds = ceil(round(size * ratio, 9)), floor(round(size / ratio, 9))
            self._patterns.append(
                _CompiledTemplate(template, name_words, bigrams, size, *bounds)
            )
            for bigram, count in bigrams.items():
                self._holders[bigram].append((template_idx, count))
        self._known = frozenset(self._holders)

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return non-overlapping matches, best first, resolving overlaps by rank."""
        words = extract_normalized_words(text)
        shared_counts = Counter()
        for bigram in self._known.intersection(pairwise(words)):
            for template_idx, count in self._holders[bigram]:
                shared_counts[template_idx] += count
        candidates = [
            self._patterns[i]
            for i, count in shared_counts.items()
            if count >= self._patterns[i].smallest
        ]
        if not candidates:
            return []
        occurrences = [
            (position, bigram)
            for position, bigram in enumerate(pairwise(words))
            if bigram in self._known
        ]
        ranked = []
        for pattern in candidates:
            passages = sorted(
                self._passages(pattern, occurrences, words),
                key=lambda m: (-m.dice, -m.words),
            )
            for match in _drop_overlapping_matches(passages):
                agreement = round(
                    (2 * match.dice - 1) * (match.words - 1 + pattern.size)
                )
                ranked.append((-agreement, -match.words, match.first_word, match))
        return list(_drop_overlapping_matches(match for *_, match in sorted(ranked)))

    def _passages(
        self,
        pattern: _CompiledTemplate,
        occurrences: list[tuple[int, Bigram]],
        words: list[str],
    ) -> Iterator[LicenseMatch]:
        """Yield the best matching passage, if any, starting at each occurrence of a template bigram."""
        positions, last_excess_starts = _find_bigram_hits(pattern, occurrences)
        stops = positions.searchsorted(positions + pattern.largest)
        for first_hit in np.flatnonzero(
            stops - np.arange(len(positions)) >= pattern.smallest
        ):
            start, hit_slice = int(positions[first_hit]), slice(
                first_hit, stops[first_hit]
            )
            sizes = positions[hit_slice] + 1 - start
            dice = (
                2
                * np.cumsum(last_excess_starts[hit_slice] < start)
                / (sizes + pattern.size)
            )
            candidate_ends = np.flatnonzero(dice >= self._threshold)
            for last_hit in candidate_ends[
                np.argsort(dice[candidate_ends], kind="stable")[::-1]
            ]:
                length = int(sizes[last_hit]) + 1
                if all(
                    word in words[start : start + length] for word in pattern.name_words
                ):
                    name = pattern.template.license
                    category = pattern.template.category
                    yield LicenseMatch(
                        name, category, float(dice[last_hit]), start, length
                    )
                    break


def _find_bigram_hits(
    pattern: _CompiledTemplate, occurrences: list[tuple[int, Bigram]]
) -> np.ndarray:
    """Locate the template's bigrams in the text and return a two-row array.

    The first row holds the hit positions. The second holds the last passage start for which each hit
    would exceed that bigram's count in the template, or -1 if there is none.
    """
    hits, positions_by_bigram = [], defaultdict(list)
    for position, bigram in occurrences:
        if max_count := pattern.bigrams.get(bigram):
            previous_positions = positions_by_bigram[bigram]
            hits.append(
                (
                    position,
                    (
                        previous_positions[-max_count]
                        if len(previous_positions) >= max_count
                        else -1
                    ),
                )
            )
            previous_positions.append(position)
    return np.array(hits).T


def _drop_overlapping_matches(
    matches: Iterable[LicenseMatch],
) -> Iterator[LicenseMatch]:
    """Yield matches in input order, skipping any that overlap one already yielded."""
    covered_positions = set()
    for match in matches:
        positions = range(match.first_word, match.first_word + match.words)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            yield match


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each full text for licences, without a shuffle. Case, punctuation and line breaks are ignored.

    Each output row has ``doc_id``, the ``license``, ``category`` and ``dice`` of its best match, and
    all ``matches`` in descending order of agreement. Ties go to the longer passage, then the earlier,
    then by licence name. Use :func:`~bidsieve.llm.license_templates.read_templates` to load full
    licence texts.

    Unmatched texts, including null and empty ones, get nulls and an empty ``matches`` array. Rows with
    null or duplicate ids are scanned independently. Empty input gives an empty result. Other columns
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    matcher = WorkerCachedValue(
        docs.sparkSession, LicenseMatcher, list(map(tuple, templates)), threshold
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matches = [matcher.get().scan(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], matches], schema=_SCAN_SCHEMA)

    scanned = select_id_and_text(spread(docs, "doc_id")).mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_SCHEMA)
    )
    best_match_columns = (
        F.get("matches", 0)[name].alias(name)
        for name in ("license", "category", "dice")
    )
    return scanned.select("doc_id", *best_match_columns, "matches")
