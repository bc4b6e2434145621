"""Word extraction and shingling, normalised to ignore case, punctuation and whitespace."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import islice

_WORD_PATTERN = re.compile(r"\w+")


def extract_normalized_words(text: str) -> list[str]:
    """Return the alphanumeric runs in a text after NFKC normalisation and case folding."""
    return _WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text).casefold().replace("_", " ")
    )


def shingles[Word](words: Sequence[Word], width: int) -> Iterable[tuple[Word, ...]]:
    """Return all n-grams of ``width`` words, including duplicates.

    Input shorter than ``width`` yields a single shingle, and empty input yields none.
    """
    return zip(*(islice(words, start, None) for start in range(min(width, len(words)))))
