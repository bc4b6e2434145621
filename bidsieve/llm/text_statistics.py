"""Language-independent text features, transformed to be roughly normally distributed for typical prose.

Ratios use the variance-stabilising arcsine square root transform, and lengths are log-transformed.
Word repetition is measured in fixed-size chunks, and the word count enters as its inverse square root,
so very long texts have features comparable to those of typical length.
"""

from __future__ import annotations

import string
from itertools import batched, pairwise
from math import asin, log1p, sqrt

import numpy as np

CHUNK_WORDS = 128

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _BYTE_CLASSES.values()]
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
    "short_words",
    "word_length",
    "word_length_spread",
    "brevity",
)


def compute_text_features(text: bytes) -> list[float]:
    """Compute the features in :data:`FEATURE_NAMES` for a full UTF-8 text. All are finite, even for empty text."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    num_words = max(len(words), 1)
    word_lengths = (
        np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    )
    repeated_words = repeated_bigrams = 0
    for chunk in batched(words, CHUNK_WORDS):
        repeated_words += len(chunk) - len(set(chunk))
        repeated_bigrams += len(chunk) - 1 - len(set(pairwise(chunk)))
    byte_class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = (
        *(byte_class_counts / max(len(text), 1)),
        repeated_words / num_words,
        repeated_bigrams / num_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        np.count_nonzero(word_lengths <= 3) / num_words,
    )
    mean = word_lengths.sum() / num_words
    stddev = sqrt(max(word_lengths @ word_lengths / num_words - mean**2, 0))
    return [
        *(asin(sqrt(ratio)) for ratio in ratios),
        log1p(mean),
        log1p(stddev),
        1 / sqrt(1 + len(words)),
    ]
