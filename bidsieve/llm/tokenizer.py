"""Run public tokenizers in Spark tasks, producing the same ids as the underlying libraries.

A *seam* is a guaranteed safe split point in a text: no token spans it, and the two sides tokenize
independently. Splitting at seams lets a worker encode each distinct word once instead of at every
occurrence, and lets very large texts be encoded in parallel. Texts are left unsplit for tokenizers
with no known safe split points.
"""

from __future__ import annotations

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bidsieve.llm.workers import WorkerCachedValue, to_binary_array, flatten_to_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Entry count and word length limits for the per-worker cache. A full cache uses about 150 MB.
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 40

_WORD_BATCH_SIZE = 4096

# Pre-tokenizers that split text into runs of letters, digits or other symbols, without lookbehind.
# Whitespace after non-whitespace starts a new run, as does a period or comma after a letter.
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    _BYTE_LEVEL_CONFIG | {"use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

# Normalisers that use no context across those boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_BLANK = _build_byte_mask(b" \n")
_IS_BLANK_OR_PUNCTUATION = _build_byte_mask(b" \n.,")
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())

# The last two UTF-8 bytes of each non-ASCII whitespace character. U+180E is one in older Unicode versions.
_UNICODE_SPACE_SUFFIXES = np.array(
    [
        int.from_bytes(c.encode()[-2:])
        for c in map(chr, range(0x80, 0x3001))
        if c.isspace() or c == "\u180e"
    ]
)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where a space or newline follows non-whitespace, or a period or comma follows a letter."""
    candidates = np.flatnonzero(_IS_BLANK_OR_PUNCTUATION[data[2:]]) + 2
    prev = data[candidates - 1]
    after_space = (prev <= 0x20) | np.isin(
        data[candidates - 2].astype(np.int32) << 8 | prev, _UNICODE_SPACE_SUFFIXES
    )
    return candidates[
        np.where(_IS_BLANK[data[candidates]], ~after_space, _IS_LETTER[prev])
    ]


def _splits_at_word_ends(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    def matches_any(step: dict, known_configs: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in known_configs)

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        matches_any(first, _WORD_PRE_TOKENIZERS)
        and all(matches_any(step, (_BYTE_LEVEL_CONFIG,)) for step in rest)
        and all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and not config["model"].get("dropout")
        and not any(token["rstrip"] for token in config["added_tokens"])
        and not any(
            set(token["content"]) & set(" \n.,") for token in config["added_tokens"]
        )
    )


class JsonTokenizer:
    """Wrapper for a Hugging Face ``.json`` tokenizer, without added special tokens, truncation or padding."""

    def __init__(self, source: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(source)
        self._library.no_truncation()
        self._library.no_padding()
        self._has_seams = _splits_at_word_ends(json.loads(source))
        self._remembered: dict[bytes, bytes] = {}

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets of safe split points in UTF-8 data."""
        return _find_word_ends(data) if self._has_seams else np.empty(0, np.int64)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end character offsets of each token."""
        return self._library.encode(text, add_special_tokens=False).offsets

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.encode(texts)[1])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self.seams(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        distinct_encodings = self._word_ids(
            words.dictionary.to_numpy(zero_copy_only=False)
        )
        id_bytes, word_offsets = flatten_to_bytes(
            distinct_encodings.take(words.indices)
        )
        ids = id_bytes.view(TOKEN_ID_DTYPE)
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _word_ids(self, words: np.ndarray) -> pa.LargeBinaryArray:
        encoded_words = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            indices = cache_misses[start : start + _WORD_BATCH_SIZE]
            self._make_room(len(indices))
            texts = [word.decode() for word in words[indices]]
            encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
            for index, word, encoding in zip(indices, words[indices], encodings):
                encoded_words[index] = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                if len(word) <= MAX_CACHED_WORD_BYTES:
                    self._remembered[word] = encoded_words[index]
        return pa.array(encoded_words, pa.large_binary())

    def _make_room(self, words: int) -> None:
        """Evict the newer half of the cache if it would overflow; frequent words tend to be cached early."""
        if len(self._remembered) + words > REMEMBERED_WORDS:
            for _ in range(len(self._remembered) // 2):
                self._remembered.popitem()


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece ``.model`` tokenizer, without BOS or EOS tokens."""

    def __init__(self, source: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=source)
        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        self._has_seams = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets of spaces that end a word, provided no vocabulary piece spans one."""
        word_ends = _find_word_ends(data)
        return word_ends[(data[word_ends] == ord(" ")) & self._has_seams]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end character offsets of each token."""
        return self._library.encode(text, return_type="offset_mapping")["offsets"]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.array(
            [len(self._library.encode(text)) for text in texts.to_pylist()], np.int64
        )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> WorkerCachedValue:
    """Read a tokenizer file on the driver and broadcast it, so executors do not need a local copy."""
    tokenizer_cls = SentencePieceTokenizer if path.endswith(".model") else JsonTokenizer
    return WorkerCachedValue(spark, tokenizer_cls, Path(path).read_bytes())
