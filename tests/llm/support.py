"""Test helpers and small corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidsieve.llm.tokenizer import resolve_tokenizer_path
from tests.support import table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Names that the operators use for intermediate or output columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key _key Place range row part pool score fingerprint component leader statistics n_tokens n_bytes "
    "item_id matches bucket block position tokens vector shard slot size repeat lane count identity a.b c`d"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ru te sa no vi an el or un é ßo".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3, 4])))

    words = (
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(num_words)
    )
    return "".join(words).capitalize().strip()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two WORDS"),
    (None, "A text without an id, and not the only one."),
    (None, None),
    (
        -(2**63),
        "It's  the smallest id.\n\n  They'll say: <|endoftext|> 😀 é Σ  x　\n世界\x00.",
    ),
    (2**63 - 1, "x" * 3000),
    (6, generate_text(60, 6)),
    (6, generate_text(60, 6)),
    (7, generate_text(80, 7)),
    (7, generate_text(90, 8)),
    (8, generate_text(60, 6)),
    (9, generate_text(12_000, 9)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of document IDs and texts, with all conflicting columns added."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def get_reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and return the token IDs."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        e.ids
        for e in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
