"""Tests that operators that number rows or keep per-task state are deterministic under task retries."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame

from bidsieve.llm.chat import format_conversations
from bidsieve.llm.packing import pack_documents
from bidsieve.llm.sharding import shard_documents
from bidsieve.llm.token_counts import count_tokens
from bidsieve.llm.token_store import write_token_store
from bidsieve.llm.tokenizer import resolve_tokenizer_path
from bidsieve.sources.scratch import new_scratch_path
from tests.llm.support import BYTE_BPE, EDGE_CASE_DOCUMENTS
from tests.support import LARGE_INPUT_SPARK_CONF, spark_settings, table


def assert_unchanged_by_failures(rows: DataFrame, operator) -> None:
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost, made up for the test")

    flaky_df = rows.mapInArrow(fail_on_first_attempt, rows.schema)
    assert sorted(map(str, operator(flaky_df).collect())) == sorted(
        map(str, operator(rows).collect())
    )


def test_task_retries_do_not_change_long_conversation_windows(spark):
    # These conversation turns are synthetic test data.
    rows = [
        (index % 40 // 39, index % 3, "assistant", f"Answer {index % 5}.")
        for index in range(400)
    ]
    turns_df = table(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    with spark_settings(spark, LARGE_INPUT_SPARK_CONF):
        assert_unchanged_by_failures(turns_df, format_conversations)


def test_task_retries_do_not_change_operator_output(spark, side_by_side):
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    docs = table(
        spark, EDGE_CASE_DOCUMENTS + [(10, "Again.")] * 30, "doc_id long, text string"
    ).coalesce(2)
    operators = {
        "token store": lambda df: write_token_store(
            df, new_scratch_path(spark), tokenizer_path, 0
        ).documents(),
        "token counts": lambda df: count_tokens(df, tokenizer_path),
        "packing": lambda df: pack_documents(df, tokenizer_path, 0),
        "sharding": lambda df: shard_documents(df, 3),
    }
    cases = {name: (docs, operator) for name, operator in operators.items()}
    side_by_side(assert_unchanged_by_failures, cases)
