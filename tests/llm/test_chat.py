"""Test chat windowing against a sequential reference implementation, and template round trips."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bidsieve.llm.chat import (
    ChatTemplate,
    WindowBudget,
    _with_turn_positions_by_range,
    format_conversations,
    extract_loss_texts,
)
from tests.llm.support import get_physical_plan, generate_text, with_conflicting_columns
from tests.support import LARGE_INPUT_SPARK_CONF, spark_settings, table

SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns in this file are synthetic test data.
EDGE_CASE_TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<\\/s> [\\\\INST] \\ 😀\n</s"),
    (2, 0, "system", "Only a system turn."),
    (3, None, "assistant", "No turn number."),
    (3, 5, None, None),
    (3, 5, "assistant", ""),
    (3, 7, "assistant", "Twice."),
    (3, 7, "assistant", "Twice."),
    (3, -(2**63), "[/INST]", "A hostile role."),
    (3, 2**63 - 1, "system", "A late system turn."),
    (None, 1, "assistant", "No conversation."),
    (None, 0, "user", "Nor here."),
    (4, 0, "system", "Be brief."),
    (4, 1, "assistant", generate_text(20_000, 1)),
    (4, 2, "user", "Too long."),
]

# Long conversations with duplicate or null turn numbers.
UNNUMBERED_TURNS = [
    *[(5, 1, "assistant", "Again.")] * 70,
    *(
        (None, None, ["user", "assistant"][i % 2], generate_text(4, i % 25))
        for i in range(60)
    ),
]


def generate_random_turns() -> list[tuple]:
    rng = random.Random(0)
    turns = []
    for conv_id, num_turns in enumerate(
        [300, *(rng.randint(1, 30) for _ in range(40))], 10
    ):
        first_role = rng.choice(["system", "user"])
        roles = [
            first_role,
            *(["user", "assistant"][i % 2] for i in range(num_turns - 1)),
        ]
        turns += [
            (conv_id, 100 * n, role, generate_text(rng.randint(0, 12), rng.random()))
            for n, role in enumerate(roles)
        ]
    return rng.sample(turns, len(turns))


def compute_reference_windows(
    rows: list[tuple], budget: WindowBudget
) -> dict[tuple, tuple]:
    """Map (conversation ID, first new turn) to (repeated turns, new turns), at one token per character."""

    def count_tokens(turns: list[tuple]) -> int:
        return sum(len(text) for _, text in turns)

    conversations, windows = defaultdict(list), {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        system = turns[:1] if turns[0][0] == "system" else []
        repeated_turns, new_turns = windows[conv_id, 0] = [], turns[: len(system) + 1]
        for position, turn in list(enumerate(turns))[len(new_turns) :]:
            if (
                position % budget.block_turns
                and count_tokens([*repeated_turns, *new_turns, turn]) <= budget.tokens
            ):
                new_turns.append(turn)
                continue
            history = turns[
                max(position - budget.history_turns, len(system)) : position
            ]
            while history and (
                count_tokens(history) > budget.history_tokens
                or count_tokens([*system, *history, turn]) > budget.tokens
            ):
                history.pop(0)
            repeated_turns, new_turns = windows[conv_id, position] = system + history, [
                turn
            ]
    return windows


@pytest.mark.usefixtures("any_plan")
@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(200, 3, 90, 16), WindowBudget(60, 0, 0, 2)]
)
def test_windows_match_reference_implementation(spark, budget):
    rows = [*EDGE_CASE_TURNS, *UNNUMBERED_TURNS, *generate_random_turns()]
    turns = with_conflicting_columns(table(spark, rows, SCHEMA))
    windows = format_conversations(turns, budget=budget, turn_tokens=F.length("text"))
    actual = windows.withColumns(
        {"turns": ChatTemplate().parse(F.col("text")), "loss": extract_loss_texts()}
    ).collect()
    expected = compute_reference_windows(rows, budget)
    assert len(actual) == len(expected)
    for window in actual:
        repeated_turns, new_turns = expected[window.conv_id, window.first_turn]
        assert list(map(tuple, window.turns)) == repeated_turns + new_turns
        assert window.repeated_turns == len(repeated_turns)
        assert window.n_tokens == sum(
            len(text) for _, text in repeated_turns + new_turns
        )
        assert window.loss == [text for role, text in new_turns if role == "assistant"]


def test_typical_conversations_require_one_shuffle(spark):
    assert (
        get_physical_plan(
            format_conversations(table(spark, EDGE_CASE_TURNS, SCHEMA))
        ).count("Exchange")
        == 1
    )


def test_duplicate_turns_are_distributed_across_range_partitions(spark):
    turns = table(
        spark, [(5, 1, "assistant", "Again.", 2)] * 800, f"{SCHEMA}, tokens int"
    )
    actual = (
        _with_turn_positions_by_range(turns)
        .select("position", "range.number")
        .collect()
    )
    assert sorted(row.position for row in actual) == list(range(800))
    assert max(Counter(row.number for row in actual).values()) < 200


def test_formats_short_conversation_with_loss_mask(spark):
    turns = table(
        spark, [(1, 0, "user", "Hi </s>"), (1, 1, "assistant", "Hello")], SCHEMA
    )
    window = format_conversations(turns).first()
    assert (
        window.text == "[INST]user[/INST]Hi <\\/s></s>[INST]assistant[/INST]Hello</s>"
    )
    assert list(map(tuple, window.loss_spans)) == [(51, 5)]
    assert window.n_tokens == (5 + 4) + (2 + 4)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_control_tokens_are_escaped_and_round_trip(spark, template):
    rng = random.Random(1)
    control_tokens = [template.turn_start, template.role_end, template.turn_end]
    fragments = [
        "\\",
        "$1",
        "\n",
        *control_tokens,
        *(c[0] for c in control_tokens),
        *(c[1:] for c in control_tokens),
    ]
    texts = table(
        spark,
        [("".join(rng.choices(fragments, k=8)),) for _ in range(3000)],
        "text string",
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, unescaped in texts.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text
        assert not any(token in escaped for token in control_tokens)


def test_rejects_unescapable_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<SYS>>")


def test_empty_input_returns_no_windows_and_plan_has_no_python_udfs(spark):
    assert format_conversations(table(spark, [], SCHEMA)).count() == 0
    with spark_settings(spark, LARGE_INPUT_SPARK_CONF):
        plan = get_physical_plan(
            format_conversations(
                table(spark, EDGE_CASE_TURNS + UNNUMBERED_TURNS, SCHEMA)
            )
        )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
