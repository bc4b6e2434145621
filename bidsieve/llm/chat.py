"""Format conversations into token-budgeted training windows using only DataFrame operations.

Cumulative token counts determine the spans of whole turns that fit the budget. Every window starts
with the conversation's system turn and repeats a few turns of history. The loss mask covers only the
window's new assistant texts, so each is a training target exactly once.

Windows are computed within blocks of turns; the system turn and required history are replicated to
each block. Regular conversations need a single shuffle. A conversation too long for one task is indexed
with a range sort, however its turn numbers are distributed, and its blocks are spread across all tasks.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.operators.key_filter import KeyFilter
from bidsieve.operators.lookup import build_lookup
from bidsieve.operators.sizing import get_cpu_bound_partition_count
from bidsieve.session import HOT_KEY_ROWS
from bidsieve.sources.scratch import materialize, working_tables

_TURN_ORDER = ("turn", "role", "text", "tokens")

# Matches short runs of letters or digits, or any other single symbol: about one subword token each.
_APPROX_TOKEN_PATTERN = r"[A-Za-z]{1,4}|\d{1,3}|\S"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for formatting a turn as ``turn_start role role_end text turn_end``.

    A delimiter inside a role or text is escaped with a backslash after its first character; one that
    already has backslashes there gets one more. Escaping is reversible and changes nothing else.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        delimiters = astuple(self)
        reserved = {delim[:1] for delim in delimiters} | {"\\"}
        if any(
            len(delim) < 2 or delim[0] == "\\" or reserved & set(delim[1:])
            for delim in delimiters
        ):
            raise ValueError(
                "Control strings need a first character that none has later, and no backslash"
            )

    def escape(self, text: Column) -> Column:
        """Escape all delimiters in the text."""
        return F.regexp_replace(text, self._opening(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return F.regexp_replace(text, self._opening(r"\\+") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted window into the ``role`` and ``text`` of each turn."""
        turn_start, role_end, turn_end = map(re.escape, astuple(self))
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def _opening(self, backslashes: str) -> str:
        first_char_patterns = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in astuple(self)
        )
        return f"({'|'.join(first_char_patterns)})"


@dataclass(frozen=True)
class WindowBudget:
    """Limits on tokens per window, repeated history, and turns per block."""

    tokens: int = 1024
    history_turns: int = 3
    history_tokens: int = 512
    block_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.block_turns or self.block_turns < 2:
            raise ValueError("block_turns must be at least 2 and exceed history_turns")


def estimate_token_count(text: Column) -> Column:
    """Estimate a turn's token count without a tokenizer, adding four for its role and delimiters."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_APPROX_TOKEN_PATTERN)) + 4


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: WindowBudget = WindowBudget(),
    turn_tokens: Column | None = None,
) -> DataFrame:
    """Build one row per training window from turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    The output columns are ``conv_id``, ``first_turn`` (zero-based position of the first new turn),
    ``repeated_turns`` (number of leading turns shared with earlier windows), ``n_tokens``, ``text`` and
    ``loss_spans`` (``start`` and ``length`` in code points). Pass ``turn_tokens`` to budget with
    exact counts instead of :func:`estimate_token_count`.

    Only a first turn with the system role counts as the system turn. Turns are never truncated: one
    that cannot fit gets its own over-budget window. A null role or text is treated as empty. Turns are
    ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. Null ids form one
    conversation. Empty input gives an empty result. Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    token_count = (
        estimate_token_count(text)
        if turn_tokens is None
        else F.coalesce(turn_tokens, F.lit(0))
    )
    sort_key = F.struct(F.isnull("turn").alias("missing"), "turn")
    normalized = turns.select("conv_id", sort_key, role, text, token_count).toDF(
        "conv_id", *_TURN_ORDER
    )

    def build_windows(indexed_turns: DataFrame) -> DataFrame:
        blocks = _build_blocks(indexed_turns, template, budget).withColumn(
            "spans", _compute_window_spans(budget)
        )
        return blocks.select("conv_id", F.inline(F.transform("spans", _build_window)))

    turn_counts = normalized.groupBy("conv_id").count()
    hot_keys = materialize(
        turn_counts.filter(F.col("count") > HOT_KEY_ROWS.of(turns.sparkSession))
    )
    if hot_keys.isEmpty():
        return build_windows(_with_turn_positions(normalized))
    key_filter = KeyFilter(hot_keys, ["conv_id"])
    regular = _with_turn_positions(key_filter.others(normalized))
    skewed = _with_turn_positions_by_range(key_filter.matching(normalized))
    return build_windows(regular).union(build_windows(skewed))


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substring("text", span["start"] + 1, span["length"])
        ),
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation, and the conversation's ``last_position``."""
    conv_window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    unbounded_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(conv_window).cast("long") - 1
    return turns.withColumns(
        {"position": position, "last_position": F.count("*").over(unbounded_window) - 1}
    )


def _with_turn_positions_by_range(turns: DataFrame) -> DataFrame:
    """Like :func:`_with_turn_positions`, but range-partition each conversation to sort it in parallel."""
    sort_keys = ("conv_id", *_TURN_ORDER, "copy")
    with working_tables(turns.sparkSession) as keep_only:
        # Duplicate rows are interchangeable, so any id breaks ties. Materialize it to be stable on task retry.
        with_ids = materialize(
            turns.withColumn("copy", F.monotonically_increasing_id())
        )
        sorted_turns = with_ids.repartitionByRange(
            get_cpu_bound_partition_count(turns), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        # A struct join key also matches when the conversation id is null.
        range_key = F.struct("conv_id", F.spark_partition_id().alias("number")).alias(
            "range"
        )
        sequence_id = F.monotonically_increasing_id().alias("place")
        numbered = materialize(
            sorted_turns.select(*turns.columns, range_key, sequence_id)
        )
        keep_only(numbered)
    conv_window = Window.partitionBy("range.conv_id")
    count = F.col("count")
    range_offset = F.sum(count).over(conv_window.orderBy("range.number")) - count
    range_stats = (
        numbered.groupBy("range")
        .agg(F.count("*").alias("count"), F.min("place").alias("first_place"))
        .withColumns(
            {
                "earlier": range_offset,
                "last_position": F.sum(count).over(conv_window) - 1,
            }
        )
    )
    with_range_stats = build_lookup(range_stats, ["range"], "count")
    return with_range_stats(numbered).withColumn(
        "position", F.expr("earlier + place - first_place")
    )


def _build_blocks(
    turns: DataFrame, template: ChatTemplate, budget: WindowBudget
) -> DataFrame:
    """Return one row per block with its ``system`` turn, if any, and its other ``turns``, history first."""
    position = F.col("position")
    is_system = (position == 0) & (F.col("role") == "system")
    last_needed_at = F.least(
        F.when(~is_system, position + budget.history_turns), "last_position"
    )
    block_ids = F.sequence(
        F.floor(position / budget.block_turns),
        F.floor(last_needed_at / budget.block_turns),
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    replicated = turns.select(
        "conv_id",
        "position",
        "tokens",
        is_system.alias("is_system"),
        F.concat(
            header, template.escape(F.col("text")), F.lit(template.turn_end)
        ).alias("written"),
        F.when(F.col("role") == "assistant", F.length(header)).alias("target_start"),
        F.explode(block_ids).alias("block"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("position")
    char_count = F.length("written")
    turn_struct = F.struct(
        "position",
        "is_system",
        "written",
        "target_start",
        (char_count - F.col("target_start") - len(template.turn_end)).alias(
            "target_chars"
        ),
        (F.sum("tokens").over(block_window) - F.col("tokens")).alias("tokens_before"),
        F.sum("tokens").over(block_window).alias("tokens_after"),
        (F.sum(char_count).over(block_window) - char_count).alias("chars_before"),
        (position >= F.col("block") * budget.block_turns).alias("is_own"),
    )
    grouped = replicated.withColumn("turn", turn_struct).groupBy("conv_id", "block")
    return grouped.agg(F.sort_array(F.collect_list("turn")).alias("sent")).select(
        "conv_id",
        F.when(F.col("sent")[0]["is_system"], F.col("sent")[0]).alias("system"),
        F.filter("sent", lambda turn: ~turn["is_system"]).alias("turns"),
    )


def _get_turn(index: Column) -> Column:
    return F.get("turns", index)


def _window_token_count(first: Column, last: Column) -> Column:
    """Count the tokens in the system turn plus the block's turns from ``first`` to ``last``, inclusive."""
    span_tokens = _get_turn(last)["tokens_after"] - _get_turn(first)["tokens_before"]
    return F.coalesce("system.tokens_after", F.lit(0)) + F.coalesce(
        span_tokens, F.lit(0)
    )


def _compute_window_spans(budget: WindowBudget) -> Column:
    """Split a block into windows, each as the indexes of its first ``shown``, first ``new`` and ``last`` turn."""

    def make_span(start: Column, first_new: Column, last: Column) -> Column:
        return F.struct(
            start.alias("shown"), first_new.alias("new"), last.alias("last")
        )

    def start_span(first_new: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_tokens = (
                _get_turn(first_new)["tokens_before"]
                - _get_turn(start)["tokens_before"]
            )
            return (history_tokens <= budget.history_tokens) & (
                _window_token_count(start, first_new) <= budget.tokens
            )

        starts = F.filter(
            F.sequence(
                F.greatest(first_new - budget.history_turns, F.lit(0)), first_new
            ),
            fits_budget,
        )
        return make_span(F.coalesce(F.get(starts, 0), first_new), first_new, first_new)

    def add_turn(spans: Column, index: Column) -> Column:
        current = F.try_element_at(spans, F.lit(-1))
        extended = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1), current.withField("last", index)
        )
        within_budget = _window_token_count(current["shown"], index) <= budget.tokens
        return (
            F.when(~_get_turn(index)["is_own"], spans)
            .when(current.isNotNull() & within_budget, extended)
            .otherwise(F.array_append(spans, start_span(index)))
        )

    empty_spans = F.array().cast("array<struct<shown int, new int, last int>>")
    greedy_spans = F.aggregate(
        F.transform("turns", lambda _, index: index), empty_spans, add_turn
    )
    return F.when(F.size("turns") > 0, greedy_spans).otherwise(
        F.array(make_span(F.lit(0), F.lit(0), F.lit(-1)))
    )


def _build_window(span: Column) -> Column:
    def slice_turns_from(first: Column) -> Column:
        return F.slice("turns", first + 1, span["last"] - first + 1)

    system_text = F.coalesce("system.written", F.lit(""))
    system_is_new = F.coalesce(
        F.col("system.is_own") & (span["new"] == 0), F.lit(False)
    )
    system_is_repeated = F.col("system").isNotNull() & ~system_is_new
    char_offset = F.length(system_text) - _get_turn(span["shown"])["chars_before"]

    def build_loss_span(turn: Column) -> Column:
        start = char_offset + turn["chars_before"] + turn["target_start"]
        return F.struct(
            start.cast("int").alias("start"), turn["target_chars"].alias("length")
        )

    target_turns = F.filter(
        slice_turns_from(span["new"]), lambda turn: turn["target_start"].isNotNull()
    )
    return F.struct(
        F.when(system_is_new, 0)
        .otherwise(_get_turn(span["new"])["position"])
        .alias("first_turn"),
        (span["new"] - span["shown"] + system_is_repeated.cast("int")).alias(
            "repeated_turns"
        ),
        _window_token_count(span["shown"], span["last"]).alias("n_tokens"),
        F.concat(
            system_text, F.array_join(slice_turns_from(span["shown"])["written"], "")
        ).alias("text"),
        F.transform(target_turns, build_loss_span).alias("loss_spans"),
    )
