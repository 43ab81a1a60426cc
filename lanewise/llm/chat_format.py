"""Format conversations as training text with a loss mask, using built-in Spark functions.

A template defines the markup, the roles to train on, and a finite-state machine that validates the role order. The
state machine runs in a single fold over a conversation's turns, and each turn becomes segments with their own loss flag.

Conversations too long for one task are split into parts. Each part runs the state machine from every state, and these
runs are composed into the result for the whole conversation, so no task ever holds all of its turns.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.distributed.ordering import running_total
from lanewise.functions import ColumnOrName, as_column
from lanewise.llm.selection import bloom_might_contain
from lanewise.llm.text import coalesce_empty

# Maximum number of turns collected into one row.
TURNS_PER_PART = 1024

# Maps each state to its allowed roles and their next states: an optional system prompt, then alternating user and
# assistant turns, with tool results allowed between two assistant turns.
ALTERNATING_TRANSITIONS = {
    "start": {"system": "prompted", "user": "asked"},
    "prompted": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}

# A special token in the text is encoded as the escape character followed by one of these markers. The first marker
# encodes the escape character itself.
_ESCAPE = "␛"
_MARKS = "①②③④⑤⑥⑦⑧⑨⑩⑪⑫⑬⑭⑮⑯⑰⑱⑲⑳"

# Schema of a state machine run. Casting to it makes the state nullable.
_RUN_SCHEMA = "struct<state string, taken bigint>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, the role, ``role_end``, the text, ``turn_end`` and ``after_turn``.

    The loss covers the text of the ``learned_roles``, plus their ``turn_end`` if ``learn_turn_end`` is set. The two
    turn delimiters and the ``reserved`` strings are special tokens, which are escaped in both texts and roles.
    The state machine starts in the first state of ``transitions``, and a conversation is complete if it ends in one of
    the ``final_states``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    after_turn: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        tokens = (self.turn_start, self.turn_end, *self.reserved, self.role_end)
        if (
            len(tokens) >= len(_MARKS)
            or not all(tokens)
            or set("".join(tokens)) & {_ESCAPE, *_MARKS}
        ):
            raise ValueError(f"these control strings cannot be escaped: {tokens}")

    def escape(self, text: ColumnOrName, *, is_role: bool = False) -> Column:
        """Escape all special tokens in the text. :meth:`unescape` restores the original exactly."""
        for token, escaped in self._codes()[: None if is_role else -1]:
            text = F.replace(text, F.lit(token), F.lit(escaped))
        return text

    def unescape(self, text: ColumnOrName) -> Column:
        """Restore a text or role that was encoded by :meth:`escape`."""
        for token, escaped in reversed(self._codes()):
            text = F.replace(text, F.lit(escaped), F.lit(token))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        tokens = (
            _ESCAPE,
            self.turn_start,
            self.turn_end,
            *self.reserved,
            self.role_end,
        )
        return [
            (token, _ESCAPE + marker)
            for token, marker in zip(tokens, _MARKS, strict=False)
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and ``part``.

    A conversation has one part unless it exceeds ``turns_per_part`` turns. It is then split at turn boundaries into
    ``n_parts`` zero-indexed parts that are formatted in parallel. Concatenating them gives the whole conversation.

    ``segments`` holds structs of ``text`` and ``loss``, and ``formatted`` is their concatenated text. The other columns
    describe the whole conversation: ``valid`` is true if the state machine accepted every turn, ``first_invalid_turn``
    is the zero-based index of the rejected turn, and ``complete`` is true if it ended in a final state. Invalid
    conversations are still formatted.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows count as separate turns. Rows with a null ``conv_id`` form a single conversation.
    """
    if turns_per_part < 2:
        raise ValueError("a part must have room for two turns")
    turns = turns.select(
        "conv_id",
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    long_conversations = materialize_to_parquet(
        turns.groupBy("conv_id").count().where(F.col("count") > turns_per_part)
    )
    may_be_long = bloom_might_contain(long_conversations, F.col("conv_id"))
    run = _run_state_machine(
        F.col("turns.role"), template, next(iter(template.transitions))
    )
    parts = turns.where(~may_be_long).groupBy("conv_id").agg(_collect_sorted_turns())
    parts = parts.withColumns(
        {"part": F.expr("0L"), "n_parts": F.expr("1L"), "run": run}
    )
    if max_turns := long_conversations.agg(F.max("count")).first()[0]:
        parts = parts.unionByName(
            _cut(turns.where(may_be_long), template, turns_per_part, max_turns)
        )
    segments = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    return parts.withColumn("segments", segments).select(
        "conv_id",
        "part",
        "n_parts",
        F.array_join("segments.text", "").alias("formatted"),
        "segments",
        F.isnotnull("run.state").alias("valid"),
        F.when(F.isnull("run.state"), F.col("run.taken")).alias("first_invalid_turn"),
        F.col("run.state")
        .isin(*template.final_states)
        .eqNullSafe(True)
        .alias("complete"),
    )


def parse_turns(
    formatted: ColumnOrName, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation back into structs of ``role`` and ``text``."""

    def parse_turn(raw_turn: Column) -> Column:
        fields = F.split(
            F.left(raw_turn, F.length(raw_turn) - suffix_length),
            re.escape(template.role_end),
            2,
        )
        return F.struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    suffix_length = len(template.turn_end + template.after_turn)
    raw_turns = F.filter(
        F.split(formatted, re.escape(template.turn_start)), lambda _, index: index > 0
    )
    return F.transform(raw_turns, parse_turn)


def extract_loss_text(
    segments: ColumnOrName, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    loss_segments = F.filter(as_column(segments), lambda segment: segment["loss"])
    return template.unescape(F.array_join(loss_segments["text"], ""))


def _collect_sorted_turns() -> Column:
    turn = F.struct(F.isnull("turn").alias("is_unnumbered"), "turn", "role", "text")
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _cut(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int, max_turns: int
) -> DataFrame:
    """Split long conversations into parts of ``turns``, each with the whole conversation's state machine ``run``."""
    # Wrap the ID in a struct to make the join key null-safe.
    keyed = turns.withColumn("conversation", F.struct("conv_id"))
    numbered = running_total(
        keyed, ["conversation"], [F.asc_nulls_last("turn"), "role", "text"], F.lit(1)
    )
    part = F.expr(f"(running_total - 1) div {turns_per_part} as part")
    n_parts = F.expr(f"(group_total - 1) div {turns_per_part} + 1 as n_parts")
    parts = materialize_to_parquet(
        numbered.groupBy("conversation", part, n_parts).agg(_collect_sorted_turns())
    )

    states = list(template.transitions)
    runs_by_state = F.array(
        *(_run_state_machine(F.col("turns.role"), template, state) for state in states)
    )
    partial_runs = parts.select("conversation", "part", runs_by_state.alias("runs"))
    turns_covered = turns_per_part
    while turns_covered < max_turns:
        grouped = partial_runs.groupBy(
            "conversation", F.expr(f"part div {turns_per_part} as part")
        )
        partial_runs = grouped.agg(
            _compose_runs(
                F.expr("sort_array(collect_list(struct(part, runs))).runs"), states
            )
        )
        turns_covered *= turns_per_part
    parts_with_run = skew_join(
        parts, partial_runs.selectExpr("conversation", "runs[0] as run"), "conversation"
    )
    return parts_with_run.select(
        "conversation.conv_id", "part", "n_parts", "turns", "run"
    )


def _compose_runs(partial_runs: Column, states: Sequence[str]) -> Column:
    """Compose the partial runs of consecutive turn ranges into ``runs``, with one entry per start state."""

    def extend_run(run: Column, next_runs: Column) -> Column:
        next_run = F.get(
            next_runs, F.array_position(F.lit(states), run["state"]).cast("int") - 1
        )
        return F.struct(
            next_run["state"], run["taken"] + F.coalesce(next_run["taken"], F.lit(0))
        ).cast(_RUN_SCHEMA)

    initial = F.array(*map(_initial_run, states))
    composed = F.aggregate(
        partial_runs,
        initial,
        lambda acc, runs: F.transform(acc, lambda run: extend_run(run, runs)),
    )
    return composed.alias("runs")


def _initial_run(state: str) -> Column:
    return F.struct(F.lit(state), F.lit(0)).cast(_RUN_SCHEMA)


def _run_state_machine(
    roles: Column, template: ChatTemplate, start_state: str
) -> Column:
    """Return the last ``state`` (null if a turn was rejected) and the number of accepted turns as ``taken``."""

    def to_map(entries: Mapping[str, Column]) -> Column:
        return F.create_map(
            *(col for key, value in entries.items() for col in (F.lit(key), value))
        )

    def apply_transition(run: Column, role: Column) -> Column:
        state = F.try_element_at(F.try_element_at(lookup, run["state"]), role)
        return F.struct(
            state.alias("state"),
            (run["taken"] + F.isnotnull(state).cast("int")).alias("taken"),
        )

    transitions = template.transitions.items()
    lookup = to_map(
        {
            state: to_map({role: F.lit(dst) for role, dst in edges.items()})
            for state, edges in transitions
        }
    )
    return F.aggregate(roles, _initial_run(start_state), apply_transition)


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    has_loss = turn["role"].isin(*template.learned_roles)
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(turn["role"], is_role=True),
        F.lit(template.role_end),
    )
    segments = [
        (header, F.lit(False)),
        (template.escape(turn["text"]), has_loss),
        (F.lit(template.turn_end), has_loss & F.lit(template.learn_turn_end)),
    ]
    if template.after_turn:
        segments.append((F.lit(template.after_turn), F.lit(False)))
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
