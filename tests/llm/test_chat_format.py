"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random

import pytest

from lanewise.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from lanewise.llm.queries import chat_digests
from tests.building import create_df, collect_sorted_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def create_turns_df(spark, rows):
    df = create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return df.selectExpr("*", "1 as turns", "2 as segments", "3 as run").repartition(3)


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = create_turns_df(
        spark, [(1, 10, "assistant", "Hello"), (1, 2, "user", "Hi")]
    )
    without_end, with_end = (
        format_conversations(turns_df, ChatTemplate(learn_turn_end=flag)).first()
        for flag in (False, True)
    )
    assert (
        without_end.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [text for text, loss in without_end.segments if loss] == ["Hello"]
    assert [text for text, loss in with_end.segments if loss] == ["Hello", "<|im_end|>"]


def test_role_order_validation_reports_first_invalid_turn(spark):
    expected = {
        "ua": (True, None, True),
        "suattaua": (True, None, True),
        "suau": (True, None, False),
        "a": (False, 0, False),
        "uua": (False, 1, False),
        "uasua": (False, 2, False),
        "uat?a": (False, 3, False),
    }
    rows = [
        (conv_id, turn, ROLES[role])
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    actual = collect_sorted_rows(
        format_conversations(create_turns_df(spark, rows)),
        "conv_id",
        "valid",
        "first_invalid_turn",
        "complete",
    )
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST] ", ": ", "</s>", "", reserved=())]
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    fragments = [template.turn_start, template.turn_end, template.role_end]
    fragments += ["<|", "im_end|>", "</", "␛", "②", "\\", "$1", "😀"]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["assistant", generate_payload()]), generate_payload())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    round_trip_df = format_conversations(create_turns_df(spark, rows), template).select(
        "conv_id",
        "formatted",
        parse_turns("formatted", template),
        extract_loss_text("segments", template),
    )
    for conv_id, formatted, parsed, loss_text in round_trip_df.collect():
        assert (
            formatted.count(template.turn_start)
            == formatted.count(template.turn_end)
            == 4
        )
        assert list(map(tuple, parsed)) == conversations[conv_id]
        assert loss_text == "".join(
            text for role, text in conversations[conv_id] if role == "assistant"
        )


def test_digests_handle_nulls_ties_duplicates_and_long_text(spark, capsys):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    long_text = "😀" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (1, 2, "assistant", "x"),
        (1, 2, "assistant", "x"),
        (None, 0, "assistant", long_text),
    ]
    digests_df = chat_digests(create_turns_df(spark, rows))
    assert collect_sorted_rows(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == [
        (None, 1, digest(f"assistant\n{long_text}\n"), 500_000, digest(long_text)),
        (
            1,
            6,
            digest("user\na\nuser\nb\n\n\nassistant\nx\nassistant\nx\nuser\nlast\n"),
            2,
            digest("xx"),
        ),
    ]
    digests_df.explain()
    assert (
        "Python" not in capsys.readouterr().out
        and chat_digests(create_turns_df(spark, [])).isEmpty()
    )


def test_splitting_conversations_preserves_text_and_validation_results(spark):
    role_sequences = {
        1: "ua",
        2: "suat",
        3: "s" + "uatta" * 8,
        4: "ua" * 15 + "a" + "ua" * 4,
        5: "ua" * 6 + "u",
        None: "aua?u",
    }
    rows = [
        (conv_id, 7 * turn, ROLES[role], f"<|im_end|>{turn}")
        for conv_id, roles in role_sequences.items()
        for turn, role in enumerate(roles)
    ]
    rows += [
        (6, turn, "assistant", text)
        for turn in (None, 1)
        for text in ("b", "a", "a", "a", None)
    ]
    turns_df = create_turns_df(spark, rows)
    parts = sorted(
        format_conversations(turns_df, turns_per_part=3).collect(),
        key=lambda row: row.part,
    )
    assert max(row.formatted.count("<|im_start|>") for row in parts) == 3
    for unsplit in format_conversations(turns_df).collect():
        conv_parts = [row for row in parts if row.conv_id == unsplit.conv_id]
        assert [(row.part, row.n_parts) for row in conv_parts] == [
            (part, len(conv_parts)) for part in range(len(conv_parts))
        ]
        assert [
            segment for row in conv_parts for segment in row.segments
        ] == unsplit.segments
        assert {row[-3:] for row in conv_parts} == {
            (unsplit.valid, unsplit.first_invalid_turn, unsplit.complete)
        }
    assert {row.first_invalid_turn for row in parts if row.conv_id == 4} == {30}
    assert collect_sorted_rows(
        chat_digests(turns_df, turns_per_part=3)
    ) == collect_sorted_rows(chat_digests(turns_df))


def test_template_rejects_unescapable_delimiters():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_end="")
