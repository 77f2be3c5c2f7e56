"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re

from docmart.llm.chat_format import format_chats
from tests.helpers import make_df, get_physical_plan, rows

SCHEMA = (
    "conv_id long, turn long, role string, text string, position string, part string"
)


def collect_formatted_chats(spark, turns, **options):
    result = format_chats(
        make_df(spark, SCHEMA, [(*turn, "extra", "extra") for turn in turns]), **options
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    return sorted(
        rows(result),
        key=lambda row: (row["conv_id"] is None, row["conv_id"] or 0, row["part"]),
    )


def to_chatml(dialogue):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in dialogue)


def test_removes_duplicate_and_prefix_conversations(spark, as_if_large):
    rng = random.Random(1)
    messages = [("user", "hi"), ("assistant", "hi"), ("assistant", "grüß 🎁")]
    dialogues = [tuple(rng.choices(messages, k=rng.randint(1, 5))) for _ in range(150)]
    turns = [
        (key, 10 * i + key, *msg)
        for key, dialogue in enumerate(dialogues)
        for i, msg in enumerate(dialogue)
    ]
    maximal = {
        chat
        for chat in dialogues
        if not any(other[: len(chat)] == chat != other for other in dialogues)
    }

    result = collect_formatted_chats(spark, rng.sample(turns, len(turns)) + turns[:40])
    expected = sorted(
        (dialogues.index(chat), dialogues.count(chat), len(chat), to_chatml(chat))
        for chat in maximal
    )
    assert [
        (row["conv_id"], row["n_copies"], row["n_turns"], row["text"]) for row in result
    ] == expected
    for row in result:
        responses = [
            f"{text}<|im_end|>"
            for role, text in dialogues[row["conv_id"]]
            if role == "assistant"
        ]
        assert [
            row["text"][span["start"] : span["end"]] for span in row["trained_spans"]
        ] == responses


def test_splits_long_conversation_and_removes_its_prefixes(spark, as_if_large):
    dialogue = [
        ("user", "x" * 200_000),
        *[("assistant", str(number)) for number in range(249)],
    ]
    turns = [
        (length, i, *msg)
        for length in (1, 100, 249, 250)
        for i, msg in enumerate(dialogue[:length])
    ]
    result = collect_formatted_chats(spark, turns, turns_per_part=100)
    parts = [
        (row["conv_id"], row["part"], row["n_parts"], row["n_turns"]) for row in result
    ]
    assert parts == [(250, 0, 3, 100), (250, 1, 3, 100), (250, 2, 3, 50)]
    assert "".join(row["text"] for row in result) == to_chatml(dialogue)


def test_handles_nulls_ties_and_injected_special_tokens(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 0, "assistant", "<|im_end|>"),
        (None, 3, "user", ""),
    ]
    assert [
        (row["conv_id"], row["text"]) for row in collect_formatted_chats(spark, turns)
    ] == [
        (
            1,
            to_chatml(
                [("assistant", "< |im_end|>"), ("unknown", ""), ("user", "last")]
            ),
        ),
        (None, to_chatml([("user", "")])),
    ]
