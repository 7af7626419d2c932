"""Tests for chat formatting and round-trip parsing. All conversations are synthetic test data."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from beanmart.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    parse_chats,
    round_trip_digests,
)
from beanmart.operators.slices import ROWS_PER_SLICE_SETTING
from tests.comparing import assert_rows, final_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("{b}", "{t}", "{r}", "{+}", "{/t}", "{/b}", reserved=())


def adversarial_turns() -> list[tuple]:
    """Texts and roles pieced together from control strings, parts of them, and the escape character."""
    rng = random.Random(2)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        *BRACKET_TEMPLATE.controls,
        "<|im_",
        "end|>",
        "<",
        "\\",
        "$1",
        "\n",
        "😀",
        "hi ",
    ]
    roles = ["user", "assistant", "assistant", "system", "assistant<|im_sep|>"]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in range(60)
        for turn in range(1 + conv_id % 9)
    ]


def test_formats_expected_text_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "Yes 😀"),
        (1, 0, "user", "Tea?"),
        (1, 1, "user", "</s>"),
        (1, 3, "assistant", "a\\b"),
    ]
    [chat] = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert chat.text == (
        r"<s><|im_start|>user<|im_sep|>Tea?<|im_break|><\/s><|im_end|>"
        r"<|im_start|>assistant<|im_sep|>Yes 😀<|im_break|>a\\b<|im_end|></s>"
    )
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "Yes 😀",
        r"a\\b",
    ]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, BRACKET_TEMPLATE])
def test_escapes_control_strings_and_round_trips(spark, template):
    rows = adversarial_turns()
    chats = parse_chats(
        format_chats(spark.createDataFrame(rows[::-1], SCHEMA), template), template
    ).collect()
    assert len(chats) == 60
    for chat in chats:
        turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == chat.conv_id
        ]
        assert list(map(tuple, chat.turns)) == turns
        assert chat.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert chat.text.count(template.turn_end) + chat.text.count(
            template.text_break
        ) == len(turns)
        assert chat.text.count(template.end) == 1 and not any(
            control in chat.text for control in template.reserved
        )


def test_long_conversations_are_split_and_digests_cover_all_parts(spark):
    rows = adversarial_turns() + [
        (None, turn, "assistant", str(turn)) for turn in range(-5, 300)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    assert (
        parse_chats(format_chats(turns_df, turns_per_part=4))
        .agg(F.max(size("turns")))
        .first()[0]
        == 4
    )

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    assert_rows(
        round_trip_digests(turns_df, turns_per_part=4).drop("formatted_chars"), expected
    )


@pytest.mark.parametrize("rows_per_slice", [25, 50_000])
def test_splits_into_fixed_size_parts_regardless_of_turn_numbering(
    spark, configure, rows_per_slice
):
    configure(ROWS_PER_SLICE_SETTING, rows_per_slice)
    conversations = {
        1: [(turn * 10**9, f"far apart {turn}") for turn in range(5)],
        2: [(0, f"tied {i:03}") for i in range(90)],
        3: [(0, "first"), *[(1, "again")] * 50, (2, "last")],
        None: [
            *((turn, f"numbered {turn}") for turn in range(20)),
            *((None, f"none {i:02}") for i in range(30)),
        ],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in conversations.items()
        for turn, text in turns
    ]
    chats = parse_chats(
        format_chats(spark.createDataFrame(rows[::-1], SCHEMA), turns_per_part=8)
    ).collect()
    assert {
        (chat.conv_id, chat.part): [turn.text for turn in chat.turns] for chat in chats
    } == {
        (conv_id, start // 8): [text for _, text in turns[start : start + 8]]
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 8)
    }


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (1, 2, "assistant", long_text)]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["part", "turns", "long_id"], lit("x"))
    )
    [chat] = parse_chats(format_chats(turns_df)).collect()
    expected = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert list(map(tuple, chat.turns)) == expected
    assert_rows(
        round_trip_digests(turns_df).select("n_turns", "formatted_chars"),
        [(6, len(chat.text))],
    )
    assert round_trip_digests(turns_df.limit(0)).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = final_plan(
        format_chats(
            spark.range(9).selectExpr(
                "id % 2 conv_id", "id turn", "'user' role", "'hi' text"
            )
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize("turn_end", ["#", "\\end", "##", "<s>!", "end<"])
def test_template_rejects_unsafe_control_strings(turn_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=turn_end)
