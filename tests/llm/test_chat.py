"""Tests for chat formatting. All conversation turns are synthetic."""

import random

import pytest

from drillframe.llm.chat import format_conversations, extract_loss_texts, parse_turns
from drillframe.llm.tables import SCHEMAS, read_table
from drillframe.sources.inline import create_dataframe
from tests.helpers import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, with_placeholder_columns

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "$1",
    "😀",
]
ROLES = ["user", "assistant", "assistant", "a\nb <|im_end|>+%", "", None]


def turns(spark, rows):
    return create_dataframe(spark, rows, SCHEMAS["conversations"]).repartition(3)


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    role_texts = [
        ("user", "hi"),
        ("user", "<|"),
        ("assistant", "a"),
        ("assistant", "bc"),
    ]
    (row,) = format_conversations(
        turns(spark, [(7, n, *pair) for n, pair in enumerate(role_texts)])
    ).collect()
    assert row.n_messages == 2
    assert row.formatted == (
        "<|im_start|>user\nhi<|im_sep|><\\|<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>bc<|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["a", "bc"]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(4)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(7))) for _ in range(400)
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -1, 0, 1, 2]),
            rng.choice(ROLES),
            text,
        )
        for text in texts
    ]
    rows += rows[:30]
    expected = {}
    for conv_id, turn, role, text in rows:
        sort_key = -2 if turn is None else turn
        expected.setdefault(conv_id, []).append((sort_key, role or "", text or ""))

    turns_df = with_placeholder_columns(
        turns(spark, rows), "turns", "segment", "formatted"
    )
    result_df = format_conversations(turns_df).select(
        "conv_id",
        parse_turns("formatted"),
        extract_loss_texts("formatted", "loss_spans"),
    )
    for conv_id, parsed_turns, loss_texts in result_df.collect():
        expected_turns = [
            (role, text) for _, role, text in sorted(expected.pop(conv_id))
        ]
        assert list(map(tuple, parsed_turns)) == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]
    assert not expected


def test_splits_long_conversation_into_segments(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(250)]
    result_df = format_conversations(turns(spark, rows), turns_per_segment=100)
    segments = [
        parsed
        for _, parsed in sorted(
            result_df.select("segment", parse_turns("formatted")).collect()
        )
    ]
    assert list(map(len, segments)) == [100, 100, 50]
    assert [turn.text for segment in segments for turn in segment] == [
        text for *_, text in rows
    ]


@pytest.mark.parametrize("conv_id, turn", [(1, 0), (None, None)])
def test_splits_duplicate_rows_across_segments(spark, no_broadcasts, conv_id, turn):
    texts = ["same"] * 200 + [f"turn {number:02}" for number in range(50)]
    rows = [(conv_id, turn, "user", text) for text in texts] + [(2, 0, "user", "short")]
    result_df = format_conversations(turns(spark, rows), turns_per_segment=100)
    parsed_df = result_df.select(
        "conv_id", "segment", "n_segments", parse_turns("formatted")["text"]
    )
    expected = [
        (conv_id, segment, 3, texts[100 * segment :][:100]) for segment in range(3)
    ]
    sorted_rows = sorted(
        map(tuple, parsed_df.collect()), key=lambda row: (row[2], row[1])
    )
    assert sorted_rows == [(2, 0, 1, ["short"]), *expected]


@pytest.mark.parametrize("size", [1, 4])
def test_concatenated_segments_equal_unsegmented_conversation(spark, size):
    rng = random.Random(size)
    roles = [role for role in ROLES for _ in range(rng.randint(2, 9))]
    texts = ["".join(rng.choices(FRAGMENTS + ["%"], k=rng.randrange(4))) for _ in roles]
    turns_df = turns(
        spark, [(None, n, *pair) for n, pair in enumerate(zip(roles, texts))]
    )
    (unsegmented,) = format_conversations(turns_df).collect()
    segments_df = format_conversations(turns_df, turns_per_segment=size).orderBy(
        "segment"
    )
    segments, concatenated, spans = segments_df.collect(), "", []
    for segment in segments:
        spans += [
            (len(concatenated) + start, length) for start, length in segment.loss_spans
        ]
        concatenated += segment.formatted
    assert sum(segment.n_messages for segment in segments) == unsegmented.n_messages
    assert (concatenated, spans) == (
        unsegmented.formatted,
        list(map(tuple, unsegmented.loss_spans)),
    )
    parsed_rows = segments_df.select(
        parse_turns("formatted", "continued_role")
    ).collect()
    expected_turns = [(role or "", text) for role, text in zip(roles, texts)]
    assert [
        tuple(turn) for (segment,) in parsed_rows for turn in segment
    ] == expected_turns


def test_gaps_in_turn_numbers_do_not_split_conversation(spark):
    rows = [(1, 10**exponent, "user", str(exponent)) for exponent in range(12)]
    (row,) = format_conversations(turns(spark, rows)).collect()
    assert (row.segment, row.n_segments, row.n_messages) == (0, 1, 1)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(turns(spark, [])).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
