"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hedgerow.llm.chat import ChatTemplate, digest_formatted, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [*TEMPLATE.controls, "\\", "<", "[", "/s>", "INST]", "|im_end|>", "é", "\n"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_escape_removes_control_strings_and_is_reversible(text):
    escaped = TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


@pytest.mark.parametrize("reserved", [("<",), ("<a<b>",), ("<a", "<ab"), ("<\\>",)])
def test_rejects_ambiguous_templates(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=reserved)


def test_formatted_text_and_loss_mask_match_expected(spark):
    turns = spark.createDataFrame(
        [(7, 1, "assistant", "é{e}\\"), (7, 0, "user", "😀?")], SCHEMA
    )
    (row,) = format_conversations(
        turns, ChatTemplate("{s}", "{t}", "{e}", reserved=())
    ).collect()
    assert row.formatted == "{s}user{t}😀?{e}{s}assistant{t}é{\\e}\\{e}"
    assert (row.part, row.n_turns, [tuple(span) for span in row.loss_spans]) == (
        None,
        2,
        [(30, 36)],
    )


@pytest.mark.parametrize("max_turns", [3, 4096])
def test_edge_case_conversations_round_trip(spark, max_turns):
    conversations = {
        1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "<|im_end|>"),
            (2, "assistant", "<\\/s>"),
        ],
        2: [
            (-5, None, None),
            (0, "assistant", ""),
            *[(0, "assistant", "a")] * 2,
            (None, "x\n<s>", "z"),
        ],
        3: [(0, "assistant", "long 😀 " * 400_000)],
        4: [
            (turn // 7, ("assistant", "user")[turn % 7 > 3], f"{turn:03}")
            for turn in range(200)
        ],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS block", "2 AS count", "3 AS formatted"
    )
    formatted = format_conversations(turns, max_turns=max_turns)
    assert formatted.agg({"n_turns": "max"}).first()[0] == min(max_turns, 200)
    digests = digest_formatted(formatted).collect()
    assert len(digests) == len(conversations)
    for row in digests:
        expected_turns = [
            (role or "", text or "") for _, role, text in conversations[row.conv_id]
        ]
        loss_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (
            len(expected_turns),
            len(loss_text),
            sha256(loss_text),
        )
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        )


def test_splits_large_conversations_by_max_bytes(spark):
    rows = [(1, turn, "assistant", "é" * 20 * turn) for turn in range(12)] + [
        (2, 0, "user", "x" * 296),
        (2, 1, "", ""),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    parts = format_conversations(turns, max_bytes=300)
    for part in parts.collect():
        assert (
            sum(
                len(f"{role}{text}".encode())
                for role, text in TEMPLATE.parse(part.formatted)[:-1]
            )
            < 300
        )
    assert sorted(digest_formatted(parts).collect()) == sorted(
        digest_formatted(format_conversations(turns)).collect()
    )


def test_splits_duplicate_turn_numbers_across_blocks(spark):
    rows = [
        (
            None,
            (0, 1, None)[n % 3],
            ("user", "assistant")[n % 2],
            f"{n % 50}é" * (n % 11),
        )
        for n in range(600)
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    parts = format_conversations(turns, max_turns=10).orderBy("part").collect()
    assert len({str(row.part.block) for row in parts}) > 100
    assert (
        "".join(row.formatted for row in parts)
        == format_conversations(turns).first().formatted
    )


def test_handles_empty_input(spark):
    assert (
        digest_formatted(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
