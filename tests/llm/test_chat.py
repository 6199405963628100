"""Test spans and round trips for several chat templates. All conversations are synthetic."""

import hashlib
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pickmetrics.llm.chat import format_chats, digest_formatted_chats
from pickmetrics.llm.chat_templates import Turn, marked_turns, parse_marked_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\n",
    "n",
    "a",
    "b",
    "😀",
]


def make_conversation(spark, turns):
    return spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
    )


def collect_in_turn_order(parts_df):
    return parts_df.sort("first_turn").collect()


def extract_span_texts(parts):
    return [
        part.formatted[span.text_start : span.text_end]
        for part in parts
        for span in part.spans
    ]


def digest(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Turn, *[st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)] * 2
        )
    )
)
def test_roles_and_texts_cannot_inject_turn_markers(turns):
    formatted = marked_turns(turns)
    assert parse_marked_turns(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)


def test_round_trip_preserves_source_turns(spark, many_partitions):
    roles = ["user", "assistant"]
    chats = {
        1: [
            (n, roles[n % 2], text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_FRAGMENTS] * 2)
        ],
        2: [(7 * n - 900, roles[n % 2], f"turn {n}") for n in range(700)],
        3: [
            (0, None, "x"),
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (None, "assistant", ""),
        ],
        4: [(n, "assistant", "just one part") for n in range(64)],
        5: [(n, "assistant", "almost two parts") for n in range(125)],
        None: [(0, "user", "nobody answers")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in chats.items() for turn in reversed(turns)
    ]
    turns_df = with_colliding_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "turn_no", "formatted"
    )
    digests = digest_formatted_chats(format_chats(turns_df)).collect()

    assert len(digests) == len(chats)
    for row in digests:
        expected_turns = [
            Turn(role or "", text or "") for _, role, text in chats[row.conv_id]
        ]
        responses = [text for role, text in expected_turns if role == "assistant"]
        assert row.turns_sha256 == digest(
            f"{role}\n{text}\n" for role, text in expected_turns
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len("".join(responses)),
            digest(responses),
        )
        assert (row.n_turns, row.formatted_chars) == (
            len(expected_turns),
            len(marked_turns(expected_turns)),
        )
    assert digest_formatted_chats(format_chats(turns_df.limit(0))).collect() == []


def test_custom_template_parts_concatenate_to_full_rendering(spark):
    def template(turns):
        return "BEGIN " + " / ".join(
            f"{role}=[{text.strip().upper()}]" for role, text in turns
        )

    turns = [("assistant" if n % 2 else "user", " user] " * (n % 3)) for n in range(11)]
    parts = collect_in_turn_order(
        format_chats(
            make_conversation(spark, turns), template, turns_per_part=4, context_turns=2
        )
    )
    assert [(part.first_turn, part.rewrites_history) for part in parts] == [
        (n, False) for n in (0, 4, 8)
    ]
    assert "".join(part.formatted for part in parts) == template(turns)
    assert extract_span_texts(parts) == [text.strip().upper() for _, text in turns]
    for part in parts:
        assert (part.spans[0].start, part.spans[-1].end) == (0, len(part.formatted))
        assert all(
            span.end == next_span.start for span, next_span in pairwise(part.spans)
        )


def test_detects_template_that_rewrites_history(spark):
    def strip_prior_reasoning(turns):
        history = [text.split("THEN ")[-1] for _, text in turns[:-1]]
        return "".join(f"<{text}>" for text in [*history, turns[-1].text])

    turns = [
        ("user", "1+1"),
        ("assistant", "add THEN 2"),
        ("user", "2+2"),
        ("assistant", "so THEN 4"),
    ]
    parts = collect_in_turn_order(
        format_chats(make_conversation(spark, turns), strip_prior_reasoning)
    )
    expected = [("<1+1><add THEN 2>", False), ("<1+1><2><2+2><so THEN 4>", True)]
    assert [(part.formatted, part.rewrites_history) for part in parts] == expected
    assert extract_span_texts(parts) == [text for _, text in turns]


def test_rejects_context_longer_than_part(spark):
    with pytest.raises(ValueError, match="context_turns"):
        format_chats(make_conversation(spark, []), turns_per_part=2, context_turns=3)
