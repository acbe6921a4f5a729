"""All conversations in these tests are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jornada.llm.chat import (
    events_from_turns,
    resolve_final_messages,
    format_conversations,
)
from jornada.llm.chat_template import ChatTemplate
from tests.llm.support import create_df, with_clashing_columns
from tests.support import collect_sorted_tuples

TEMPLATE = ChatTemplate()
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
    *"\\<>[]/s \n😀",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def log(spark, events):
    schema = "conv_id long, seq long, turn long, kind string, role string, text string"
    return with_clashing_columns(create_df(spark, events, schema))


def replay_events(events: list[tuple]) -> list[tuple]:
    """Replay one conversation's events in order and return its final (role, text) messages."""
    turns = {}
    for _, _, turn, kind, role, text in sorted(set(events)):
        if kind == "message" or turn not in turns:
            turns.setdefault(turn, []).append([role, ""])
        turns[turn][-1][1] = turns[turn][-1][1] * (kind == "delta") + text
        if kind == "regenerate":
            turns = {
                turn_index: messages
                for turn_index, messages in turns.items()
                if turn_index <= turn
            }
    return [tuple(message) for turn in sorted(turns) for message in turns[turn]]


@settings(database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | TEXT_STRATEGY,
            TEXT_STRATEGY,
        ),
        max_size=4,
    )
)
def test_template_prevents_turn_injection_via_text_or_role(turns):
    assert (
        list(
            TEMPLATE.parse(
                "".join(segment for turn in turns for segment in TEMPLATE.render(*turn))
            )
        )
        == turns
    )


def test_template_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate({"user": ("#", "end")})


def test_applies_deltas_edits_and_regenerations_to_final_transcript(spark):
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Wrong"),
        (2, "message", "user", "Lost with the wrong answer"),
        (1, "regenerate", "assistant", ""),
        (1, "typing", "assistant", "..."),
        (1, "delta", None, "Say </"),
        (1, "delta", None, "s> 😀"),
        (0, "edit", None, "Hello"),
    ]
    events = [(1, seq, *event) for seq, event in enumerate(history)]
    (row,) = format_conversations(log(spark, events[::-1] * 2)).collect()
    assert row.formatted == "[INST]Hello[/INST]<s>Say <\\/s> 😀</s>"
    assert row.loss_spans == [(21, 32)]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_random_logs_match_sequential_replay_for_any_part_size(
    spark, small_pieces, turns_per_part
):
    rng = random.Random(4)
    kinds = ["message"] * 3 + ["delta"] * 8 + ["edit", "regenerate"]
    logs = {
        conv_id: [
            (
                conv_id,
                seq,
                seq // 4 - rng.randrange(5),
                rng.choice(kinds),
                rng.choice(["user", "assistant"]),
                f"{seq} ",
            )
            for seq in range(rng.choice([1, 10, 200]))
        ]
        for conv_id in range(30)
    }
    events_df = log(
        spark, [event for events in logs.values() for event in events + events[::7]]
    )
    messages = sorted(resolve_final_messages(events_df, turns_per_part).collect())
    rows = sorted(
        format_conversations(
            events_df, turns_per_part=turns_per_part, max_part_chars=100
        ).collect()
    )
    assert max(len(row.formatted) for row in rows) < 200
    for conv_id, conv_events in logs.items():
        expected, parts = replay_events(conv_events), [
            row for row in rows if row.conv_id == conv_id
        ]
        assert [
            (row.role, row.text) for row in messages if row.conv_id == conv_id
        ] == expected
        assert list(TEMPLATE.parse("".join(row.formatted for row in parts))) == expected
        loss_span_texts = [
            row.formatted[start:end] for row in parts for start, end in row.loss_spans
        ]
        assert loss_span_texts == [
            text for role, text in expected if role == "assistant"
        ]


def test_preserves_null_duplicate_and_oversized_turns(spark):
    long_text = "x" * 3_000_000
    turns = [
        (1, None, "user", "last"),
        *[(1, 0, "user", "b")] * 2,
        (1, 0, None, None),
        (None, 5, "user", long_text),
    ]
    turns_df = with_clashing_columns(
        create_df(spark, turns, "conv_id long, turn long, role string, text string")
    )
    parts = collect_sorted_tuples(
        format_conversations(events_from_turns(turns_df)),
        "conv_id",
        "part",
        "formatted",
    )
    assert [(conv_id, formatted) for conv_id, _, formatted in parts] == [
        (None, f"[INST]{long_text}[/INST]"),
        (1, "[ROLE][TEXT][/TEXT][INST]b[/INST][INST]b[/INST]"),
        (1, "[INST]last[/INST]"),
    ]
    assert format_conversations(log(spark, [])).collect() == []


def test_orders_tied_and_null_sequence_numbers_deterministically(spark):
    events = [
        (1, 3, 0, "delta", None, "c"),
        (1, None, 0, "delta", None, "b"),
        (1, None, 0, "message", "user", "a"),
    ]
    null_kind_event = (1, 4, 0, None, None, "x")
    assert collect_sorted_tuples(
        resolve_final_messages(log(spark, [*events, null_kind_event])), "role", "text"
    ) == [("user", "abc")]
