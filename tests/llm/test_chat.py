"""Test chat log processing against a sequential event replay. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from tapeline.llm import chat
from tests.llm.made_up import to_multiset

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_STRINGS = [
    "",
    "\\",
    "<turn>",
    "</turn>\n",
    "<says>",
    r"<\turn>",
    "\\\\<",
    "<",
    "\n",
    "😀é",
    "$1",
    "assistant",
    "turn>",
]


def reference_replay(events: list[tuple]) -> list[tuple]:
    def sort_key(event: tuple) -> tuple:
        _, _, seq, kind, _, text = event
        return -1 if seq is None else seq, kind == "delta", kind or "", text or ""

    texts, roles, seen_deltas = {}, {}, set()
    for event in sorted(events, key=sort_key):
        (seq, _, kind, text), message_key, role = sort_key(event), event[:2], event[4]
        if (
            kind == "delta"
            and texts.get(message_key, "") is not None
            and (message_key, seq, text) not in seen_deltas
        ):
            seen_deltas.add((message_key, seq, text))
            texts[message_key] = texts.get(message_key, "") + text
        elif kind in ("message", "edit", "regenerate", "delete"):
            texts[message_key] = None if kind == "delete" else text
            if role is not None:
                roles[message_key] = max(
                    roles.get(message_key, (seq, role)), (seq, role)
                )
    return [
        (*message_key, roles.get(message_key, (0, ""))[1], text)
        for message_key, text in texts.items()
        if text is not None
    ]


def generate_random_events(size: int) -> list[tuple]:
    rng = random.Random(1)
    kinds = ["message", "edit", "regenerate", "delete", "typing", None, *["delta"] * 9]
    choices = [
        [None, *range(9)],
        [None, *range(6)],
        [None, *range(20)],
        kinds,
        ["user", "assistant", None],
    ]
    events = [
        (*map(rng.choice, choices), rng.choice([None, *ADVERSARIAL_STRINGS]))
        for _ in range(size)
    ]
    return events + events[:100]


@pytest.mark.parametrize(
    ("size", "crowded"), [(600, chat.CROWDED_TURN), (600, 10), (0, chat.CROWDED_TURN)]
)
def test_final_messages_match_reference_replay(spark, monkeypatch, size, crowded):
    monkeypatch.setattr(chat, "CROWDED_TURN", crowded)
    events = generate_random_events(size)
    conflicting_columns = dict.fromkeys(
        ["message", "delta", "since", "part", "count"], lit(0)
    )
    events_df = spark.createDataFrame(events, EVENT_SCHEMA).withColumns(
        conflicting_columns
    )
    assert to_multiset(chat.get_final_messages(events_df)) == to_multiset(
        reference_replay(events)
    )


def test_render_log_uses_single_shuffle(spark):
    events = generate_random_events(600)
    rendered_df = chat.render_log(
        spark.createDataFrame(events, EVENT_SCHEMA), turns_per_part=4
    )
    plan = rendered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
    expected_df = chat.render(
        spark.createDataFrame(reference_replay(events), MESSAGE_SCHEMA),
        turns_per_part=4,
    )
    assert sorted(rendered_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_loss_mask_handles_tied_duplicate_and_null_messages(spark):
    turns = [
        ("assistant", "b"),
        ("user", "c"),
        ("assistant", "aaa"),
        ("assistant", "b"),
        (None, None),
    ]
    rendered_df = chat.render(
        spark.createDataFrame([(1, 0, *turn) for turn in turns], MESSAGE_SCHEMA)
    )
    [(_, _, formatted, spans)] = rendered_df.collect()
    assert formatted.count(chat.OPEN) == len(turns)
    assert [formatted[start : start + length] for start, length in spans] == [
        "aaa",
        "b",
        "b",
    ]
    assert len(set(spans)) == 3


def test_render_round_trips_arbitrary_texts_and_roles(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "", "<says>\n"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(ADVERSARIAL_STRINGS, k=4)))
        for _ in range(250)
    ] + [("assistant", "x" * 10**6)]
    turn_ids = [*range(-5, 245), None]
    rows = [
        (conv_id, turn_id, *turn)
        for conv_id in (1, None)
        for turn_id, turn in zip(turn_ids, turns, strict=True)
    ]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "part", lit("theirs")
    )
    rendered_df = chat.render(messages_df, turns_per_part=100)
    assert not re.search(
        "Python|Arrow|Pandas",
        rendered_df._jdf.queryExecution().executedPlan().toString(),
    )
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed_columns = {
        "turns": chat.parse_turns(formatted),
        "learned": chat.extract_loss_text(formatted, spans),
    }
    actual = (
        rendered_df.withColumns(parsed_columns)
        .orderBy(asc_nulls_last("part"))
        .collect()
    )
    for conv_id in (1, None):
        parts = [row for row in actual if row.conv_id == conv_id]
        assert [len(part.turns) for part in parts] == [5, 100, 100, 45, 1]
        assert [tuple(turn) for part in parts for turn in part.turns] == turns
        assert "".join(part.learned for part in parts) == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_loss_mask_can_include_end_of_turn_marker(spark):
    messages_df = spark.createDataFrame(
        [(1, 1, "assistant", "no </turn>"), (1, 0, "user", "😀?")], MESSAGE_SCHEMA
    )
    [(_, _, formatted, [(start, length)])] = chat.render(
        messages_df, learn_to_stop=True
    ).collect()
    assert (
        formatted
        == "<turn>user<says>😀?</turn>\n<turn>assistant<says>no <\\/turn></turn>\n"
    )
    assert formatted[start : start + length] == "no <\\/turn></turn>\n"
