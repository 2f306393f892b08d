"""Test chat formatting with round trips, and turn order against a regex. All conversations here are synthetic."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import groupby, product

import pytest
from pyspark.sql.functions import asc_nulls_last

from assayer.llm import chat, queries
from assayer.sources.scratch import literal_table
from tests.llm.support import (
    in_order,
    uses_python_workers,
    sha256,
    stored,
    with_conflicting_columns,
)


def make_turns(spark, rows):
    return with_conflicting_columns(
        literal_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def reference_digests(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        (conv_id is None, conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    digests = []
    for conv_id, group in groupby(sorted_rows, lambda row: row[1]):
        turns = [row[4:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def test_segment_loss_flags_follow_template(spark):
    turn_formats = {
        **chat.INSTRUCT_TEMPLATE.turns,
        "assistant": chat.TurnFormat(
            "<s>", "</s>", learn_text=True, learn_closing=True
        ),
    }
    turns_df = make_turns(
        spark, [(1, 1, "assistant", "a </s> b"), (1, 0, "user", "x & y")]
    )
    row = chat.format_conversations(
        turns_df, replace(chat.INSTRUCT_TEMPLATE, turns=turn_formats)
    ).first()
    assert row.formatted == "[INST]x &0; y[/INST]<s>a &6; b</s>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a &6; b",
        "</s>",
    ]


@pytest.mark.parametrize("part_turns", [1, 2, 1024])
def test_state_machine_accepts_only_alternating_roles(spark, part_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn - 2, roles[role], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    parts = chat.format_conversations(
        make_turns(spark, rows), part_turns=part_turns
    ).collect()
    assert sum(len(part.segments) for part in parts) == 3 * len(rows)
    for part in parts:
        assert len(part.segments) <= 3 * part_turns
        assert part.in_order == bool(re.fullmatch("s?(ua)*u?", sequences[part.conv_id]))
        assert part.complete == bool(re.fullmatch("s?(ua)+", sequences[part.conv_id]))


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *chat.INSTRUCT_TEMPLATE.markers,
        "&",
        "&0;",
        "&6;",
        "6;",
        "<",
        "[",
        "/s>",
        ">",
        "\n",
        "🙂",
        "INST]",
        "$1\\",
    ]

    def generate_turn_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system", None, "User", "[TEXT]&\n"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -5, 0, 1, 2, 5000]),
            rng.choice(roles),
            generate_turn_text() or None,
        )
        for _ in range(600)
    ]
    rows += [
        *rows[:50],
        (99, 0, "assistant", "</s>é" * 200_000),
        *((98, turn, "user", "hi") for turn in range(5000)),
    ]
    assert [
        row[:5] for row in in_order(queries.chat_digests(make_turns(spark, rows)))
    ] == reference_digests(rows)


def test_long_conversation_digest_avoids_collect_list(spark):
    turns = [None, *range(-3000, 30_000, 500)]
    rows = [
        (conv_id, turn, "assistant", f"é{turn}")
        for conv_id in (1, None)
        for turn in turns
    ] + [(2, 0, "user", "alone")]
    report_df = queries.chat_digests(make_turns(spark, rows))
    assert (
        "collect_list" not in report_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert [row[:5] for row in in_order(report_df)] == reference_digests(rows)


def test_duplicate_and_null_turn_numbers_respect_part_size_limit(spark, many_slices):
    rows = [
        (conv_id, turn, "user", f"{n % 7}")
        for conv_id in (1, None)
        for turn in (3, None)
        for n in range(100)
    ]
    rows += [(1, 3, "assistant", "same")] * 45 + [
        (1, 20, "user", "late"),
        (2, 0, "user", "alone"),
    ]
    parts_df = chat.format_conversations(make_turns(spark, rows), part_turns=8)
    assert not uses_python_workers(parts_df)
    sorted_parts = parts_df.orderBy(
        *map(asc_nulls_last, ["conv_id", "part", "piece"])
    ).collect()
    assert max(len(part.segments) for part in sorted_parts) == 3 * 8
    assert {part.conv_id: part.n_parts for part in sorted_parts} == {
        1: 19 + 1 + 13,
        2: 1,
        None: 13 + 13,
    }
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1] is None, *row[1:]))
    assert [
        segment.text for part in sorted_parts for segment in part.segments[1::3]
    ] == [row[3] for row in rows]


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>x"), ("ab", "bc"), ("[x]", "&"), ("[x]", "12"), ("[x]", "")]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError, match="marker"):
        replace(chat.INSTRUCT_TEMPLATE, turns={"user": chat.TurnFormat(*markers)})


def test_formats_sample_conversations_without_python_workers(spark, medium_dir):
    report_df = queries.chat_digests(queries.table(spark, medium_dir, "conversations"))
    expected = reference_digests(
        [tuple(row.values()) for row in stored(medium_dir, "conversations")]
    )
    assert [row[:5] for row in in_order(report_df)] == expected
    assert not uses_python_workers(report_df)
