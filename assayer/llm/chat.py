"""Formatting conversations for training from a declarative template, in built-in functions alone.

A template is a finite-state machine over roles, and the markers and loss flags of each role's turn. Conversations are
formatted in parts of a bounded number of turns, so none is ever gathered in one task. A part records where it takes
the machine from each state, and composing those small tables validates the order of the whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from assayer.llm.spans import let
from assayer.llm.texts import sanitize_text
from assayer.operators.ordering import running_totals
from assayer.operators.skew import skew_safe_join
from assayer.session import configure_session
from assayer.sources.scratch import materialize

_ESCAPE = "&"
_REJECTED = -1


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a role's text, and whether the model learns the text and the closing marker."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``moves[state][role]`` is the next state, and the first state listed is the start.

    A turn of any other role is written between the ``stranger`` markers, its role first, so that nothing is lost.
    Inside texts, ``&`` is written ``&0;`` and the n-th marker ``&n;``, so a text can never forge a turn.
    """

    turns: Mapping[str, TurnFormat]
    moves: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    stranger: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        for (place, one), (other_place, other) in product(
            enumerate(self.markers), repeat=2
        ):
            overlap = any(other.startswith(one[cut:]) for cut in range(1, len(one)))
            if (
                overlap
                or (one in other and place != other_place)
                or re.search(r"[&;]|^\d*$", one)
            ):
                raise ValueError(
                    f"The marker {one!r} could be mistaken for part of {other!r} or of an escape"
                )

    @property
    def markers(self) -> list[str]:
        closings = dict.fromkeys(turn.closing for turn in self.turns.values())
        return [
            *(turn.opening for turn in self.turns.values()),
            *closings,
            *self.stranger,
        ]

    def _codes(self) -> list[tuple[Column, Column]]:
        return [
            (lit(plain), lit(f"{_ESCAPE}{number};"))
            for number, plain in enumerate([_ESCAPE, *self.markers])
        ]

    def escape(self, text: Column) -> Column:
        return reduce(lambda so_far, code: replace(so_far, *code), self._codes(), text)

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda so_far, code: replace(so_far, *code[::-1]),
            reversed(self._codes()),
            text,
        )

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as an array of ``text`` and ``loss``."""

        def laid_out(*pieces: tuple[Column | str, bool]) -> Column:
            return array(
                *[
                    struct(lit(piece).alias("text"), lit(loss).alias("loss"))
                    for piece, loss in pieces
                ]
            )

        opening, middle, closing = self.stranger
        header = concat(lit(opening), self.escape(role), lit(middle))

        def around(body: Column) -> Column:
            layout = laid_out((header, False), (body, False), (closing, False))
            for name, turn in self.turns.items():
                own = laid_out(
                    (turn.opening, False),
                    (body, turn.learn_text),
                    (turn.closing, turn.learn_closing),
                )
                layout = when(role == name, own).otherwise(layout)
            return layout

        return let(self.escape(text), around)

    def parse(self, formatted: Column) -> Column:
        """Read the ``role`` and ``text`` of each turn back from formatted text."""
        pattern = "|".join(map(re.escape, self.markers))
        roles = create_map(
            *[
                lit(each)
                for role, turn in self.turns.items()
                for each in (turn.opening, role)
            ]
        )

        def turns(bodies: Column) -> Column:
            def turn(marker: Column, place: Column) -> Column:
                role = when(marker == self.stranger[1], bodies[place]).otherwise(
                    try_element_at(roles, marker)
                )
                return struct(role.alias("role"), bodies[place + 1].alias("text"))

            opened = transform(regexp_extract_all(formatted, lit(pattern), 0), turn)
            return F.filter(opened, lambda each: each["role"].isNotNull())

        return let(
            transform(split(formatted, pattern), lambda body: self.unescape(body)),
            turns,
        )

    def run(self, roles: Column) -> Column:
        """For each state by number, the state to which the roles lead from it, or -1 if one is out of order."""
        number = {state: place for place, state in enumerate(self.moves)}
        table = create_map(
            *[
                lit(each)
                for state, moves in self.moves.items()
                for role, target in moves.items()
                for each in (f"{number[state]} {role}", number[target])
            ]
        )

        def step(state: Column, role: Column) -> Column:
            return coalesce(
                try_element_at(table, concat_ws(" ", state, role)), lit(_REJECTED)
            )

        return let(
            roles,
            lambda path: transform(
                lit([*number.values()]), lambda at: aggregate(path, at, step)
            ),
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    turns={
        "system": TurnFormat("<<SYS>>", "<</SYS>>"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("<s>", "</s>", learn_text=True),
    },
    moves={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = 1024,
) -> DataFrame:
    """One row for each of a conversation's ``n_parts``, which hold at most ``part_turns`` turns each.

    They are ordered by ``part``, the turn number divided by ``part_turns``, and then by ``piece``, which is above 0
    only where repeated or null turn numbers would overfill a part.

    A row has the ``segments`` with their loss flags, and their concatenation as ``formatted``. ``in_order`` says that
    the machine allows every turn of the whole conversation, and ``complete`` that it also ends in an accepting state.
    Conversations that are neither are formatted all the same.

    Every row is a turn, repeated ones too. Null turn numbers come last, in a null part, and ties go by role and text.
    A null role or text is empty, and rows with a null key form one conversation.
    """
    configure_session(turns.sparkSession)
    part = floor(col(turn) / part_turns).alias("part")
    place = struct(col(key).alias("key"), part, lit(0).cast("bigint").alias("piece"))
    said = struct(
        col(turn).alias("turn"),
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )
    rows = _split_oversized_parts(
        turns.select(place.alias("place"), said.alias("said")), part_turns
    )
    parts = rows.groupBy("place").agg(sort_array(collect_list("said")).alias("turns"))
    segments = flatten(
        transform("turns", lambda each: template.segments(each["role"], each["text"]))
    )
    laid_out = parts.join(_validate_role_sequences(rows, template), "place").withColumn(
        "segments", segments
    )
    formatted = array_join("segments.text", "").alias("formatted")
    return laid_out.select(
        "place.key",
        "place.part",
        "place.piece",
        "n_parts",
        "segments",
        formatted,
        "in_order",
        "complete",
    ).withColumnRenamed("key", key)


def collect_in_part_order(*values: Column | str) -> Column:
    """An aggregate of the values of a conversation's parts, in their order."""
    return sort_array(
        collect_list(struct(isnull("part").alias("last"), "part", "piece", *values))
    )


def _split_oversized_parts(rows: DataFrame, most: int) -> DataFrame:
    """Deal the turns of overfull parts out to pieces, in order. Equal turns are counted, not sorted one by one."""
    crowded = materialize(
        rows.groupBy("place").count().filter(col("count") > most).drop("count")
    )
    if crowded.isEmpty():
        return rows
    alike = skew_safe_join(rows, crowded, "place").groupBy("place", "said").count()
    counted = running_totals(alike, ["place"], ["said"], turns="count")
    start = col("turns_through") - col("count")
    end = col("turns_through")
    piece = col("piece")
    pieces = counted.withColumn(
        "piece", explode(sequence(floor(start / most), floor((end - 1) / most)))
    )
    copies = least(end, (piece + 1) * most) - greatest(start, piece * most)
    dealt = pieces.select(
        col("place").withField("piece", piece).alias("place"),
        explode(array_repeat("said", copies.cast("int"))).alias("said"),
    )
    return skew_safe_join(rows, crowded, "place", "left_anti").unionByName(
        materialize(dealt)
    )


def _validate_role_sequences(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """The verdict on each part's conversation, from the roles alone."""
    roles = sort_array(collect_list(struct("said.turn", "said.role")))["role"]
    parts = rows.groupBy("place").agg(roles.alias("roles"))
    moves = parts.select("place", "place.*", template.run(col("roles")).alias("moves"))
    conversations = moves.groupBy("key").agg(
        collect_in_part_order("place", "moves").alias("parts")
    )
    final = aggregate(
        "parts.moves",
        lit(0),
        lambda state, move: coalesce(get(move, state), lit(_REJECTED)),
    )
    accepting = [
        number
        for number, state in enumerate(template.moves)
        if state in template.accepting
    ]
    return conversations.withColumn("final", final).select(
        explode("parts.place").alias("place"),
        size("parts").alias("n_parts"),
        (col("final") != _REJECTED).alias("in_order"),
        col("final").isin(accepting).alias("complete"),
    )
