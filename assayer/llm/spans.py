"""Column expressions for text spans. Offsets are zero-based code point positions, and ends are exclusive.

All expressions operate within a single row, so they need no key or shuffle. None is quadratic in the text length or
the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``. Spark would otherwise recompute it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column], backwards: bool = False
) -> Column:
    """Compute an inclusive prefix scan (suffix scan if ``backwards``) by doubling. ``combine`` must ignore nulls."""

    def scan_step(acc: Column, power: Column) -> Column:
        step = call_function("shiftleft", lit(1 if backwards else -1), power)
        return transform(
            acc, lambda value, index: combine(value, get(acc, index + step))
        )

    def scan(items: Column) -> Column:
        max_power = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_power), items, scan_step)

    return let(values, scan)


def running_sum(values: Column) -> Column:
    return running(values, lambda value, previous: value + coalesce(previous, lit(0)))


def span(start: Column, end: Column, **fields: Column) -> Column:
    return struct(
        start.alias("start"),
        end.alias("end"),
        *[value.alias(name) for name, value in fields.items()],
    )


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the capture group's span in each leftmost match, with its offset within the match as ``lead``.

    The group must end the match, and the match must not be empty.
    """

    def locate(captures: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            return span(
                end - length(match["value"]),
                end,
                lead=length(match["whole"]) - length(match["value"]),
            )

        def build_spans(full_matches: Column) -> Column:
            gaps = F.slice(split(text, pattern), 1, size(captures))
            ends = running_sum(
                zip_with(
                    gaps, full_matches, lambda gap, match: length(gap) + length(match)
                )
            )
            pairs = zip_with(
                captures,
                full_matches,
                lambda value, match: struct(value.alias("value"), match.alias("whole")),
            )
            return zip_with(pairs, ends, to_span)

        matches = regexp_extract_all(text, lit(pattern), 0) if group else captures
        return when(size(captures) > 0, let(matches, build_spans)).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), group), locate)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, keeping the first span's other fields. Spans must be sorted by start."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return coalesce(
                get(ordered, index + 1)["start"] > get(max_ends, index), lit(True)
            )

        first_spans = F.filter(ordered, lambda _, index: has_gap_after(index - 1))
        ends = F.filter(max_ends, lambda _, index: has_gap_after(index))
        return zip_with(
            first_spans, ends, lambda first_span, end: first_span.withField("end", end)
        )

    return let(
        spans,
        lambda ordered: let(
            running(ordered["end"], greatest), lambda ends: merge(ordered, ends)
        ),
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the ``offset`` and ``text`` of each span."""

    def extract(blocks: Column, bounds: Column) -> Column:
        return struct(
            bounds["start"].alias("offset"),
            _substring_from_blocks(blocks, bounds["start"], bounds["end"]).alias(
                "text"
            ),
        )

    return let(
        _split_into_blocks(text),
        lambda blocks: transform(spans, lambda bounds: extract(blocks, bounds)),
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span with ``replacement``. Spans must be sorted by start; overlapping or adjacent ones are merged."""

    def rebuild(blocks: Column, max_ends: Column) -> Column:
        def build_segment(bounds: Column, index: Column) -> Column:
            start = coalesce(get(max_ends, index - 1), lit(0))
            is_disjoint = (index == 0) | (bounds["start"] > start)
            return when(
                is_disjoint,
                concat(
                    _substring_from_blocks(blocks, start, bounds["start"]),
                    lit(replacement),
                ),
            )

        suffix = _substring_from_blocks(
            blocks, element_at(max_ends, -1), size(blocks) * _BLOCK_SIZE
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = running(spans["end"], greatest)
    rebuilt = let(
        _split_into_blocks(text),
        lambda blocks: let(max_ends, lambda ends: rebuild(blocks, ends)),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)


def _split_into_blocks(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from the blocks it overlaps; ``substring`` would rescan the text from the start each time."""
    first = (start / _BLOCK_SIZE).cast("int")
    last = (end / _BLOCK_SIZE).cast("int")
    return array_join(F.slice(blocks, first + 1, last - first + 1), "").substr(
        start % _BLOCK_SIZE + 1, end - start
    )
