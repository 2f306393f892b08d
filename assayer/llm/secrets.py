"""Detect and redact credentials using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are distinctive enough to
always be reported. Others, such as a 40-character base64 string or an address, are only weak candidates and are
reported when a complementary part appears anywhere in the same scope (a paragraph).

This is an interval self-join on a text's parts. Scopes never cross rows, so the join runs as a sort and sweep within
each row: it needs no shuffle and never enumerates pairs, regardless of how many parts a text has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from assayer.llm.spans import (
    let,
    match_spans,
    replace_spans,
    running,
    running_sum,
    span,
)
from assayer.llm.texts import unwrap_rows, wrap_rows

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
PLACEHOLDER = "[REDACTED]"
# Exceeds the maximum length of a Spark string.
UNLIMITED_GAP = 1 << 31

_SCOPE_BREAK = r"\n[ \t\r]*\n"


@dataclass(frozen=True)
class Rule:
    """A regex detection rule that finds credential parts in leftmost, non-overlapping matches.

    The capture ``group`` must end the match and have at least ``shortest`` characters. The group is reported as the
    part; with ``whole_match`` the entire match is reported, but the minimum length still applies to the group.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    shortest: int = 1
    weak: bool = False
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", SECRET, r"[0-9a-f]{32,}"),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:name)?|login|(?:client|key)_id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        1,
        3,
        weak=True,
    ),
    Rule(
        "passphrase",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd)?|pwd|_key){_ASSIGNMENT_PATTERN}([^\s"',;\[]+)""",
        1,
        4,
        weak=True,
    ),
    Rule(
        "base64",
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
        weak=True,
    ),
    Rule("endpoint", ENDPOINT, r"""://([^\s"'<>\[]*[\w/])""", 1, weak=True),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}([\w-]+\.[\w.:-]*\w)",
        1,
        weak=True,
    ),
)
# Redaction masks only the value of an assignment, whereas reports cover the whole assignment, including the name.
REPORT_RULES = tuple(replace(rule, whole_match=not rule.weak) for rule in RULES)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    reach: int = UNLIMITED_GAP,
) -> DataFrame:
    """Add or replace the ``findings`` column, sorted by start and then rule order. Null or empty texts have none.

    Each finding has ``start`` and ``end`` in code points, its ``kind`` and ``role``, whether it is ``weak``, and
    whether it is ``linked`` to a complementary part in the same paragraph. ``reach`` is the maximum gap in characters
    between linked parts, unlimited by default. Secrets complement identifiers and endpoints, and vice versa; a strong
    identifier also complements an endpoint. Weak candidates fully contained in a strong finding are dropped as redundant.
    """
    return unwrap_rows(
        wrap_rows(docs, text), findings=_build_findings(col("text"), rules, reach)
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    reach: int = UNLIMITED_GAP,
) -> DataFrame:
    """Replace each finding with a placeholder. Rows without findings, including null texts, are unchanged."""
    findings = _build_findings(col("text"), rules, reach)
    original = col("row")[text]

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, replace_spans(col("text"), spans, PLACEHOLDER)
        ).otherwise(original)

    # Using a generator (explode) stops Spark from rescanning the text for every downstream use of the result.
    redacted = wrap_rows(docs, text).select(
        "row", explode(transform(array(findings), redact)).alias("redacted")
    )
    return unwrap_rows(redacted, **{text: col("redacted")})


def _build_findings(text: Column, rules: Sequence[Rule], reach: int) -> Column:
    def select_findings(parts: Column) -> Column:
        linked = let(
            _to_scoped_intervals(_drop_covered_spans(sort_array(parts)), text, reach),
            lambda intervals: _link_nearby_parts(intervals, reach),
        )
        return when(
            size(parts) > 0,
            F.filter(linked, lambda part: part["linked"] | ~part["weak"]),
        )

    candidates = concat(
        *[
            _find_candidates(text, rule, rule_index)
            for rule_index, rule in enumerate(rules)
        ]
    )
    return coalesce(let(candidates, select_findings), array())


def _build_candidate(match: Column, rule: Rule, rule_index: int) -> Column:
    metadata = {
        "weak": rule.weak,
        "rule": rule_index,
        "kind": rule.kind,
        "role": rule.role,
    }
    fields = [lit(value).alias(name) for name, value in metadata.items()]
    start = match["start"] - match["lead"] if rule.whole_match else match["start"]
    return struct(start.alias("start"), *fields, match["end"].alias("end"))


def _find_candidates(text: Column, rule: Rule, rule_index: int) -> Column:
    matches = match_spans(text, rule.pattern, rule.group)
    valid_matches = F.filter(
        matches, lambda match: match["end"] - match["start"] >= rule.shortest
    )
    return transform(
        valid_matches, lambda match: _build_candidate(match, rule, rule_index)
    )


def _drop_covered_spans(sorted_parts: Column) -> Column:
    def drop_covered(parts: Column) -> Column:
        max_ends = running(
            transform(
                parts, lambda part: when(~part["weak"], part["end"]).otherwise(0)
            ),
            greatest,
        )
        masked = zip_with(
            parts,
            max_ends,
            lambda part, end: when(~part["weak"] | (part["end"] > end), part),
        )
        return F.filter(masked, lambda part: part.isNotNull())

    return let(sorted_parts, drop_covered)


def _to_scoped_intervals(parts: Column, text: Column, reach: int) -> Column:
    """Add ``low`` and ``high`` bounds to each part, offset so that different scopes are more than ``reach`` apart."""

    def build_intervals(events: Column) -> Column:
        gaps = transform(
            events,
            lambda event: when(event["rule"] < 0, reach + 1)
            .otherwise(0)
            .cast("bigint"),
        )

        def shift(event: Column, offset: Column) -> Column:
            return event.withField("low", event["start"] + offset).withField(
                "high", event["end"] + offset
            )

        return F.filter(
            zip_with(events, running_sum(gaps), shift), lambda event: event["rule"] >= 0
        )

    return let(
        sort_array(
            concat(
                parts, _find_candidates(text, Rule("break", "scope", _SCOPE_BREAK), -1)
            )
        ),
        build_intervals,
    )


def _link_nearby_parts(parts: Column, reach: int) -> Column:
    """Sweep in both directions and mark a part as ``linked`` if a complementary part is within ``reach``."""

    def has_nearby_complement(role: str) -> Column:
        def get_bounds(field: str) -> Column:
            return transform(
                parts, lambda part: when(_is_complementary(part, role), part[field])
            )

        nearest = arrays_zip(
            running(get_bounds("high"), greatest),
            running(get_bounds("low"), least, backwards=True),
        )
        gaps = zip_with(
            parts,
            nearest,
            lambda part, bounds: least(
                part["low"] - bounds["0"], bounds["1"] - part["high"]
            ),
        )
        return transform(gaps, lambda gap: coalesce(gap <= reach, lit(False)))

    def to_findings(linked_by_role: Column) -> Column:
        def build_finding(part: Column, index: Column) -> Column:
            metadata = {name: part[name] for name in ("kind", "role", "weak")}
            return span(
                part["start"],
                part["end"],
                **metadata,
                linked=linked_by_role[part["role"]][index],
            )

        return transform(parts, build_finding)

    roles = [IDENTIFIER, SECRET, ENDPOINT]
    return let(
        map_from_arrays(lit(roles), array(*map(has_nearby_complement, roles))),
        to_findings,
    )


def _is_complementary(part: Column, role: str) -> Column:
    if role == SECRET:
        return part["role"] != SECRET
    return (part["role"] == SECRET) | ((part["role"] != role) & ~part["weak"])
