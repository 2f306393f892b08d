"""Deduplicate text by hashing normalised units and keeping the first occurrence of each.

Units are lines or paragraphs. Because a passage can also be pasted into the middle of a line, every fixed-size sliding
window of words is a unit too. Units are compared on their lowercased letters and digits only.

Storing a digest per window would take more space than the corpus. Instead, each window selects a sub-span, its core, by
winnowing (Schleimer, Wilkerson and Aiken, 2003), and adjacent windows with the same core are hashed together as a
stretch. Identical windows select identical cores, so a stretch is kept if its core is unique and removed if the whole
stretch is a duplicate. Windows are hashed individually only where different stretches share a core, which happens at
the boundaries of duplicate passages.

Only digests and offsets are grouped, and the first occurrence is partially aggregated before the shuffle, so a hot key
such as a line shared by a third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from assayer.llm.spans import extract_spans, merge_spans, replace_spans
from assayer.llm.texts import (
    Words,
    code_points,
    letter_folding,
    to_list_array,
    map_chunks,
    to_struct_array,
    unwrap_rows,
    wrap_rows,
)
from assayer.operators.skew import broadcast_if_small, skew_safe_join
from assayer.session import configure_session
from assayer.sources.records import share
from assayer.sources.scratch import materialize, release

_UNITS_SCHEMA = "array<struct<start: int, end: int, whole_line: boolean, core: bigint, digest: bigint>>"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class DedupUnits:
    """Deduplication units: lines, or blank-line-separated ``paragraphs``, of at least ``shortest`` normalised characters.

    The default includes all lengths. Any ``passage_words`` consecutive words, within or across lines, are also a unit;
    set it to None to disable passage deduplication.
    """

    paragraphs: bool = False
    shortest: int = 1
    passage_words: int | None = 50

    def lines_and_stretches(self, texts: pa.Array, folding: np.ndarray) -> pa.Array:
        chars, offsets = code_points(texts)
        words = Words(folding[chars], offsets)
        lines = self._lines(chars, words)
        stretches, cores = self._stretches(words)
        return _hash_units(
            words,
            np.hstack([lines, stretches]),
            np.hstack([lines, cores]),
            lines.shape[1],
        )

    def windows(self, texts: pa.Array, folding: np.ndarray) -> pa.Array:
        chars, offsets = code_points(texts)
        words = Words(folding[chars], offsets)
        window_starts = self._window_heads(words)
        spans = np.stack(
            [
                words.starts[window_starts],
                words.ends[window_starts + self.passage_words - 1],
            ]
        )
        return _hash_units(words, spans, spans, 0)

    def _lines(self, chars: np.ndarray, words: Words) -> np.ndarray:
        """Return the start and end of each sufficiently long line or paragraph, including its trailing newline."""
        breaks = np.flatnonzero(chars == ord("\n"))
        offsets = words.offsets
        if self.paragraphs:
            nonblank_counts = np.cumsum(chars > ord(" "))[breaks] + np.searchsorted(
                offsets, breaks, side="right"
            )
            breaks = breaks[1:][np.diff(nonblank_counts) == 0]
        bounds = np.union1d(breaks + 1, offsets)
        cum_lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])[
            np.searchsorted(words.starts, bounds)
        ]
        return np.stack([bounds[:-1], bounds[1:] - np.isin(bounds[1:], offsets)])[
            :, np.diff(cum_lengths) > self.shortest
        ]

    def _window_heads(self, words: Words) -> np.ndarray:
        indices = np.arange(len(words.starts))
        return indices[
            indices + self.passage_words <= np.repeat(words.first[1:], words.counts)
        ]

    def _stretches(self, words: Words) -> np.ndarray:
        """Return the spans of the stretches and their cores. A core is the half-window with the minimum hash."""
        if not self.passage_words or not len(
            window_starts := self._window_heads(words)
        ):
            return np.empty((2, 2, 0), np.int64)
        core_len = self.passage_words // 2 + 1
        word_hashes = np.add.reduceat(
            words.symbols**3, np.column_stack([words.starts, words.ends]).ravel()
        )[::2]
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(_mix_hash(word_hashes))]
        )
        min_hashes = _mix_hash(prefix_sums[core_len:] - prefix_sums[:-core_len]) << 32
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        covered = 1
        num_candidates = self.passage_words - core_len + 1
        while step := min(covered, num_candidates - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        core_starts = min_hashes[window_starts].astype(np.uint32).astype(np.int64)
        is_first = np.diff(core_starts, prepend=-1) != 0
        is_last = np.diff(core_starts, append=-1) != 0
        stretches = (
            words.starts[window_starts[is_first]],
            words.ends[window_starts[is_last] + self.passage_words - 1],
        )
        return np.array(
            [
                stretches,
                (
                    words.starts[core_starts[is_first]],
                    words.ends[core_starts[is_first] + core_len - 1],
                ),
            ]
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER >> 32


def _hash_units(
    words: Words, spans: np.ndarray, cores: np.ndarray, num_lines: int
) -> pa.Array:
    """Return each text's units with their core and full-content digests. The first ``num_lines`` spans are lines."""
    content, bounds = words.joined()
    order = np.argsort(spans[0], kind="stable")

    def hash_spans(positions: np.ndarray, seed: int) -> np.ndarray:
        ranges = zip(
            *bounds[np.searchsorted(words.starts, positions[:, order])].tolist(),
            strict=True,
        )
        return np.array(
            [xxh3_64_intdigest(content[start:end], seed) for start, end in ranges],
            np.uint64,
        ).view(np.int64)

    list_offsets = np.searchsorted(spans[0, order], words.offsets)
    start, end = (
        spans[:, order] - np.repeat(words.offsets[:-1], np.diff(list_offsets))
    ).astype(np.int32)
    units = to_struct_array(
        start=start,
        end=end,
        whole_line=order < num_lines,
        core=hash_spans(cores, 0),
        digest=hash_spans(spans, 1),
    )
    return to_list_array(units, list_offsets)


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rank: str | None = None,
    units: DedupUnits = DedupUnits(),
) -> DataFrame:
    """Remove all but the first occurrence of each unit from the texts, and add or replace the ``removed`` column.

    Occurrences are ordered by the ``rank`` column if given, then by key (nulls first in both), then by offset.
    A window that overlaps its own first occurrence is kept. ``removed`` lists the removed lines and passages (merged
    overlapping windows). Each entry has its ``start`` and ``end`` in code points of the original text, the key and
    offset of an earlier occurrence of its beginning, and a ``whole_line`` flag that marks lines and paragraphs.
    All rows are returned, even if their text ends up empty, and null texts stay null. Rows with the same key, rank
    and text are treated as one document and get the same result.
    """
    folding = share(configure_session(docs.sparkSession), letter_folding("LMN"))
    order_cols = [
        col("row")[name].alias(alias)
        for alias, name in (("rank", rank), ("key", key))
        if name
    ]
    rows = wrap_rows(docs, text).withColumn(
        "doc", struct(*order_cols, F.hash("text").alias("text"))
    )
    occurrences = [
        _find_occurrences(
            rows.withColumn("offset", lit(0)), units.lines_and_stretches, folding
        )
    ]
    if units.passage_words:
        occurrences.append(
            _find_occurrences(
                _candidate_passages(rows, occurrences[0]), units.windows, folding
            )
        )
    removals = materialize(
        _collect_removed_spans(
            reduce(DataFrame.unionByName, occurrences).filter("earlier IS NOT NULL")
        )
    )
    release(*occurrences)
    deduped_text = when(
        col("removed").isNotNull(), replace_spans(col("text"), col("removed"))
    )
    updates = {
        text: coalesce(deduped_text, col("row")[text]),
        "removed": coalesce("removed", array()),
    }
    return unwrap_rows(rows.join(removals, "doc", "left"), **updates)


def _find_occurrences(
    texts: DataFrame,
    extract_units: Callable[[pa.Array, np.ndarray], pa.Array],
    folding: Broadcast,
) -> DataFrame:
    """Return the units with a non-unique core, each with the ``earlier`` occurrence it duplicates, if any."""
    units = map_chunks(
        lambda chunk: extract_units(chunk, folding.value), col("text"), _UNITS_SCHEMA
    )
    doc_units = materialize(texts.select("doc", "offset", units.alias("units")))
    join_keys = ["core", "digest"]
    absolute_bounds = {name: col(name) + col("offset") for name in ("start", "end")}
    exploded = (
        doc_units.select("doc", "offset", inline("units"))
        .withColumns(absolute_bounds)
        .drop("offset")
    )
    candidates = materialize(_filter_duplicate_cores(exploded))
    release(doc_units)
    first_seen = candidates.groupBy(*join_keys).agg(
        F.min(struct("doc", "start", "end")).alias("first")
    )
    earlier = expr(
        "IF(doc <> first.doc OR start >= first.end, struct(first.doc.key, first.start), NULL)"
    )
    result = materialize(
        skew_safe_join(candidates, first_seen, join_keys)
        .withColumn("earlier", earlier)
        .drop("digest", "first")
    )
    release(candidates)
    return result


def _filter_duplicate_cores(units: DataFrame) -> DataFrame:
    """Keep units with a duplicate core. Most cores are unique, so count them before shuffling the other columns."""
    return skew_safe_join(
        units, units.groupBy("core").count().filter("count > 1").drop("count"), "core"
    )


def _candidate_passages(rows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the ``text`` and ``offset`` of stretches that are not full duplicates but may share windows."""
    candidates = _filter_duplicate_cores(
        occurrences.filter("earlier IS NULL AND NOT whole_line")
    )
    doc_spans = candidates.groupBy("doc").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    merged_spans = materialize(doc_spans.withColumn("spans", merge_spans(col("spans"))))
    candidate_docs = rows.join(
        broadcast_if_small(merged_spans.select("doc")), "doc", "left_semi"
    )
    return candidate_docs.join(merged_spans, "doc").select(
        "doc", inline(extract_spans(col("text"), col("spans")))
    )


def _collect_removed_spans(duplicates: DataFrame) -> DataFrame:
    """Collect each document's duplicate lines and passages into ``removed``, sorted by start offset."""
    removed_span = expr(
        "struct(start, end, earlier.key AS kept_in, earlier.start AS kept_at, whole_line)"
    )
    by_document = duplicates.groupBy("doc").agg(
        sort_array(collect_set(removed_span)).alias("units")
    )
    lines = F.filter("units", lambda unit: unit["whole_line"])
    passages = merge_spans(F.filter("units", lambda unit: ~unit["whole_line"]))
    return by_document.select(
        "doc", sort_array(concat(lines, passages)).alias("removed")
    )
