"""Detect and remove benchmark contamination in training documents.

A word is a run of ASCII alphanumeric or non-ASCII characters, with only A-Z lowercased. Benchmark items are compiled
into a suffix automaton and broadcast, so documents are matched within their partitions without a shuffle.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from assayer.llm.spans import replace_spans
from assayer.llm.suffix_automaton import SuffixAutomaton
from assayer.llm.texts import (
    Words,
    ascii_folding,
    folded_bytes,
    map_chunks,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from assayer.operators.ordering import running_totals
from assayer.sources.records import share
from assayer.sources.scratch import materialize

_FOLDING = ascii_folding(bytes(byte for byte in range(128) if not chr(byte).isalnum()))
_OVERLAP_SCHEMA = """struct<n_words: bigint, longest_match: int, items: array<string>, rejoins: boolean,
    spans: array<struct<start: int, end: int, first_word: int, end_word: int>>>"""
_PAIR_BITS = 24


class _Matcher:
    """Suffix automaton over benchmark items, with a bigram prefilter to skip ranges that cannot match a window."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(*folded_bytes(items["text"].combine_chunks(), _FOLDING))
        vocabulary, token_ids = words.distinct()
        self._names = items["item"].to_pylist()
        self._codes = {
            word: token_id for token_id, word in enumerate(vocabulary.to_pylist())
        }
        self._automaton = SuffixAutomaton(
            [item.tolist() for item in np.split(token_ids, words.first[1:-1])], window
        )
        self._pairs = np.zeros(1 << _PAIR_BITS, bool)
        self._pairs[self._pair_slots(token_ids)] = True
        # Length of the shortest window containing each word. The last entry is a sentinel for out-of-vocabulary words.
        self._shortest = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(
            self._shortest,
            token_ids,
            np.repeat(np.minimum(words.counts, window), words.counts),
        )

    @staticmethod
    def _pair_slots(token_ids: np.ndarray) -> np.ndarray:
        unsigned_ids = token_ids.astype(np.uint64)
        return (
            unsigned_ids[:-1] << 32 ^ unsigned_ids[1:]
        ) * 0x9E3779B97F4A7C15 >> 64 - _PAIR_BITS

    def _stretches(self, token_ids: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return the word ranges whose bigrams all pass the prefilter and that are long enough to contain a window."""
        continues_run = np.zeros(len(token_ids) + 1, bool)
        continues_run[1:-1] = self._pairs[self._pair_slots(token_ids)] & (
            np.minimum(token_ids[:-1], token_ids[1:]) >= 0
        )
        continues_run[doc_offsets] = False
        boundaries = np.flatnonzero(~continues_run)
        long_enough = np.diff(boundaries) >= np.minimum.reduceat(
            self._shortest[token_ids], boundaries[:-1]
        )
        return np.column_stack([boundaries[:-1], boundaries[1:]])[long_enough]

    def overlaps(self, texts: pa.Array) -> list[tuple]:
        words = Words(*folded_bytes(texts, _FOLDING))
        vocabulary, inverse = words.distinct()
        token_ids = np.array(
            [self._codes.get(word, -1) for word in vocabulary.to_pylist()], np.int64
        )[inverse]
        longest = [0] * len(texts)
        windows = [set() for _ in texts]
        hits = [[] for _ in texts]
        candidates = self._stretches(token_ids, words.first)
        for doc_idx, (start, stop) in zip(
            words.text_of(candidates[:, 0]), candidates.tolist(), strict=True
        ):
            for end, (state, length) in enumerate(
                self._automaton.walk(token_ids[start:stop].tolist()), start + 1
            ):
                if matches := list(self._automaton.windows(state, length)):
                    windows[doc_idx].update(matches)
                    longest[doc_idx], begin = max(longest[doc_idx], length), end - max(
                        size for _, size in matches
                    )
                    while hits[doc_idx] and hits[doc_idx][-1][1] >= begin:
                        begin = min(begin, hits[doc_idx].pop()[0])
                    hits[doc_idx].append((begin, end))
        continuation_offsets = np.flatnonzero(words.symbols >> 6 == 2)

        def to_span(doc_idx: int, begin: int, end: int) -> tuple[int, ...]:
            offsets = np.array(
                [words.offsets[doc_idx], words.starts[begin], words.ends[end - 1]]
            )
            doc_start, start, stop = offsets - np.searchsorted(
                continuation_offsets, offsets
            )
            return (
                start - doc_start,
                stop - doc_start,
                begin - words.first[doc_idx],
                end - words.first[doc_idx],
            )

        def get_spans(doc_idx: int) -> list[tuple[int, ...]]:
            return [to_span(doc_idx, *hit) for hit in hits[doc_idx]]

        def get_item_ids(doc_idx: int) -> list[str]:
            return sorted(
                {
                    self._names[item_idx]
                    for item_idx in self._automaton.items(windows[doc_idx])
                }
                - {None}
            )

        def has_match_after_removal(doc_idx: int) -> bool:
            """Return whether removing the matched spans creates a new window match."""
            bounds = [
                words.first[doc_idx],
                *chain(*hits[doc_idx]),
                words.first[doc_idx + 1],
            ]
            remaining = np.concatenate(
                [
                    token_ids[start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
                ]
            )
            walks = (
                self._automaton.walk(remaining[start:stop].tolist())
                for start, stop in self._stretches(remaining, [0])
            )
            return any(any(self._automaton.windows(*match)) for match in chain(*walks))

        return [
            (
                count,
                longest[i],
                get_item_ids(i),
                bool(hits[i]) and has_match_after_removal(i),
                get_spans(i),
            )
            for i, count in enumerate(words.counts.tolist())
        ]


class Benchmark:
    """Evaluation items whose word windows must be excluded from training data.

    A window is ``window`` consecutive words, or the entire item if it is shorter. Items that are null or have no words
    never match. Rows with the same ID form one item; items with a null ID are matched but not listed.

    Items are split into shards of about ``shard_bytes`` to bound the size of each broadcast automaton. Sharding does
    not change the results, but requires one pass over the documents per shard.
    """

    def __init__(
        self,
        items: DataFrame,
        key: str = "item_id",
        text_col: str = "text",
        window: int = 10,
        shard_bytes: int = 1 << 21,
    ) -> None:
        items_df = items.select(
            col(key).cast("string").alias("item"), sanitize_text(text_col).alias("text")
        )
        size = octet_length("text") + 1
        self._window = window
        self._shards = (items_df.agg(F.sum(size)).first()[0] or 0) // shard_bytes + 1
        self._items = items_df.withColumn("shard", lit(0))
        if self._shards > 1:
            totals_df = running_totals(
                items_df.distinct(), [], ["item", "text"], size=size
            )
            self._items = materialize(
                totals_df.selectExpr(
                    "item", "text", f"size_through DIV {shard_bytes} AS shard"
                )
            )

    def overlaps(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace benchmark overlap columns, computed independently per row. Null texts have zero words.

        ``n_words`` is the total word count and ``n_hit`` is the number of words in matched windows. ``spans`` gives
        their code point and word offsets, ``items`` lists the matched item IDs sorted as strings, and
        ``longest_match`` is the length of the longest word sequence shared with an item that ends in a window.
        """
        return unwrap_rows(
            self._matched(wrap_rows(docs, text_col)),
            "n_words",
            "n_hit",
            "longest_match",
            "items",
            "spans",
        )

    def decontaminate(
        self, docs: DataFrame, text_col: str = "text", max_coverage: float = 0.5
    ) -> DataFrame:
        """Remove matched spans from each text. Rows without matches, including null texts, are unchanged.

        A row is dropped if its fraction of matched words exceeds ``max_coverage``, or if removing the spans creates
        a new match.
        """
        matched_df = self._matched(wrap_rows(docs, text_col)).where(
            col("n_hit") <= max_coverage * col("n_words")
        )
        cleaned_text = when(col("n_hit") > 0, replace_spans(col("text"), col("spans")))
        cleaned_df = matched_df.where("NOT rejoins").select(
            "row", cleaned_text.alias("text")
        )
        if self._shards > 1:
            # No single shard sees all removed spans, so recheck the cleaned texts for new matches.
            cleaned_df = self._matched(cleaned_df).where("n_hit = 0")
        return unwrap_rows(
            cleaned_df, **{text_col: coalesce("text", col("row")[text_col])}
        )

    def _matched(self, df: DataFrame) -> DataFrame:
        matcher = self._matcher(0)
        df = df.withColumn("found", _find_overlaps(matcher))
        for shard in range(1, self._shards):
            df = materialize(df)
            matcher.destroy()
            matcher = self._matcher(shard)
            overlaps_df = df.withColumn("more", _find_overlaps(matcher))
            df = overlaps_df.select(
                "row", "text", _merge_overlaps(col("found"), col("more")).alias("found")
            )
        return df.select(
            "row",
            "text",
            "found.*",
            _count_covered_words(col("found.spans")).alias("n_hit"),
        )

    def _matcher(self, shard: int) -> Broadcast:
        items_df = self._items.where(col("shard") == shard)
        return share(items_df.sparkSession, _Matcher(items_df.toArrow(), self._window))


def _find_overlaps(matcher: Broadcast) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_OVERLAP_SCHEMA))
    return map_chunks(
        lambda texts: pa.array(matcher.value.overlaps(texts.fill_null("")), arrow_type),
        col("text"),
        _OVERLAP_SCHEMA,
    )


def _merge_overlaps(left: Column, right: Column) -> Column:
    return struct(
        left["n_words"].alias("n_words"),
        greatest(left["longest_match"], right["longest_match"]).alias("longest_match"),
        sort_array(array_union(left["items"], right["items"])).alias("items"),
        lit(False).alias("rejoins"),
        sort_array(concat(left["spans"], right["spans"])).alias("spans"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted spans, without double-counting overlaps between shards."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc[1], span["end_word"])
        return array(acc[0] + max_end - greatest(acc[1], span["first_word"]), max_end)

    return aggregate(spans, lit([0, 0]), add_span)[0].cast("bigint")
