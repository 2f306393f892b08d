"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context.

Tokenization lowercases words, maps leetspeak digits to letters, and keeps ``@``, ``$`` and ``*`` between letters.
A word matches the closest term within that term's maximum edit distance, unless it is on the ``ordinary`` allowlist.
The context window then distinguishes abuse from a mention of it: a hit is upweighted near a second-person pronoun,
and heavily downweighted inside quotation marks or after a reported-speech cue. Scoring is row-wise, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, log1p

from assayer.llm.lexicon import Lexicon
from assayer.llm.texts import (
    SPACE,
    Words,
    code_points,
    letter_folding,
    to_list_array,
    map_chunks,
    to_struct_array,
    segment_sums,
    unwrap_rows,
    wrap_rows,
)
from assayer.sources.records import share

# Defaults before training: hit weights at edit distances 0, 1 and 2, and logistic regression coefficients.
PRIOR_WEIGHTS = (1.0, 0.7, 0.4)
PRIOR_COEFFICIENTS = (-4.0, 1.0, 1.0, 6.0)

_LEET_SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_MASK_CHARS = "@$*"
_QUOTES = "\"'`«»‘’“”„"
_SCAN_SCHEMA = """struct<n_words: bigint, evidence: double, peak: double,
    hits: array<struct<start: bigint, end: bigint, term: string, edits: bigint, context: string, weight: double>>>"""
_PASSAGE_WORDS = 100


@dataclass(frozen=True)
class ContextRules:
    """Rules for weighting a hit by cue words within ``window`` words and quotation marks within ``quote_window``."""

    window: int = 4
    quote_window: int = 40
    address: frozenset[str] = frozenset(
        {"you", "your", "yourself", "du", "dich", "tu", "toi", "vous", "eres"}
    )
    reporting: frozenset[str] = frozenset(
        {
            "said",
            "says",
            "wrote",
            "called",
            "calling",
            "word",
            "term",
            "sagte",
            "nannte",
            "traité",
            "dijo",
            "llamó",
        }
    )
    quoted: float = 0.1
    reported: float = 0.25
    addressed: float = 1.5

    def of(
        self, hits: np.ndarray, tokenized: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context label and weight multiplier for each hit."""
        words = tokenized.words
        text_ids = words.text_of(hits)

        def has_nearby_cue(cues: frozenset[str], end_offset: int) -> np.ndarray:
            cue_positions = np.flatnonzero(
                np.array([word in cues for word in tokenized.vocabulary], bool)[
                    tokenized.which
                ]
            )
            window_start = np.maximum(hits - self.window, words.first[text_ids])
            window_end = np.minimum(hits + end_offset, words.first[text_ids + 1])
            return np.searchsorted(cue_positions, window_end) > np.searchsorted(
                cue_positions, window_start
            )

        conditions = [
            self._in_quotes(hits, text_ids, tokenized),
            has_nearby_cue(self.reporting, 0),
            has_nearby_cue(self.address, self.window + 1),
        ]
        labels = np.select(conditions, ["quoted", "reported", "addressed"], "plain")
        return labels, np.select(
            conditions, [self.quoted, self.reported, self.addressed], 1.0
        )

    def _in_quotes(
        self, hits: np.ndarray, text_ids: np.ndarray, tokenized: TokenizedTexts
    ) -> np.ndarray:
        """Check whether the nearest quotes around each hit are an opening and a closing one, ignoring apostrophes."""
        words = tokenized.words
        quotes = tokenized.signs(_QUOTES)
        follows_word = words.inside[quotes - 1]
        precedes_word = words.inside[quotes + 1]
        is_opening = ~follows_word & (
            precedes_word | (tokenized.points[quotes] == ord("«"))
        )
        quotes = np.concatenate(
            [[-1], quotes[~(follows_word & precedes_word)], [len(words.inside)]]
        )
        is_opening = np.concatenate(
            [[False], is_opening[~(follows_word & precedes_word)], [True]]
        )
        next_quote = np.searchsorted(quotes, words.starts[hits])
        same_text = (quotes[next_quote - 1] >= words.offsets[text_ids]) & (
            quotes[next_quote] < words.offsets[text_ids + 1]
        )
        distance = np.abs(
            np.searchsorted(words.starts, quotes[[next_quote - 1, next_quote]]) - hits
        ).max(axis=0)
        return (
            is_opening[next_quote - 1]
            & ~is_opening[next_quote]
            & same_text
            & (distance <= self.quote_window)
        )


def word_folding() -> np.ndarray:
    table = letter_folding().copy()
    table[[ord(digit) for digit in _LEET_SUBSTITUTIONS]] = [
        ord(letter) for letter in _LEET_SUBSTITUTIONS.values()
    ]
    return table


class TokenizedTexts:
    """A tokenized batch of texts. ``which`` maps each word to its index in ``vocabulary``."""

    def __init__(self, texts: pa.Array, folding_table: np.ndarray) -> None:
        self.points, offsets = code_points(texts)
        symbols = folding_table[self.points]
        self._signs = np.flatnonzero((symbols == SPACE) & (self.points != SPACE))
        mask_positions = self.signs(_MASK_CHARS)
        mask_positions = mask_positions[
            (symbols[mask_positions - 1] != SPACE)
            & (symbols[mask_positions + 1] != SPACE)
        ]
        symbols[mask_positions] = self.points[mask_positions]
        self.words = Words(symbols, offsets)
        distinct_words, self.which = self.words.distinct()
        self.vocabulary = (
            " ".encode("utf-32-le")
            .join(distinct_words.to_numpy(False))
            .decode("utf-32-le")
            .split()
        )

    def signs(self, chars: str) -> np.ndarray:
        return self._signs[
            np.isin(self.points[self._signs], [ord(char) for char in chars])
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    ``weights[term, edits]`` is a hit's base weight. Words in ``ordinary`` are never treated as misspelled terms.
    """

    lexicon: Lexicon
    weights: np.ndarray
    ordinary: frozenset[str] = frozenset()
    context: ContextRules = ContextRules()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    @classmethod
    def of_terms(
        cls, terms: Iterable[str], ordinary: Iterable[str] = ()
    ) -> ToxicityModel:
        """Build an untrained model from single-word terms. Use ``toxicity_training.fit`` to train one on labels."""
        lexicon = Lexicon(list(dict.fromkeys(term.lower() for term in terms)))
        return cls(
            lexicon,
            np.tile(PRIOR_WEIGHTS, (len(lexicon.terms), 1)),
            frozenset(ordinary),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` (0 to 1) and ``hits`` (matches with code point offsets) columns.

        Rows are scored independently. Null and empty texts get the same score as any text with no hits.
        """
        scanned = wrap_rows(docs, text).withColumn(
            "scan", self.scan(docs.sparkSession, col("text"))
        )
        terms = zip(self.coefficients, features(col("scan")), strict=True)
        score = 1 / (
            1 + exp(-sum(coefficient * feature for coefficient, feature in terms))
        )
        return unwrap_rows(scanned, score=score, hits=col("scan.hits"))

    def keep_clean(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return unwrap_rows(
            self.score(wrap_rows(docs, text)).filter(col("score") < threshold)
        )

    def scan(self, spark: SparkSession, text: Column) -> Column:
        """Return each text's hits, their total weight (``evidence``) and the highest 100-word total (``peak``)."""
        shared = share(spark, (self, word_folding()))

        def scan_chunk(texts: pa.Array) -> pa.Array:
            model, folding_table = shared.value
            return model._scan(TokenizedTexts(texts, folding_table))

        return map_chunks(scan_chunk, text, _SCAN_SCHEMA, 1 << 21)

    def _scan(self, tokenized: TokenizedTexts) -> pa.Array:
        words = tokenized.words
        matches = self.lexicon.closest(tokenized.vocabulary)
        not_allowlisted = np.array(
            [
                tokenized.vocabulary[word_id] not in self.ordinary
                for word_id in matches[0]
            ],
            bool,
        )
        match_indices = np.full(len(tokenized.vocabulary), -1)
        match_indices[matches[0]] = np.where(
            not_allowlisted | (matches[2] == 0), np.arange(len(not_allowlisted)), -1
        )
        hits = np.flatnonzero(match_indices[tokenized.which] >= 0)
        _, term_ids, edits = matches[:, match_indices[tokenized.which[hits]]]
        contexts, multipliers = self.context.of(hits, tokenized)
        hit_weights = self.weights[term_ids, edits] * multipliers
        text_ids = words.text_of(hits)
        prefix_sums = np.concatenate([[0], np.cumsum(hit_weights)])
        passage_end = np.searchsorted(
            hits, np.minimum(hits + _PASSAGE_WORDS, words.first[text_ids + 1])
        )
        peak = np.zeros(len(words.counts))
        hit_offsets = np.searchsorted(hits, words.first)
        np.maximum.at(
            peak, text_ids, np.round(prefix_sums[passage_end] - prefix_sums[:-1], 6)
        )
        hit_structs = to_struct_array(
            start=words.starts[hits] - words.offsets[text_ids],
            end=words.ends[hits] - words.offsets[text_ids],
            term=pa.array(self.lexicon.terms, pa.string()).take(term_ids),
            edits=edits,
            context=pa.array(contexts, pa.string()),
            weight=hit_weights,
        )
        evidence = segment_sums(hit_weights, hit_offsets, np.float64)
        return to_struct_array(
            n_words=words.counts,
            evidence=evidence,
            peak=peak,
            hits=to_list_array(hit_structs, hit_offsets),
        )


def features(scan: Column) -> list[Column]:
    """Return the logistic regression features. All except the intercept are 0 when there are no hits."""
    density = scan["evidence"] / (
        scan["evidence"] + 0.5 + scan["n_words"] / _PASSAGE_WORDS
    )
    return [lit(1.0), log1p(scan["evidence"]), log1p(scan["peak"]), density]
