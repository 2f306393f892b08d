"""Test the character n-gram models against the Kneser-Ney formula and check their held-out accuracy."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from assayer.llm import queries
from assayer.llm.language import LanguageIdentifier
from assayer.sources.scratch import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_corpus,
    in_order,
    generate_text,
    stored,
    with_conflicting_columns,
)

# Synthetic sentences.
TRAINING_EXAMPLES = [
    ("en", "The cat sat on the mat, then the cat ran."),
    ("en", "a"),
    ("en", "a"),
    ("de", "Die Katze saß auf der Matte; über die Mauer!"),
    ("de", None),
    ("xx", "123"),
    (None, "sans langue"),
]


def reference_ngrams(text: str | None) -> list[str]:
    padded = "^^ " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_entropy(training_texts: list[str | None], text: str) -> float:
    counts = {
        4: Counter(
            ngram for example in training_texts for ngram in reference_ngrams(example)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2**-15
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(
        math.log2(compute_probability(ngram)) for ngram in reference_ngrams(text)
    ) / len(reference_ngrams(text))


def fit_language_identifier(spark, examples, **kwargs) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        with_conflicting_columns(
            literal_table(spark, examples, "lang string, text string")
        ),
        **kwargs,
    )


def test_cross_entropy_matches_reference_and_texts_without_letters_are_undetermined(
    spark,
):
    texts = ["the mat", "I", "... DIE Mauer saß", "qqq the", "the cat " * 999]
    identifier = fit_language_identifier(spark, TRAINING_EXAMPLES)
    examples_by_lang = {
        label: [example for lang, example in TRAINING_EXAMPLES if lang == label]
        for label in ("de", "en")
    }
    for text, row in zip(
        texts, in_order(identifier.identify(make_corpus(spark, texts))), strict=True
    ):
        entropy, lang = min(
            (reference_entropy(examples_by_lang[label], text), label)
            for label in examples_by_lang
        )
        assert (row.lang_pred, row.cross_entropy) == (lang, pytest.approx(entropy))
    rows = in_order(
        identifier.identify(
            with_conflicting_columns(make_corpus(spark, EDGE_CASE_TEXTS))
        )
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:5]] == [
        ("und", 0, True)
    ] * 5
    assert all(
        row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1 for row in rows[5:]
    )
    assert conflicting_columns_preserved(rows)


def test_models_too_large_to_broadcast_keep_all_ngrams(spark):
    texts = [
        "the mat",
        "the mat",
        "I",
        "... DIE Mauer saß",
        "qqq the",
        "the cat " * 999,
    ]
    rows = in_order(
        fit_language_identifier(spark, TRAINING_EXAMPLES, max_grams=40).identify(
            with_conflicting_columns(make_corpus(spark, texts + EDGE_CASE_TEXTS[:5]))
        )
    )
    examples_by_lang = {
        label: [example for lang, example in TRAINING_EXAMPLES if lang == label]
        for label in ("de", "en")
    }
    for text, row in zip(texts, rows[:-5], strict=True):
        entropy, lang = min(
            (reference_entropy(examples_by_lang[label], text), label)
            for label in examples_by_lang
        )
        assert (row.lang_pred, row.cross_entropy) == (lang, pytest.approx(entropy))
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[-5:]] == [
        ("und", 0, True)
    ] * 5
    assert conflicting_columns_preserved(rows)


def test_language_ties_break_alphabetically(spark):
    row = (
        fit_language_identifier(spark, [("b", "same"), ("a", "same")])
        .identify(make_corpus(spark, ["same"]))
        .first()
    )
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_language_is_undetermined_without_training_data(spark):
    assert (
        fit_language_identifier(spark, [])
        .identify(make_corpus(spark, ["words"]))
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in stored(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in rows)
        >= 0.98 * len(rows)
        > 100
    )
    assert sum(row.rejected for row in rows) <= 0.08 * len(rows)


def test_models_too_large_to_broadcast_identify_known_and_reject_unknown_languages(
    spark, medium_dir
):
    docs_df = queries.table(spark, medium_dir, "documents")
    identifier = LanguageIdentifier.fit(docs_df, max_grams=6000)
    assert (
        identifier.identify(docs_df).agg(expr("avg(int(lang = lang_pred))")).first()[0]
        > 0.98
    )
    assert all(
        row.rejected
        for row in identifier.identify(
            make_corpus(spark, [generate_text(1, 50), "Привет мир " * 9])
        ).collect()
    )
