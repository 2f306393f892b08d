"""Tests for fuzzy lexicon matching, context detection and held-out accuracy. All insults here are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from assayer.llm import queries, toxicity_training
from assayer.llm.lexicon import Lexicon, edits_allowed
from assayer.llm.toxicity import ToxicityModel
from assayer.sources.scratch import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_corpus,
    in_order,
    make_corpus_with_ids,
    generate_text,
    stored,
    with_conflicting_columns,
)

MODEL = ToxicityModel.of_terms(["idiot", "moron", "worthless"], ordinary=["idiom"])


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def make_labels(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_lexicon_search_matches_brute_force_edit_distance(letters):
    rng = random.Random(1)
    terms = [
        *{"".join(rng.choices(letters, k=rng.randint(1, 10))) for _ in range(60)},
        "a" * 28,
    ]
    words = [
        "".join(rng.choices(letters * 4 + "z", k=rng.randint(1, 12)))
        for _ in range(500)
    ]
    words += ["a" * length for length in (25, 26, 30, 31, 32, 500)]
    expected = [
        [word_index, term_index, distance]
        for word_index, word in enumerate(words)
        for term_index, term in enumerate(terms)
        if (distance := edit_distance(word, term)) <= edits_allowed(term)
    ]
    assert sorted(Lexicon(terms).matches(words).T.tolist()) == expected


def test_matches_misspellings_but_not_benign_words(spark):
    text = "🙂 IDIOT, idjot 1d10t m*ron wurthles idiom idea"
    hits = MODEL.score(make_corpus(spark, [text])).first().hits
    assert [(text[hit.start : hit.end], hit.term, hit.edits) for hit in hits] == [
        ("IDIOT", "idiot", 0),
        ("idjot", "idiot", 1),
        ("1d10t", "idiot", 0),
        ("m*ron", "moron", 1),
        ("wurthles", "worthless", 2),
    ]


def test_distinguishes_quotation_from_abuse(spark):
    cases = {
        "You worthless idiot.": ("addressed", True),
        "It's a worthless idiot, isn't it": ("plain", True),
        '"Fine" worthless idiot "fine"': ("plain", True),
        'The sign read "you worthless idiot" in red.': ("quoted", False),
        "Le panneau : « worthless idiot » en rouge.": ("quoted", False),
        "Someone called them a moron.": ("reported", False),
        '"worthless idiot': ("plain", True),
        'worthless idiot"': ("plain", True),
    }
    rows = in_order(MODEL.score(make_corpus(spark, cases)))
    assert [(row.hits[0].context, row.score >= 0.7) for row in rows] == list(
        cases.values()
    )


def test_keep_clean_preserves_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_corpus_with_ids(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (0, None),
                (None, "fine"),
                (99, "idiot " * 300_000),
            ],
        )
    )
    clean_rows = in_order(
        MODEL.keep_clean(docs.withColumnRenamed("a.b", "score"), 0.7).withColumnRenamed(
            "score", "a.b"
        )
    )
    assert clean_rows == in_order(docs.filter("NOT doc_id <=> 99"))
    assert conflicting_columns_preserved(clean_rows)


def test_fit_ignores_incidental_words_in_heavily_duplicated_toxic_text(spark):
    toxic_texts = [
        f"{generate_text(seed, 30)} florsh {generate_text(seed + 500, 30)} florsh"
        for seed in range(40)
    ]
    texts = [
        *toxic_texts,
        *[toxic_texts[0]] * 100,
        *(generate_text(seed, 60) for seed in range(1000, 1400)),
        None,
    ]
    labels = [
        *((doc_id, int(doc_id < 140)) for doc_id in range(len(texts))),
        (0, 0),
        (200, None),
        (None, 1),
        (9999, 1),
    ]
    model = toxicity_training.fit(
        with_conflicting_columns(make_corpus(spark, texts)), make_labels(spark, labels)
    )
    assert model.lexicon.terms == ["florsh"]
    scores = in_order(
        model.score(
            make_corpus(
                spark, ["a florsch b florsh", toxic_texts[0].replace("florsh", "")]
            )
        )
    )
    assert [row.score >= 0.7 for row in scores] == [True, False]


def fit_toxicity_model(spark, insults: list[str], **fit_kwargs) -> ToxicityModel:
    """Fit a model with one toxic document per insult, placing each insult between two unique tokens."""
    toxic_texts = [
        f"{chr(0x4E00 + i)} {word} {chr(0x7000 + i)}" for i, word in enumerate(insults)
    ]
    texts = [*toxic_texts, *["all is well " * 1000] * 100]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    return toxicity_training.fit(
        make_corpus(spark, texts), make_labels(spark, labels), **fit_kwargs
    )


def test_fit_learns_all_predictive_terms_without_size_limit(spark):
    insults = [generate_text(seed, 6).replace(" ", "")[:12] for seed in range(1100)]
    assert sorted(fit_toxicity_model(spark, insults * 4).lexicon.terms) == sorted(
        insults
    )


def test_misspellings_count_toward_rare_terms_in_every_shard(spark):
    insults = ["florsh", "grumbo", "snazzl", "twerbi", "quogga"]
    misspellings = [word + letter for word in insults for letter in "xyz"]
    singleton_words = [chr(0xAC00 + i) for i in range(3000)]
    model = fit_toxicity_model(
        spark,
        [*insults * 2, *misspellings, "lonely", "lonely", *singleton_words],
        shard_terms=2,
    )
    assert sorted(model.lexicon.terms) == sorted(insults)


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)], [(0, 1), (1, 0)]]
)
def test_fit_falls_back_to_seed_terms_with_too_few_labels(spark, labels):
    model = toxicity_training.fit(
        make_corpus(spark, ["a b", "c d"]), make_labels(spark, labels), seeds=["Idiot"]
    )
    assert [
        row.score >= 0.7
        for row in in_order(model.score(make_corpus(spark, ["you idiot", "a b"])))
    ] == [True, False]


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(medium_dir, "labels")}
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert len(rows) == len(stored(medium_dir, "documents"))
    actual, predicted = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert predicted[actual == 1].mean() >= 0.85
    assert predicted[actual == 0].mean() <= 0.02
