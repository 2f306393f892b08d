"""Test line and passage deduplication against sequential reference implementations."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from assayer.llm import queries
from assayer.llm.repeats import DedupUnits, remove_repeats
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

LINE = "This line stands in many places."
OTHER = "And hére is another such line"


def reference_repeated_spans(
    texts: list[str], width: int
) -> list[list[tuple[int, int]]]:
    """Return each text's (start, end) spans covered by previously seen n-grams of `width` words."""
    first_seen = {}
    spans_per_doc = [[] for _ in texts]
    for doc_id, (text, spans) in enumerate(zip(texts, spans_per_doc, strict=True)):
        matches = list(re.finditer(r"[^\W_]+", text))
        words = [match[0].lower() for match in matches]
        for i in range(len(matches) - width + 1):
            start = matches[i].start()
            end = matches[i + width - 1].end()
            first_doc_id, first_start, first_end = first_seen.setdefault(
                " ".join(words[i : i + width]), (doc_id, start, end)
            )
            if first_doc_id == doc_id and start < first_end:
                continue
            if spans and start <= spans[-1][1]:
                start, _ = spans.pop()
            spans.append((start, end))
    return spans_per_doc


def get_removed_spans(rows) -> list[list[tuple]]:
    return [[span[:2] for span in row.removed if not span.whole_line] for row in rows]


def test_line_deduplication_matches_reference(spark, medium_dir):
    first_seen, expected = {}, []
    for doc in sorted(stored(medium_dir, "documents"), key=lambda doc: doc["doc_id"]):
        deduped_text, removed_spans = "", []
        for line in re.finditer(r"[^\n]*\n|[^\n]+", doc["text"]):
            dedup_key = " ".join(re.findall(r"[^\W_]+", line[0].lower()))
            location = (doc["doc_id"], line.start())
            if not dedup_key or first_seen.setdefault(dedup_key, location) == location:
                deduped_text += line[0]
            else:
                removed_spans.append((*line.span(), *first_seen[dedup_key], True))
        expected.append((doc["doc_id"], deduped_text, removed_spans))
    deduped_df = remove_repeats(
        queries.table(spark, medium_dir, "documents"),
        units=DedupUnits(passage_words=None),
    )
    assert in_order(deduped_df.select("doc_id", "text", "removed")) == expected


def test_matches_normalised_units_and_reports_original_offsets(spark):
    rows = in_order(
        remove_repeats(
            make_corpus(
                spark, [f"🙂\n{OTHER}\nok\n{OTHER}", f"ok\n  {OTHER.upper()}!\r\nend"]
            )
        )
    )
    assert [row.text for row in rows] == [f"🙂\n{OTHER}\nok\n", "end"]
    assert [row.removed for row in rows] == [
        [(35, 64, 0, 2, True)],
        [(0, 3, 0, 32, True), (3, 37, 0, 2, True)],
    ]


def test_removes_short_duplicate_lines_but_keeps_lines_without_words(spark):
    texts = ["Log in\nx\n\n---\none", "LOG IN!\n\n---\ntwo\nx", "7\n7\nlog in now"]
    rows = in_order(remove_repeats(make_corpus(spark, texts)))
    assert [row.text for row in rows] == [texts[0], "\n---\ntwo\n", "7\nlog in now"]


def test_paragraph_deduplication_respects_rank_column(spark):
    texts = [f"{LINE}\n{OTHER}\n\nown", f"{LINE}\n\n{LINE} {OTHER}\n \nmore"]
    docs_df = make_corpus(spark, texts).withColumn("age", -col("doc_id"))
    rows = in_order(
        remove_repeats(docs_df, rank="age", units=DedupUnits(paragraphs=True))
    )
    assert [row.text for row in rows] == ["own", texts[1]]


def test_removes_duplicate_passages_within_lines_and_keeps_surrounding_text(spark):
    passages = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([50] * 30 + [300] * 3)
    ]
    parts = [
        (generate_text(100 + i, 20 + i), passage, generate_text(900 + i, 30))
        for i, passage in enumerate(passages * 2)
    ]
    rows = in_order(remove_repeats(make_corpus(spark, map(" ".join, parts))))
    assert not any(row.removed for row in rows[: len(passages)])
    for row, (prefix, _, suffix) in list(zip(rows, parts, strict=True))[
        len(passages) :
    ]:
        assert row.text == f"{prefix}  {suffix}"
        source_id = row.doc_id - len(passages)
        assert [(span.kept_in, span.kept_at) for span in row.removed] == [
            (source_id, len(parts[source_id][0]) + 1)
        ]


def test_keeps_duplicate_passages_one_word_below_threshold(spark):
    texts = [
        f"{generate_text(100 + i, 30)} {generate_text(i % 10, 49)} {generate_text(900 + i, 30)}"
        for i in range(30)
    ]
    assert [
        row.text for row in in_order(remove_repeats(make_corpus(spark, texts)))
    ] == texts


@pytest.mark.parametrize("width", [1, 4, 12])
def test_passage_deduplication_matches_reference_on_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices(["a ", "A, ", "é\n", "é 🙂"], k=rng.randrange(300)))
        for _ in range(30)
    ]
    texts += ["x y z " * 40, "y z x " * 9, texts[3]]
    rows = in_order(
        remove_repeats(make_corpus(spark, texts), units=DedupUnits(passage_words=width))
    )
    assert get_removed_spans(rows) == reference_repeated_spans(texts, width)


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, LINE),
        (50, LINE),
        (51, LINE),
        (None, OTHER),
        (52, OTHER),
        (53, "ha " * 30_000),
    ]
    deduped_rows = in_order(
        remove_repeats(with_conflicting_columns(make_corpus_with_ids(spark, rows)))
    )
    assert [row.text for row in deduped_rows[:-2]] == [
        *EDGE_CASE_TEXTS,
        LINE,
        LINE,
        "",
        "",
    ]
    assert len(deduped_rows[-2].text.split()) == 50 and deduped_rows[-1].text == OTHER
    assert conflicting_columns_preserved(deduped_rows)


def test_passage_deduplication_matches_reference_on_sample_documents(spark, medium_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            stored(medium_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    rows = in_order(queries.documents_without_repeats(spark, medium_dir))
    expected = reference_repeated_spans(texts, 50)
    assert get_removed_spans(rows) == expected
    assert [row.repeats_a_passage for row in rows] == list(map(bool, expected))
    assert [row.removed_chars + len(row.text) for row in rows] == list(map(len, texts))
