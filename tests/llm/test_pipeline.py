"""Test the pipeline stages on synthetic and edge-case documents, and every query on empty tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from assayer.llm import bpe, queries
from assayer.llm.__main__ import QUERIES, main
from assayer.sources.scratch import literal_table, materialize
from tests.llm.support import (
    conflicting_columns_preserved,
    in_order,
    generate_text,
    stored,
    with_conflicting_columns,
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, medium_dir):
    benchmark_text = max(
        (item["text"] for item in stored(medium_dir, "benchmark")), key=len
    ).strip(".")
    # The insults and the password are synthetic test data.
    texts = {
        1: generate_text(1, 900),
        2: "You stupid idiot, you worthless clown.",
        3: generate_text(1, 900) + " again",
        4: f"{generate_text(4, 200)} ({benchmark_text})",
        5: benchmark_text,
        6: f"{generate_text(6, 50)} password=madeup-12345",
        7: None,
        8: "",
        None: generate_text(9, 50_000),
    }
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        literal_table(
            spark,
            [*rows, rows[0]],
            queries.table(spark, medium_dir, "documents").schema,
        )
    )
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, medium_dir))
        assert docs_df.dtypes == input_df.dtypes
        ids_per_stage.append([row.doc_id for row in in_order(docs_df)])
    assert ids_per_stage == [
        [1, 1, 3, 4, 5, 6, 7, 8, None],
        [1, 4, 5, 6, 7, None],
        [1, 4, 6, 7, None],
        [1, 4, 6, 7, None],
    ]

    expected = [
        texts[1],
        f"{generate_text(4, 200)} ()",
        f"{generate_text(6, 50)} password=[REDACTED]",
        None,
        texts[None],
    ]
    assert [(row.text, row.n_chars) for row in in_order(docs_df)] == [
        (text, text and len(text)) for text in expected
    ]
    assert conflicting_columns_preserved(docs_df.collect())
    decoded_rows = in_order(
        bpe.decode(
            corpus_pipeline.tokenize(spark, docs_df, medium_dir), queries.vocabulary()
        )
    )
    assert [(row.decoded, row.round_trip) for row in decoded_rows] == [
        (text or "", True) for text in expected
    ]


def test_pipeline_keeps_most_sample_documents_and_removes_duplicates(spark, medium_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(medium_dir, "documents")}
    rows = (
        corpus_pipeline.run(spark, medium_dir).select("doc_id", "round_trip").collect()
    )
    assert 0.7 * len(texts) < len(rows) == len({texts[row.doc_id] for row in rows})
    assert all(row.round_trip for row in rows)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, small_dir, tmp_path, query):
    for table in (
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_query_runs_from_command_line(spark, small_dir, store):
    main(["secret_findings", "--data", small_dir, "--output", store])
    assert spark.read.parquet(store).count() == len(stored(small_dir, "documents"))
