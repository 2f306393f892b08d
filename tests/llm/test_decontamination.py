"""Test benchmark overlap detection against a naive n-gram lookup."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from assayer.llm import queries
from assayer.llm.decontamination import Benchmark
from assayer.llm.suffix_automaton import SuffixAutomaton
from assayer.sources.scratch import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_corpus,
    in_order,
    generate_text,
    sha256,
    stored,
    with_conflicting_columns,
)


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_overlaps(
    texts: list[str | None], items: list[tuple], window: int
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(str(item_id))
    sizes, overlaps = set(map(len, ngram_index)), []
    for words in map(words_of, texts):
        ngrams = [
            (start, words[start : start + size])
            for size in sizes
            for start in range(len(words) - size + 1)
        ]
        hit_positions = {
            pos
            for start, ngram in ngrams
            if ngram in ngram_index
            for pos in range(start, start + len(ngram))
        }
        overlaps.append(
            (
                len(words),
                len(hit_positions),
                sorted(
                    {
                        item_id
                        for _, ngram in ngrams
                        for item_id in ngram_index.get(ngram, ())
                    }
                ),
            )
        )
    return overlaps


def make_benchmark(spark, items, **kwargs) -> Benchmark:
    return Benchmark(
        with_conflicting_columns(
            literal_table(spark, items, "item_id bigint, text string")
        ),
        **kwargs,
    )


def test_suffix_automaton_tracks_longest_match():
    rng = random.Random(1)
    for _ in range(200):
        *items, text = (
            bytes(rng.choices(range(3), k=rng.randrange(25))) for _ in range(5)
        )
        expected_lengths = [
            max(
                end - start
                for start in range(end + 1)
                if any(text[start:end] in item for item in items)
            )
            for end in range(1, len(text) + 1)
        ]
        assert [
            length for _, length in SuffixAutomaton(items, 4).walk(text)
        ] == expected_lengths


@pytest.mark.parametrize(
    ("seed", "shard_bytes"), [(1, 1 << 20), (2, 1 << 20), (3, 1 << 20), (4, 150)]
)
def test_overlaps_match_reference_on_random_texts(spark, seed, shard_bytes):
    rng = random.Random(seed)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" _\n")
            for _ in range(n_words)
        )

    items = [
        *((i % 14, make_random_text(rng.randint(2, 14))) for i in range(16)),
        (20, None),
        (21, "?!"),
        (22, "two"),
    ]
    texts = [
        *(make_random_text(rng.randrange(60)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
    ]
    overlaps_df = make_benchmark(
        spark, items, window=4, shard_bytes=shard_bytes
    ).overlaps(make_corpus(spark, texts))
    assert [
        (row.n_words, row.n_hit, row["items"]) for row in in_order(overlaps_df)
    ] == reference_overlaps(texts, items, 4)


@pytest.mark.parametrize("shard_bytes", [60, 1 << 20])
def test_removes_matching_spans_and_drops_mostly_contaminated_documents(
    spark, shard_bytes
):
    item = generate_text(1, 14)
    prefix = f"é🙂 {generate_text(2, 200_000)}"
    suffix = generate_text(3, 40)
    halves = " ".join(item.split()[:7]), " ".join(item.split()[7:])
    nested_text = f"{suffix} {halves[0]} {item} {halves[1]}"
    texts = [
        f"{prefix}. {item.upper()}! {suffix}",
        f"{item} and more",
        nested_text,
        " ".join(item.split()[:9]),
        *EDGE_CASE_TEXTS,
    ]
    benchmark = make_benchmark(spark, [(None, item)], shard_bytes=shard_bytes)
    docs_df = with_conflicting_columns(make_corpus(spark, texts))
    rows = in_order(benchmark.decontaminate(docs_df))
    assert [row.text for row in rows] == [f"{prefix}. ! {suffix}", *texts[3:]]
    assert conflicting_columns_preserved(rows)
    assert benchmark.overlaps(docs_df.filter("doc_id = 1")).select(
        "longest_match", "items"
    ).first() == (14, [])


def test_empty_benchmark_has_no_overlaps(spark):
    assert make_benchmark(spark, []).overlaps(make_corpus(spark, ["a b"])).select(
        "n_words", "n_hit"
    ).first() == (2, 0)


def test_overlap_report_matches_reference_on_sample_documents(spark, medium_dir):
    docs = sorted(stored(medium_dir, "documents"), key=lambda doc: doc["doc_id"])
    items = [tuple(item.values()) for item in stored(medium_dir, "benchmark")]
    overlaps = reference_overlaps([doc["text"] for doc in docs], items, 10)
    expected = [
        (n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for n_words, n_hit, item_ids in overlaps
    ]
    assert [
        row[1:] for row in in_order(queries.benchmark_overlaps(spark, medium_dir))
    ] == expected
    assert any(n_hit for _, n_hit, _ in overlaps)
