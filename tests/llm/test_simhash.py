"""Test SimHash fingerprints, similarity edges and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from assayer.llm import queries, simhash
from assayer.llm.components import connected_components
from assayer.llm.pigeonring import spanning_links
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


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in shingle_hashes) > len(shingle_hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents = {}

    def find(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return {node: find(node) for node in parents}


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "A b\vC\fd e", "a b c d " * 50, generate_text(1, 30_000)]
    rows = in_order(
        make_corpus(spark, texts).select("doc_id", simhash.fingerprint("text"))
    )
    assert [row[1] for row in rows] == [
        to_signed_int64(reference_fingerprint(text)) for text in texts
    ]


def test_short_text_fingerprint_equals_spark_xxhash64(spark):
    row = (
        make_corpus(spark, ["One\t two"])
        .select(simhash.fingerprint("text"), xxhash64(lit("one two")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(0, 1024), (2, 4), (4, 24), (4, 1024), (6, 1024)]
)
def test_spanning_links_give_same_components_as_all_pairs(spark, distance, cell_rows):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size, n_variable_bits in [(400, 12), (200, 64), *[(2, 64)] * 400]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(variable_bits, rng.randint(0, distance + 1))
                )
            )
    nodes_df = literal_table(
        spark,
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "print bigint",
    )
    similar_pairs = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert reference_connected_components(
        spanning_links(nodes_df, distance, cell_rows).collect()
    ) == reference_connected_components(similar_pairs)


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(3).sample(range(-200, 200), 400)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(5000, leaf) for leaf in range(1000, 3000)],
    ]
    edges += [(7777, 7777), (5000, 1000)]
    components_df = connected_components(
        literal_table(spark, [*edges, (None, 9999)], "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        reference_connected_components(edges).items()
    )


def test_near_duplicate_groups_match_reference_on_sample_documents(spark, medium_dir):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in stored(medium_dir, "documents")
    }
    roots = reference_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots.get(doc_id, doc_id))
        for doc_id, fingerprint in sorted(fingerprints.items())
    ]
    assert in_order(queries.near_duplicate_groups(spark, medium_dir)) == expected
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c, d, e = (generate_text(seed, 2000) for seed in range(5))
    rows = [
        (4, a),
        (2, a + " tail"),
        (5, b),
        (5, b),
        (6, b),
        (7, c),
        (7, d),
        (None, e),
        (None, e),
        (None, a),
    ]
    deduped_rows = simhash.drop_near_duplicates(
        with_conflicting_columns(
            make_corpus_with_ids(spark, [*rows, (8, None), (9, "")])
        )
    ).collect()
    expected = [(2, a + " tail"), (5, b), (7, c), (7, d), (8, None), (None, e)]
    assert sorted((row[:2] for row in deduped_rows), key=repr) == sorted(
        expected, key=repr
    )
    assert conflicting_columns_preserved(deduped_rows)
