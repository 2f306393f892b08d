"""Test the learned vector index against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from assayer.llm import queries, routing
from assayer.llm.neighbours import VectorIndex, select_valid_vectors
from assayer.sources.scratch import literal_table
from tests.llm.support import stored, with_conflicting_columns


def build_index(spark, rows, **kwargs) -> VectorIndex:
    vectors_df = literal_table(spark, rows, "vec_id bigint, embedding array<double>")
    return VectorIndex.build(
        select_valid_vectors(
            with_conflicting_columns(vectors_df).withColumn("part", lit("part"))
        ),
        **kwargs,
    )


def compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that every query has k correctly ranked rows with exact scores."""
    scores, hits = vectors @ vectors.T, 0
    np.fill_diagonal(scores, -np.inf)
    for query_id in query_ids:
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[query_id, row.vec_id] for row in neighbours], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-scores[query_id])[:k])
        )
    return hits / len(results)


def test_graph_partitions_are_balanced_and_follow_clusters():
    rng = np.random.default_rng(0)
    points = routing.normalise_vectors(
        np.repeat(rng.normal(size=(8, 16)), 100, axis=0)
        + 0.3 * rng.normal(size=(800, 16))
    )
    graph = routing.neighbour_graph(points, 10)
    partition_ids = routing.partition_graph(graph, 3, seed=0)
    assert np.bincount(partition_ids).tolist() == [100] * 8
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = sorted(stored(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    results = queries.nearest_embeddings(spark, medium_dir).collect()
    assert (
        compute_recall(
            results,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )


def test_unnormalised_clustered_vectors_need_few_probes_and_support_tiling(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=4000)] + 0.4 * rng.normal(
        size=(4000, 24)
    )
    vectors *= rng.uniform(0.5, 2, (4000, 1))
    index = build_index(spark, enumerate(vectors.tolist()), sample_rows=1500)
    queries_df = index.rows.filter("id % 20 = 0")
    assert index.sizes.sum() == 4000
    assert index.recall_curve(queries_df, 10)[3] > 0.9
    assert (
        compute_recall(
            index.search(queries_df, 10, tile_rows=20).collect(),
            vectors,
            range(0, 4000, 20),
            10,
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    index = build_index(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    )
    results = sorted(index.search(index.rows.filter("id % 10 = 0")).collect())
    assert results == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_search_when_all_vectors_are_identical(spark):
    index = build_index(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)])
    results_df = index.search(
        index.rows.filter("id IN (1, 500)"), 3, tile_rows=64
    ).select("query_id", "vec_id")
    assert sorted(results_df.collect()) == [
        (1, 0),
        (1, 2),
        (1, 3),
        (500, 0),
        (500, 1),
        (500, 2),
    ]


def test_single_vector_has_no_neighbours(spark):
    index = build_index(spark, [(0, [1.0])])
    assert index.search(index.rows).isEmpty()
