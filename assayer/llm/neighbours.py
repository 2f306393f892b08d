"""Approximate nearest neighbour search by inner product over learned partitions.

Each vector is assigned to its most probable partition. A query probes its top-ranked partitions and scores all their
vectors exactly. The number of probes is calibrated to the target recall using brute-force results for a sample of the
queries.

Rows are excluded if the key is null or the vector is null, all zeros, or has a null or non-finite component. Shorter
vectors are treated as zero-padded. Rows are deduplicated by key, keeping the vector that sorts first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from assayer.llm.routing import Router
from assayer.llm.texts import to_list_array, map_chunks
from assayer.operators.ordering import top_n_per_group
from assayer.sources.scratch import literal_table, materialize

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double, part int"
_QUERY_BLOCK_SIZE = 128
_FEWEST_HALVINGS, _SAMPLED_PER_PART = 4, 16


def select_valid_vectors(
    df: DataFrame, key: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector`` for valid rows, deduplicated by ``id``."""
    vectors_df = df.select(
        col(key).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return top_n_per_group(valid_df, ["id"], ["vector"])


@dataclass(frozen=True)
class VectorIndex:
    """Partitioned vector index. ``rows`` holds each vector and its ``part``; ``sizes`` holds partition row counts."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        part_rows: int = 1024,
        sample_rows: int = 16_384,
        seed: int = 0,
    ) -> VectorIndex:
        """Index the output of ``select_valid_vectors``, training the router on at most ``sample_rows`` vectors.

        The partition count targets about ``part_rows`` rows per partition and is capped by the sample size.
        """
        num_rows, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
        sample = (
            _to_padded_matrix(
                _sample_vectors(vectors, sample_rows, seed)["vector"], dim
            )
            if num_rows
            else np.ones((1, 1))
        )
        target_depth = max((num_rows // part_rows).bit_length(), _FEWEST_HALVINGS)
        router = Router.fit(
            sample,
            min(target_depth, (len(sample) // _SAMPLED_PER_PART // 2).bit_length()),
            seed=seed,
        )

        def assign_partitions(chunk: pa.Array) -> pa.Array:
            return pa.array(
                router.ranked(_to_padded_matrix(chunk, dim))[:, 0], pa.int32()
            )

        indexed_df = materialize(
            vectors.withColumn(
                "part", map_chunks(assign_partitions, col("vector"), "int")
            )
        )
        counts = dict(indexed_df.groupBy("part").count().collect())
        return cls(
            indexed_df,
            router,
            np.array([counts.get(part, 0) for part in range(len(router.bias))]),
        )

    def exact(self, queries: pa.Table, k: int) -> DataFrame:
        """Find exact neighbours by broadcasting a small query set and scoring it against all rows in batches."""
        broadcast_queries = self.rows.sparkSession.sparkContext.broadcast(queries)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_neighbours(
                    broadcast_queries.value, pa.table(batch), k
                ).to_batches()

        return _rank_top_k(self.rows.mapInArrow(scan_partition, _NEIGHBOUR_SCHEMA), k)

    def recall_curve(
        self, queries: DataFrame, k: int, max_queries: int = 512, seed: int = 1
    ) -> np.ndarray:
        """Return the recall for 1, 2, ... probes, measured against brute force on at most ``max_queries`` queries."""
        sample = _sample_vectors(queries, max_queries, seed).sort_by("id")
        ground_truth = self.exact(sample, k).select("query_id", "part").toArrow()
        if not ground_truth.num_rows:
            return np.ones(len(self.sizes))
        partition_ranks = np.argsort(
            self.router.ranked(
                _to_padded_matrix(sample["vector"], len(self.router.weights))
            ),
            axis=1,
        )
        hit_ranks = partition_ranks[
            np.searchsorted(sample["id"], ground_truth["query_id"]),
            ground_truth["part"],
        ]
        return np.cumsum(np.bincount(hit_ranks, minlength=len(self.sizes))) / len(
            hit_ranks
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        tile_rows: int = 4096,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for each query's approximate top k neighbours.

        Ties are broken by lowest ID. A query never matches its own ID, and returns k rows unless the index has fewer.
        Large partitions are tiled on both sides, so a task holds about ``tile_rows`` queries and as many vectors.
        The top-ranked partitions are searched first, and their k-th best score is used to prune candidates in the
        remaining partitions.
        """
        num_probes = int(np.searchsorted(self.recall_curve(queries, k), recall)) + 1
        routed_df = materialize(
            queries.select("id", "vector", self._routes(num_probes, k).alias("parts"))
        )
        initial_probes = math.ceil(math.sqrt(num_probes) / 2)
        initial_df = routed_df.withColumns(
            {"parts": F.slice("parts", 1, initial_probes), "floor": lit(-math.inf)}
        )
        candidates_df = materialize(
            _rank_top_k(self._visit(initial_df, k, tile_rows), k)
        )
        thresholds_df = candidates_df.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        remaining_df = routed_df.join(thresholds_df, "id", "left").withColumn(
            "parts", F.slice("parts", initial_probes + 1, len(self.sizes))
        )
        return _rank_top_k(
            candidates_df.drop("rank").unionByName(
                self._visit(remaining_df, k, tile_rows)
            ),
            k,
        ).drop("part")

    def _visit(self, queries: DataFrame, k: int, tile_rows: int) -> DataFrame:
        """Return each query's top k candidates per tile of its ``parts``, using ``floor`` as the score threshold."""
        probes_df = queries.select(
            "id", "vector", "floor", explode("parts").alias("part")
        )
        tile_counts = [
            (
                part,
                math.ceil(self.sizes[part] / tile_rows),
                math.ceil(num_queries / tile_rows),
            )
            for part, num_queries in probes_df.groupBy("part").count().collect()
        ]
        tiles_df = broadcast(
            literal_table(
                queries.sparkSession, tile_counts, "part int, shards int, waves int"
            )
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            salted_df = df.join(tiles_df, "part").withColumn(
                salt_col, pmod(F.hash("id"), col(salt_col))
            )
            replicated_df = salted_df.withColumn(
                replica_col, explode(sequence(lit(0), col(replica_col) - 1))
            )
            return replicated_df.toDF(*replicated_df.columns).groupBy(
                "part", "shards", "waves"
            )

        cogrouped = group_by_tile(probes_df, "waves", "shards").cogroup(
            group_by_tile(self.rows, "shards", "waves")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _find_nearest_neighbours(left, right, k),
            _NEIGHBOUR_SCHEMA,
        )

    def _routes(self, num_probes: int, k: int) -> Column:
        """Select the non-empty partitions among the top ``num_probes``, adding more until they total over k rows."""
        router, sizes = self.router, self.sizes

        def route_queries(chunk: pa.Array) -> pa.Array:
            ranked_parts = router.ranked(_to_padded_matrix(chunk, len(router.weights)))
            counts = sizes[ranked_parts]
            probe_mask = (
                (np.arange(len(sizes)) < num_probes)
                | (counts.cumsum(axis=1) - counts <= k)
            ) & (counts > 0)
            return to_list_array(
                ranked_parts[probe_mask].astype(np.int32),
                np.cumsum([0, *probe_mask.sum(axis=1)]),
            )

        return map_chunks(route_queries, col("vector"), "array<int>", 1 << 17)


def _sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> pa.Table:
    return (
        vectors.select("id", "vector")
        .orderBy(xxhash64("id", lit(seed)), "id")
        .limit(max_rows)
        .toArrow()
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score", "part")


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_dim: int = 1
) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded to the longest vector and at least ``min_dim`` columns."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return each query's top k candidates that meet its optional ``floor`` score, within rounding tolerance.

    Candidates are shortlisted by matrix multiplication. Its rounding error depends on row position, so shortlisted
    scores are recomputed in component order to give identical vectors identical scores in every task.
    """
    query_matrix = _to_padded_matrix(queries["vector"])
    index_matrix = _to_padded_matrix(candidates["vector"])
    query_matrix, index_matrix = (
        query_matrix[:, : index_matrix.shape[1]],
        index_matrix[:, : query_matrix.shape[1]].T.copy(),
    )
    query_ids = queries["id"].to_numpy()
    vec_ids = candidates["id"].to_numpy()
    tolerance = (
        np.abs(query_matrix)
        @ np.abs(index_matrix).max(axis=1, initial=0)
        * len(index_matrix)
        * 2.0**-50
    )
    min_scores = (
        queries["floor"].to_numpy()
        if "floor" in queries.column_names
        else np.full(len(query_matrix), np.nan)
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(query_matrix) if len(vec_ids) else 0, _QUERY_BLOCK_SIZE):
        block = slice(start, start + _QUERY_BLOCK_SIZE)
        approx_scores = query_matrix[block] @ index_matrix
        kth = -min(k + 1, len(vec_ids))
        threshold = (
            np.fmax(np.partition(approx_scores, kth, axis=1)[:, kth], min_scores[block])
            - tolerance[block]
        )
        query_idx, row_idx = np.nonzero(
            ~(approx_scores < threshold[:, None]) & (query_ids[block, None] != vec_ids)
        )
        scores = np.zeros(len(row_idx))
        for left, right in zip(query_matrix[block].T, index_matrix, strict=True):
            scores += left[query_idx] * right[row_idx]
        top_k = np.lexsort([vec_ids[row_idx], -scores, query_idx])[
            np.arange(len(row_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append((start + query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[row_idx],
            "score": scores,
            "part": candidates["part"].take(row_idx),
        }
    )
