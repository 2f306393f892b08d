"""Hamming distance self-join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m = d + 1 segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of k consecutive segments contains at most k * d / m differing bits: none in the first
segment, one in the first two, and so on.

Fingerprints are first bucketed into cells keyed by starting segment and that segment's value. Oversized cells are split
on the next segment of their chain, once for each combination of differing segment halves that the threshold allows.
This bounds cell size regardless of corpus size or skew, without missing any matches. Within a cell, candidate pairs are
pruned by the thresholds of increasingly long chains, and the full distance is computed only for the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, lit, posexplode

from assayer.sources.scratch import literal_table, materialize

_ALL_BITS = (1 << 64) - 1


@dataclass(frozen=True)
class _Chain:
    """The first ``length`` segments of a ring. ``spent`` counts differing halves; ``equal`` masks the matching bits."""

    ring: tuple[int, ...]
    length: int
    spent: int
    equal: int

    @property
    def mask(self) -> int:
        """The ``equal`` bitmask as a signed 64-bit integer for Spark."""
        return int.from_bytes(self.equal.to_bytes(8), signed=True)

    def longer(self) -> list[_Chain]:
        if self.length == len(self.ring):
            return _initial_chains(self.equal, len(self.ring))
        halves = _split_mask(self.ring[self.length], 2)
        return [
            _Chain(
                self.ring,
                self.length + 1,
                self.spent + num_differing,
                self.equal | sum(equal_halves),
            )
            for num_differing in range(min(self.length - self.spent, 2) + 1)
            for equal_halves in combinations(halves, 2 - num_differing)
        ]


def _split_mask(mask: int, num_parts: int) -> list[int]:
    bits = [1 << bit for bit in range(64) if mask >> bit & 1]
    return [
        sum(bits[len(bits) * part // num_parts : len(bits) * (part + 1) // num_parts])
        for part in range(num_parts)
    ]


def _initial_chains(equal_mask: int, num_segments: int) -> list[_Chain]:
    """Build a ring over the bits outside ``equal_mask`` and return one chain per starting segment."""
    ring = _split_mask(_ALL_BITS & ~equal_mask, num_segments)
    return [
        _Chain((*ring[start:], *ring[:start]), 1, 0, equal_mask | ring[start])
        for start in range(num_segments)
    ]


def spanning_links(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = 1024
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``max_distance``.

    The input is a single column of distinct fingerprints. Each cell emits at most one edge per member, regardless of
    how many pairs match. ``max_cell_rows`` affects only the execution plan.
    """
    chains, members_df = _cells(
        fingerprints.toDF("node"), max_distance, max(max_cell_rows, 1 << max_distance)
    )
    prefix_masks = np.array(
        [list(accumulate(chain.ring)) for chain in chains], np.uint64
    ).T

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chain_ids, cell_keys, nodes in _rebatch_by_cell(batches):
            roots = _local_roots(
                nodes.view(np.uint64),
                _cell_ends(chain_ids, cell_keys),
                prefix_masks[:, chain_ids],
                max_distance,
            )
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )

    sorted_df = members_df.repartition("chain", "cell").sortWithinPartitions(
        "chain", "cell", "node"
    )
    return sorted_df.mapInArrow(find_edges, "node bigint, root bigint")


def _cells(
    nodes_df: DataFrame, max_distance: int, max_cell_rows: int
) -> tuple[list[_Chain], DataFrame]:
    """Bucket fingerprints into cells of at most ``max_cell_rows`` rows. Return the chains and cell assignments."""
    chains, leaf_dfs = _initial_chains(0, max_distance + 1), []
    masked_df = nodes_df.select(
        "node", posexplode(lit([chain.mask for chain in chains])).alias("chain", "mask")
    )
    while True:
        members_df = masked_df.selectExpr("chain", "node & mask AS cell", "node")
        oversized_df = materialize(
            members_df.groupBy("chain", "cell")
            .count()
            .filter(col("count") > max_cell_rows)
        )
        parents = sorted(oversized_df.agg(collect_set("chain")).first()[0])
        if not parents:
            return chains, reduce(DataFrame.unionByName, leaf_dfs, members_df)
        flagged_df = materialize(
            members_df.join(oversized_df, ["chain", "cell"], "left")
        )
        leaf_dfs.append(flagged_df.filter("count IS NULL").drop("count"))
        extensions = [
            (parent, chain) for parent in parents for chain in chains[parent].longer()
        ]
        mask_rows = [
            (parent, chain_id, chain.mask)
            for chain_id, (parent, chain) in enumerate(extensions, len(chains))
        ]
        chains += [chain for _, chain in extensions]
        masks_df = broadcast(
            literal_table(
                nodes_df.sparkSession, mask_rows, "parent int, chain int, mask bigint"
            )
        )
        masked_df = (
            flagged_df.filter("count IS NOT NULL")
            .selectExpr("node", "chain AS parent")
            .join(masks_df, "parent")
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches as arrays, rebatched so that no cell crosses a batch boundary."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        in_last_cell = (rows[:2] == rows[:2, -1:]).all(axis=0)
        yield np.ascontiguousarray(rows[:, ~in_last_cell])
        carryover = rows[:, in_last_cell]
    yield np.ascontiguousarray(carryover)


def _cell_ends(chain_ids: np.ndarray, cell_keys: np.ndarray) -> np.ndarray:
    group_ids = np.cumsum(
        (np.diff(chain_ids, prepend=chain_ids[:1]) != 0)
        | (np.diff(cell_keys, prepend=cell_keys[:1]) != 0)
    )
    return np.searchsorted(group_ids, group_ids, side="right")


def _local_roots(
    nodes: np.ndarray,
    cell_ends: np.ndarray,
    prefix_masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Run union-find within each cell and return the lowest row index in each row's connected component."""
    roots = np.arange(len(nodes))
    active = np.arange(len(nodes))
    for offset in count(1):
        rows = active = active[active + offset < cell_ends[active]]
        if not len(active):
            return roots
        diff_bits = nodes[rows] ^ nodes[rows + offset]
        for length in range(2, len(prefix_masks)):
            within_threshold = np.bitwise_count(
                diff_bits & prefix_masks[length - 1, rows]
            ) <= length * max_distance // len(prefix_masks)
            rows = rows[within_threshold]
            diff_bits = diff_bits[within_threshold]
        rows = rows[np.bitwise_count(diff_bits) <= max_distance]
        while len(rows := rows[roots[rows] != roots[rows + offset]]):
            low, high = np.sort([roots[rows], roots[rows + offset]], axis=0)
            np.minimum.at(roots, high, low)
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
