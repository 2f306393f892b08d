"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier is then trained to
predict the partitions of each vector's neighbours, which extends the partitioning to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_BLOCK_SIZE = 256
_SMOOTHING_STEPS, _SWAP_STEPS = 40, 12
_EPOCHS, _STEP, _MOMENTUM = 80, 1.0, 0.9


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors, which must be non-zero. They are rescaled first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return each point's ``degree`` nearest neighbours by cosine similarity, usually including the point itself."""
    blocks = (
        points[start : start + _GRAPH_BLOCK_SIZE] @ points.T
        for start in range(0, len(points), _GRAPH_BLOCK_SIZE)
    )
    return np.vstack(
        [
            np.argpartition(block, -degree, axis=1)[:, -degree:].copy()
            for block in blocks
        ]
    )


def partition_graph(graph: np.ndarray, depth: int, seed: int) -> np.ndarray:
    """Partition the graph by recursive spectral bisection, refining each median split with swaps to reduce the cut."""
    num_nodes = len(graph)
    rng = np.random.default_rng(seed)
    edges = np.stack([np.repeat(np.arange(num_nodes), graph.shape[1]), graph.ravel()])
    edges = np.hstack([edges, edges[::-1]])
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(depth):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        values = rng.standard_normal(num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values = _neighbour_means(values, edges)
            values -= _part_means(values, partition_ids)
            values /= np.sqrt(_part_means(values**2, partition_ids)) + 1e-30
        for _ in range(_SWAP_STEPS):
            values = 0.3 * values + _neighbour_means(
                2.0 * _is_in_upper_half(values, partition_ids) - 1, edges
            )
        partition_ids = 2 * partition_ids + _is_in_upper_half(values, partition_ids)
    return partition_ids


def _neighbour_means(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    degrees = np.bincount(edges[0], minlength=len(values))
    return (values + np.bincount(edges[0], values[edges[1]], len(values))) / (
        degrees + 1
    )


def _part_means(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    return (
        np.bincount(partition_ids, values)[partition_ids]
        / np.bincount(partition_ids)[partition_ids]
    )


def _is_in_upper_half(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    ranks = np.argsort(np.lexsort([values, partition_ids]))
    sizes = np.bincount(partition_ids)
    return ranks >= (np.cumsum(sizes) - sizes // 2)[partition_ids]


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps normalised vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, degree: int = 16, seed: int = 0
    ) -> Router:
        points = normalise_vectors(sample)
        graph = neighbour_graph(points, min(degree, len(points)))
        targets = np.zeros((len(points), 1 << depth), np.float32)
        np.add.at(
            targets,
            (
                np.arange(len(points))[:, None],
                partition_graph(graph, depth, seed)[graph],
            ),
            1,
        )
        targets /= graph.shape[1]
        # Gradient descent with momentum, preconditioned by the inputs' second moments so one step size suits any data.
        inputs = np.column_stack([points, np.ones(len(points), np.float32)])
        moments = inputs.T @ inputs / len(inputs) + 1e-4 * np.eye(
            inputs.shape[1], dtype=np.float32
        )
        pseudoinverse = np.linalg.solve(moments, inputs.T) / len(inputs)
        weights = velocity = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
        for _ in range(_EPOCHS):
            logits = inputs @ weights
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            velocity = _MOMENTUM * velocity + _STEP * pseudoinverse @ (
                targets - odds / odds.sum(axis=1, keepdims=True)
            )
            weights = weights + velocity
        return cls(weights[:-1].astype(np.float64), weights[-1].astype(np.float64))

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        logits = (
            normalise_vectors(vectors)[:, : len(self.weights)] @ self.weights
            + self.bias
        )
        return np.argsort(-logits, axis=1, kind="stable")
