"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, "Learning space
partitions for nearest neighbor search", 2020).

The sample's k-nearest-neighbour graph is split into balanced parts with a small edge cut. A classifier is then trained
to predict which parts contain a vector's neighbours, which extends the partitioning to vectors outside the sample.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

_GRAPH_NEIGHBOURS = 10
_BLOCK_ROWS = 256
_SMOOTHING_STEPS, _VOTING_STEPS = 30, 10
_TRAINING_STEPS = 600
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Router:
    """A softmax classifier that routes normalized vectors to parts. Each part is a single partition unless a router
    in ``children`` subdivides it. Partition ids are consecutive, in part order."""

    weights: np.ndarray
    bias: np.ndarray
    children: Mapping[int, Router] = field(default_factory=dict)

    @property
    def dimensions(self) -> int:
        return len(self.weights)

    @property
    def partitions(self) -> int:
        return int(self._starts[-1])

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self._log_probabilities(vectors), axis=1, kind="stable"
        ).astype(np.int32)

    def partition(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a partition by choosing the most probable part at each level."""
        parts = self._logits(vectors).argmax(axis=1)
        partition_ids = self._starts[parts]
        for part, child in self.children.items():
            partition_ids[parts == part] += child.partition(vectors[parts == part])
        return partition_ids.astype(np.int32)

    @cached_property
    def _starts(self) -> np.ndarray:
        counts = [
            self.children[part].partitions if part in self.children else 1
            for part in range(len(self.bias))
        ]
        return np.cumsum([0, *counts])

    def _log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = self._logits(vectors)
        result = np.repeat(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True),
            np.diff(self._starts),
            axis=1,
        )
        for part, child in self.children.items():
            result[
                :, self._starts[part] : self._starts[part + 1]
            ] += child._log_probabilities(vectors)
        return result

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return _l2_normalize(vectors) @ self.weights + self.bias


def fit_router(sample: np.ndarray, levels: int, seed: int = 0) -> Router:
    """Fit a router with ``2 ** levels`` partitions on a matrix with one non-zero vector per row."""
    if levels == 0:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    unit_vectors = _l2_normalize(sample).astype(np.float32)
    neighbours = build_neighbour_graph(unit_vectors)
    parts = partition_graph(neighbours, levels, rng)
    return _fit_classifier(
        unit_vectors, np.column_stack([parts, parts[neighbours]]), 2**levels, rng
    )


def build_neighbour_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, excluding itself."""
    k = min(_GRAPH_NEIGHBOURS, len(unit_vectors) - 1)
    blocks = []
    for start in range(0, len(unit_vectors), _BLOCK_ROWS):
        similarities = unit_vectors[start : start + _BLOCK_ROWS] @ unit_vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(np.argpartition(similarities, -k, axis=1)[:, -k:].copy())
    return np.concatenate(blocks)


def partition_graph(
    neighbours: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph into ``2 ** levels`` parts whose sizes differ by at most one.

    Averaging random values along a part's edges approximates its Fiedler vector, whose median gives a good cut.
    Majority voting among neighbours then refines the cut while keeping the halves balanced.
    """
    num_nodes = len(neighbours)
    node_ids = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src = np.concatenate([node_ids, neighbours.ravel()])
    dst = np.concatenate([neighbours.ravel(), node_ids])
    parts = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        is_internal_edge = parts[src] == parts[dst]
        src = src[is_internal_edge]
        dst = dst[is_internal_edge]
        degree = np.bincount(src, minlength=num_nodes) + 2
        value = rng.standard_normal(num_nodes)
        for step in range(_SMOOTHING_STEPS + _VOTING_STEPS):
            if step >= _SMOOTHING_STEPS:
                value = _is_upper_half(value, parts).astype(float)
            value = (2 * value + np.bincount(src, value[dst], num_nodes)) / degree
        parts = 2 * parts + _is_upper_half(value, parts)
    return parts


def _is_upper_half(value: np.ndarray, parts: np.ndarray) -> np.ndarray:
    sizes = np.bincount(parts)
    rank = np.empty(len(parts), np.int64)
    rank[np.lexsort((value, parts))] = np.arange(len(parts))
    return rank >= (np.cumsum(sizes) - sizes // 2)[parts]


def _fit_classifier(
    unit_vectors: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    rng: np.random.Generator,
) -> Router:
    """Minimize cross-entropy with mini-batch SGD, using the distribution of each row's ``labels`` as a soft target."""
    mean = unit_vectors.mean(axis=0)
    scale = float((unit_vectors - mean).std()) or 1.0
    features = np.column_stack(
        [(unit_vectors - mean) / scale, np.ones(len(unit_vectors))]
    )
    weights, velocity = np.zeros((2, features.shape[1], num_classes))
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(features), size=_BLOCK_ROWS)
        logits = features[batch] @ weights
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        np.subtract.at(
            error, (np.arange(_BLOCK_ROWS)[:, None], labels[batch]), 1 / labels.shape[1]
        )
        velocity = _MOMENTUM * velocity + features[batch].T @ error / _BLOCK_ROWS
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * velocity
    return Router(weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
