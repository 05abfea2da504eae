"""A hierarchical k-means tree that assigns vectors to leaves and ranks the leaves for a query."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 12


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Partition distinct vectors into at most ``n_clusters`` clusters using Lloyd's algorithm."""
    centres = rng.choice(vectors, min(n_clusters, len(vectors)), replace=False)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centres(vectors, centres)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


class KMeansTree:
    """A k-means tree with nodes numbered depth first, so leaves with nearby ids tend to hold similar vectors.

    A node's score for a query estimates the maximum inner product in its subtree: the inner product with its centre,
    plus the expected maximum of n Gaussian deviations for its n vectors. This makes scores comparable across depths.
    """

    def __init__(
        self,
        sample: np.ndarray,
        branching: int,
        leaf_size: int,
        seed: int,
        max_nodes: float = math.inf,
    ):
        if branching < 2 or leaf_size < 1:
            raise ValueError(
                "a tree needs at least two branches and one vector per leaf"
            )
        rng = np.random.default_rng(seed)
        centres, max_deviations = [], []
        self.children: list[list[int]] = []
        # Deduplicate first: identical vectors cannot be split and would bias the centres.
        stack = [(np.unique(sample, axis=0), [])]
        while stack:
            vectors, siblings = stack.pop()
            siblings.append(len(centres))
            self.children.append([])
            centres.append(vectors.mean(axis=0))
            max_deviations.append(
                math.sqrt(2 * math.log(len(vectors)) * vectors.var(axis=0).mean())
            )
            if (
                len(vectors) > leaf_size
                and len(centres) + len(stack) + branching <= max_nodes
            ):
                clusters = _run_kmeans(
                    vectors, min(branching, math.ceil(len(vectors) / leaf_size)), rng
                )
                stack += [
                    (cluster, self.children[-1])
                    for cluster in clusters
                    if len(clusters) > 1
                ]
        self.centres = np.array(centres)
        self._reach = np.array(max_deviations)

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]

    def graft(self, subtrees: dict[int, KMeansTree]) -> None:
        """Replace the given leaves with subtrees. Each root reuses its leaf's id; other nodes get the next free ids."""
        for leaf, subtree in subtrees.items():
            id_offset = len(self.children) - 1
            self.children[leaf], *child_lists = (
                [child + id_offset for child in children]
                for children in subtree.children
            )
            self.children += child_lists
            self._reach[leaf] = subtree._reach[0]
        self.centres = np.concatenate(
            [self.centres, *(subtree.centres[1:] for subtree in subtrees.values())]
        )
        self._reach = np.concatenate(
            [self._reach, *(subtree._reach[1:] for subtree in subtrees.values())]
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if children := self.children[node]:
                labels = _nearest_centres(vectors[indices], self.centres[children])
                stack += [
                    (children[label], indices[labels == label])
                    for label in np.unique(labels)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue to expand the highest-scoring node next."""
        norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                scores = self.centres[children] @ query + norm * self._reach[children]
                for score, child in zip(scores.tolist(), children):
                    heapq.heappush(queue, (-score, child))
            else:
                yield node
