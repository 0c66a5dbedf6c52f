"""A hierarchical k-means tree with best-bin-first traversal for maximum inner product search."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

import numpy as np

LLOYD_ITERATIONS = 10
# A branch's best leaf is assumed to score this many standard deviations above its centroid.
OPTIMISM = 1.0


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each point's cluster label, numbered contiguously. Equal points share a cluster."""
    centroids = rng.permutation(np.unique(points, axis=0))[:num_clusters]
    for _ in range(LLOYD_ITERATIONS):
        labels = np.unique(_assign_clusters(points, centroids), return_inverse=True)[1]
        membership = np.eye(labels.max() + 1)[labels].T
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return labels


@dataclass(frozen=True)
class KMeansTree:
    """Nodes in depth-first order, each with a centroid, a spread (zero at leaves) and children."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split the sample by k-means until the leaves hold about `leaf_size` points or fewer."""
        rng = np.random.default_rng(0)
        centroids = []
        spreads = []
        children = []
        stack: list[tuple[np.ndarray, list[int]]] = [(sample, [])]
        while stack:
            points, siblings = stack.pop()
            siblings.append(len(centroids))
            labels = _kmeans(points, min(branching, -(-len(points) // leaf_size)), rng)
            num_children = labels.max() + 1 if labels.any() else 0
            centroids.append(points.mean(axis=0))
            spreads.append(np.sqrt(points.var(axis=0).mean()) if num_children else 0.0)
            children.append([])
            stack.extend(
                (points[labels == label], children[-1]) for label in range(num_children)
            )
        return cls(np.array(centroids), np.array(spreads), children)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nearest = _assign_clusters(points[rows], self.centres[children])
                stack.extend(
                    (children[i], rows[nearest == i]) for i in np.unique(nearest)
                )
            else:
                leaves[rows] = node
        return leaves

    @cached_property
    def _branches(self) -> list[np.ndarray]:
        """The centroids and spreads of each node's children, negated for use with a min-heap."""
        negated_stats = -np.column_stack([self.centres, self.spreads])
        return [negated_stats[children] for children in self.children]

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unexplored branches."""
        augmented_query = np.append(query, OPTIMISM * np.linalg.norm(query))
        heap = [(0.0, 0)]
        while heap:
            node = heappop(heap)[1]
            if children := self.children[node]:
                for entry in zip(
                    self._branches[node].dot(augmented_query).tolist(), children
                ):
                    heappush(heap, entry)
            else:
                yield node
