"""Hierarchical k-means tree with best-bin-first traversal.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (TPAMI 2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """An array-backed k-means tree with the root at index 0.

    Leaves are numbered depth first, so adjacent leaves tend to hold similar vectors.

    A node's priority for a unit-length query is the inner product with its centroid plus its
    ``spread``, the typical deviation of its members' inner products from that value.
    """

    centres: np.ndarray
    spread: np.ndarray
    children: list[range]
    leaf_numbers: dict[int, int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split the sample until each leaf has at most ``leaf_size`` points, or all are equal."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        spread = [0.0]
        children = [range(0)]
        leaf_numbers, stack = {}, [(0, sample)]
        while stack:
            node, points = stack.pop()
            num_clusters = min(branching, -(-len(points) // leaf_size))
            clusters = _k_means(points, num_clusters, rng) if num_clusters > 1 else []
            if len(clusters) < 2:
                leaf_numbers[node] = len(leaf_numbers)
                continue
            children[node] = range(len(centroids), len(centroids) + len(clusters))
            for child, (centroid, members) in zip(children[node], clusters):
                centroids.append(centroid)
                spread.append(np.sqrt(np.mean((members - centroid) ** 2)))
                children.append(range(0))
                stack.append((child, members))
        return cls(np.array(centroids), np.array(spread), children, leaf_numbers)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                labels = _nearest_centroids(
                    vectors[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaves[rows] = self.leaf_numbers[node]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves for a unit-length query, expanding the highest-priority node first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                priorities = -(
                    self.centres[child_slice] @ query + self.spread[child_slice]
                )
                for branch in zip(priorities.tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield self.leaf_numbers[node]


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run Lloyd's algorithm with k-means++ seeding and return (centroid, members) pairs."""
    seeds = [points[rng.integers(len(points))]]
    sq_dist = np.inf
    while len(seeds) < num_clusters:
        sq_dist = np.minimum(sq_dist, ((points - seeds[-1]) ** 2).sum(axis=1))
        if not 0 < sq_dist.sum() < np.inf:
            break
        seeds.append(points[rng.choice(len(points), p=sq_dist / sq_dist.sum())])
    centroids = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    labels = _nearest_centroids(points, centroids)
    return [(centroids[label], points[labels == label]) for label in np.unique(labels)]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1)
