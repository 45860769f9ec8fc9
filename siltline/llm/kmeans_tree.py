"""A hierarchical k-means tree with best-bin-first traversal."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10


@dataclass(frozen=True)
class _Branch:
    """An internal node whose children are branches or leaf ids.

    ``reaches`` holds the expected margin by which the best vectors under each child exceed its
    centroid in inner product with a unit vector.
    """

    centres: np.ndarray
    reaches: np.ndarray
    children: list["_Branch | int"]


class KMeansTree:
    """Recursively splits a sample with k-means until leaves have at most ``leaf_size`` vectors.

    Leaves are numbered depth first, so leaves with nearby ids are close in vector space.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        self.n_leaves = 0
        # Scale by the largest absolute component so that squared norms do not overflow.
        self._scale = float(np.abs(sample).max())
        rng = np.random.default_rng(seed)
        self._root = self._grow(sample / self._scale, branching, leaf_size, rng)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        vectors = vectors / self._scale
        pending = [(self._root, np.arange(len(vectors)))]
        while pending:
            node, rows = pending.pop()
            if isinstance(node, int):
                leaves[rows] = node
            else:
                labels = _nearest_centroids(vectors[rows], node.centres)
                for child in np.unique(labels):
                    pending.append((node.children[child], rows[labels == child]))
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, using a priority queue of unvisited nodes."""
        query = query / (math.hypot(*query) or 1)
        queue, counter = [(0.0, 0, self._root)], 1
        while queue:
            node = heapq.heappop(queue)[2]
            if isinstance(node, int):
                yield node
                continue
            scores = (node.centres @ query + node.reaches).tolist()
            for score, child in zip(scores, node.children, strict=True):
                heapq.heappush(queue, (-score, counter, child))
                counter += 1

    def _grow(
        self,
        points: np.ndarray,
        branching: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> _Branch | int:
        centroids = _kmeans(
            points, min(branching, math.ceil(len(points) / leaf_size)), rng
        )
        labels = _nearest_centroids(points, centroids)
        cluster_ids = np.unique(labels)
        if len(cluster_ids) == 1:
            self.n_leaves += 1
            return self.n_leaves - 1
        clusters = [points[labels == child] for child in cluster_ids]
        # The maximum of n normal samples is about sqrt(2 ln n) standard deviations above the mean.
        margins = [
            math.sqrt(c.var(axis=0).mean() * 2 * math.log(len(c))) for c in clusters
        ]
        children = [self._grow(c, branching, leaf_size, rng) for c in clusters]
        return _Branch(centroids[cluster_ids], np.array(margins), children)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm from randomly chosen points. Empty clusters are dropped."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_ITERATIONS if k > 1 else 0):
        labels = _nearest_centroids(points, centroids)
        membership = labels == np.unique(labels)[:, None]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids
