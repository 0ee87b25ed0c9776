"""Coarse and product quantizers for the embedding index, fitted on a bounded sample.

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (TPAMI 2011).
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_CENTROIDS_PER_LEVEL = 64
_CODEBOOK_SIZE = 256
_DIMENSIONS_PER_CODE = 8
_CONVERGENCE_RATIO = 0.995
_TRIAL_PAIRS = 1024
# Minimum size of a dense cluster and the number of sample vectors searched, which allows at most 256 clusters.
_CROWD_SIZE, _CROWD_SAMPLE = 8, 2048


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(-1)
    )


def k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit at most `n_clusters` centroids, stopping once an iteration reduces the squared error by 0.5% or less."""
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    previous_error = np.inf
    while True:
        distances = squared_distances(points, centroids)
        labels = distances.argmin(1)
        error = distances.min(1).clip(0).sum()
        if error >= _CONVERGENCE_RATIO * previous_error:
            return centroids
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        previous_error = error


def find_dense_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the centroids of near-duplicate clusters large enough to detect in a random sample of unit vectors."""
    sample, centroids = sample[:_CROWD_SAMPLE], []
    adjacency = sample @ sample.T >= min_cosine
    while (degrees := adjacency.sum(1)).max() >= _CROWD_SIZE:
        cluster = np.flatnonzero(adjacency[degrees.argmax()])
        centroids.append(sample[cluster].mean(0))
        adjacency[:, cluster] = False
    return np.array(centroids, np.float32).reshape(-1, sample.shape[1])


@dataclass(frozen=True)
class CoarseQuantizer:
    """A residual quantizer for inverted lists. Each list's centroid is the sum of one vector from each level.

    Each level quantizes the residuals of the previous levels, so a small sample and model support any number of lists.
    """

    levels: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, rng: np.random.Generator) -> Self:
        depth = max(1, math.ceil(math.log(n_lists, _MAX_CENTROIDS_PER_LEVEL)))
        levels = []
        for _ in range(depth):
            levels.append(k_means(sample, math.ceil(n_lists ** (1 / depth)), rng))
            sample = (
                sample - levels[-1][squared_distances(sample, levels[-1]).argmin(1)]
            )
        return cls(tuple(levels))

    @property
    def list_count(self) -> int:
        return math.prod(map(len, self.levels))

    def nearest(
        self, points: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's `n_probes` nearest lists, found by beam search, and its residual for the nearest one."""
        list_ids = np.zeros((len(points), 1), np.int64)
        residuals = points[:, None]
        for centroids in self.levels:
            distances = squared_distances(residuals, centroids).reshape(len(points), -1)
            parents, children = np.divmod(
                np.argsort(distances, 1)[:, :n_probes], len(centroids)
            )
            list_ids = (
                np.take_along_axis(list_ids, parents, 1) * len(centroids) + children
            )
            residuals = (
                np.take_along_axis(residuals, parents[..., None], 1)
                - centroids[children]
            )
        return list_ids, residuals[:, 0]

    def centroids(self, list_ids: np.ndarray) -> np.ndarray:
        indices_by_level = np.unravel_index(
            list_ids, [len(centroids) for centroids in self.levels]
        )
        return sum(
            centroids[indices]
            for centroids, indices in zip(self.levels, indices_by_level)
        )

    def sufficient_probes(
        self,
        sample: np.ndarray,
        min_cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate how many lists to probe to reach `recall` on worst-case pairs, whose similarity is `min_cosine`.

        These pairs are generated by rotating sample vectors along directions in which the sample itself varies.
        """
        points, sample_a, sample_b = (
            sample[rng.integers(len(sample), size=_TRIAL_PAIRS)] for _ in range(3)
        )
        directions = (
            sample_a - sample_b + 1e-3 * rng.standard_normal(points.shape, np.float32)
        )
        directions -= points * (directions * points).sum(1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-12)
        rotated_points = min_cosine * points + math.sqrt(1 - min_cosine**2) * directions

        n_probes = 1
        while n_probes < self.list_count:
            point_lists = self.nearest(points, n_probes)[0]
            rotated_lists = self.nearest(rotated_points, n_probes)[0]
            if (
                np.mean(
                    (point_lists == rotated_lists[:, :1]).any(1)
                    | (rotated_lists == point_lists[:, :1]).any(1)
                )
                >= recall
            ):
                break
            n_probes = math.ceil(n_probes * 1.25)
        return min(n_probes, self.list_count)


@dataclass(frozen=True)
class ProductQuantizer:
    """A quantizer that splits residuals into low-dimensional subspaces and encodes each as one byte."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, residuals: np.ndarray, rng: np.random.Generator) -> Self:
        subspaces = np.array_split(
            residuals, math.ceil(residuals.shape[1] / _DIMENSIONS_PER_CODE), axis=1
        )
        return cls(
            tuple(k_means(subspace, _CODEBOOK_SIZE, rng) for subspace in subspaces)
        )

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        tables = map(squared_distances, self._subspaces(residuals), self.codebooks)
        return np.stack([table.argmin(1) for table in tables], axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes.T)]
        )

    def inner_products(self, codes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute inner products between encoded residuals and unquantized points, using one table lookup per byte."""
        tables = (
            codebook @ subspace.T
            for codebook, subspace in zip(self.codebooks, self._subspaces(points))
        )
        return sum(table[code] for table, code in zip(tables, codes.T))

    def _subspaces(self, points: np.ndarray) -> list[np.ndarray]:
        return np.array_split(points, len(self.codebooks), axis=1)


def asymmetric_distances(
    coarse: CoarseQuantizer,
    product: ProductQuantizer,
    list_ids: np.ndarray,
    codes: np.ndarray,
    points: np.ndarray,
) -> np.ndarray:
    """Compute the squared distance from each quantized vector (list ID and code) to each unquantized point."""
    unique_list_ids, inverse = np.unique(list_ids, return_inverse=True)
    centroids = coarse.centroids(unique_list_ids)
    inner_products = (centroids @ points.T)[inverse] + product.inner_products(
        codes, points
    )
    squared_norms = ((centroids[inverse] + product.decode(codes)) ** 2).sum(
        1, keepdims=True
    )
    return squared_norms - 2 * inner_products + (points**2).sum(1)
