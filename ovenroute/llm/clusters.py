"""Overlapping clustering of unit vectors, using residual quantization fitted on a sample."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np

_MAX_BRANCHES = 256
_K_MEANS_ITERATIONS = 8
_BLOCK_SIZE = 512
_MIN_CORE_HITS = 8


@dataclass(frozen=True)
class Clustering:
    """A residual quantizer whose cell centres are sums of one centroid per codebook. Each codebook
    is fitted on the residuals of the previous ones, so a few small ones define billions of cells.

    ``cores`` are the centres of very large near-duplicate groups. By the triangle inequality, all
    vectors within half the threshold angle of a core are linked to each other.
    """

    codebooks: list[np.ndarray]
    cores: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, cells: int, threshold: float, core_share: float
    ) -> "Clustering":
        """Fit about ``cells`` cells, and a core for each group with ``core_share`` of the sample.

        Near-duplicate groups count as one point each, so they do not attract many centroids.
        """
        representatives = _find_first_neighbours(sample, threshold)
        group_sizes = np.bincount(representatives)
        large_groups = np.flatnonzero(
            group_sizes >= max(_MIN_CORE_HITS, core_share * len(sample))
        )
        cores = np.array(
            [sample[representatives == group].sum(axis=0) for group in large_groups]
        )
        cores = cores.reshape(-1, sample.shape[1])

        residuals = sample[representatives == np.arange(len(sample))].astype(np.float32)
        num_levels = max(1, ceil(log(cells, _MAX_BRANCHES)))
        codebooks = []
        for level in range(num_levels):
            codebooks.append(
                _k_means(residuals, ceil(cells ** (1 / num_levels)), seed=level)
            )
            residuals = (
                residuals
                - codebooks[-1][
                    _centroid_distances(residuals, codebooks[-1]).argmin(axis=1)
                ]
            )
        return cls(
            codebooks, cores / np.linalg.norm(cores, axis=1, keepdims=True), threshold
        )

    def cells_of(self, vectors: np.ndarray, overlap: int) -> np.ndarray:
        """Return each vector's ``overlap`` nearest cells, or all cells if there are fewer."""
        residuals = resize_vectors(vectors, self.cores.shape[1]).astype(np.float32)[
            :, None
        ]
        cells = np.zeros((len(vectors), 1), np.int64)
        row_idx = np.arange(len(vectors))[:, None]
        for codebook in self.codebooks:
            distances = _centroid_distances(residuals, codebook) + (residuals**2).sum(
                axis=2, keepdims=True
            )
            nearest = distances.reshape(len(vectors), -1).argsort(axis=1)[:, :overlap]
            beam_idx, centroid_idx = np.divmod(nearest, len(codebook))
            cells = cells[row_idx, beam_idx] * len(codebook) + centroid_idx
            residuals = residuals[row_idx, beam_idx] - codebook[centroid_idx]
        return cells

    def cores_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first core containing each vector, or -1 if there is none."""
        if not len(self.cores) or vectors.shape[1] != self.cores.shape[1]:
            return np.full(len(vectors), -1)
        in_core = vectors @ self.cores.T > np.cos(np.arccos(self.threshold) / 2) + 1e-9
        return np.where(in_core.any(axis=1), in_core.argmax(axis=1), -1)


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, max(dimensions - vectors.shape[1], 0))))[
        :, :dimensions
    ]


def _find_first_neighbours(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return each vector's lowest-index neighbour meeting ``threshold``, which may be itself."""
    sample = sample.astype(np.float32)
    first_neighbours = []
    for start in range(0, len(sample), _BLOCK_SIZE):
        is_similar = (
            sample[start : start + _BLOCK_SIZE] @ sample[: start + _BLOCK_SIZE].T
            >= threshold
        )
        np.fill_diagonal(is_similar[:, start:], True)
        first_neighbours.append(is_similar.argmax(axis=1))
    return np.concatenate(first_neighbours)


def _centroid_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each vector's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * np.tensordot(vectors, centroids.T, axes=1)


def _k_means(vectors: np.ndarray, num_clusters: int, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).permutation(vectors)[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _centroid_distances(vectors, centroids).argmin(axis=1)
        membership = (labels == np.arange(len(centroids))[:, None]).astype(np.float32)
        cluster_sizes = membership.sum(axis=1, keepdims=True)
        np.divide(
            membership @ vectors, cluster_sizes, out=centroids, where=cluster_sizes > 0
        )
    return centroids
