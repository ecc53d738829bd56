"""A set-similarity join using an R-tree of count vectors (Zhang, Li, Wang et al., 2017).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their vectors' element-wise minima. A bounding box's upper
corner therefore gives an upper bound on the overlap with any set in the box.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ovenroute.llm.linking import Tile
from ovenroute.llm.ragged import (
    find_in_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

_LEAF_POINTS = 8
_FAN_OUT = 4
# Hash collisions loosen the overlap bound, so larger sets get more buckets.
_TOKENS_PER_GROUP = 2


@dataclass(frozen=True)
class Box:
    """An R-tree node holding ``points``, their ``upper`` corner and their minimum set size."""

    points: np.ndarray
    upper: np.ndarray
    least_size: int
    children: tuple["Box", ...]


class CountTree:
    """An R-tree over the ``indexed`` sets. Input is every set's sorted hashes, concatenated."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, indexed: np.ndarray):
        self._tokens = tokens
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        num_buckets = int(sizes.mean()) // _TOKENS_PER_GROUP + 1
        flat_idx = parent_indices(sizes) * num_buckets + (
            tokens % np.uint64(num_buckets)
        ).astype(np.int64)
        counts = np.bincount(flat_idx, minlength=len(sizes) * num_buckets)
        self._counts = counts.astype(np.min_scalar_type(counts.max())).reshape(
            -1, num_buckets
        )
        self._root = self._pack(indexed)

    def join(self, tile: Tile, threshold: Fraction) -> None:
        """Traverse the tree with the tile's probe sets as one batch, and link similar pairs."""
        stack = [(self._root, tile.probing)]
        while stack:
            node, probes = stack.pop()
            groups = tile.groups[node.points]
            if (groups == groups[0]).all():
                probes = probes[tile.groups[probes] != groups[0]]
            probes = self._within_bound(probes, node.upper, node.least_size, threshold)
            if not len(probes):
                continue
            stack += [(child, probes) for child in node.children]
            for point in () if node.children else node.points:
                if len(candidates := tile.strangers(point, probes)):
                    self._link(tile, point, candidates, threshold)

    def _pack(self, points: np.ndarray) -> Box:
        """Bulk-load top-down, splitting on set size if it varies enough, else the widest axis."""
        counts = self._counts[points]
        sizes = self._sizes[points]
        upper, children = counts.max(axis=0), ()
        if len(points) > _LEAF_POINTS:
            split_by_size = sizes.max() > 1.1 * sizes.min()
            sort_keys = (
                sizes
                if split_by_size
                else counts[:, (upper - counts.min(axis=0)).argmax()]
            )
            children = tuple(
                map(self._pack, np.array_split(points[np.argsort(sort_keys)], _FAN_OUT))
            )
        return Box(points, upper, sizes.min(), children)

    def _within_bound(
        self, probes: np.ndarray, upper: np.ndarray, size: int, threshold: Fraction
    ) -> np.ndarray:
        max_overlap = np.minimum(self._counts[probes], upper).sum(
            axis=1, dtype=np.int64
        )
        return probes[_is_similar(max_overlap, self._sizes[probes] + size, threshold)]

    def _link(
        self, tile: Tile, point: int, probes: np.ndarray, threshold: Fraction
    ) -> None:
        size = self._sizes[point]
        probes = self._within_bound(probes, self._counts[point], size, threshold)
        if len(probes):
            tokens = self._tokens[self._starts[point] :][:size]
            sizes = self._sizes[probes]
            is_shared = (
                find_in_sorted(
                    tokens, self._tokens[concat_ranges(self._starts[probes], sizes)]
                )
                >= 0
            )
            for match in probes[
                _is_similar(segment_sums(is_shared, sizes), sizes + size, threshold)
            ]:
                tile.link(point, match)


def _is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
