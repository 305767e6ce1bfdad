"""Gaussian LSH tables (Datar et al., 2004) with multi-probe lookup (Lv et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starsift.ml.arrays import l2_normalize


@dataclass(frozen=True)
class HashTable:
    """Quantizes projections onto random ``directions``; a bucket is one slot per direction.

    A bucket id is a random linear function of its slot indices, so adjacent buckets along a
    direction differ by that direction's ``stride``. With no directions, all points map to bucket 0.
    """

    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, hashes: int, width: float, seed: tuple[int, int]
    ) -> HashTable:
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((dimensions, hashes)) / width
        return cls(directions, rng.random(hashes), rng.integers(1, 2**62, hashes))

    def buckets(self, points: np.ndarray) -> np.ndarray:
        return np.floor(self._coordinates(points)).astype(np.int64) @ self.strides

    def probes(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Return up to ``num_probes`` buckets per point, most likely to contain a neighbour first.

        The probability that a neighbour lies across a set of slot boundaries decreases with the sum
        of the squared distances to them, so pruning to the best ``num_probes`` after each direction
        is exact.
        """
        buckets, costs = self.buckets(points)[:, None], np.zeros((len(points), 1))
        for slot_offset, stride in zip(
            self._coordinates(points).T[:, :, None] % 1, self.strides
        ):
            buckets = np.hstack([buckets, buckets - stride, buckets + stride])
            costs = np.hstack(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2]
            )
            top_indices = np.argsort(costs, kind="stable")[:, :num_probes]
            buckets, costs = (
                np.take_along_axis(array, top_indices, axis=1)
                for array in (buckets, costs)
            )
        return buckets

    def _coordinates(self, points: np.ndarray) -> np.ndarray:
        return points @ self.directions + self.shifts


def lift_rows(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors onto a unit sphere with one extra dimension, reducing maximum inner product
    search to nearest neighbour search for lifted queries (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([l2_normalize(vectors), np.zeros(len(vectors))])


def count_required_probes(
    tables: list[HashTable],
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    max_probes: int,
) -> np.ndarray:
    """Count the probes per table that query ``query_indices[i]`` needs to find ``neighbours[i]``.
    The count is infinite if it exceeds ``max_probes``."""
    required_probes = np.full(len(neighbours), np.inf)
    for table in tables:
        hits = (
            table.probes(queries, max_probes)[query_indices]
            == table.buckets(neighbours)[:, None]
        )
        required_probes = np.minimum(
            required_probes, np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
        )
    return required_probes
