"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each hash applies a
random rotation to a vector and returns the nearest signed axis.
"""

from typing import NamedTuple

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row.

    The row length d must be a power of two. Runs in O(d log d) per row.
    """
    n_rows, width = vectors.shape
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[:, 0::2], vectors[:, 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=1)
    return vectors.reshape(n_rows, width) / np.sqrt(width)


class CrossPolytopeHasher(NamedTuple):
    """Hash functions for a cross-polytope LSH index.

    Attributes:
        width: Dimension that vectors are zero-padded to. Must be a power of two.
        bits: Bucket id length, giving ``2 ** bits`` buckets per table. Hashes are concatenated to
            reach this length, so the last one may use only a subset of the axes.
        n_tables: Number of independent hash tables.
        seed: Random seed for the rotations.
    """

    width: int
    bits: int
    n_tables: int
    seed: int = 0

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` buckets most likely to hold a neighbor, per vector and table.

        The vector's own bucket comes first.
        """
        padded = np.zeros((len(vectors), self.width))
        for start in range(0, vectors.shape[1], self.width):
            segment = vectors[:, start : start + self.width]
            padded[:, : segment.shape[1]] += segment
        unit_vectors = padded / np.linalg.norm(padded, axis=1, keepdims=True).clip(
            min=1e-300
        )
        return np.stack(
            [self._probe(unit_vectors, t, count) for t in range(self.n_tables)], axis=1
        )

    def _probe(
        self, unit_vectors: np.ndarray, table_index: int, count: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_index])
        codes = np.zeros((len(unit_vectors), 1), np.int64)
        costs = np.zeros((len(unit_vectors), 1))
        for bit_offset in range(0, self.bits, self.width.bit_length()):
            rotated = unit_vectors
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_ROUNDS, self.width)):
                rotated = hadamard_transform(rotated * signs)
            rotated = rotated[:, : 1 << (self.bits - bit_offset - 1)]
            projections = np.concatenate([rotated, -rotated], axis=1)
            axes, axis_costs = _select_lowest_costs(
                (projections.max(axis=1, keepdims=True) - projections) ** 2, count
            )
            codes = (codes[:, :, None] + (axes[:, None, :] << bit_offset)).reshape(
                len(unit_vectors), -1
            )
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            best_indices, costs = _select_lowest_costs(costs, count)
            codes = np.take_along_axis(codes, best_indices, axis=1)
        return codes


def _select_lowest_costs(
    costs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(costs, axis=1, kind="stable")[:, :count]
    return indices, np.take_along_axis(costs, indices, axis=1)
