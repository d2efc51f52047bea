"""Locality-sensitive hashing (LSH) of unit vectors into cells of the E8 lattice.

See Jegou et al., "Query Adaptative Locality Sensitive Hashing" (2008). E8 is the densest sphere
packing in eight dimensions, so its cells are rounder than cubes and separate fewer nearby pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 offsets from a lattice point to its nearest neighbours.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

_VECTOR_BATCH_SIZE = 32


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    max_error_idx = np.arange(len(points)), np.abs(errors).argmax(axis=1)
    rounded[max_error_idx] += (rounded.sum(axis=1) % 2) * np.where(
        errors[max_error_idx] < 0, -1, 1
    )
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, with an even sum."""
    ints = _nearest_with_even_sum(points)
    half_ints = _nearest_with_even_sum(points - 0.5) + 0.5
    use_ints = ((points - ints) ** 2).sum(axis=1) <= ((points - half_ints) ** 2).sum(
        axis=1
    )
    return np.where(use_ints[:, None], ints, half_ints)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH where each of the ``tables`` randomly projects onto several ``lattices``.

    A unit vector hashes to the home cell defined by its nearest lattice points, plus the ``probes``
    closest neighbouring cells. Projections are scaled so that a pair at the cosine threshold
    differs by ``spread`` per coordinate. With the defaults, recall for such pairs exceeds 99.9%.
    More lattices reduce cell occupancy, as needed for billions of vectors, but require more tables.
    """

    tables: int = 24
    lattices: int = 3
    probes: int = 3
    spread: float = 0.15
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return 64-bit cell keys indexed by (vector, table, probe); probe 0 is the home cell."""
        rng = np.random.default_rng(self.seed)
        dims_per_table = 8 * self.lattices
        scale = self.spread / np.sqrt(2 - 2 * threshold)
        projection = scale * rng.normal(
            size=(unit_vectors.shape[1], self.tables * dims_per_table)
        )
        shift = rng.uniform(0, 2, self.tables * dims_per_table)
        multipliers = rng.integers(-(2**63), 2**63, (self.tables, self.lattices, 8))
        salts = rng.integers(-(2**63), 2**63, self.tables)
        key_deltas = (multipliers @ (2 * ROOTS.T).astype(np.int64)).reshape(
            self.tables, -1
        )

        keys = np.empty((len(unit_vectors), self.tables, 1 + self.probes), np.int64)
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            points = (unit_vectors[batch] @ projection + shift).reshape(-1, 8)
            lattice_points = nearest_e8(points)
            int_coords = (
                (2 * lattice_points).astype(np.int64).reshape(-1, *multipliers.shape)
            )
            keys[batch] = ((int_coords * multipliers).sum(axis=(2, 3)) + salts)[
                ..., None
            ]
            probe_scores = (points - lattice_points).astype(
                np.float32
            ) @ ROOTS.T.astype(np.float32)
            probe_scores = probe_scores.reshape(-1, *key_deltas.shape)
            for probe in range(1, 1 + self.probes):
                best_root = probe_scores.argmax(axis=2)
                keys[batch, :, probe] += key_deltas[np.arange(self.tables), best_root]
                np.put_along_axis(probe_scores, best_root[..., None], -np.inf, axis=2)
        return keys
