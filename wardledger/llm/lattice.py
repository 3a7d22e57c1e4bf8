"""Locality-sensitive hashing of unit vectors on the E8 lattice.

Each hash table randomly projects a vector to a few blocks of eight coordinates, applies a random shift
and decodes each block to its nearest E8 point. Together, those points identify the vector's cell. E8 is
the best known quantiser in eight dimensions, so it separates fewer nearby vectors than rounding does.
Based on Jégou et al., "Query-Adaptative Locality Sensitive Hashing" (ICASSP 2008).
"""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

from wardledger.llm.arrays import mix64

# Number of pairs sampled to estimate the collision probability of a single table.
SIMULATED_PAIRS = 4000
# Standard deviation of the projected per-coordinate difference for a pair at the threshold, in lattice units.
PAIR_SPREAD = 0.16


def _shortest_vectors() -> np.ndarray:
    axes = np.eye(8)
    integer_vectors = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a in (1, -1)
        for b in (1, -1)
    ]
    half_integer_vectors = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_vectors, *half_integer_vectors])


# Offsets from a lattice point to its 240 nearest neighbours.
NEIGHBOUR_STEPS = _shortest_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. E8 is the union of D8 and D8 shifted by 0.5 on every axis."""
    d8_points = _nearest_d8(points)
    coset_points = _nearest_d8(points - 0.5) + 0.5
    is_d8_nearer = np.square(points - d8_points).sum(axis=1) <= np.square(
        points - coset_points
    ).sum(axis=1)
    return np.where(is_d8_nearer[:, None], d8_points, coset_points)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row to integers with an even sum.

    If the sum is odd, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(errors[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.copysign(
        1, errors[odd_rows, max_error_cols]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """A data-independent family of multi-probe LSH tables, generated deterministically from a seed.

    Attributes:
        tables: Number of independent hash tables.
        blocks: Number of E8 points per cell. More blocks reduce collisions between unrelated vectors.
        probes: Number of nearest neighbouring cells to probe in each table.
        scale: Scale factor from projected coordinates to lattice units.
    """

    tables: int
    blocks: int
    probes: int
    scale: float
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys indexed by vector, table and probe. Probe 0 is the vector's own cell."""
        num_vectors, dimensions = unit_vectors.shape
        keys = np.empty((num_vectors, self.tables, 1 + self.probes), np.int64)
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, dimensions, table])
            projection = rng.normal(0, self.scale, (dimensions, 8 * self.blocks))
            keys[:, table] = self._visits(
                unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks), rng
            )
        return keys

    def chance_to_meet(self, cosine: float) -> float:
        """Estimate the per-table collision probability, including probes, at the given cosine similarity."""
        rng = np.random.default_rng(self.seed)
        queries = rng.uniform(0, 2, (SIMULATED_PAIRS, 8 * self.blocks))
        targets = queries + rng.normal(
            0, self.scale * math.sqrt(2 - 2 * cosine), queries.shape
        )
        query_keys, target_keys = (
            self._visits(points, np.random.default_rng(0))
            for points in (queries, targets)
        )
        return float((query_keys == target_keys[:, :1]).any(axis=1).mean())

    def _visits(self, projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the keys of each point's cell and of the nearest cells that differ from it in one block."""
        weights = rng.integers(0, 2**64, 8 * self.blocks + 1, np.uint64).view(np.int64)
        bias, weights = weights[0], weights[1:]
        centres = nearest_e8(projected.reshape(-1, 8)).reshape(projected.shape)
        base_keys = bias + (2 * centres).astype(np.int64) @ weights
        # Keys are linear in the coordinates, so each neighbour's key differs by a fixed delta.
        key_deltas = (
            weights.reshape(-1, 8) @ (2 * NEIGHBOUR_STEPS.T).astype(np.int64)
        ).ravel()
        probe_scores = (
            (centres - projected).reshape(-1, 8) @ NEIGHBOUR_STEPS.T
        ).reshape(len(base_keys), len(key_deltas))
        nearest = np.sort(
            np.argpartition(probe_scores, self.probes, axis=1)[:, : self.probes], axis=1
        )
        keys = np.column_stack([base_keys, base_keys[:, None] + key_deltas[nearest]])
        return mix64(keys.view(np.uint64)).view(np.int64)


def plan_lattice(
    num_vectors: int, min_cosine: float, recall: float, probes: int = 3, seed: int = 0
) -> LatticeHash:
    """Choose LSH parameters that find a pair at ``min_cosine`` with probability ``recall``.

    Recall is higher for more similar pairs. One block is added for every hundredfold increase in
    ``num_vectors``, which keeps the number of false-positive collisions per vector small.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
    num_blocks = max(3, math.ceil(math.log(max(num_vectors, 1), 100)))
    single_table = LatticeHash(
        1, num_blocks, probes, PAIR_SPREAD / math.sqrt(2 - 2 * min_cosine), seed
    )
    return replace(
        single_table,
        tables=math.ceil(
            math.log(1 - recall, 1 - single_table.chance_to_meet(min_cosine))
        ),
    )
