"""Locality-sensitive hashing (LSH) using E8 lattice cells (Jégou et al., 2008).

E8 consists of the 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its Voronoi cells are more spherical than cubes, so nearby points collide more
often at the same selectivity.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np

from aforo.llm.arrays import combine_hashes, hash_seeds, mix64

_DIMENSION = 8
_TRIAL_PAIRS = 4096


def _shortest_vectors() -> np.ndarray:
    grids = (product(values, repeat=_DIMENSION) for values in ((-1, 0, 1), (-0.5, 0.5)))
    points = np.array([point for grid in grids for point in grid])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# The 240 vectors from a lattice point to its neighbours in adjacent cells.
E8_MINIMAL_VECTORS = _shortest_vectors()


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row (Conway and Sloane, 1982)."""
    int_points = _nearest_with_even_sum(points)
    half_points = _nearest_with_even_sum(points - 0.5) + 0.5
    int_sq_dist, half_sq_dist = (
        ((points - p) ** 2).sum(axis=1) for p in (int_points, half_points)
    )
    return np.where((int_sq_dist <= half_sq_dist)[:, None], int_points, half_points)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.where(
        errors[np.arange(len(odd_rows)), max_error_idx] < 0, -1, 1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH for finding unit vectors with cosine similarity of at least ``threshold``.

    Each hash table randomly projects a vector into ``lattices`` 8-dimensional spaces. The vector's
    cells are the tuple of nearest lattice points, plus the ``probes`` closest tuples that differ in
    one point. ``cell_width`` is a multiple of the distance between vectors at the threshold. More
    lattices or narrower cells reduce false positives; tables are then added to maintain ``recall``
    for pairs exactly at the threshold.
    """

    threshold: float = 0.98
    recall: float = 0.999
    lattices: int = 4
    probes: int = 3
    cell_width: float = 10.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (-1 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                f"Cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def tables(self) -> int:
        """Return the number of hash tables needed to reach the target recall.

        A Gaussian projection maps the difference between two vectors to Gaussian noise regardless
        of the data. The per-table collision probability is therefore estimated from simulated
        noise, then reduced by two standard errors.
        """
        rng = np.random.default_rng(self.seed)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, self.lattices * _DIMENSION))
        perturbed = points + rng.normal(0, 1 / self.cell_width, points.shape)
        collided = (
            self._cells(points)[:, None] == self._cells(perturbed)[:, :, None]
        ).any(axis=(1, 2))
        collision_prob = collided.mean() - 1 / math.sqrt(_TRIAL_PAIRS)
        if collision_prob <= 0:
            raise ValueError(
                "Near vectors hardly ever share a cell; use wider or fewer lattices"
            )
        return math.ceil(math.log(1 - self.recall, 1 - collision_prob))

    def buckets(self, unit_vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return each vector's cell hashes across all tables, with shape ``[vector, bucket]``."""
        scaled = unit_vectors / (self.cell_width * math.sqrt(2 - 2 * self.threshold))
        cells = []
        for table_seed in combine_hashes(
            hash_seeds(num_tables, self.seed), unit_vectors.shape[1]
        ):
            matrix, shift = _random_projection(
                int(table_seed), unit_vectors.shape[1], self.lattices * _DIMENSION
            )
            cells.append(
                combine_hashes(self._cells(scaled @ matrix + shift), table_seed)
            )
        return np.hstack(cells)

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Hash each point's cell and the neighbouring cells to probe.

        Before mixing, the hash is linear in the coordinates, so each neighbour adds a fixed delta.
        """
        subvectors = points.reshape(-1, _DIMENSION)
        nearest = nearest_point(subvectors)
        factors = hash_seeds(points.shape[1], self.seed).view(np.int64)
        base_hash = (2 * nearest).astype(np.int64).reshape(points.shape) @ factors
        hash_deltas = factors.reshape(-1, _DIMENSION) @ (
            2 * E8_MINIMAL_VECTORS.T
        ).astype(np.int64)
        # The larger the residual's projection towards a neighbour, the closer that neighbour's cell.
        probe_scores = ((subvectors - nearest) @ E8_MINIMAL_VECTORS.T).reshape(
            len(points), -1
        )
        cells = [base_hash]
        for _ in range(self.probes):
            closest = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), closest] = -np.inf
            cells.append(base_hash + hash_deltas.ravel()[closest])
        return mix64(np.column_stack(cells).view(np.uint64))


@lru_cache(maxsize=256)
def _random_projection(
    seed: int, inputs: int, outputs: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((inputs, outputs)), rng.uniform(0, 2, outputs)
