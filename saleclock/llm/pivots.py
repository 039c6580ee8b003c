"""Pivot selection, Voronoi partitioning and block pruning for a range join on the unit sphere.

A cosine similarity of c between unit vectors equals a Euclidean distance of sqrt(2 - 2c), so the
triangle inequality applies. Vectors are padded or truncated to the pivots' dimension. This never
increases the distance between two vectors of the same dimension, so the bounds below still hold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from saleclock.llm.arrays import mix64, lengths_to_offsets, lengths_to_run_ids

# Slack added to every distance bound; far larger than any floating-point rounding error.
DISTANCE_TOLERANCE = 1e-6
_CENTRING_STEPS = 5


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension.

    Rows are scaled by powers of two, which is lossless and keeps their squares in range.
    """
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        yield rows, np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def normalize_and_resize(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize the vectors, then zero-pad or truncate them to `dimensions`."""
    points = np.zeros((len(vectors), dimensions))
    for rows, matrix in group_by_dimension(vectors):
        points[rows, : matrix.shape[1]] = normalize_rows(matrix)[:, :dimensions]
    return points


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_dists = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def choose_pivots(sample: pa.Array, max_pivots: int, reach: float) -> np.ndarray:
    """Seed up to `max_pivots` pivots over `reach` apart and refine them with spherical k-means."""
    points = normalize_and_resize(
        sample, np.bincount(sample.value_lengths().to_numpy()).argmax()
    )
    pivots = points[:1]
    for point in points[1 : 4 * max_pivots]:
        if (
            len(pivots) < max_pivots
            and np.linalg.norm(pivots - point, axis=1).min() > reach
        ):
            pivots = np.vstack([pivots, point])
    for _ in range(_CENTRING_STEPS):
        sums = pivots.copy()
        for chunk in np.array_split(points, -(-len(points) // 1024)):
            np.add.at(sums, pairwise_distances(chunk, pivots).argmin(axis=1), chunk)
        pivots = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), DISTANCE_TOLERANCE
        )
    return pivots


@dataclass(frozen=True)
class BlockLayout:
    """Partitioning of the Voronoi cells into blocks.

    Zone 2c is the outer region of cell c, and zone 2c + 1 is its core: the vectors within
    `reach` / 2 of the pivot, which all match each other. Zone z has `blocks[z]` blocks, and its
    vectors lie within `radii[z]` of the pivot.
    """

    pivots: np.ndarray
    reach: float
    blocks: np.ndarray
    radii: np.ndarray

    def home_blocks(self, zones: np.ndarray, ids: np.ndarray) -> np.ndarray:
        hashes = (mix64(ids) >> 1).astype(np.int64)
        return lengths_to_offsets(self.blocks)[zones] + hashes % self.blocks[zones]

    def visits(
        self, points: np.ndarray, homes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, block) indices for the other blocks each point must probe for matches."""
        zone = lengths_to_run_ids(self.blocks)
        cell = zone // 2
        is_core = zone % 2 == 1
        block = np.arange(len(zone))
        home_cell = cell[homes]
        home_is_core = is_core[homes][:, None]
        home_block = homes[:, None]

        dists = pairwise_distances(points, self.pivots)
        home_dists = dists[np.arange(len(points)), home_cell][:, None]
        # A neighbour in another cell lies within the zone's radius of that cell's pivot, and on the
        # far side of the hyperplane bisecting the two pivots.
        near_zone = dists[:, cell] <= self.radii[zone] + self.reach + DISTANCE_TOLERANCE
        inter_pivot_dists = pairwise_distances(self.pivots[home_cell], self.pivots)
        near_boundary = (
            dists**2 - home_dists**2
            <= 2 * inter_pivot_dists * self.reach + DISTANCE_TOLERANCE
        )

        # Compare each pair of blocks in one direction only. If exactly one is a core, probe it,
        # since its small radius prunes most points. Otherwise break the tie by parity, so that
        # each block is probed by half of the remaining blocks.
        wins_tiebreak = (home_block != block) & (
            ((home_block + block) % 2 == 1) == (home_block < block)
        )
        is_probe_target = np.where(home_is_core == is_core, wins_tiebreak, is_core)
        same_core = home_is_core & (zone[homes][:, None] == zone)
        return np.nonzero(
            is_probe_target & ~same_core & near_zone & near_boundary[:, cell]
        )
