"""Cells of vectors with similar direction and norm, and an upper bound on each cell's inner products with a query.

All vectors of a cell lie in a cone around its centroid. By the triangle inequality for angles, none is closer to a
query than the cone's boundary, so the query can prune a whole shard without scanning it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waveframe.llm.batches import lengths_to_offsets, concat_ranges

_SEEDING_PASSES = 8
# Tolerance for floating-point error in angles.
_ANGLE_TOLERANCE = 1e-6
# Maximum number of vector-centroid inner products held in memory at once.
_MAX_PRODUCTS_PER_BATCH = 1 << 21


class CellCones(NamedTuple):
    """Bounding cones, one entry per cell. A cell's vectors occupy ``n_shards`` shards starting at ``first_shard``."""

    centre: np.ndarray
    n_vectors: np.ndarray
    least_cosine: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    first_shard: np.ndarray
    n_shards: np.ndarray

    def most_promising(self, directions: np.ndarray, k: int) -> np.ndarray:
        """For each unit query, return the first shard of the best-scoring cell among those with ``k`` or more vectors."""
        eligible_cells = np.flatnonzero(self.n_vectors >= min(k, self.n_vectors.max()))
        nearest, _ = find_nearest_centroids(
            directions, self.centre[eligible_cells] * self.longest[eligible_cells, None]
        )
        return self.first_shard[eligible_cells[nearest]]

    def within_reach(
        self, directions: np.ndarray, min_scores: np.ndarray, factor: float
    ) -> list[np.ndarray]:
        """For each unit query, return the shards that may contain an inner product of at least its minimum score."""
        half_angles = _cosine_to_angle(self.least_cosine) + _ANGLE_TOLERANCE
        candidate_shards = []
        for rows in _split_row_batches(len(directions), len(self.centre)):
            min_angles = factor * np.maximum(
                _cosine_to_angle(directions[rows] @ self.centre.T) - half_angles, 0
            )
            max_cosines = np.cos(np.minimum(min_angles, np.pi)) + _ANGLE_TOLERANCE
            is_candidate = (
                max_cosines * np.where(max_cosines > 0, self.longest, self.shortest)
                >= min_scores[rows, None]
            )
            candidate_shards += [
                np.unique(concat_ranges(self.first_shard[mask], self.n_shards[mask]))
                for mask in is_candidate
            ]
        return candidate_shards


def select_centroids(sample: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Select up to ``count`` centroids from the unit vectors in ``sample``, ordered so that similar ones are adjacent.

    Each sampling pass favours vectors far from all centroids selected so far, so that every cluster gets a centroid
    (Bahmani et al., "Scalable k-means++", 2012).
    """
    rng = np.random.default_rng(seed)
    max_similarity = np.full(len(sample), -1.0)
    selected = []
    for batch in np.array_split(
        range(min(count, len(sample))), min(_SEEDING_PASSES, count, len(sample))
    ):
        weights = (1 - max_similarity) ** 2 + 1e-12
        selected.append(
            sample[
                rng.choice(
                    len(sample), len(batch), replace=False, p=weights / weights.sum()
                )
            ]
        )
        max_similarity = np.maximum(
            max_similarity, find_nearest_centroids(sample, selected[-1])[1]
        )
    centres = np.concatenate(selected)
    return centres[
        np.argsort(find_nearest_centroids(centres, selected[0])[0], kind="stable")
    ]


def find_nearest_centroids(
    directions: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the index of the centroid with the largest inner product, and that product."""
    batches = _split_row_batches(len(directions), len(centres))
    nearest = np.concatenate(
        [(directions[rows] @ centres.T).argmax(axis=1) for rows in batches]
    )
    return nearest, np.vecdot(directions, centres[nearest])


def compute_directions_and_norms(
    vectors: pa.ListArray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-zero vector's direction, truncated or zero-padded to ``components``, and its L2 norm.

    Centroids are zero beyond those components, so their inner products with these rows are true cosines regardless of
    the vectors' dimension.
    """
    dims = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    norms = np.hypot.reduceat(np.abs(values), lengths_to_offsets(dims)[:-1])
    row = np.arange(len(dims)).repeat(dims)
    column = concat_ranges(0, dims)
    directions = np.zeros((len(dims), components))
    in_bounds = column < components
    directions[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return directions / norms[:, None], norms


def _split_row_batches(n_rows: int, n_columns: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(n_rows), n_rows * n_columns // _MAX_PRODUCTS_PER_BATCH + 1
    )


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
