"""Find the dense cores of large clusters of near-duplicate embeddings.

By the triangle inequality, two vectors within half the threshold angle of the same centroid are near-duplicates.
Such a *core* can be counted as a unit, like a group of identical vectors, so it needs no pairwise comparisons.
"""

from typing import NamedTuple

import numpy as np

from waveframe.llm.quantisation import l2_normalize

NO_CORE = -1

# Every vector is compared with every centroid. Clusters beyond this limit are compared pairwise, with the same result.
_MAX_CENTROIDS = 256
# Fewer samples than this give an unreliable estimate of a cluster's centroid.
_MIN_CORE_SAMPLES = 4
_BLOCK_ROWS, _REFINEMENTS = 256, 8
# Prevents floating-point error from admitting a pair just below the threshold.
_CORE_TOLERANCE = 1e-9


class DenseCores(NamedTuple):
    """Each core contains the vectors whose cosine similarity to its centroid is at least ``least_cosine``."""

    centres: np.ndarray
    least_cosine: float

    def of(self, directions: np.ndarray) -> np.ndarray:
        """Return each unit vector's core index, or ``NO_CORE``. Where cores overlap, the first takes precedence."""
        if not len(self.centres):
            return np.full(len(directions), NO_CORE)
        in_core = directions @ self.centres.T >= self.least_cosine
        return np.where(in_core.any(axis=1), in_core.argmax(axis=1), NO_CORE)


def find_dense_cores(
    sample: np.ndarray, threshold: float, min_fraction: float
) -> DenseCores:
    """Return cores for clusters with more than ``min_fraction`` of a ``sample`` of unit vectors, largest first."""
    min_size = max(min_fraction * len(sample), _MIN_CORE_SAMPLES)
    blocks = (
        sample[start : start + _BLOCK_ROWS]
        for start in range(0, len(sample), _BLOCK_ROWS)
    )
    neighbour_counts = np.concatenate(
        [(block @ sample.T >= threshold).sum(axis=1) for block in blocks]
    )
    centroids = []
    while len(centroids) < _MAX_CENTROIDS and neighbour_counts.max() > min_size:
        seed_idx = neighbour_counts.argmax()
        unassigned = neighbour_counts > 0
        centroid = _find_densest_direction(
            sample[
                unassigned & (sample @ sample[seed_idx] >= threshold - _CORE_TOLERANCE)
            ]
        )
        in_cluster = unassigned & (sample @ centroid >= threshold)
        if in_cluster.sum() > min_size:
            centroids.append(centroid)
        neighbour_counts[in_cluster] = neighbour_counts[seed_idx] = 0
    return DenseCores(
        np.reshape(centroids, (-1, sample.shape[1])),
        np.sqrt((1 + threshold) / 2) + _CORE_TOLERANCE,
    )


def _find_densest_direction(vectors: np.ndarray) -> np.ndarray:
    """Iteratively average the nearest half of the vectors. A plain mean would fall between two adjacent clusters."""
    centroid = vectors.mean(axis=0)
    for _ in range(_REFINEMENTS):
        similarity = vectors @ centroid
        centroid = vectors[similarity >= np.median(similarity)].mean(axis=0)
    return l2_normalize(centroid[None])[0]
