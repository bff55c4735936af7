"""A vantage-point tree for batched maximum inner product search over one shard of vectors.

The inner product is not a metric. Scaling the vectors into the unit ball and lifting them onto the sphere with an extra
coordinate reduces the problem to nearest-neighbour search, which the triangle inequality can prune (Bachrach et al.,
"Speeding up the Xbox recommender system using a Euclidean transformation for inner-product spaces", 2014).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Rounding tolerances for distances on the unit sphere, and for inner products relative to the largest possible value.
_DISTANCE_TOLERANCE = 1e-6
_PRODUCT_TOLERANCE = 1e-12


class VantageTree(NamedTuple):
    """A complete binary tree in heap order. Each node stores its nearer half of ``points`` before its farther half."""

    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    scale: float

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple["VantageTree", np.ndarray]:
        """Build a tree from non-zero ``points`` and return it with the permutation applied to them."""
        scale = float(_stable_norms(points).max())
        scaled = points / scale
        lifted = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        n_nodes = (1 << (-(-len(points) // max(leaf_size, 2)) - 1).bit_length()) - 1
        vantage_points = np.empty((n_nodes, lifted.shape[1]))
        radii = np.empty(n_nodes)
        order = np.arange(len(points))
        spans = [(0, len(points))]
        for node in range(n_nodes):
            low, high = spans[node]
            middle = (low + high) // 2
            # The point farthest from the parent's vantage point lies on the boundary, where distances vary most.
            vantage_points[node] = lifted[order[high - 1]]
            distances = _inner_product_to_distance(
                lifted[order[low:high]] @ vantage_points[node]
            )
            distance_order = np.argsort(distances, kind="stable")
            order[low:high] = order[low:high][distance_order]
            radii[node] = distances[distance_order[middle - low]]
            spans += [(low, middle), (middle, high)]
        return cls(points[order], vantage_points[:, :-1], radii, scale), order

    def search(
        self,
        queries: np.ndarray,
        k: int,
        factor: float,
        min_products: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query and point indices for each query's top ``k`` inner products, including ties.

        A branch is pruned if ``factor`` times its distance lower bound exceeds the ``k``-th best distance so far.
        Inner products below a query's value in ``min_products`` are excluded.
        """
        norms = _stable_norms(queries)
        unit_queries = queries / norms[:, None]
        top_k = (min_products / norms / self.scale).repeat(k).reshape(-1, k)
        candidates = []

        def scan_leaf(query_ids: np.ndarray, low: int, high: int) -> None:
            products = unit_queries[query_ids] @ self.points[low:high].T / self.scale
            top_k[query_ids] = np.partition(
                np.hstack([top_k[query_ids], products]), -k, axis=1
            )[:, -k:]
            rows, columns = np.nonzero(
                products >= top_k[query_ids, :1] - _PRODUCT_TOLERANCE
            )
            candidates.append((query_ids[rows], columns + low, products[rows, columns]))

        def is_within_radius(query_ids: np.ndarray, bound: np.ndarray) -> np.ndarray:
            return (
                factor * (bound - _DISTANCE_TOLERANCE)
                <= _inner_product_to_distance(top_k[query_ids, 0]) + _DISTANCE_TOLERANCE
            )

        # Scan each query's own leaf first to get a tight initial pruning threshold.
        for query_ids, _, low, high in self.leaves(
            unit_queries, lambda _, bound: bound == 0
        ):
            scan_leaf(query_ids, low, high)
        for query_ids, bound, low, high in self.leaves(unit_queries, is_within_radius):
            scan_leaf(query_ids[bound > 0], low, high)
        query_idx, point_idx, product = map(np.concatenate, zip(*candidates))
        in_top_k = product >= top_k[query_idx, 0] - _PRODUCT_TOLERANCE
        return query_idx[in_top_k], point_idx[in_top_k]

    def leaves(
        self, unit_queries: np.ndarray, should_visit: Callable
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
        """Yield each visited leaf's query indices, their distance lower bounds, and its point range, depth first."""
        stack = [
            (
                0,
                0,
                len(self.points),
                np.arange(len(unit_queries)),
                np.zeros(len(unit_queries)),
            )
        ]
        while stack:
            node, low, high, query_ids, bound = stack.pop()
            is_active = should_visit(query_ids, bound)
            if not is_active.any():
                continue
            query_ids = query_ids[is_active]
            bound = bound[is_active]
            if node >= len(self.radii):
                yield query_ids, bound, low, high
                continue
            signed_distance = (
                _inner_product_to_distance(
                    unit_queries[query_ids] @ self.vantages[node]
                )
                - self.radii[node]
            )
            middle = (low + high) // 2
            stack.append(
                (
                    2 * node + 2,
                    middle,
                    high,
                    query_ids,
                    np.maximum(bound, -signed_distance),
                )
            )
            stack.append(
                (
                    2 * node + 1,
                    low,
                    middle,
                    query_ids,
                    np.maximum(bound, signed_distance),
                )
            )


def _stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms without the intermediate underflow or overflow of a sum of squares."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _inner_product_to_distance(product: np.ndarray) -> np.ndarray:
    """Convert the inner product of unit vectors to their Euclidean distance."""
    return np.sqrt(np.maximum(2 - 2 * product, 0))
