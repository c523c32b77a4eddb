"""Geometry for the Voronoi join: pivot-based partitioning and distance bounds for pruning candidates.

Vectors are projected onto a sphere, which reduces maximum inner product search to nearest neighbour search.
"""

from dataclasses import dataclass

import numpy as np

ROWS_PER_STEP = 256

_KMEANS_ITERATIONS = 5
# Well above the rounding error accumulated over a few distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SphereProjection:
    """Projects `width`-dimensional vectors with norm at most `radius` onto the unit sphere in one extra dimension."""

    width: int
    radius: float

    def lift_data(self, vectors: np.ndarray) -> np.ndarray:
        """Scale all vectors by `1 / radius` and append a component that gives each one unit norm."""
        points = vectors / self.radius
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize each query to unit length, which preserves its ranking. The zero vector stays at the origin."""
        points = vectors.astype(np.float64)
        return np.pad(
            points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1),
            ((0, 0), (0, 1)),
        )


@dataclass(frozen=True)
class VoronoiCells:
    """Summary statistics for the data in each pivot's cell.

    Attributes:
        pivots: One point per cell.
        radii: Distance from each pivot to the farthest vector in its cell; negative infinity for an empty cell.
        nearest: Distances from each pivot to the `k` closest vectors in its cell, padded with infinity.
    """

    pivots: np.ndarray
    radii: np.ndarray
    nearest: np.ndarray

    def ceilings(
        self, queries: np.ndarray, query_cell: int, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the `k`-th nearest neighbour distance of each query in `query_cell`.

        This is the exact distance to the `k`-th closest of `neighbours`, unless the cell statistics give a tighter bound.
        """
        k = self.nearest.shape[1]
        pivot = self.pivots[[query_cell]]
        pivot_bound = _kth_smallest(
            (pairwise_distances(self.pivots, pivot) + self.nearest).reshape(1, -1), k
        )
        triangle_bounds = pairwise_distances(queries, pivot)[:, 0] + pivot_bound
        return (
            np.minimum(
                triangle_bounds,
                _kth_smallest(pairwise_distances(queries, neighbours), k),
            )
            + _DISTANCE_TOLERANCE
        )

    def floors(
        self, queries: np.ndarray, query_cell: int, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return, per cell, a lower bound on the pivot distance of any vector within some query's upper bound.

        The bound follows from the triangle inequality, and is infinity if the whole cell can be pruned. Each cell also
        lies entirely beyond the hyperplane that bisects its pivot and the pivot of `query_cell`, so a query whose
        search radius does not reach that hyperplane can skip the cell.
        """
        search_radii = upper_bounds[:, None]
        pivot_distances = pairwise_distances(queries, self.pivots)
        pivot_separations = np.linalg.norm(
            self.pivots - self.pivots[query_cell], axis=1
        )
        is_pruned = (
            pivot_distances**2 - pivot_distances[:, [query_cell]] ** 2
            > 2 * (pivot_separations + _DISTANCE_TOLERANCE) * search_radii
            + _DISTANCE_TOLERANCE
        )
        lower_bounds = np.where(is_pruned, np.inf, pivot_distances - search_radii).min(
            axis=0
        )
        return np.where(np.maximum(lower_bounds, 0) <= self.radii, lower_bounds, np.inf)


def fit_kmeans_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return the centroids after a few k-means iterations, initialized with the first `num_pivots` points."""
    pivots = sample[:num_pivots].copy()
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids, _ = find_nearest_pivots(sample, pivots)
        for cell_id in np.unique(cell_ids):
            pivots[cell_id] = sample[cell_ids == cell_id].mean(axis=0)
    return pivots


def find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell ID and its distance to that cell's pivot."""
    cell_ids = np.empty(len(points), np.int32)
    min_distances = np.empty(len(points))
    for start in range(0, len(points), ROWS_PER_STEP):
        batch = slice(start, start + ROWS_PER_STEP)
        distances = pairwise_distances(points[batch], pivots)
        cell_ids[batch], min_distances[batch] = distances.argmin(axis=1), distances.min(
            axis=1
        )
    return cell_ids, min_distances


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (other_points**2).sum(axis=1)
        - 2 * points @ other_points.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(values, k - 1, axis=1)[:, k - 1]
        if values.shape[1] >= k
        else np.full(len(values), np.inf)
    )
