"""Incremental eigendecomposition of a scatter matrix by rank-one updates, without materializing the matrix.

Each update solves a secular equation (Bunch, Nielsen and Sorensen, 1978). Eigenvectors are derived from the update
vector for which the computed roots are exact (Gu and Eisenstat, 1994), so they stay orthogonal even for close roots.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_TOLERANCE = 8 * np.finfo(np.float64).eps
_MAX_ITERATIONS = 200
# Applying a `Triangle` costs O(d^4) in d dimensions, so amortize it over this many rows per matrix entry.
_ROWS_PER_ENTRY = 8


class Triangle(NamedTuple):
    """The `count`, `mean` and triangular QR factor of a set of centred vectors.

    The factor `directions` has at most one row per dimension and the same scatter matrix as the centred vectors.
    """

    count: int
    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, previous: "Triangle | None" = None) -> "Triangle":
        """Centre one or more vectors and compute their triangular factor, merging in `previous` if given."""
        count = len(rows)
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        centred = rows - mean
        if previous:
            weight = count / (previous.count + count)
            mean_delta = mean - previous.mean
            centred = np.vstack(
                [
                    previous.directions,
                    centred,
                    np.sqrt(previous.count * weight) * mean_delta,
                ]
            )
            count = previous.count + count
            mean = previous.mean + weight * mean_delta
        return cls(count, mean, np.linalg.qr(centred, mode="r"))


class Spectrum(NamedTuple):
    """The `count` and `mean` of a set of vectors, and the eigendecomposition of their centred scatter matrix.

    `values` holds the eigenvalues in ascending order, and `vectors` holds the eigenvectors as columns.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> "Spectrum":
        """Return the spectrum of an empty set of vectors."""
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Add one or more vectors, applying one rank-one update per row of their triangular factor."""
        return self._absorbing(*Triangle.of(rows))

    def with_blocks(self, blocks: Iterable[np.ndarray]) -> "Spectrum":
        """Add blocks of vectors, holding one block in memory at a time. The amortized cost is O(d^2) per vector."""
        spectrum, pending = self, None
        for rows in blocks:
            pending = Triangle.of(rows, pending)
            if pending.count >= _ROWS_PER_ENTRY * self.vectors.size:
                spectrum = spectrum._absorbing(*pending)
                pending = None
        return spectrum._absorbing(*pending) if pending else spectrum

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Return the spectrum of both sets of vectors, applying one rank-one update per eigenpair of `other`."""
        return self._absorbing(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _absorbing(
        self, count: int, mean: np.ndarray, directions: np.ndarray
    ) -> "Spectrum":
        weight = count / max(self.count + count, 1)
        mean_delta = mean - self.mean
        values, vectors = self.values, self.vectors
        for direction in (*directions, np.sqrt(self.count * weight) * mean_delta):
            values, vectors = rank_one_update(values, vectors, direction)
        return Spectrum(
            self.count + count, self.mean + weight * mean_delta, values, vectors
        )


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending eigenvalues and their eigenvectors after adding the outer product of `direction` with itself."""
    if not direction @ direction:
        return values, vectors
    scale = max(values[-1], direction @ direction)
    poles, vectors = values / scale, vectors.copy()
    loadings = direction @ vectors / np.sqrt(scale)
    active = _deflate(poles, vectors, loadings)
    if len(active):
        distances = _solve_secular(poles[active], loadings[active] ** 2)
        vectors[:, active] = vectors[:, active] @ _compute_eigenvectors(
            poles[active], distances, np.sign(loadings[active])
        )
        poles[active] -= distances.diagonal()
    order = np.argsort(poles, kind="stable")
    return poles[order] * scale, vectors[:, order]


def _deflate(
    poles: np.ndarray, vectors: np.ndarray, loadings: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs that the update changes.

    For repeated eigenvalues, in-place Givens rotations zero out all but one of the loadings.
    """
    active = np.flatnonzero(np.abs(loadings) * np.linalg.norm(loadings) > _TOLERANCE)
    ties = np.flatnonzero(np.diff(poles[active]) <= _TOLERANCE)
    for tie in ties:
        pair = active[tie : tie + 2]
        norm = np.hypot(*loadings[pair])
        sine, cosine = loadings[pair] / norm
        vectors[:, pair] = vectors[:, pair] @ np.array(
            [[cosine, sine], [-sine, cosine]]
        )
        loadings[pair] = 0, norm
    return np.delete(active, ties)


def _solve_secular(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve `1 + sum(weights / (poles - x)) = 0`, and return `poles[j] - roots[i]` to full relative precision.

    There is one root above each pole, stored as an offset from the nearer of its two adjacent poles. Each iteration
    approximates the terms on either side by a single pole with matching value and slope, and falls back to bisection
    if the step would leave the root's bracket.
    """
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    is_upper = (
        1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1) < 0
    )
    is_upper[-1] = False
    offsets = poles - poles[np.arange(len(poles)) + is_upper, None]
    left = np.where(is_upper, -gaps, 0)
    right = np.where(is_upper, 0, gaps)
    low = left
    high = right
    roots = (left + right) / 2
    is_left = np.tri(len(poles))
    for _ in range(_MAX_ITERATIONS):
        distances = offsets - roots[:, None]
        terms = weights / distances
        residuals = 1 + terms.sum(axis=1)
        is_converged = np.abs(residuals) <= _TOLERANCE * (1 + np.abs(terms).sum(axis=1))
        if is_converged.all():
            break
        low = np.where(residuals < 0, roots, low)
        high = np.where(residuals > 0, roots, high)
        slopes = terms / distances
        left_term = (slopes * is_left).sum(axis=1) * (left - roots)
        right_term = (slopes * (1 - is_left)).sum(axis=1) * (right - roots)
        estimates = _two_pole_root(
            residuals - left_term - right_term,
            left,
            left_term * (left - roots),
            right,
            right_term * (right - roots),
        )
        roots = np.where(
            is_converged,
            roots,
            np.where(
                (low < estimates) & (estimates < high), estimates, (low + high) / 2
            ),
        )
    return distances


def _two_pole_root(
    level: np.ndarray,
    left: np.ndarray,
    left_weight: np.ndarray,
    right: np.ndarray,
    right_weight: np.ndarray,
) -> np.ndarray:
    """Return the root of `level + left_weight / (left - x) + right_weight / (right - x)` between its poles.

    One of the two poles must be 0.
    """
    linear = level * (left + right) + left_weight + right_weight
    constant = left_weight * right + right_weight * left
    sqrt_discriminant = np.sqrt(np.abs(linear**2 - 4 * level * constant))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            linear > 0,
            2 * constant / (linear + sqrt_discriminant),
            (linear - sqrt_discriminant) / (2 * level),
        )


def _compute_eigenvectors(
    poles: np.ndarray, distances: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    spacings = poles - poles[:, None] - np.eye(len(poles))
    rows = signs * np.sqrt((distances / spacings).prod(axis=0)) / distances
    return rows.T / np.linalg.norm(rows, axis=1)
