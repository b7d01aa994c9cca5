"""Distance metrics for feature vectors, with cheap lower bounds for pruning candidate pairs.

Each metric embeds the vectors so that its distance is monotonic in their *separation*: the sum over all
coordinates of the absolute difference raised to the metric's ``power``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np

Pairs = tuple[np.ndarray, np.ndarray]

# Bounds are relaxed by this relative tolerance so that rounding errors never prune a true neighbour.
_DOUBLE_PRECISION_TOLERANCE = 1e-10
_SINGLE_PRECISION_TOLERANCE = 1e-5
_SPREAD_COVERAGE = 0.95
_PAIRS_PER_CHUNK = 2**15


def _sum_pairwise_terms(
    term_fn: Callable, left: np.ndarray, right: np.ndarray, pairs: Pairs
) -> np.ndarray:
    """Sum ``term_fn`` over the features in a fixed order, so that equal vectors always get equal distances."""
    totals = np.zeros(len(pairs[0]))
    features = list(zip(np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)))
    for start in range(0, len(totals), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        for left_values, right_values in features:
            totals[chunk] += term_fn(
                left_values.take(pairs[0][chunk]), right_values.take(pairs[1][chunk])
            )
    return totals


class Metric(ABC):
    """Base class for a distance metric and its relationship to separation."""

    power = 2

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Return the coordinates in which separation is measured."""
        return vectors

    def separation(self, distance: np.ndarray) -> np.ndarray:
        """Return an upper bound on the separation of vectors at this distance."""
        return distance**self.power * (1 + _DOUBLE_PRECISION_TOLERANCE)

    def least_separations(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function from ``left`` row indices to lower bounds on their separation from each ``right`` row.

        Both inputs must already be embedded.
        """
        centre = right.mean(axis=0)
        left, right = left - centre, right - centre
        left = np.column_stack(
            [
                left,
                (1 - _DOUBLE_PRECISION_TOLERANCE) * np.square(left).sum(axis=1),
                np.ones(len(left)),
            ]
        )
        right = np.column_stack(
            [
                -2 * right,
                np.ones(len(right)),
                (1 - _DOUBLE_PRECISION_TOLERANCE) * np.square(right).sum(axis=1),
            ]
        )
        return lambda rows: left[rows] @ right.T

    @abstractmethod
    def distances(
        self, left: np.ndarray, right: np.ndarray, pairs: Pairs
    ) -> np.ndarray:
        """Return the exact distance for each pair of row indices into the original vectors."""


class Euclidean(Metric):
    """Euclidean (L2) distance."""

    def distances(
        self, left: np.ndarray, right: np.ndarray, pairs: Pairs
    ) -> np.ndarray:
        return np.sqrt(
            _sum_pairwise_terms(lambda x, y: np.square(x - y), left, right, pairs)
        )


class Manhattan(Metric):
    """Manhattan (L1) distance: the sum of absolute differences."""

    power = 1

    def least_separations(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Compute lower bounds in single precision, using only the features that account for most of the spread."""
        stddevs = right.std(axis=0)
        top_features = np.argsort(-stddevs)
        top_features = top_features[
            : np.searchsorted(
                np.cumsum(stddevs[top_features]), _SPREAD_COVERAGE * stddevs.sum()
            )
            + 1
        ]
        # Clipping prevents overflow and can only shrink differences, so the lower bound still holds.
        left, right = (
            np.ascontiguousarray(
                np.clip(side[:, top_features] - right[0, top_features], -1e30, 1e30).T,
                np.float32,
            )
            for side in (left, right)
        )
        tolerance = (
            _SINGLE_PRECISION_TOLERANCE * np.abs(left).sum(axis=0)
            + np.finfo(np.float32).tiny
        )

        def compute_lower_bounds(rows: np.ndarray) -> np.ndarray:
            total, diffs = np.empty((2, len(rows), right.shape[1]), np.float32)
            total[:] = -tolerance[rows, None]
            for left_values, right_values in zip(left, right):
                total += np.abs(
                    np.subtract(left_values[rows, None], right_values, out=diffs),
                    out=diffs,
                )
            return total * np.float32(
                1 - _SINGLE_PRECISION_TOLERANCE * len(top_features)
            )

        return compute_lower_bounds

    def distances(
        self, left: np.ndarray, right: np.ndarray, pairs: Pairs
    ) -> np.ndarray:
        return _sum_pairwise_terms(lambda x, y: np.abs(x - y), left, right, pairs)


class Cosine(Metric):
    """Cosine distance (1 - cosine similarity). A zero vector is at distance 1 from every vector."""

    @staticmethod
    def _lengths(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.cumsum(np.square(vectors), axis=1)[:, -1])

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise to unit length. Zero vectors are mapped to an extra axis, orthogonal to all others."""
        norms = self._lengths(vectors)[:, None]
        return np.hstack([vectors / np.where(norms > 0, norms, 1.0), norms == 0])

    def separation(self, distance: np.ndarray) -> np.ndarray:
        return 2 * distance + _DOUBLE_PRECISION_TOLERANCE / 100

    def distances(
        self, left: np.ndarray, right: np.ndarray, pairs: Pairs
    ) -> np.ndarray:
        norm_products = self._lengths(left)[pairs[0]] * self._lengths(right)[pairs[1]]
        return 1 - _sum_pairwise_terms(np.multiply, left, right, pairs) / np.where(
            norm_products > 0, norm_products, 1.0
        )


METRICS: dict[str, Metric] = {
    "euclidean": Euclidean(),
    "manhattan": Manhattan(),
    "cosine": Cosine(),
}
