"""One tile of the nearest-neighbour join: a set of queries and one block of candidates, compared in a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tablewright.learning.blocks import to_numpy
from tablewright.learning.cells import SAMPLES_PER_CELL, KDTree
from tablewright.learning.distances import Metric

ROWS_PER_PATCH = 2_048
_PAIRS_PER_BATCH = 2**21
_PAIRS_PER_CHUNK = 2**16


def _split_into_batches(
    rows: np.ndarray, n_candidates: int, pairs_per_batch: int
) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) * n_candidates // pairs_per_batch + 1)


def _top_k_per_row(
    k: int, rows: np.ndarray, partners: np.ndarray, distances: np.ndarray
) -> list[np.ndarray]:
    """Keep the k nearest matches of each row, sorting only the rows that have more than k."""
    over_limit = np.flatnonzero(np.bincount(rows)[rows] > k)
    order = over_limit[
        np.lexsort((partners[over_limit], distances[over_limit], rows[over_limit]))
    ]
    to_drop = order[k:][rows[order[k:]] == rows[order[:-k]]]
    return [np.delete(field, to_drop) for field in (rows, partners, distances)]


class Tile:
    """Partitions a candidate block into k-d tree leaves (patches) and searches them one at a time.

    This mirrors how the join partitions the feature space into cells.
    """

    def __init__(
        self,
        metric: Metric,
        queries: pa.Table,
        candidates: pa.Table,
        in_patches: bool = True,
    ):
        self._metric = metric
        self._query_vectors, self._candidate_vectors = (
            to_numpy(side["features"]) for side in (queries, candidates)
        )
        self._query_folds, self._candidate_folds = (
            to_numpy(side["fold"]) for side in (queries, candidates)
        )
        self._queries, self._candidates = metric.embed(
            self._query_vectors
        ), metric.embed(self._candidate_vectors)
        depth = (
            math.ceil(math.log2(max(1, len(self._candidates) / ROWS_PER_PATCH)))
            if in_patches
            else 0
        )
        stride = max(1, len(self._candidates) // (SAMPLES_PER_CELL << depth))
        self._patches = KDTree.fit(self._candidates[::stride], depth)

    def radius(self, k: int) -> np.ndarray:
        """Return, per query, a radius that covers k candidates from other folds in its own leaf, or else infinity."""
        radius = np.full(len(self._queries), np.inf)
        for rows, leaf_rows in self._meetings(
            np.arange(len(radius)), self._patches.home(self._queries)
        ):
            if len(leaf_rows) < k:
                continue
            lower_bounds = self._metric.least_separations(
                self._queries[rows], self._candidates[leaf_rows]
            )
            top_k_indices = []
            for chunk in _split_into_batches(
                np.arange(len(rows)), len(leaf_rows), _PAIRS_PER_CHUNK
            ):
                bounds = lower_bounds(chunk)
                np.putmask(
                    bounds,
                    self._query_folds[rows[chunk], None]
                    == self._candidate_folds[leaf_rows],
                    np.inf,
                )
                top_k_indices.append(
                    np.argpartition(bounds, k - 1, axis=1)[:, :k].ravel()
                )
            pairs = np.repeat(np.arange(len(rows)), k), np.concatenate(top_k_indices)
            radius[rows] = (
                self._distances(rows, leaf_rows, pairs).reshape(-1, k).max(axis=1)
            )
        return radius

    def closest(self, k: int, radius: np.ndarray) -> list[np.ndarray]:
        """Return (query, candidate, distance) arrays for each query's k nearest neighbours within its radius.

        Ties are broken by candidate index.
        """
        limits = self._metric.separation(radius)
        matches = [[np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0)]]
        for rows, leaf_rows in self._meetings(
            *self._patches.within(self._queries, limits, self._metric.power)
        ):
            points = self._queries[rows]
            leaf_points = self._candidates[leaf_rows]
            # Prune by the bounding box of the leaf's points, which is much tighter than its split planes.
            box_gaps = np.abs(
                points
                - np.clip(points, leaf_points.min(axis=0), leaf_points.max(axis=0))
            )
            rows = rows[(box_gaps**self._metric.power).sum(axis=1) <= limits[rows]]
            lower_bounds = self._metric.least_separations(
                self._queries[rows], leaf_points
            )
            chunks = _split_into_batches(
                np.arange(len(rows)), len(leaf_rows), _PAIRS_PER_CHUNK
            )
            may_match = np.concatenate(
                [lower_bounds(chunk) <= limits[rows[chunk], None] for chunk in chunks]
            )
            pairs = np.divmod(np.flatnonzero(may_match), len(leaf_rows))
            distances = self._distances(rows, leaf_rows, pairs)
            in_radius = (distances <= radius[rows[pairs[0]]]) & (distances < np.inf)
            batch_matches = [
                rows[pairs[0][in_radius]],
                leaf_rows[pairs[1][in_radius]],
                distances[in_radius],
            ]
            matches.append(
                _top_k_per_row(k, *batch_matches)
                if in_radius.sum() > 2 * k * len(rows)
                else batch_matches
            )
        nearest = _top_k_per_row(k, *map(np.concatenate, zip(*matches)))
        query_order = np.argsort(nearest[0], kind="stable")
        return [field[query_order] for field in nearest]

    def _meetings(
        self, visitors: np.ndarray, leaf_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, candidate indices) in batches per leaf; query ``visitors[i]`` probes ``leaf_ids[i]``."""
        candidate_leaves = self._patches.home(self._candidates)
        for leaf in np.intersect1d(candidate_leaves, leaf_ids):
            leaf_rows = np.flatnonzero(candidate_leaves == leaf)
            for rows in _split_into_batches(
                visitors[leaf_ids == leaf], len(leaf_rows), _PAIRS_PER_BATCH
            ):
                yield rows, leaf_rows

    def _distances(
        self,
        rows: np.ndarray,
        residents: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return exact distances for index pairs into ``rows`` and ``residents``; same-fold pairs get infinity."""
        distances = self._metric.distances(
            self._query_vectors[rows], self._candidate_vectors[residents], pairs
        )
        is_same_fold = (
            self._query_folds[rows][pairs[0]]
            == self._candidate_folds[residents][pairs[1]]
        )
        return np.where(is_same_fold, np.inf, distances)
