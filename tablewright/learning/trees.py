"""Decision trees over binned features, stored as a flat node array and grown level by level."""

import math
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from tablewright.learning.binning import find_best_splits

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("seed", "u8"),  # determines the feature subset that the node may split on
        ("weight", "f8"),
        ("share", "f8"),  # weighted fraction of class 1, NaN until computed
        (
            "low_child",
            "i4",
        ),  # index of the left child; the right child is at the next index
        ("feature", "i4"),
        ("last_low_bin", "u1"),
        ("depth", "u1"),
        (
            "n_failed_draws",
            "u2",
        ),  # number of sampled feature subsets that were constant within the node
    ]
)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the constants of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def create_leaves(
    seeds: np.ndarray, weight: ArrayLike, positive_rate: ArrayLike, depth: ArrayLike
) -> np.ndarray:
    """Create leaf nodes with the given field values."""
    nodes = np.zeros(len(seeds), NODE_DTYPE)
    nodes["seed"], nodes["weight"], nodes["share"], nodes["depth"] = (
        seeds,
        weight,
        positive_rate,
        depth,
    )
    nodes["low_child"] = LEAF
    return nodes


def find_leaves(nodes: np.ndarray, bins: np.ndarray, root: int) -> np.ndarray:
    """Return the index of the leaf that each row of ``bins`` reaches from the node ``root``."""
    leaves = np.empty(len(bins), np.int32)
    flat_bins = bins.ravel()
    active_rows = np.arange(len(bins))
    node_ids = np.full(len(bins), root)
    while active_rows.size:
        leaves[active_rows] = node_ids
        non_leaf = np.flatnonzero(nodes["low_child"][node_ids] != LEAF)
        active_rows = active_rows.take(non_leaf)
        node_ids = node_ids.take(non_leaf)
        node_ids = _route_to_children(
            nodes, node_ids, flat_bins, active_rows * bins.shape[1]
        )
    return leaves


def _route_to_children(
    nodes: np.ndarray,
    node_ids: np.ndarray,
    flat_bins: np.ndarray,
    row_starts: np.ndarray,
) -> np.ndarray:
    """Return the child that each row is routed to from its internal node in ``node_ids``."""
    is_right = (
        flat_bins.take(row_starts + nodes["feature"][node_ids])
        > nodes["last_low_bin"][node_ids]
    )
    return nodes["low_child"][node_ids].astype(np.intp) + is_right


@dataclass(frozen=True)
class TreeGrower:
    """Node splitting logic. A split depends only on the node and its rows, not on where it is computed."""

    n_features: int
    features_per_split: int
    n_bins: int
    max_depth: int

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves that are impure, below ``max_depth`` and not known to be constant in all features."""
        is_impure_leaf = (
            (nodes["low_child"] == LEAF) & (nodes["share"] != 0) & (nodes["share"] != 1)
        )
        max_draws = math.ceil(self.n_features / self.features_per_split)
        return (
            is_impure_leaf
            & (nodes["depth"] < self.max_depth)
            & (nodes["n_failed_draws"] < max_draws)
        )

    def drawn_features(self, nodes: np.ndarray) -> np.ndarray:
        """Sample each node's features without replacement; a failed draw advances to the next ones in its permutation."""
        sort_keys = hash_uint64(
            nodes["seed"][:, None]
            ^ hash_uint64(np.arange(self.n_features, dtype=np.uint64))
        )
        offsets = (
            nodes["n_failed_draws"][:, None].astype(np.intp) * self.features_per_split
        )
        positions = (offsets + np.arange(self.features_per_split)) % self.n_features
        return np.take_along_axis(np.argsort(sort_keys, axis=1), positions, 1)

    def class_weights(
        self,
        feature_ids: np.ndarray,
        rows: np.ndarray,
        row_ids: np.ndarray,
        node_ids: np.ndarray,
    ) -> np.ndarray:
        """Build weight histograms indexed by (class, node, sampled feature, bin) over a subset of ``rows``.

        Each row is laid out as its bins, label and weight. Row ``row_ids[i]`` belongs to node ``node_ids[i]``.
        """
        flat_rows = rows.ravel()
        width = rows.shape[1]
        n_cells = len(feature_ids) * self.n_bins
        row_starts = row_ids * width
        cell_offsets = (
            flat_rows.take(row_starts + (width - 2)) * np.intp(n_cells)
            + node_ids * self.n_bins
        )
        weights = flat_rows.take(row_starts + (width - 1)).astype(np.float64)
        histograms = np.empty(
            (2, len(feature_ids), self.features_per_split, self.n_bins)
        )
        for i, features in enumerate(np.ascontiguousarray(feature_ids.T)):
            cells = cell_offsets + flat_rows.take(row_starts + features.take(node_ids))
            histograms[:, :, i] = np.bincount(cells, weights, 2 * n_cells).reshape(
                2, -1, self.n_bins
            )
        return histograms

    def split(
        self,
        nodes: np.ndarray,
        parents: np.ndarray,
        feature_ids: np.ndarray,
        histograms: np.ndarray,
    ) -> np.ndarray:
        """Return ``nodes`` with two children appended for each of ``parents`` that has a valid split."""
        best = find_best_splits(histograms)
        totals = best.low + best.high
        can_split = best.low.any(axis=1) & best.high.any(axis=1) & totals.all(axis=1)
        child_totals = np.stack(
            [best.low[can_split], best.high[can_split]], axis=1
        ).reshape(-1, 2)
        split_ids = parents[can_split]
        seeds = hash_uint64(
            nodes["seed"][split_ids, None] + np.array([1, 2], np.uint64)
        ).ravel()
        weights = child_totals.sum(axis=1)
        children = create_leaves(
            seeds,
            weights,
            child_totals[:, 1] / weights,
            np.repeat(nodes["depth"][split_ids] + 1, 2),
        )

        updated = np.concatenate([nodes, children])
        with np.errstate(invalid="ignore"):
            updated["share"][parents] = totals[:, 1] / totals.sum(axis=1)
        updated["n_failed_draws"][parents[~can_split]] += 1
        updated["low_child"][split_ids] = len(nodes) + 2 * np.arange(len(split_ids))
        updated["feature"][split_ids] = feature_ids[can_split, best.feature[can_split]]
        updated["last_low_bin"][split_ids] = best.last_low_bin[can_split]
        return updated

    def grow(self, root: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Grow the full subtree of a splittable node, given all of its rows."""
        nodes, frontier = root, np.zeros(1, np.intp)
        row_ids = np.arange(len(rows))
        frontier_idx = np.zeros(len(rows), np.intp)
        while frontier.size:
            prev_size = len(nodes)
            feature_ids = self.drawn_features(nodes[frontier])
            nodes = self.split(
                nodes,
                frontier,
                feature_ids,
                self.class_weights(feature_ids, rows, row_ids, frontier_idx),
            )
            frontier_nodes = nodes[frontier]
            node_ids = frontier.take(frontier_idx)
            children = _route_to_children(
                frontier_nodes, frontier_idx, rows.ravel(), row_ids * rows.shape[1]
            )
            node_ids = np.where(
                frontier_nodes["low_child"].take(frontier_idx) == LEAF,
                node_ids,
                children,
            )
            frontier = np.append(frontier, np.arange(prev_size, len(nodes)))
            frontier = frontier[self.may_split(nodes[frontier])]
            node_to_frontier = np.full(len(nodes), LEAF)
            node_to_frontier[frontier] = np.arange(len(frontier))
            frontier_idx = node_to_frontier.take(node_ids)
            active = np.flatnonzero(frontier_idx != LEAF)
            row_ids = row_ids.take(active)
            frontier_idx = frontier_idx.take(active)
        return nodes
