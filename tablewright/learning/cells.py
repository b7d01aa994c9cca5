"""Partition a vector space into k-d tree cells of roughly equal point count, used as join keys in neighbour joins."""

from dataclasses import dataclass
from typing import Self

import numpy as np

SAMPLES_PER_CELL = 32
_VISITS_PER_BATCH = 2**18


def _find_median_split(points: np.ndarray) -> tuple[int, float]:
    """For distinct points, return the axis of greatest spread and the midpoint of the gap closest to the median."""
    axis = int(np.argmax(np.abs(points - np.median(points, axis=0)).sum(axis=0)))
    values = np.sort(points[:, axis])
    gap_indices = np.flatnonzero(np.diff(values))
    split_index = gap_indices[np.argmin(np.abs(gap_indices + 1 - len(values) / 2))]
    return axis, values[split_index] / 2 + values[split_index + 1] / 2


@dataclass(frozen=True)
class KDTree:
    """A complete k-d tree stored in heap order. Its leaves, numbered from 0, are the cells.

    Node i routes a point to child 2i + 2 if its coordinate on ``axes[i]`` exceeds ``cuts[i]``, and otherwise to
    child 2i + 1. ``extents[i]`` is the interval that the node's bounding box covers on that axis.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    extents: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Self:
        """Build a tree of the given ``depth`` by recursive median splits of the distinct points in ``sample``."""
        n_nodes = 2**depth - 1
        unbounded = [-np.inf, np.inf]
        axes = np.zeros(n_nodes, np.int32)
        cuts = np.full(n_nodes, np.inf)
        extents = np.tile(unbounded, (n_nodes, 1))
        stack = [
            (0, np.unique(sample, axis=0), np.tile(unbounded, (sample.shape[1], 1)))
        ]
        while stack:
            node, points, box = stack.pop()
            if node >= n_nodes or len(points) < 2:
                continue
            axis, cuts[node] = _find_median_split(points)
            axes[node], extents[node] = axis, box[axis]
            is_high = points[:, axis] > cuts[node]
            for side, mask in enumerate((~is_high, is_high)):
                child_box = box.copy()
                child_box[axis, 1 - side] = cuts[node]
                stack.append((2 * node + 1 + side, points[mask], child_box))
        return cls(depth, axes, cuts, extents)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.cuts)

    def within(
        self, points: np.ndarray, max_separations: np.ndarray, power: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs, sorted by row, for every cell within a point's maximum separation."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int32)
        separations = np.zeros(len(points))
        for _ in range(self.depth):
            values, cuts, (low, high) = (
                points[rows, self.axes[nodes]],
                self.cuts[nodes],
                self.extents[nodes].T,
            )
            is_high = values > cuts
            # Crossing the split changes only this axis's contribution to the separation.
            gap_to_box = np.abs(values - np.clip(values, low, high))
            gap_to_cut = np.abs(values - cuts)
            far_separations = separations + (gap_to_cut**power - gap_to_box**power)
            crosses_split = (far_separations <= max_separations[rows]) & np.isfinite(
                cuts
            )
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate(
                [2 * nodes + 1 + is_high, (2 * nodes + 2 - is_high)[crosses_split]]
            )
            separations = np.concatenate([separations, far_separations[crosses_split]])
        order = np.argsort(rows, kind="stable")
        return rows[order], nodes[order] - len(self.cuts)

    def corners(self, points: np.ndarray) -> np.ndarray:
        """Return each cell's bounding box as (min, -max), so that results can be merged by element-wise minimum."""
        cells = self.home(points)
        order = np.argsort(cells)
        occupied_cells, starts = np.unique(cells[order], return_index=True)
        corners = np.full((2**self.depth, 2, points.shape[1]), np.inf)
        corners[occupied_cells] = np.minimum.reduceat(
            np.stack([points[order], -points[order]], axis=1), starts
        )
        return corners

    def occupied_within(
        self,
        points: np.ndarray,
        max_separations: np.ndarray,
        power: int,
        corners: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Like ``within``, but use the bounding box of each cell's points, which is tighter than its split planes."""
        matches = []
        for batch in np.array_split(
            np.arange(len(points)), (len(points) << self.depth) // _VISITS_PER_BATCH + 1
        ):
            positions, cells = self.within(points[batch], max_separations[batch], power)
            rows = batch[positions]
            gaps = np.maximum(
                corners[cells, 0] - points[rows], corners[cells, 1] + points[rows]
            ).clip(min=0)
            in_range = (gaps**power).sum(axis=1) <= max_separations[rows]
            matches.append((rows[in_range], cells[in_range]))
        return tuple(map(np.concatenate, zip(*matches)))
