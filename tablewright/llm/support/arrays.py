"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists of numbers; list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def with_sizes(cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> Self:
        """Split ``values`` into consecutive lists of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_buffers(cls, buffers: Sequence[bytes], dtype: type) -> Self:
        """Build a ragged array with one list per buffer."""
        itemsize = np.dtype(dtype).itemsize
        return cls.with_sizes(
            np.frombuffer(b"".join(buffers), dtype),
            [len(buffer) // itemsize for buffer in buffers],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        return self.values[self.offsets[place] : self.offsets[place + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return self.offsets[1:] - self.offsets[:-1]

    def to_buffers(self) -> list[bytes]:
        """Return the raw bytes of each list."""
        return [
            self.values[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        ]

    def owners(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def places(self) -> np.ndarray:
        """Return the position of each value within its list."""
        return positions_in_runs(self.sizes)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving list membership."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or zero for an empty list."""
        totals = np.zeros(len(self), self.values.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return totals

    def as_sets(self) -> Self:
        """Sort and deduplicate each list."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = mark_run_starts(values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return type(self)(values, self.offsets).where(is_first)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based positions within each run: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in the ascending array ``sorted_values``, and their positions in it."""
    positions = np.searchsorted(sorted_values, queries)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == queries[in_bounds]]
    return matched, positions[matched]


@dataclass(frozen=True)
class Grouping:
    """Rows grouped by key, with groups sorted in key order."""

    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def by(cls, keys: Columns) -> Self:
        """Group by integer columns. Composite keys must consist of small values, such as word IDs."""
        composite_key, *remaining_keys = keys
        for key in remaining_keys:
            base = int(key.max(initial=0)) + 1
            if (int(composite_key.max(initial=0)) + 1) * base >= 2**63:
                composite_key = cls.by([composite_key]).group_numbers()
            composite_key = composite_key * base + key
        order = np.argsort(composite_key)
        return cls(order, np.flatnonzero(mark_run_starts(composite_key[order])))

    @property
    def sizes(self) -> np.ndarray:
        """The number of rows in each group."""
        return np.diff(self.starts, append=len(self.order))

    def one_of_each(self, columns: Columns) -> list[np.ndarray]:
        """Return one representative row per group."""
        rows = self.order[self.starts]
        return [values[rows] for values in columns]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate the values of each group with ``operation``."""
        return operation.reduceat(values[self.order], self.starts)

    def group_numbers(self) -> np.ndarray:
        """Return the group index of each row."""
        group_ids = np.empty(len(self.order), np.int64)
        group_ids[self.order] = np.repeat(np.arange(len(self.starts)), self.sizes)
        return group_ids
