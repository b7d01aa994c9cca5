"""Quantile binning and split finding from per-bin class weights, shared by both tree ensembles."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np

from tablewright.learning.training import TrainingSet

MAX_BINS = 256
_PROBES_PER_QUANTILE = 32


def _compute_probe_stats(
    probes: np.ndarray, features: np.ndarray, *_: np.ndarray
) -> np.ndarray:
    """For each feature and probe, return the count and maximum of values <= probe and the minimum value > probe."""
    sorted_values = np.pad(
        np.sort(features.T), ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf)
    )
    counts = np.array(
        [
            np.searchsorted(values[1:-1], feature_probes, side="right")
            for values, feature_probes in zip(sorted_values, probes)
        ]
    )
    return np.array(
        [
            counts,
            np.take_along_axis(sorted_values, counts, 1),
            np.take_along_axis(sorted_values, counts + 1, 1),
        ]
    )


def _merge_probe_stats(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.array(
        [one[0] + other[0], np.maximum(one[1], other[1]), np.minimum(one[2], other[2])]
    )


@dataclass(frozen=True)
class Bins:
    """Ascending bin thresholds, one row per feature. A value falls in bin b or lower if it is at most threshold b."""

    thresholds: np.ndarray

    @classmethod
    def at_quantiles(cls, training: TrainingSet, n_bins: int) -> Self:
        """Compute exact, evenly spaced quantiles and place each threshold midway to the next greater value.

        Each pass counts the values at or below a set of probes and narrows the interval that brackets each quantile.
        """
        if not 2 <= n_bins <= MAX_BINS:
            raise ValueError(f"The number of bins must lie between 2 and {MAX_BINS}")
        ranks = np.arange(1, n_bins) * (training.n_rows - 1) // n_bins
        probes = np.pad(
            np.sort(training.sample.T),
            ((0, 0), (1, 1)),
            constant_values=(-np.inf, np.inf),
        )
        while True:
            compute_stats = partial(_compute_probe_stats, probes)
            counts, below, above = training.blocks.reduce(
                compute_stats, _merge_probe_stats, 3 * probes.nbytes
            )
            probe_indices = np.array(
                [
                    np.searchsorted(feature_counts, ranks, side="right")
                    for feature_counts in counts
                ]
            )
            low = np.take_along_axis(above, probe_indices - 1, 1)
            high = np.take_along_axis(below, probe_indices, 1)
            next_value = np.take_along_axis(above, probe_indices, 1)
            if np.array_equal(low, high):
                midpoint = high / 2 + next_value / 2
                return cls(np.where(midpoint < next_value, midpoint, high))
            probes = np.sort(
                np.hstack(
                    [
                        np.nextafter(low, -np.inf),
                        *np.linspace(low, high, _PROBES_PER_QUANTILE),
                    ]
                )
            )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value as ``uint8``."""
        return np.column_stack(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(self.thresholds, features.T)
            ]
        )


class Splits(NamedTuple):
    """Best split per node: the feature index, the last bin on the low side, and each side's class 0 and 1 weights."""

    feature: np.ndarray
    last_low_bin: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_best_splits(weights: np.ndarray) -> Splits:
    """Find the split that minimises Gini impurity, given weights indexed by (class, node, feature, bin).

    A side is empty only if the node cannot be split. Ties resolve to the first split.
    """
    cumulative_weights = np.cumsum(weights, axis=-1)
    low = cumulative_weights[..., :-1]
    high = cumulative_weights[..., -1:] - low
    with np.errstate(invalid="ignore"):
        impurity = low[0] * low[1] / (low[0] + low[1]) + high[0] * high[1] / (
            high[0] + high[1]
        )
    impurity = np.where(np.isnan(impurity), np.inf, impurity).reshape(len(impurity), -1)
    # The tolerance makes the result independent of floating-point summation order.
    best_index = np.argmax(
        impurity <= impurity.min(axis=1, keepdims=True) * (1 + 1e-12), axis=1
    )
    feature, last_low_bin = np.divmod(best_index, low.shape[-1])
    selector = np.s_[:, np.arange(len(best_index)), feature, last_low_bin]
    return Splits(feature, last_low_bin, low[selector].T, high[selector].T)
