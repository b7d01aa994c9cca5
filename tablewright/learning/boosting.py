"""AdaBoost with decision stumps (Freund and Schapire, 1997).

Each stump takes one pass that sums row weights per feature, bin and class. Row weights are recomputed from
the previous stumps during that pass, so the cached bins never change and the lineage does not grow.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablewright.functions.columns import quoted
from tablewright.functions.numbers import sigmoid
from tablewright.learning.binning import MAX_BINS, Bins, find_best_splits
from tablewright.learning.training import TrainingSet

_CHANCE_ERROR = 0.5 - 1e-12


class Stump(NamedTuple):
    """Predicts ``class_low`` if the feature (a zero-based index) is at most the threshold, else ``class_high``."""

    feature: int
    threshold: float
    class_low: int
    class_high: int
    weighted_error: float
    vote: float


@dataclass(frozen=True)
class BoostedStumps:
    """An ensemble of decision stumps that predicts by weighted majority vote."""

    stumps: Sequence[Stump]

    def score(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add ``margin`` (net vote for class 1 divided by total vote weight), ``predicted`` and ``probability``."""
        vote_exprs = [
            f"IF({quoted(features)}[{stump.feature}] <= {stump.threshold!r}D, "
            f"{stump.vote * (2 * stump.class_low - 1)!r}D, {stump.vote * (2 * stump.class_high - 1)!r}D)"
            for stump in self.stumps
        ]
        raw_margin = expr(
            f"aggregate(array({', '.join(['0D', *vote_exprs])}), 0D, (total, vote) -> total + vote)"
        )
        margin = col("margin")
        scores = {
            "predicted": (margin > 0).cast("int"),
            "probability": sigmoid(2 * margin),
        }
        return df.withColumn(
            "margin", raw_margin / (sum(stump.vote for stump in self.stumps) or 1.0)
        ).withColumns(scores)


def _sum_class_weights(
    leads: np.ndarray, log_scale: float, cells: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Sum the row weights by (feature, class, bin). ``leads`` holds the net vote for class 1 by (feature, bin)."""
    n_features, n_bins = leads.shape
    votes_by_cell = np.tile(leads, 2)
    raw_margin = np.zeros(len(signs))
    for feature in np.flatnonzero(leads.any(axis=1)):
        raw_margin += votes_by_cell[feature].take(cells[feature])
    weights = np.exp(-signs * raw_margin / 2 - log_scale)
    return np.array(
        [np.bincount(feature_cells, weights, 2 * n_bins) for feature_cells in cells]
    ).reshape(n_features, 2, n_bins)


def fit_adaboost(
    training: TrainingSet, n_stumps: int = 100, n_bins: int = MAX_BINS
) -> BoostedStumps:
    """Fit up to ``n_stumps`` stumps, stopping early if one has zero error or is no better than chance."""
    bins = Bins.at_quantiles(training, n_bins)

    def to_cells(
        features: np.ndarray, labels: np.ndarray, *_: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each value as a flat (class, bin) index, one row per feature, and each label as +1 or -1."""
        cells = bins(features).T + n_bins * (labels == 1)
        return np.ascontiguousarray(cells, np.uint16), np.where(
            labels == 1, 1, -1
        ).astype(np.int8)

    stumps: list[Stump] = []
    net_votes = np.zeros((training.n_features, n_bins))
    log_scale = 0.0
    with training.blocks.map(to_cells).cached() as blocks:
        while len(stumps) < n_stumps:
            weights = blocks.sum(
                partial(_sum_class_weights, net_votes, log_scale),
                (training.n_features, 2, n_bins),
            )
            [feature], [last_low_bin], [low], [high] = find_best_splits(
                weights.transpose(1, 0, 2)[:, None]
            )
            error = float((low.min() + high.min()) / (low.sum() + high.sum()))
            if error >= _CHANCE_ERROR:
                break
            vote = math.log((1 - error) / error) if error else 1.0
            threshold = float(bins.thresholds[feature, last_low_bin])
            stump = Stump(
                int(feature),
                threshold,
                int(low.argmax()),
                int(high.argmax()),
                error,
                vote,
            )
            stumps.append(stump)
            if not error:
                break
            class_by_bin = np.where(
                np.arange(n_bins) <= last_low_bin, stump.class_low, stump.class_high
            )
            net_votes[feature] += np.where(class_by_bin == 1, vote, -vote)
            # Each stump shrinks the total weight by this known factor; normalising by it keeps the weights near 1.
            log_scale += math.log(2 * math.sqrt(error * (1 - error)))
    return BoostedStumps(stumps)
