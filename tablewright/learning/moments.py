"""Means and covariances of the features and label: the sufficient statistics for least-squares linear models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tablewright.functions.columns import quoted, require_columns
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.scaling import Scaler
from tablewright.operators.splits import FOLD, SPLIT, TEST, TRAIN, VALIDATION, Split


@dataclass(frozen=True)
class Moments:
    """Count, means, population covariances, minima and maxima of a set of rows. The label is the last variable."""

    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def pooled(cls, groups: Sequence[Self], n_vars: int) -> Self:
        """Merge the moments of disjoint groups. Constant variables keep their exact value and zero variance."""
        if not groups:
            return cls(
                0,
                np.zeros(n_vars),
                np.zeros((n_vars, n_vars)),
                np.zeros(n_vars),
                np.zeros(n_vars),
            )
        counts = [group.n_rows for group in groups]
        mean = np.average([group.mean for group in groups], axis=0, weights=counts)
        second_moments = [
            group.covariance + np.outer(group.mean - mean, group.mean - mean)
            for group in groups
        ]
        covariance = np.average(second_moments, axis=0, weights=counts)
        low = np.min([group.low for group in groups], axis=0)
        high = np.max([group.high for group in groups], axis=0)
        varies = low < high
        return cls(
            sum(counts),
            np.where(varies, mean, low),
            covariance * np.outer(varies, varies),
            low,
            high,
        )

    def rescaled(self, offset: np.ndarray, scale: np.ndarray) -> "Moments":
        """Return the moments of (variable - offset) / scale."""
        mean, low, high = (
            (values - offset) / scale for values in (self.mean, self.low, self.high)
        )
        return Moments(
            self.n_rows, mean, self.covariance / np.outer(scale, scale), low, high
        )

    @property
    def among_features(self) -> np.ndarray:
        """The covariance matrix of the features."""
        return self.covariance[:-1, :-1]

    @property
    def with_label(self) -> np.ndarray:
        """The covariance of each feature with the label."""
        return self.covariance[:-1, -1]

    def best_intercept(self, weights: np.ndarray) -> float:
        """Return the intercept that makes the mean residual zero."""
        return float(self.mean[-1] - self.mean[:-1] @ weights)

    def mean_squared_error(self, weights: np.ndarray, intercept: float) -> float:
        """Return a linear model's MSE on these rows: the residual variance plus the squared mean residual."""
        coefs = np.append(weights, -1.0)
        return (
            max(float(coefs @ self.covariance @ coefs), 0.0)
            + (intercept - self.best_intercept(weights)) ** 2
        )

    def r_squared(self, weights: np.ndarray, intercept: float) -> float | None:
        """Return the fraction of label variance explained by a linear model, or None if the label is constant."""
        variance = float(self.covariance[-1, -1])
        return (
            1 - self.mean_squared_error(weights, intercept) / variance
            if variance
            else None
        )


def _aggregate_moments(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> dict[tuple, Moments]:
    """Aggregate the moments per split or fold in one pass, dropping rows with missing values."""
    require_columns(df, value_cols)
    upper = np.triu_indices(len(value_cols))
    values = [f"double({quoted(name)})" for name in value_cols]
    column_aggs = [
        [fmt.format(value) for value in values]
        for fmt in ("sum({}) / count(*)", "min({})", "max({})")
    ]
    pair_aggs = [
        f"covar_pop({values[a]}, {values[b]})" if a < b else f"var_pop({values[a]})"
        for a, b in zip(*upper)
    ]
    arrays = [
        expr(f"array({', '.join(aggregates)})")
        for aggregates in (*column_aggs, pair_aggs)
    ]
    stats_df = (
        drop_incomplete(df, value_cols).groupBy(*group_cols).agg(count("*"), *arrays)
    )
    moments = {}
    for *key, n_rows, mean, low, high, upper_values in stats_df.collect():
        covariance = np.zeros((len(value_cols), len(value_cols)))
        covariance[upper] = covariance.T[upper] = upper_values
        moments[tuple(key)] = Moments(
            n_rows, np.array(mean), covariance, np.array(low), np.array(high)
        )
    return dict(sorted(moments.items()))


@dataclass(frozen=True)
class SplitMoments:
    """The moments of every split and non-empty fold, with the features standardised on the training rows."""

    features: Sequence[str]
    scaler: Scaler
    train: Moments
    validation: Moments
    test: Moments
    folds: Sequence[Moments]

    @classmethod
    def of(cls, split: Split, features: Sequence[str], label: str) -> Self:
        """Compute the moments of every split and fold, and fit the scaler, in a single pass."""
        groups = _aggregate_moments(
            split.rows, [SPLIT, FOLD] if split.n_folds else [SPLIT], [*features, label]
        )
        by_split = {
            name: [group for key, group in groups.items() if key[0] == name]
            for name in (TRAIN, VALIDATION, TEST)
        }
        splits = [
            Moments.pooled(split_groups, len(features) + 1)
            for split_groups in by_split.values()
        ]
        stddev = np.sqrt(np.diag(splits[0].among_features))
        offset = np.append(splits[0].mean[:-1], 0.0)
        scale = np.append(np.where(stddev > 0, stddev, 1.0), 1.0)
        return cls(
            features,
            Scaler(
                dict(zip(features, offset.tolist())),
                dict(zip(features, scale.tolist())),
            ),
            *(moments.rescaled(offset, scale) for moments in splits),
            [
                Moments.pooled([fold], len(offset)).rescaled(offset, scale)
                for fold in by_split[TRAIN]
            ],
        )

    def without_fold(self, index: int) -> Moments:
        """Return the moments of the training rows, excluding ``folds[index]``."""
        return Moments.pooled(
            [*self.folds[:index], *self.folds[index + 1 :]], len(self.features) + 1
        )
