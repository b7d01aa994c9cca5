"""Linear regression with lasso and ridge regularisation, penalty tuning and feature selection.

Everything is computed from ``SplitMoments``, so a thousand gradient steps or a full cross-validated
grid search needs the same single pass over the data as one fit.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from statistics import fmean
from typing import Self

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from tablewright.learning.moments import Moments, SplitMoments
from tablewright.learning.quadratics import has_full_rank, solve_l1, solve_minimum_norm
from tablewright.operators.scaling import Scaler
from tablewright.sources.outputs import load_parameters, save_parameters

PENALTY_GRID = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
# Model errors within this relative tolerance are treated as a tie.
_ERROR_TOLERANCE = 1e-12


class SingularSystemError(ValueError):
    """The features are constant or linearly dependent, so least squares has no unique solution."""


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a weighted sum of scaled features."""

    intercept: float
    weights: Mapping[str, float]
    scaler: Scaler

    def prediction(self) -> Column:
        """Return the prediction as an expression over the unscaled features; also works on streaming DataFrames."""
        return sum(
            (
                weight * self.scaler.scaled(name)
                for name, weight in self.weights.items()
            ),
            lit(self.intercept),
        )

    def terms(self) -> list[tuple[str, float]]:
        """Return the intercept and the weights as (name, value) pairs."""
        return [("intercept", self.intercept), *self.weights.items()]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model together with its scaler."""
        save_parameters(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        parameters = load_parameters(spark, path)
        return cls(
            parameters["intercept"],
            parameters["weights"],
            Scaler(**parameters["scaler"]),
        )


def _build_model(
    moments: SplitMoments, weights: np.ndarray, intercept: float | None = None
) -> LinearModel:
    intercept = (
        moments.train.best_intercept(weights) if intercept is None else intercept
    )
    return LinearModel(
        intercept, dict(zip(moments.features, weights.tolist())), moments.scaler
    )


def fit_least_squares(moments: SplitMoments) -> LinearModel:
    """Fit ordinary least squares, returning the minimum-norm solution if there is no unique one."""
    return _build_model(
        moments,
        solve_minimum_norm(moments.train.among_features, moments.train.with_label),
    )


def closed_form(moments: SplitMoments) -> LinearModel:
    """Solve the normal equations, raising ``SingularSystemError`` if they have no unique solution."""
    if not has_full_rank(moments.train.among_features):
        raise SingularSystemError(
            f"{list(moments.features)} are constant or dependent on the training rows"
        )
    return fit_least_squares(moments)


def gradient_descent(
    moments: SplitMoments, learning_rate: float = 0.01, n_steps: int = 1_000
) -> LinearModel:
    """Run full-batch gradient descent from zero on half the mean squared error and return the last iterate."""
    train = moments.train
    weights = np.zeros(len(moments.features))
    intercept = 0.0
    # The standardised features have zero mean, which decouples the intercept from the weights.
    for _ in range(n_steps):
        weights -= learning_rate * (train.among_features @ weights - train.with_label)
        intercept -= learning_rate * (intercept - float(train.mean[-1]))
    return _build_model(moments, weights, intercept)


def lasso_weights(rows: Moments, alpha: float) -> np.ndarray:
    """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the weights."""
    return solve_l1(rows.among_features, rows.with_label, alpha)


def ridge_weights(rows: Moments, alpha: float) -> np.ndarray:
    """Minimise the sum of squared errors plus ``alpha`` times the squared L2 norm of the weights."""
    penalty = alpha * np.eye(len(rows.with_label))
    return np.linalg.solve(
        rows.n_rows * rows.among_features + penalty, rows.n_rows * rows.with_label
    )


@dataclass(frozen=True)
class TunedModel:
    """The cross-validated error of each penalty, the best penalty, and its model refitted on all folds."""

    cv_errors: Mapping[float, float | None]
    alpha: float
    model: LinearModel


def tune_penalty(
    moments: SplitMoments,
    fit_fn: Callable[[Moments, float], np.ndarray],
    alphas: Sequence[float] = PENALTY_GRID,
) -> TunedModel:
    """Select the penalty with the lowest mean error on the held-out folds, breaking ties by the smallest alpha."""
    cv_splits = [
        (moments.without_fold(index), fold) for index, fold in enumerate(moments.folds)
    ]
    cv_errors = {}
    for alpha in sorted(alphas):
        errors = []
        for train, held_out in cv_splits:
            weights = fit_fn(train, alpha)
            errors.append(
                held_out.mean_squared_error(weights, train.best_intercept(weights))
            )
        cv_errors[alpha] = fmean(errors) if errors else None
    best_alpha = min(cv_errors, key=lambda alpha: cv_errors[alpha] or 0.0)
    return TunedModel(
        cv_errors, best_alpha, _build_model(moments, fit_fn(moments.train, best_alpha))
    )


@dataclass(frozen=True)
class FeatureSelection:
    """The features in selection order with the validation R-squared after each step, and the final model."""

    validation_r2: Mapping[str, float | None]
    test_r2: float | None
    model: LinearModel


def forward_selection(moments: SplitMoments, max_features: int = 4) -> FeatureSelection:
    """Greedily add the feature that most reduces validation error until none does; ties go to the earlier feature."""
    train = moments.train
    selected: list[int] = []
    validation_r2: dict[str, float | None] = {}
    best_weights = np.zeros(len(moments.features))
    best_error = np.inf
    while len(selected) < max_features:
        best_candidate = None
        for candidate in sorted(set(range(len(moments.features))) - set(selected)):
            subset = [*selected, candidate]
            weights = np.zeros(len(moments.features))
            weights[subset] = solve_minimum_norm(
                train.among_features[np.ix_(subset, subset)], train.with_label[subset]
            )
            error = moments.validation.mean_squared_error(
                weights, train.best_intercept(weights)
            )
            if (
                error
                < best_error * (1 - _ERROR_TOLERANCE)
                - _ERROR_TOLERANCE * moments.validation.covariance[-1, -1]
            ):
                best_candidate = candidate
                best_weights = weights
                best_error = error
        if best_candidate is None:
            break
        selected.append(best_candidate)
        intercept = train.best_intercept(best_weights)
        validation_r2[moments.features[best_candidate]] = moments.validation.r_squared(
            best_weights, intercept
        )
    model = _build_model(moments, best_weights)
    return FeatureSelection(
        validation_r2, moments.test.r_squared(best_weights, model.intercept), model
    )
