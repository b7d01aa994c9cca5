"""Support vector regression with an RBF kernel, tuned by cross-validation."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, product

import numpy as np
from pyspark.sql import Column

from tablewright.learning.blocks import map_vectors
from tablewright.learning.bundles import bundled, tiled
from tablewright.learning.kernels import (
    KERNEL_TOLERANCE,
    KernelFeatures,
    RadialKernel,
    fit_kernel_features,
)
from tablewright.learning.losses import EpsilonInsensitiveLoss
from tablewright.learning.newton import Penalty, FitProblem, hessian_bytes, minimise
from tablewright.learning.training import TrainingSet
from tablewright.session import run_concurrently

COST_GRID = (0.1, 1.0, 10.0, 100.0)
GAMMA_GRID = (0.01, 0.1, 1.0, 10.0)
# Cost values are batched into the same data passes as long as a task's result stays within this size.
HESSIAN_BYTES_PER_TASK = 20 * 2**20


@dataclass(frozen=True)
class TunedSvr:
    """Grid search result: the CV error of each (cost, gamma), the best pair, and its model refitted on all folds."""

    cv_errors: Mapping[tuple[float, float], float]
    cost: float
    gamma: float
    kernel_features: Mapping[float, KernelFeatures]
    weights: np.ndarray

    def prediction(self, features: Column) -> Column:
        """Return the prediction for a feature array column, which must be scaled like the training data."""
        mapping = self.kernel_features[self.gamma]
        weights = self.weights
        return map_vectors(
            lambda rows: mapping.weighted_sums(rows, weights[1:]) + weights[0],
            features,
            "double",
        )


@dataclass(frozen=True)
class _CvResult:
    cv_error: float
    mean_weights: np.ndarray


@dataclass(frozen=True)
class _KernelCvResults:
    rows: TrainingSet
    mapping: KernelFeatures
    by_cost: Mapping[float, _CvResult]


def _compute_label_mean_and_std(training: TrainingSet) -> tuple[float, float]:
    sums = training.blocks.sum(
        lambda _features, labels, *_: np.array([labels.sum(), labels @ labels]), (2,)
    )
    mean, mean_square = sums / training.n_rows
    return mean, np.sqrt(max(mean_square - mean**2, 0.0))


def _compute_cv_errors(
    training: TrainingSet, mapping: KernelFeatures, weights: np.ndarray
) -> list[float]:
    """Return each cost's MSE, averaged over folds. ``weights`` is indexed by (cost, held-out fold, weight)."""
    n_costs, n_folds, n_weights = weights.shape

    def sum_squared_errors(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray, *_: np.ndarray
    ) -> np.ndarray:
        sums = mapping.weighted_sums(
            features, weights.reshape(-1, n_weights)[:, 1:].T
        ).reshape(-1, n_costs, n_folds)
        errors = sums[np.arange(len(folds)), :, folds].T + weights[:, folds, 0] - labels
        return np.array(
            [np.bincount(folds, values, n_folds) for values in (*errors**2, None)]
        )

    *sse_by_cost, fold_sizes = training.blocks.sum(
        sum_squared_errors, (n_costs + 1, n_folds)
    )
    return [
        float(np.mean(sse[fold_sizes > 0] / fold_sizes[fold_sizes > 0]))
        for sse in sse_by_cost
    ]


def _cross_validate(
    training: TrainingSet,
    mapping: KernelFeatures,
    costs: Sequence[float],
    loss: EpsilonInsensitiveLoss,
    mean: float,
) -> dict[float, _CvResult]:
    """Fit one model per cost and fold in shared data passes, and score each on its held-out fold.

    The intercept is initialised to the label ``mean``.
    """
    initial_weights = np.append(mean, np.zeros(mapping.size))
    folds = range(training.n_folds)
    groups = list(
        batched(
            costs,
            max(
                1,
                HESSIAN_BYTES_PER_TASK
                // (len(folds) * hessian_bytes(training, mapping)),
            ),
        )
    )
    # Every task returns Hessians, so use fewer tasks per group when several groups run concurrently.
    coalesced = replace(training, blocks=training.blocks.merged(len(groups)))

    def fit_group(group: Sequence[float]) -> list[np.ndarray]:
        problems = [
            FitProblem(cost, fold, initial_weights)
            for cost, fold in product(group, folds)
        ]
        return [
            fit.weights
            for fit in minimise(coalesced, loss, Penalty.L2, problems, mapping)
        ]

    fitted = run_concurrently(
        training.spark, {i: partial(fit_group, group) for i, group in enumerate(groups)}
    )
    weights = np.concatenate(list(fitted.values())).reshape(len(costs), len(folds), -1)
    return dict(
        zip(
            costs,
            map(
                _CvResult,
                _compute_cv_errors(training, mapping, weights),
                weights.mean(axis=1),
            ),
        )
    )


def tune_svr(
    training: TrainingSet,
    costs: Sequence[float] = COST_GRID,
    gammas: Sequence[float] = GAMMA_GRID,
    epsilon: float = 0.1,
    kernel_tolerance: float = KERNEL_TOLERANCE,
) -> TunedSvr:
    """Grid-search cost and gamma by mean squared error on the held-out folds; ties go to the smaller values.

    Narrower kernels need more landmarks to meet ``kernel_tolerance``, and each pass is quadratic in the landmark count.
    """
    if training.n_folds < 2:
        raise ValueError("Tuning needs a split with at least two folds")
    label_mean, label_std = _compute_label_mean_and_std(training)
    loss = EpsilonInsensitiveLoss(
        epsilon, first_width=max(label_std, epsilon) / 3 or 1.0
    )

    with tiled(training) as tiles, ExitStack() as caches:

        def evaluate_gamma(gamma: float) -> _KernelCvResults:
            mapping = fit_kernel_features(tiles, RadialKernel(gamma), kernel_tolerance)
            rows = caches.enter_context(bundled(tiles, mapping))
            return _KernelCvResults(
                rows, mapping, _cross_validate(rows, mapping, costs, loss, label_mean)
            )

        results = run_concurrently(
            training.spark, {gamma: partial(evaluate_gamma, gamma) for gamma in gammas}
        )
        param_grid = sorted(product(costs, gammas))
        cv_errors = {
            (cost, gamma): results[gamma].by_cost[cost].cv_error
            for cost, gamma in param_grid
        }
        cost, gamma = min(cv_errors, key=cv_errors.get)
        best = results[gamma]
        refit = FitProblem(cost, start=best.by_cost[cost].mean_weights)
        [fit] = minimise(best.rows, loss, Penalty.L2, [refit], best.mapping)
    mappings = {
        kernel_gamma: result.mapping for kernel_gamma, result in results.items()
    }
    return TunedSvr(cv_errors, cost, gamma, mappings, fit.weights)
