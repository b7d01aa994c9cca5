"""Fit many penalised linear models together with Newton's method, using one pass over the data per iteration.

On unscaled, nearly collinear features a first-order solver needs hundreds of passes, whereas Newton's
method needs about ten. All folds and cost values of a cross-validation share those passes.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Self

import numpy as np

from tablewright.errors import ConvergenceError
from tablewright.learning.blocks import ROWS_PER_CHUNK, Block, iter_chunk_slices
from tablewright.learning.bundles import BundledSet
from tablewright.learning.kernels import KernelFeatures, rounded
from tablewright.learning.losses import Loss, LossTerms, Path
from tablewright.learning.quadratics import solve_equilibrated, solve_l1
from tablewright.learning.training import NO_FOLD, TrainingSet
from tablewright.learning.trees import hash_uint64

MAX_PASSES = 300
_SMOOTHING_SHRINK_FACTOR = 3.0
_SUFFICIENT_DECREASE = 1e-4
# Floor on the objective in the relative tolerance, for objectives that tend to zero (e.g. single-class data).
_MIN_OBJECTIVE = 1e-3
# A conservative step underestimates the remaining decrease, so it may use only this fraction of the tolerance.
_FINAL_STEP_FRACTION = 0.1
# Use larger chunks for a large Hessian; otherwise accumulating it would cost as much as computing it.
_ROWS_PER_WEIGHT = 4
_BUNDLES_PER_BATCH = ROWS_PER_CHUNK
_MODELS_PER_CHUNK = 5


class Penalty(Enum):
    """The regularisation term added to the cost-weighted sum of losses."""

    NONE = "nothing"
    L2 = "half the sum of squared weights, the intercept being free"
    L1 = "the sum of absolute weights, the intercept included"

    def at(self, weights: np.ndarray) -> float:
        """Evaluate the penalty at ``weights``, whose first element is the intercept."""
        if self is Penalty.L1:
            return float(np.abs(weights).sum())
        return float(weights[1:] @ weights[1:]) / 2 if self is Penalty.L2 else 0.0

    def newton_step(
        self, weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Return the step that minimises the penalty plus the quadratic approximation of the loss."""
        if self is Penalty.L1:
            return solve_l1(hessian, hessian @ weights - gradient, 1.0) - weights
        l2_mask = (np.arange(len(weights)) > 0) * float(self is Penalty.L2)
        return -solve_equilibrated(
            hessian + np.diag(l2_mask), gradient + l2_mask * weights
        )


@dataclass(frozen=True)
class FitProblem:
    """One model to fit, defined by its loss multiplier, held-out fold and initial weights."""

    cost: float = 1.0
    held_out_fold: int = NO_FOLD
    start: np.ndarray | None = None


@dataclass(frozen=True)
class FitResult:
    """The fitted weights (intercept first) and the unsmoothed objective at those weights."""

    weights: np.ndarray
    objective: float


class _SearchState:
    """Optimiser state for one model: its accepted iterates and the step to try in the next pass.

    ``to_beat`` is the smoothed objective at the last iterate; ``promised`` is the step's predicted first-order decrease.
    """

    def __init__(
        self, problem: FitProblem, n_weights: int, loss: Loss, penalty: Penalty
    ):
        self.problem = problem
        self.penalty = penalty
        self.tolerance = loss.tolerance
        self.width = loss.first_width
        self.best = FitResult(
            np.zeros(n_weights) if problem.start is None else problem.start, np.inf
        )
        # An iterate with infinite smoothing width has zero slope, so these placeholders act as an empty history.
        self.past = deque([(self.best.weights, np.inf)] * loss.memory, loss.memory)
        self.step = np.zeros(n_weights)
        self.to_beat, self.promised = np.inf, 0.0
        self.is_done = False

    @property
    def trial(self) -> np.ndarray:
        return self.best.weights + self.step

    @property
    def path(self) -> list[tuple[np.ndarray, float]]:
        return [*self.past, (self.trial, self.width)]

    def advance(
        self,
        loss: float,
        smoothing_error: float,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        """Accept or reject the trial point given the cost-weighted sums of its ``LossTerms``, and set the next step."""
        weights = self.trial
        objective = loss + self.penalty.at(weights)
        objective_change = objective + smoothing_error - self.to_beat
        if not objective_change <= -_SUFFICIENT_DECREASE * self.promised:
            # The Armijo condition failed: backtrack to the minimum of the quadratic interpolant along the step.
            step_scale = np.clip(
                np.nan_to_num(self.promised / (2 * (objective_change + self.promised))),
                0.1,
                0.5,
            )
            self.step, self.promised = (
                step_scale * self.step,
                step_scale * self.promised,
            )
            self.is_done = self.promised <= np.finfo(float).eps * self.to_beat
            return

        self.past.append((weights, self.width))
        self.best, self.to_beat = (
            FitResult(weights, float(objective)),
            objective + smoothing_error,
        )
        self.step = self.penalty.newton_step(weights, gradient, hessian)
        self.promised = (
            self.penalty.at(weights)
            - self.penalty.at(self.trial)
            - gradient @ self.step
        )
        abs_tolerance = self.tolerance * max(objective, _MIN_OBJECTIVE)
        self.is_done = (
            smoothing_error <= abs_tolerance
            and self.promised <= _FINAL_STEP_FRACTION * abs_tolerance
        )
        # Reduce the smoothing width once the smoothing error exceeds the decrease expected from another step.
        if self.promised / 2 <= smoothing_error and smoothing_error > abs_tolerance / 2:
            self.width /= _SMOOTHING_SHRINK_FACTOR


def _compute_hessian(inputs: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    active_rows = np.flatnonzero(curvature)
    weighted = inputs.take(active_rows, axis=0)
    weighted *= np.sqrt(curvature[active_rows])[:, None]
    return weighted.T @ weighted


class _HessianAccumulator:
    """Accumulates one Hessian per model, buffering bundles so that they are added in one large matrix product."""

    def __init__(self, mapping: KernelFeatures, n_models: int):
        self._whitening = rounded(mapping.whitening, mapping.precision)
        self._hessians = np.zeros(
            (n_models, 1 + mapping.size, 1 + mapping.size), self._whitening.dtype
        )
        self._bundles = np.empty(
            (_BUNDLES_PER_BATCH, n_models, 1 + mapping.size), self._whitening.dtype
        )
        self._n_waiting = 0

    def add(
        self,
        row_weights: np.ndarray,
        kernel: np.ndarray,
        landmark_idx: np.ndarray | slice,
        size: int,
    ) -> None:
        """Buffer per-model weighted sums of a tile's ``kernel`` rows, in bundles of ``size``, with an intercept column."""
        if n_padding := -len(kernel) % size:
            row_weights = np.pad(row_weights, ((0, 0), (0, n_padding)))
            kernel = np.pad(kernel, ((0, n_padding), (0, 0)))
        n_bundles = len(kernel) // size
        n_models = len(row_weights)
        n_landmarks = kernel.shape[1]
        if self._n_waiting + n_bundles > _BUNDLES_PER_BATCH:
            self.total()
        bundle_weights = (
            row_weights.astype(kernel.dtype)
            .reshape(n_models, n_bundles, size)
            .swapaxes(0, 1)
        )
        sums = (bundle_weights @ kernel.reshape(n_bundles, size, n_landmarks)).reshape(
            n_bundles * n_models, n_landmarks
        )
        inputs = self._bundles[self._n_waiting : self._n_waiting + n_bundles].reshape(
            len(sums), -1
        )
        inputs[:, 0] = bundle_weights.sum(axis=2).ravel()
        np.matmul(sums, self._whitening[landmark_idx], out=inputs[:, 1:])
        self._n_waiting += n_bundles

    def total(self) -> np.ndarray:
        """Flush the buffered bundles and return the accumulated Hessians."""
        product = np.empty_like(self._hessians[0])
        for hessian, inputs in zip(
            self._hessians, self._bundles[: self._n_waiting].swapaxes(0, 1)
        ):
            hessian += np.matmul(inputs.T, inputs, out=product)
        self._n_waiting = 0
        return self._hessians


@dataclass(frozen=True)
class _NewtonPass:
    """Task inputs for summing loss, smoothing error, gradient and Hessian. ``weights`` has axes (iterate, model, weight)."""

    loss: Loss
    mapping: KernelFeatures | None
    weights: np.ndarray
    widths: np.ndarray
    costs: np.ndarray
    held_out: np.ndarray
    number: int

    @classmethod
    def of(
        cls,
        searches: Sequence[_SearchState],
        loss: Loss,
        mapping: KernelFeatures | None,
        iteration: int,
    ) -> Self:
        iterates = list(zip(*(search.path for search in searches)))
        weights = np.array(
            [[model_weights for model_weights, _ in iterate] for iterate in iterates]
        )
        widths = np.array([[[width] for _, width in iterate] for iterate in iterates])
        costs, held_out = np.array(
            [
                [
                    [search.problem.cost, search.problem.held_out_fold]
                    for search in searches
                ]
            ]
        ).T
        return cls(loss, mapping, weights, widths, costs, held_out, iteration)

    def _terms(
        self,
        scores: np.ndarray,
        own_squares: np.ndarray | float,
        labels: np.ndarray,
        folds: np.ndarray,
    ) -> np.ndarray:
        terms = np.empty((len(LossTerms._fields), *scores.shape[1:]))
        for start in range(0, len(self.costs), _MODELS_PER_CHUNK):
            models = slice(start, start + _MODELS_PER_CHUNK)
            path = Path(
                scores[:, models],
                self.widths[:, models],
                self.costs[models] * own_squares,
            )
            train_mask = (folds != self.held_out[models]).astype(np.float64)
            for term, out in zip(self.loss(path, labels), terms[:, models]):
                np.multiply(term, train_mask, out=out)
        return terms

    def over_rows(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        features, labels, folds, _ = block
        mapping, (_, n_models, n_weights) = self.mapping, self.weights.shape
        sums = np.zeros((n_models, 2 + n_weights))
        hessians = np.zeros((n_models, n_weights, n_weights))
        for chunk in iter_chunk_slices(len(labels), _ROWS_PER_WEIGHT * n_weights):
            mapped = mapping(features[chunk]) if mapping else features[chunk]
            own_squares = (
                mapping.own_squares(features[chunk], mapped) if mapping else 0.0
            )
            inputs = np.column_stack([np.ones(len(mapped)), mapped])
            losses, smoothing_errors, slopes, curvatures = self._terms(
                self.weights @ inputs.T, own_squares, labels[chunk], folds[chunk]
            )
            sums += np.column_stack(
                [losses.sum(axis=1), smoothing_errors.sum(axis=1), slopes @ inputs]
            )
            for hessian, curvature in zip(hessians, curvatures):
                hessian += _compute_hessian(inputs, curvature)
        return sums, hessians

    def over_bundles(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate bundled rows directly on their kernel with the landmarks, whitening only the weights and sums."""
        features, labels, folds, ids, own_squares, bundle_sizes = block
        mapping, precision, (n_iterates, n_models, n_weights) = (
            self.mapping,
            self.mapping.precision,
            self.weights.shape,
        )
        sums = np.zeros((n_models, 3))
        accumulator = _HessianAccumulator(mapping, n_models)
        landmark_weights = rounded(
            mapping.whitening @ self.weights.reshape(-1, n_weights)[:, 1:].T, precision
        )
        signs = np.where(
            hash_uint64(hash_uint64(ids.astype(np.uint64)) + self.number) & 1, 1.0, -1.0
        )
        landmark_gradients = np.zeros((n_models, mapping.size))
        for (tile, landmark_idx, kernel), size in zip(
            mapping.kernel_by_part(features, precision), bundle_sizes, strict=True
        ):
            scores = (landmark_weights[landmark_idx].T @ kernel.T).reshape(
                n_iterates, n_models, -1
            ) + self.weights[..., :1]
            terms = self._terms(scores, own_squares[tile], labels[tile], folds[tile])
            _, _, slopes, curvatures = terms
            sums += terms[:3].sum(axis=2).T
            landmark_gradients[:, landmark_idx] += slopes.astype(precision) @ kernel
            accumulator.add(
                signs[tile] * np.sqrt(curvatures), kernel, landmark_idx, size
            )
        return (
            np.hstack([sums, landmark_gradients @ mapping.whitening]),
            accumulator.total(),
        )


def hessian_bytes(training: TrainingSet, mapping: KernelFeatures | None) -> int:
    """Return the size in bytes of a Hessian's lower triangle, which each task returns per model in every pass."""
    n_weights = 1 + (mapping.size if mapping else training.n_features)
    precision = mapping.precision if isinstance(training, BundledSet) else np.float64
    return n_weights * (n_weights + 1) // 2 * np.dtype(precision).itemsize


def _run_pass(
    training: TrainingSet, plan: _NewtonPass, searches: Sequence[_SearchState]
) -> None:
    """Aggregate loss, smoothing error, gradient and Hessian at each search's trial point, then advance the searches."""
    _, n_models, n_weights = plan.weights.shape
    aggregate = (
        plan.over_bundles if isinstance(training, BundledSet) else plan.over_rows
    )

    def compute_block_stats(*block: np.ndarray) -> Block:
        (sums, hessians), lower_mask = aggregate(block), np.tri(n_weights, dtype=bool)
        return sums, np.array([hessian[lower_mask] for hessian in hessians])

    n_bytes = n_models * hessian_bytes(training, plan.mapping)
    totals = training.blocks.reduce(
        compute_block_stats, lambda *partials: tuple(map(np.add, *partials)), n_bytes
    )
    sums, packed_hessians = totals or (
        np.zeros((n_models, 2 + n_weights)),
        np.zeros(n_models),
    )
    lower_triangle = np.tri(n_weights, dtype=bool)
    for search, model_sums, packed_hessian in zip(
        searches, sums * plan.costs, packed_hessians
    ):
        hessian = np.zeros((n_weights, n_weights))
        hessian[lower_triangle] = hessian.T[lower_triangle] = packed_hessian
        search.advance(
            model_sums[0], model_sums[1], model_sums[2:], hessian * search.problem.cost
        )


def minimise(
    training: TrainingSet,
    loss: Loss,
    penalty: Penalty,
    problems: Sequence[FitProblem],
    mapping: KernelFeatures | None = None,
) -> list[FitResult]:
    """Minimise penalty + cost * total loss for each problem, on the raw features or their kernel ``mapping``.

    A ``BundledSet`` requires the mapping it was prepared with.
    Raises ``ConvergenceError`` if any model has not converged after ``MAX_PASSES``.
    """
    n_weights = 1 + (mapping.size if mapping else training.n_features)
    searches = [_SearchState(problem, n_weights, loss, penalty) for problem in problems]
    for iteration in range(MAX_PASSES):
        active = [search for search in searches if not search.is_done]
        _run_pass(training, _NewtonPass.of(active, loss, mapping, iteration), active)
        if all(search.is_done for search in searches):
            return [search.best for search in searches]
    raise ConvergenceError(
        f"Newton's method was still improving after {MAX_PASSES} passes"
    )
