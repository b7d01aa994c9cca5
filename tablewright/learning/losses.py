"""Loss functions for Newton's method.

The hinge max(0, u) is smoothed to (u + sqrt(u^2 + width^2)) / 2, and the width shrinks as the fit progresses.
The exact curvature of that function is almost zero for rows far from the hinge point, so plain Newton steps
overshoot. The primal-dual curvature of Chan, Golub and Mulet (1999) also accounts for each row's recent
slopes, and needs about a tenth of the passes.

A row may have *slack* (``Path.give``): a row-specific feature that can absorb a margin violation t at a cost of
t^2 / (2 * slack). Minimising over that feature replaces the hinge with its average over shifts from 0 to the slack.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np

# In one step the dual variable moves at most this fraction of the distance to its bound.
_DUAL_STEP_FRACTION = 0.9
# Relative to the smoothing width. With less slack, rounding errors would dominate the average over shifts.
_MIN_DUAL_SLACK = 1e-5


class LossTerms(NamedTuple):
    """Per model and row: the exact loss, the excess from smoothing, and the Newton step's slope and curvature."""

    loss: np.ndarray
    excess: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


class Path(NamedTuple):
    """Per model: the row scores and smoothing width at successive iterates, and the per-row slack (``give``)."""

    scores: Sequence[np.ndarray]
    widths: Sequence[np.ndarray]
    give: np.ndarray | float = 0.0


class Loss(Protocol):
    """Computes the loss terms at the last iterate of a path of ``memory`` + 1 iterates.

    ``tolerance`` is the approximate relative gap allowed between the fitted objective and its minimum.
    """

    first_width: float
    tolerance: float
    memory: int

    def __call__(self, path: Path, labels: np.ndarray) -> LossTerms: ...


def _smooth_abs(
    violation: np.ndarray, width: np.ndarray, slack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed absolute distance from the midpoint of the slack interval, and its derivative."""
    shifted = violation - slack
    squared_width = width**2
    abs_violation = np.square(violation)
    abs_shifted = np.square(shifted)
    for squares in (abs_violation, abs_shifted):
        squares += squared_width
        np.sqrt(squares, out=squares)
    abs_slope = np.divide(shifted, abs_shifted, out=shifted)
    abs_slope += violation / abs_violation
    abs_slope *= 0.5
    abs_value = np.add(abs_violation, abs_shifted, out=abs_shifted)
    abs_value *= 0.5
    return abs_value, abs_slope


def _compute_hinge_terms(violations: Sequence[np.ndarray], path: Path) -> LossTerms:
    """Return the terms of max(0, violation), recomputing the dual variable from the path to avoid per-row state."""
    violation, width = violations[-1], path.widths[-1]
    slack = np.maximum(path.give, _MIN_DUAL_SLACK * width)
    half_slack, dual = 0.5 * slack, 0.0
    offsets = [value - half_slack for value in violations]
    for prev_violation, prev_width, prev_offset, next_offset in zip(
        violations, path.widths, offsets, offsets[1:]
    ):
        if np.isfinite(prev_width).any():
            abs_value, abs_slope = _smooth_abs(prev_violation, prev_width, slack)
            linearised = (
                prev_offset + (1 - dual * abs_slope) * (next_offset - prev_offset)
            ) / abs_value
            damped_dual = (1 - _DUAL_STEP_FRACTION) * dual
            dual = damped_dual + (linearised - damped_dual).clip(
                -_DUAL_STEP_FRACTION, _DUAL_STEP_FRACTION
            )
    offset, (abs_value, abs_slope) = offsets[-1], _smooth_abs(violation, width, slack)
    sign = offset / abs_value
    shifted = violation - slack
    inv_slack = 1 / slack
    loss = 0.5 * inv_slack * np.minimum(violation, slack).clip(
        0, np.inf
    ) ** 2 + shifted.clip(0, np.inf)
    arcsinh_diff = np.arcsinh(violation * (1 / width)) - np.arcsinh(
        shifted * (1 / width)
    )
    smoothed = 0.5 * offset + 0.25 * (
        abs_value + offset * sign + arcsinh_diff * width**2 * inv_slack
    )
    return LossTerms(
        loss,
        smoothed - loss,
        0.5 * (1 + sign),
        0.5 * (1 - dual * abs_slope) / abs_value,
    )


@dataclass(frozen=True)
class LogLoss:
    """Binary cross-entropy of sigmoid(score), with configurable targets for labels 1 and 0."""

    positive_target: float = 1.0
    negative_target: float = 0.0
    first_width: float = 1.0
    tolerance: float = 1e-8
    memory: int = 0

    def __call__(self, path: Path, labels: np.ndarray) -> LossTerms:
        score = path.scores[-1]
        target = np.where(labels == 1, self.positive_target, self.negative_target)
        odds = np.exp(-np.minimum(np.abs(score), 100.0))
        loss = np.maximum(score, 0) - target * score + np.log1p(odds)
        probability = np.where(score > 0, 1.0, odds) / (1 + odds)
        return LossTerms(
            loss, np.zeros_like(loss), probability - target, odds / (1 + odds) ** 2
        )


@dataclass(frozen=True)
class HingeLoss:
    """max(0, 1 - y * score), where y is +1 for label 1 and -1 otherwise."""

    first_width: float = 1.0
    tolerance: float = 1e-3
    memory: int = 3

    def __call__(self, path: Path, labels: np.ndarray) -> LossTerms:
        signs = np.where(labels == 1, 1.0, -1.0)
        terms = _compute_hinge_terms([1 - signs * score for score in path.scores], path)
        return terms._replace(slope=-signs * terms.slope)


@dataclass(frozen=True)
class EpsilonInsensitiveLoss:
    """max(0, |score - label| - epsilon): errors within the epsilon tube incur no loss."""

    epsilon: float
    first_width: float
    tolerance: float = 1e-3
    memory: int = 2

    def __call__(self, path: Path, labels: np.ndarray) -> LossTerms:
        upper = _compute_hinge_terms(
            [score - (labels + self.epsilon) for score in path.scores], path
        )
        lower = _compute_hinge_terms(
            [(labels - self.epsilon) - score for score in path.scores], path
        )
        return LossTerms(
            *(np.add(*pair) for pair in zip(upper, lower._replace(slope=-lower.slope)))
        )
