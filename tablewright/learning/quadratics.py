"""Solvers that minimise w'Aw / 2 - b'w, with an optional L1 penalty, where A has one row per model weight."""

import numpy as np

from tablewright.errors import ConvergenceError

# Eigenvalues below this fraction of the largest are treated as rounding error from the aggregation.
RANK_TOLERANCE = 1e-11
MAX_STEPS_PER_VARIABLE = 20
_JITTER = 1e-13


def has_full_rank(matrix: np.ndarray) -> bool:
    """Return whether a covariance matrix of standardised variables is invertible."""
    return np.linalg.matrix_rank(matrix, rtol=RANK_TOLERANCE, hermitian=True) == len(
        matrix
    )


def solve_minimum_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution. Variables with an all-zero row get a weight of exactly 0."""
    is_nonzero = np.diag(matrix) > 0
    solution = np.zeros(len(rhs))
    solution[is_nonzero] = (
        np.linalg.pinv(
            matrix[np.ix_(is_nonzero, is_nonzero)], RANK_TOLERANCE, hermitian=True
        )
        @ rhs[is_nonzero]
    )
    return solution


def solve_equilibrated(
    matrix: np.ndarray, rhs: np.ndarray, jitter: float = _JITTER
) -> np.ndarray:
    """Solve with diagonal scaling, for variables of widely differing scale; ``jitter`` keeps the system non-singular."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1.0
    equilibrated = matrix / scale / scale[:, None]
    equilibrated[np.diag_indices_from(equilibrated)] += jitter
    return np.linalg.solve(equilibrated, rhs / scale) / scale


def solve_l1(matrix: np.ndarray, rhs: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the quadratic plus ``penalty`` times the L1 norm of the weights.

    Uses an active-set method: add the variable with the largest absolute gradient, solve for the current signs,
    and truncate the step where a weight would change sign. Unlike coordinate descent, this is exact regardless
    of collinearity, and inactive weights are exactly 0.
    """
    weights = np.zeros(len(rhs))
    signs = np.zeros(len(rhs))
    for _ in range(MAX_STEPS_PER_VARIABLE * len(rhs)):
        neg_gradient = np.where(signs == 0, rhs - matrix @ weights, 0.0)
        entering = np.argmax(np.abs(neg_gradient))
        if abs(neg_gradient[entering]) <= penalty * (1 + 1e-9):
            return weights
        signs[entering] = np.sign(neg_gradient[entering])
        while (active := np.flatnonzero(signs)).size:
            target = solve_equilibrated(
                matrix[np.ix_(active, active)], rhs[active] - penalty * signs[active]
            )
            sign_flips = np.flatnonzero(target * signs[active] < 0)
            if not sign_flips.size:
                weights[active] = target
                break
            step_sizes = weights[active[sign_flips]] / (
                weights[active[sign_flips]] - target[sign_flips]
            )
            weights[active] += step_sizes.min() * (target - weights[active])
            leaving = active[sign_flips[np.argmin(step_sizes)]]
            weights[leaving] = signs[leaving] = 0.0
    raise ConvergenceError("The active set of the L1 solution kept changing")
