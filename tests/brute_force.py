"""Brute-force reference implementations for tests. They share no code or algorithms with the library."""

import re
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np


def errors(actual, predicted):
    """Return MSE, MAE and R-squared."""
    mse = np.mean((actual - predicted) ** 2)
    return mse, np.mean(np.abs(actual - predicted)), 1 - mse / np.var(actual)


def area_under_roc(targets, scores):
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    return (np.sign(scores[targets == 1, None] - scores[targets == 0]).mean() + 1) / 2


def kendall_tau(x, y):
    """Compute Kendall's tau-b by comparing all pairs of rows."""
    net_concordant = untied_x = untied_y = 0.0
    for start in range(0, len(x), 500):
        x_signs, y_signs = (
            np.sign(values[start : start + 500, None] - values) for values in (x, y)
        )
        net_concordant += np.vdot(x_signs, y_signs)
        untied_x += np.vdot(x_signs, x_signs)
        untied_y += np.vdot(y_signs, y_signs)
    return (
        net_concordant / np.sqrt(untied_x * untied_y) if untied_x and untied_y else None
    )


def parse_wkt_rings(wkt):
    ring_texts = re.findall(r"\(([^()]+)\)", wkt)
    return [
        [tuple(map(float, vertex.split())) for vertex in ring_text.split(",")]
        for ring_text in ring_texts
    ]


def covers_point(rings, x, y):
    """Return whether a point is inside a polygon or on its boundary, using ray casting with exact arithmetic."""
    is_inside = False
    for ring in rings:
        for start, end in zip(ring, ring[1:]):
            if not min(start[0], end[0]) <= x <= max(start[0], end[0]):
                continue
            x1, y1, x2, y2 = map(Fraction, (*start, *end))
            if x1 == x2:
                if min(y1, y2) <= y <= max(y1, y2):
                    return True
                continue
            edge_y = y1 + (Fraction(x) - x1) * (y2 - y1) / (x2 - x1)
            if edge_y == y:
                return True
            is_inside ^= edge_y > y and x < max(x1, x2)
    return is_inside


def add_intercept_column(features):
    return np.column_stack([np.ones(len(features)), features])


def monomial_columns(features, degree):
    feature_indices = range(features.shape[1])
    terms = [
        term
        for term_degree in range(1, degree + 1)
        for term in combinations_with_replacement(feature_indices, term_degree)
    ]
    return np.column_stack([features[:, term].prod(axis=1) for term in terms])


def _prepend_intercept(features, labels, weights):
    return np.append(labels.mean() - features.mean(axis=0) @ weights, weights)


def least_squares(features, labels):
    """Return the intercept and the minimum-norm least-squares weights."""
    weights = np.linalg.lstsq(
        features - features.mean(axis=0), labels - labels.mean(), rcond=1e-10
    )[0]
    return _prepend_intercept(features, labels, weights)


def balanced_least_squares(features, labels):
    """Solve least squares by SVD on unit-norm columns to handle terms with very different scales."""
    design_matrix = add_intercept_column(features)
    column_norms = np.linalg.norm(design_matrix, axis=0)
    return (
        np.linalg.lstsq(design_matrix / column_norms, labels, rcond=1e-14)[0]
        / column_norms
    )


def ridge(features, labels, alpha):
    augmented = np.vstack(
        [features - features.mean(axis=0), np.sqrt(alpha) * np.eye(features.shape[1])]
    )
    weights = np.linalg.lstsq(
        augmented, np.append(labels - labels.mean(), np.zeros(features.shape[1]))
    )[0]
    return _prepend_intercept(features, labels, weights)


def lasso(features, labels, alpha):
    """Fit lasso by running coordinate descent on the raw rows until convergence."""
    centered = (features - features.mean(axis=0)).T
    residual = labels - labels.mean()
    weights = np.zeros(len(centered))
    max_change = np.inf
    while max_change > 1e-13:
        previous_weights = weights.copy()
        for j, values in enumerate(centered):
            residual = residual + values * weights[j]
            covariance = values @ residual / len(labels)
            weights[j] = (
                np.sign(covariance) * (abs(covariance) - alpha) / values.var()
                if abs(covariance) > alpha
                else 0.0
            )
            residual = residual - values * weights[j]
        max_change = np.abs(weights - previous_weights).max()
    return _prepend_intercept(features, labels, weights)


def gradient_descent(features, labels):
    design_matrix = add_intercept_column(features)
    weights = np.zeros(features.shape[1] + 1)
    for _ in range(1000):
        weights = weights + design_matrix.T @ (
            labels - design_matrix @ weights
        ) * 0.01 / len(labels)
    return weights


def quantile_thresholds(features, n_bins):
    """Return each feature's bin thresholds as the midpoints between each quantile and the next larger value."""
    thresholds = []
    for values in np.sort(features.T):
        quantiles = [values[i * (len(values) - 1) // n_bins] for i in range(1, n_bins)]
        thresholds.append(
            [
                (quantile + min(values[values > quantile], default=quantile)) / 2
                for quantile in quantiles
            ]
        )
    return np.array(thresholds)


def sigmoid(values):
    return (1 + np.tanh(values / 2)) / 2


def platt_loss_and_gradient(targets, scores, slope, intercept):
    """Return the mean cross-entropy against the smoothed targets, and its gradient on standardized scores."""
    n_positive = np.sum(targets == 1)
    n_negative = np.sum(targets == 0)
    smoothed_targets = np.where(
        targets == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    logits = slope * scores + intercept
    residuals = sigmoid(logits) - smoothed_targets
    z_scores = (scores - scores.mean()) / (scores.std() or 1)
    return np.mean(np.logaddexp(0, logits) - smoothed_targets * logits), [
        np.mean(residuals),
        np.mean(residuals * z_scores),
    ]


def exact_svm(gram, labels, tolerance=1e-3):
    """Solve the SVM dual problem with C=1 and return the dual coefficients and intercept."""
    signs = np.where(labels == 1, 1.0, -1.0)
    return _solve_dual(
        gram, signs, np.minimum(signs, 0), np.maximum(signs, 0), tolerance
    )


def exact_svr(gram, labels, cost, epsilon=0.1, tolerance=1e-4):
    """Solve the SVR dual problem, in which each row has one coefficient per side of the epsilon tube."""
    signs = np.repeat([1.0, -1.0], len(labels))
    bounds = np.minimum(cost * signs, 0), np.maximum(cost * signs, 0)
    coefficients, intercept = _solve_dual(
        np.tile(gram, (2, 2)), np.tile(labels, 2) - epsilon * signs, *bounds, tolerance
    )
    return coefficients.reshape(2, -1).sum(axis=0), intercept


def _solve_dual(gram, linear_term, lower_bounds, upper_bounds, tolerance):
    """Run sequential minimal optimization (SMO) until the largest KKT violation is below ``tolerance``."""
    coefficients = np.zeros(len(linear_term))
    gradient = linear_term.copy()
    diagonal = np.diag(gram)
    while True:
        i = np.argmax(np.where(coefficients < upper_bounds, gradient, -np.inf))
        violations = np.where(coefficients > lower_bounds, gradient[i] - gradient, 0)
        if violations.max() < tolerance:
            return coefficients, gradient[i] - violations.max() / 2
        curvatures = np.maximum(diagonal[i] + diagonal - 2 * gram[i], 1e-12)
        j = np.argmax(np.maximum(violations, 0) ** 2 / curvatures)
        step = min(
            violations[j] / curvatures[j],
            upper_bounds[i] - coefficients[i],
            coefficients[j] - lower_bounds[j],
        )
        coefficients[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def distances(metric, query, candidates):
    if metric == "cosine":
        norm_products = np.sqrt(np.sum(query * query)) * np.sqrt(
            np.sum(candidates * candidates, axis=1)
        )
        return 1 - np.divide(
            np.sum(candidates * query, axis=1),
            norm_products,
            out=np.zeros(len(candidates)),
            where=norm_products > 0,
        )
    return np.linalg.norm(
        candidates - query, {"euclidean": 2, "manhattan": 1}[metric], axis=1
    )


def find_nearest_neighbours(metric, query, candidates, ids, k):
    """Return the indices of the k nearest ``candidates``, breaking ties by ID."""
    return np.lexsort((ids, distances(metric, query, candidates)))[:k]
