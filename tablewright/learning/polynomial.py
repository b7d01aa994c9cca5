"""Polynomial least squares for every degree up to a maximum, in two passes over the data.

Degrees up to ``EXACT_DEGREE`` use a QR factorisation per block and merge the R factors (TSQR). This keeps full
accuracy even with extreme outliers. Higher degrees are fitted to the residuals of the highest-degree QR fit.

The product of two monomials is also a monomial, so the normal equations for degree g contain only
power sums of degree 2g or less. For five features and degree 10 that is 53,130 values, whereas the matrix
has nine million entries. The sums are computed by multiplying the monomials of one half of the features by
those of the other half, and every lower degree uses a leading submatrix of the same matrix.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewright.functions.columns import column
from tablewright.learning.blocks import RowBlocks, iter_chunk_slices, map_vectors
from tablewright.learning.moments import Moments, SplitMoments
from tablewright.learning.quadratics import RANK_TOLERANCE, solve_equilibrated
from tablewright.operators.encoding import monomials
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.operators.scaling import Scaler

MAX_TERMS = 5_000
EXACT_DEGREE = 3
# Singular values below this fraction of the largest are treated as rounding error from the factorisation.
_SINGULAR_VALUE_TOLERANCE = 1e-13
# High powers of low-cardinality features are linearly dependent; this ridge term keeps the solution finite.
_JITTER = 1e-12


def count_terms(n_features: int, degree: int) -> int:
    """Return the number of monomials up to ``degree``, including the constant term."""
    return math.comb(n_features + degree, degree)


class _Monomials:
    """All monomials in ``n_variables`` variables up to ``degree``, ordered by degree."""

    def __init__(self, n_variables: int, degree: int):
        self.terms = monomials(n_variables, degree)
        self.places = {term: idx for idx, term in enumerate(self.terms)}
        self.degrees = np.array([len(term) for term in self.terms])

    def count_up_to(self, degree: int) -> int:
        return int(np.searchsorted(self.degrees, degree, side="right"))

    def at(self, rows: np.ndarray, degree: int) -> np.ndarray:
        """Evaluate the monomials up to ``degree``, returning an array of shape (monomials, rows)."""
        variables = np.ascontiguousarray(rows.T)
        values = np.empty((self.count_up_to(degree), len(rows)))
        values[0] = 1.0
        for idx, term in enumerate(self.terms[1 : len(values)], start=1):
            np.multiply(
                values[self.places[term[:-1]]], variables[term[-1]], out=values[idx]
            )
        return values

    def product_places(self, factor_idx: np.ndarray) -> np.ndarray:
        """Return the index of each pairwise product of the monomials at ``factor_idx``."""
        terms = self.terms[: factor_idx.max() + 1]
        products = np.array(
            [
                [self.places[tuple(sorted(left + right))] for right in terms]
                for left in terms
            ],
            np.int32,
        )
        return products[factor_idx][:, factor_idx]


class _Basis:
    """A monomial basis, with each term factored into a monomial in the first half of the variables and one in the second.

    A *table* is a 2-D array with one entry per such pair.
    """

    def __init__(self, n_variables: int, degree: int):
        self.degree = degree
        self.n_first = n_variables // 2
        self.first = _Monomials(self.n_first, 2 * degree)
        self.second = _Monomials(n_variables - self.n_first, 2 * degree)
        degrees = self.first.degrees[:, None] + self.second.degrees
        self.table_shape = degrees.shape
        by_degree = np.argsort(degrees, axis=None, kind="stable")[
            : count_terms(n_variables, degree)
        ]
        self.first_factors, self.second_factors = np.unravel_index(
            by_degree, degrees.shape
        )

    def power_sums(
        self, rows: np.ndarray, counts: np.ndarray, label_sums: np.ndarray
    ) -> np.ndarray:
        """Return two tables: the sum of each monomial, and its label-weighted sum."""
        sums = np.zeros((2, *self.table_shape))
        for chunk in iter_chunk_slices(len(rows)):
            first, second = self._halves(rows[chunk], 2 * self.degree)
            self._add_products(sums[0], first * counts[chunk], second, 2 * self.degree)
            self._add_products(sums[1], first * label_sums[chunk], second, self.degree)
        return sums

    def normal_equations(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the ``power_sums`` tables into the Gram matrix and right-hand side of the normal equations."""
        gram = sums[0][
            self.first.product_places(self.first_factors),
            self.second.product_places(self.second_factors),
        ]
        return gram, sums[1][self.first_factors, self.second_factors]

    def weight_table(self, weights: np.ndarray) -> np.ndarray:
        """Arrange the weights of the first ``len(weights)`` monomials as a table."""
        table = np.zeros(
            (self.first.count_up_to(self.degree), self.second.count_up_to(self.degree))
        )
        table[
            self.first_factors[: len(weights)], self.second_factors[: len(weights)]
        ] = weights
        return table

    def evaluate(self, rows: np.ndarray, tables: Sequence[np.ndarray]) -> np.ndarray:
        """Evaluate each weight table's polynomial at every row."""
        first, second = self._halves(rows, self.degree)
        return np.column_stack(
            [np.einsum("ij,ij->j", table @ second, first) for table in tables]
        )

    def _halves(self, rows: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
        return self.first.at(rows[:, : self.n_first], degree), self.second.at(
            rows[:, self.n_first :], degree
        )

    def _add_products(
        self, table: np.ndarray, first: np.ndarray, second: np.ndarray, max_degree: int
    ) -> None:
        for degree in range(max_degree + 1):
            row_mask = self.first.degrees == degree
            n_columns = self.second.count_up_to(max_degree - degree)
            table[row_mask, :n_columns] += first[row_mask] @ second[:n_columns].T


@dataclass(frozen=True)
class _LowDegreeFits:
    """Exact (QR) fits, with one column of weights over ``terms`` per degree, starting at 0."""

    terms: _Monomials
    weights: np.ndarray

    def evaluate(self, rows: np.ndarray) -> np.ndarray:
        return self.terms.at(rows, self.weights.shape[1] - 1).T @ self.weights


@dataclass(frozen=True)
class _HighDegreeFits:
    """One weight table per degree, fitted on whitened features to the residuals of the highest-degree exact fit."""

    whitening: np.ndarray
    basis: _Basis
    weight_tables: Mapping[int, np.ndarray]

    def evaluate(self, rows: np.ndarray) -> np.ndarray:
        return self.basis.evaluate(
            rows @ self.whitening, list(self.weight_tables.values())
        )


@dataclass(frozen=True)
class PolynomialModels:
    """One fitted polynomial for each of ``degrees``, in ascending order."""

    scaler: Scaler
    degrees: Sequence[int]
    low: _LowDegreeFits
    high: _HighDegreeFits | None

    def predictions(self) -> dict[int, Column]:
        """Return a prediction column per degree from the unscaled features; Spark evaluates them all in one call."""
        estimates = map_vectors(self._evaluate, self.scaler.vector(), "array<double>")
        return {degree: estimates[idx] for idx, degree in enumerate(self.degrees)}

    def _evaluate(self, rows: np.ndarray) -> np.ndarray:
        exact = self.low.evaluate(rows)
        requested = exact[
            :, [degree for degree in self.degrees if degree <= EXACT_DEGREE]
        ]
        return (
            np.hstack([requested, exact[:, -1:] + self.high.evaluate(rows)])
            if self.high
            else requested
        )


def _aggregate_duplicate_rows(
    train: DataFrame, moments: SplitMoments, label: str
) -> DataFrame:
    """Return distinct scaled feature vectors with their count and label sum, to avoid expanding every duplicate."""
    features = [column(name) for name in moments.features]
    return (
        drop_incomplete(train, [*moments.features, label])
        .groupBy(*features)
        .agg(
            count("*").alias("_count"),
            F.sum(column(label)).cast("double").alias("_label_sum"),
        )
        .repartition(
            choose_shuffle_partitions(train.sparkSession, moments.train.n_rows)
        )
        .select(moments.scaler.vector(), "_count", "_label_sum")
    )


def _solve_min_norm(r_factor: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve least squares by SVD. If rank-deficient, minimise the norm of the weights, excluding the intercept."""
    column_norms = np.linalg.norm(r_factor, axis=0)
    column_norms[column_norms == 0] = 1.0
    u, singular_values, vt = np.linalg.svd(r_factor / column_norms)
    is_significant = singular_values > _SINGULAR_VALUE_TOLERANCE * singular_values[0]
    weights = (
        (target @ u[:, is_significant] / singular_values[is_significant])
        @ vt[is_significant]
        / column_norms
    )
    null_space = (vt[~is_significant] / column_norms).T
    return weights - null_space @ np.linalg.lstsq(null_space[1:], weights[1:])[0]


def _fit_low_degrees(blocks: RowBlocks, n_features: int, degree: int) -> _LowDegreeFits:
    terms = _Monomials(n_features, degree)
    n_terms = len(terms.terms)

    def merge_r_factors(*matrices: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack(matrices), mode="r")

    def compute_r_factor(
        rows: np.ndarray, counts: np.ndarray, label_sums: np.ndarray
    ) -> np.ndarray:
        weighted = np.vstack([terms.at(rows, degree), label_sums / counts]) * np.sqrt(
            counts
        )
        return merge_r_factors(np.zeros((n_terms + 1, n_terms + 1)), weighted.T)

    r_factor = blocks.reduce(compute_r_factor, merge_r_factors, 8 * n_terms**2)
    weights = np.zeros((n_terms, degree + 1))
    if r_factor is not None:
        # The R factor for a lower degree is a leading submatrix of this one.
        for fit_degree, size in enumerate(map(terms.count_up_to, range(degree + 1))):
            weights[:size, fit_degree] = _solve_min_norm(
                r_factor[:size, :size], r_factor[:size, -1]
            )
    return _LowDegreeFits(terms, weights)


def _fit_high_degrees(
    blocks: RowBlocks,
    low_fits: _LowDegreeFits,
    moments: Moments,
    degrees: Sequence[int],
) -> _HighDegreeFits:
    """Fit the residuals on whitened features, which span the same polynomials and keep full accuracy to about degree 7."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments.among_features)
    is_significant = eigenvalues > RANK_TOLERANCE * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    n_variables = whitening.shape[1]
    basis = _Basis(n_variables, max(degrees))

    def compute_power_sums(
        rows: np.ndarray, counts: np.ndarray, label_sums: np.ndarray
    ) -> np.ndarray:
        return basis.power_sums(
            rows @ whitening,
            counts,
            label_sums - counts * low_fits.evaluate(rows)[:, -1],
        )

    gram, rhs = basis.normal_equations(
        blocks.sum(compute_power_sums, (2, *basis.table_shape))
    )
    tables = {}
    for degree in degrees:
        size = count_terms(n_variables, degree)
        tables[degree] = basis.weight_table(
            solve_equilibrated(gram[:size, :size], rhs[:size], _JITTER)
        )
    return _HighDegreeFits(whitening, basis, tables)


def fit_polynomials(
    train: DataFrame, moments: SplitMoments, label: str, degrees: Sequence[int]
) -> PolynomialModels:
    """Fit a least-squares polynomial for each of ``degrees``, using all monomials of the features in ``moments``."""
    if count_terms(len(moments.features), max(degrees)) > MAX_TERMS:
        raise ValueError(
            f"Degree {max(degrees)} of {len(moments.features)} features has over {MAX_TERMS} terms"
        )
    degrees = sorted(set(degrees))
    high_degrees = [degree for degree in degrees if degree > EXACT_DEGREE]
    with RowBlocks.of(
        _aggregate_duplicate_rows(train, moments, label)
    ).cached() as blocks:
        low_fits = _fit_low_degrees(
            blocks, len(moments.features), min(degrees[-1], EXACT_DEGREE)
        )
        high_fits = (
            _fit_high_degrees(blocks, low_fits, moments.train, high_degrees)
            if high_degrees
            else None
        )
    return PolynomialModels(moments.scaler, degrees, low_fits, high_fits)
