"""Kernel functions and their Nystroem feature approximation (Williams and Seeger, 2001).

A kernel matrix is quadratic in the row count. Representing each row by its similarity to a set of landmarks turns a
kernel machine into a linear model, which can be fitted on all rows in linear time. Each row's approximation residual
is treated as a row-specific feature (Snelson and Ghahramani, 2006). This diagonal correction makes the matrix's
diagonal exact, so an isolated row needs no landmark.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import Any, Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConvergenceError
from tablewright.learning.blocks import (
    ROWS_PER_CHUNK,
    iter_chunk_slices,
    to_list_array,
    to_numpy,
)
from tablewright.learning.training import TrainingSet
from tablewright.learning.trees import hash_uint64
from tablewright.sources.frames import create_small_dataframe

# Maximum approximation error of the training kernel matrix, relative to its Frobenius norm.
KERNEL_TOLERANCE = 0.2
# Landmark sets smaller than this are cheap to grow, so they are accepted only if their error is negligible.
LOW_COST_LANDMARK_COUNT = 384
NEGLIGIBLE_ERROR = 1e-5
# Kernels that need more landmarks are rejected, since Newton's method stores square matrices of this dimension.
FEASIBLE_LANDMARKS = 8_192

_MIN_DRAW_SIZE = 64
_ERROR_PROBES = 1_024
_STANDARD_ERRORS = 3
# A row whose relative residual is at most this would add only rounding noise as a landmark.
_RELATIVE_NOISE_FLOOR = 1e-8
# Clip exponents to avoid subnormal numbers, which make matrix products about 100 times slower.
_MIN_EXPONENT = -80.0
_MIN_FLOAT32_EXPONENT = -25.0
# A kernel value is treated as 0 if it changes every coordinate of a mapped row by less than this.
_NEGLIGIBLE_COORDINATE = 1e-8
_VALUES_PER_CHUNK = 2**15
# Use single precision only if its rounding error is at most this fraction of the approximation error.
_RELATIVE_ROUNDING_TOLERANCE = 1e-3
# The sampling threshold is set so that about this many times the requested number of rows pass it.
_OVERSAMPLING_FACTOR = 4
_INITIAL_FILTER_SIZE = 16


@dataclass(frozen=True)
class RadialKernel:
    """Radial basis function (RBF) kernel: exp(-gamma * squared distance)."""

    gamma: float

    def __call__(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        centre = others.mean(axis=0) if len(others) else 0.0
        rows = (rows - centre) * np.sqrt(self.gamma)
        others = (others - centre) * np.sqrt(self.gamma)
        exponents = rows @ (2 * others.T)
        exponents -= np.square(rows).sum(axis=1)[:, None]
        exponents -= np.square(others).sum(axis=1)
        return np.exp(
            np.clip(exponents, _MIN_EXPONENT, 0.0, out=exponents), out=exponents
        )

    def write(self, rows: np.ndarray, others: np.ndarray, out: np.ndarray) -> None:
        """Write the kernel matrix of ``rows`` and ``others`` to ``out``, without temporary arrays of that size."""
        centre = others.mean(axis=0)
        scale = np.sqrt(self.gamma)
        rows = (rows - centre) * scale
        others = (others - centre) * scale
        terms = np.column_stack([rows, np.square(rows).sum(axis=1), np.ones(len(rows))])
        factors = np.vstack(
            [2 * others.T, -np.ones(len(others)), -np.square(others).sum(axis=1)]
        ).copy()
        chunk_size = _VALUES_PER_CHUNK // len(others) + 1
        min_exponent = (
            _MIN_FLOAT32_EXPONENT if out.dtype == np.float32 else _MIN_EXPONENT
        )
        for start in range(0, len(rows), chunk_size):
            values = np.matmul(
                terms[start : start + chunk_size],
                factors,
                out=out[start : start + chunk_size],
            )
            np.exp(values.clip(min_exponent, 0.0, out=values), out=values)

    def reaches(self, rows: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
        """Return a mask of ``others`` whose kernel value is at least ``least`` somewhere in the rows' bounding box."""
        offsets = others - others.clip(rows.min(axis=0), rows.max(axis=0))
        return self.gamma * np.einsum("ij,ij->i", offsets, offsets) <= -math.log(least)

    def diagonal(self, rows: np.ndarray) -> np.ndarray:
        """Return the kernel value k(x, x) for each row."""
        return np.ones(len(rows))


@dataclass(frozen=True)
class CubicKernel:
    """Polynomial kernel of degree 3: (gamma * dot product) ** 3."""

    gamma: float

    def __call__(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        products = rows @ (self.gamma * others.T)
        return products * products * products

    def write(self, rows: np.ndarray, others: np.ndarray, out: np.ndarray) -> None:
        """Write the kernel matrix of ``rows`` and ``others`` to ``out``."""
        np.copyto(out, self(rows, others))

    def reaches(
        self, _rows: np.ndarray, others: np.ndarray, _least: float
    ) -> np.ndarray:
        """Return a mask that selects all ``others``, since this kernel does not decay with distance."""
        return np.ones(len(others), bool)

    def diagonal(self, rows: np.ndarray) -> np.ndarray:
        """Return the kernel value k(x, x) for each row."""
        return (self.gamma * np.square(rows).sum(axis=1)) ** 3


Kernel = CubicKernel | RadialKernel
KernelChunk = tuple[slice, np.ndarray | slice, np.ndarray]
KERNELS = {"polynomial": CubicKernel, "rbf": RadialKernel}


def rounded(factors: np.ndarray, precision: DTypeLike) -> np.ndarray:
    """Cast ``factors`` to ``precision``, replacing tiny values so no product with a kernel value is subnormal."""
    if precision == np.float64:
        return factors
    min_value = math.exp(_MIN_FLOAT32_EXPONENT)
    return np.where(np.abs(factors) < min_value, min_value, factors).astype(precision)


def _iter_kernel_chunks(
    kernel: Kernel,
    rows: np.ndarray,
    others: np.ndarray,
    least: float,
    precision: DTypeLike,
) -> Iterator[KernelChunk]:
    """Yield each chunk's row slice, the indices of the ``others`` within range, and their kernel matrix.

    The matrix is a view of a shared buffer, which the next chunk overwrites.
    """
    buffer = np.empty(ROWS_PER_CHUNK * len(others), precision)
    for chunk in iter_chunk_slices(len(rows)):
        chunk_rows = rows[chunk]
        active = np.flatnonzero(kernel.reaches(rows[chunk], others, least))
        values = buffer[: len(chunk_rows) * len(active)].reshape(
            len(chunk_rows), len(active)
        )
        if len(active):
            kernel.write(chunk_rows, others[active], values)
        yield chunk, active if len(active) < len(others) else slice(None), values


def default_gamma(training: TrainingSet) -> float:
    """Return 1 / (number of features * variance of all training values pooled), or 1 if they are constant."""
    shift = float(np.median(training.sample))

    def compute_power_sums(features: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return np.array(
            [features.size, (features - shift).sum(), np.square(features - shift).sum()]
        )

    n_values, total, sum_of_squares = training.blocks.sum(compute_power_sums, (3,))
    variance = sum_of_squares / n_values - (total / n_values) ** 2
    return float(1 / (training.n_features * variance)) if variance > 0 else 1.0


@dataclass(frozen=True)
class KernelFeatures:
    """Nystroem feature map that projects rows onto the span of the landmarks in the kernel's feature space.

    ``error`` is the approximation error of the training kernel matrix, relative to its Frobenius norm.
    """

    kernel: Kernel
    landmarks: np.ndarray
    whitening: np.ndarray
    error: float = math.inf

    @classmethod
    def from_parameters(cls, parameters: dict[str, Any]) -> Self:
        """Deserialise a feature map from the output of ``to_parameters``."""
        kernel = KERNELS[parameters["kernel"]](parameters["gamma"])
        return cls(
            kernel,
            np.array(parameters["landmarks"]),
            np.array(parameters["whitening"]),
            parameters["error"],
        )

    def to_parameters(self) -> dict[str, Any]:
        """Serialise the feature map to a dict of built-in types."""
        return {
            "kernel": self.kernel_name,
            "gamma": self.kernel.gamma,
            "landmarks": self.landmarks.tolist(),
            "whitening": self.whitening.tolist(),
            "error": self.error,
        }

    @property
    def kernel_name(self) -> str:
        """The kernel's key in ``KERNELS``."""
        return next(
            name
            for name, kernel_cls in KERNELS.items()
            if isinstance(self.kernel, kernel_cls)
        )

    @property
    def size(self) -> int:
        """The number of output features, one per landmark."""
        return len(self.landmarks)

    @property
    def precision(self) -> DTypeLike:
        """The narrowest dtype whose rounding error after whitening is negligible compared with ``error``."""
        rounding = np.finfo(np.float32).eps * np.abs(self.whitening).max(initial=1.0)
        is_bounded = isinstance(self.kernel, RadialKernel)
        return (
            np.float32
            if is_bounded
            and rounding <= _RELATIVE_ROUNDING_TOLERANCE * self.error < math.inf
            else np.float64
        )

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.kernel(rows, self.landmarks) @ self.whitening

    def kernel_by_part(
        self, rows: np.ndarray, precision: DTypeLike = np.float64
    ) -> Iterator[KernelChunk]:
        """Yield each chunk's row slice, the indices of the landmarks within range, and their kernel matrix.

        The matrix is valid only until the next chunk. More landmarks are pruned when consecutive rows are close
        together and the kernel is narrow.
        """
        threshold = _NEGLIGIBLE_COORDINATE / np.abs(self.whitening).max(initial=1.0)
        return _iter_kernel_chunks(
            self.kernel, rows, self.landmarks, threshold, precision
        )

    def weighted_sums(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return ``self(rows) @ weights`` without mapping the rows, which is quadratic in the landmark count."""
        landmark_weights = self.whitening @ weights
        sums = np.empty((len(rows), *landmark_weights.shape[1:]))
        for chunk, active, values in self.kernel_by_part(rows):
            sums[chunk] = values @ landmark_weights[active]
        return sums

    def leading(self, size: int) -> Self:
        """Return the map truncated to the first ``size`` landmarks; its output is a prefix of this map's output."""
        return type(self)(
            self.kernel, self.landmarks[:size], self.whitening[:size, :size]
        )

    def unexplained(self, rows: np.ndarray, mapped: np.ndarray) -> np.ndarray:
        """Return each row's residual: k(x, x) minus the squared norm of its ``mapped`` features."""
        return np.maximum(
            self.kernel.diagonal(rows) - np.einsum("ij,ij->i", mapped, mapped), 0
        )

    def own_squares(self, rows: np.ndarray, mapped: np.ndarray) -> np.ndarray:
        """Return each row's diagonal correction: its residual, with a lower bound of ``error**2 * k(x, x)``.

        Without the bound, the landmark rows would act as rigid constraints on a coarse model, and fitting it would
        take many more passes.
        """
        return np.maximum(
            self.unexplained(rows, mapped), self.error**2 * self.kernel.diagonal(rows)
        )

    def extended(self, candidates: np.ndarray) -> Self:
        """Return a map with new landmarks, chosen from ``candidates`` by pivoted Cholesky on their residual kernel."""
        mapped = self(candidates)
        diagonal = self.kernel.diagonal(candidates)
        residual = self.kernel(candidates, candidates) - mapped @ mapped.T
        residual_diag = np.diag(residual).copy()
        factor = np.zeros_like(residual)
        pivots = []
        while (residual_diag > _RELATIVE_NOISE_FLOOR * diagonal).any():
            pivot = np.argmax(residual_diag / diagonal)
            factor[len(pivots)] = (
                residual[pivot] - factor[:, pivot] @ factor
            ) / np.sqrt(residual_diag[pivot])
            residual_diag -= factor[len(pivots)] ** 2
            pivots.append(pivot)
        inverse = np.linalg.inv(factor[: len(pivots), pivots])
        old_cols = np.pad(self.whitening, ((0, len(pivots)), (0, 0)))
        new_cols = np.vstack([-self.whitening @ mapped[pivots].T @ inverse, inverse])
        return type(self)(
            self.kernel,
            np.vstack([self.landmarks, candidates[pivots]]),
            np.hstack([old_cols, new_cols]),
        )


def fit_kernel_features(
    training: TrainingSet,
    kernel: Kernel,
    tolerance: float = KERNEL_TOLERANCE,
    seed: int = 42,
) -> KernelFeatures:
    """Sample landmarks from all training rows in batches until the approximation error is within ``tolerance``.

    Rows are sampled in proportion to their residual (Chen, Epperly, Tropp and Webber, 2022) using a hash of the row
    id, so the result does not depend on partitioning. Raises ``ConvergenceError`` if the tolerance cannot be met.
    """
    mapping = KernelFeatures(kernel, training.sample[:0], np.zeros((0, 0)))
    for batch_seed in count(seed << 16):
        prev_size = mapping.size
        mapping = mapping.extended(
            _sample_landmarks(
                training, mapping, max(_MIN_DRAW_SIZE, prev_size // 4), batch_seed
            )
        )
        has_grown = mapping.size > prev_size
        can_grow = has_grown and mapping.size <= FEASIBLE_LANDMARKS
        max_error = (
            min(tolerance, NEGLIGIBLE_ERROR)
            if has_grown and mapping.size < LOW_COST_LANDMARK_COUNT
            else tolerance
        )
        # Accepting the landmarks requires a full pass, so skip it if the error's lower bound is already too high.
        if can_grow and _least_error(training, mapping) > max_error:
            continue
        error = _relative_error(training, mapping)
        if error <= max_error:
            return replace(mapping, error=error)
        if not can_grow:
            raise ConvergenceError(
                f"{mapping.size} landmarks leave {kernel} an error of {error:.2g}, not {tolerance}"
            )


def kernel_errors(spark: SparkSession, mappings: Iterable[KernelFeatures]) -> DataFrame:
    """Return the landmark count and relative approximation error of each feature map."""
    rows = [
        (mapping.kernel_name, mapping.kernel.gamma, mapping.size, mapping.error)
        for mapping in mappings
    ]
    return create_small_dataframe(
        spark,
        rows,
        "kernel string, gamma double, n_landmarks int, relative_error double",
    )


def _compute_sampling_weights(mapping: KernelFeatures, rows: np.ndarray) -> np.ndarray:
    """Return each row's residual, or 0 if it does not exceed the noise floor."""
    residuals = np.empty(len(rows))
    for chunk in iter_chunk_slices(len(rows)):
        residuals[chunk] = mapping.unexplained(rows[chunk], mapping(rows[chunk]))
    return np.where(
        residuals > _RELATIVE_NOISE_FLOOR * mapping.kernel.diagonal(rows),
        residuals,
        0.0,
    )


def _sample_landmarks(
    training: TrainingSet, mapping: KernelFeatures, n_draws: int, seed: int
) -> np.ndarray:
    """Sample up to ``n_draws`` rows without replacement, weighted by their residuals.

    Each row gets an exponentially distributed key whose rate is its residual, and the smallest keys are selected.
    Rows are prefiltered by a key threshold estimated from the training sample. If too few pass, sampling is retried
    without a threshold.
    """

    def sample_block(
        threshold: float, rows: np.ndarray, *arrays: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        variates = -np.log(
            (hash_uint64(hash_uint64(arrays[-1].astype(np.uint64)) + seed) + 0.5)
            / 2.0**64
        )
        # More landmarks can only increase a key, so rows rejected using the first few need not be fully mapped.
        weights, size = mapping.kernel.diagonal(rows), 0
        while True:
            is_candidate = weights > variates / threshold
            rows = rows[is_candidate]
            variates = variates[is_candidate]
            weights = weights[is_candidate]
            if size >= mapping.size:
                break
            size = max(_INITIAL_FILTER_SIZE, 2 * size)
            weights = _compute_sampling_weights(mapping.leading(size), rows)
        keys = variates / weights
        selected = np.argsort(keys)[:n_draws]
        features = to_list_array(
            rows[selected].ravel(), np.full(len(selected), rows.shape[1])
        )
        yield pa.record_batch({"time": keys[selected], "features": features})

    def sample_below(threshold: float) -> np.ndarray:
        keyed_df = training.blocks.to_frame(
            partial(sample_block, threshold), "time double, features array<double>"
        )
        return to_numpy(
            keyed_df.orderBy("time").limit(n_draws).toArrow()["features"]
        ).reshape(-1, training.n_features)

    # Drop the sample's largest weights: they may be outliers, which would set the threshold too low.
    trimmed_weights = np.sort(_compute_sampling_weights(mapping, training.sample))[
        :-_OVERSAMPLING_FACTOR
    ]
    total_weight = trimmed_weights.sum() * training.n_rows / len(training.sample)
    if (
        total_weight
        and len(sampled := sample_below(_OVERSAMPLING_FACTOR * n_draws / total_weight))
        == n_draws
    ):
        return sampled
    return sample_below(math.inf)


def _compute_probe_squared_sums(
    kernel: Kernel,
    landmarks: np.ndarray,
    to_probes: np.ndarray,
    probes: np.ndarray,
    rows: np.ndarray,
    *_: np.ndarray,
) -> np.ndarray:
    """For each probe, sum the squared approximation errors and the squared exact kernel values over ``rows``."""
    sums = np.zeros((2, len(probes)))
    threshold = _NEGLIGIBLE_COORDINATE / float(np.abs(to_probes).max(initial=1.0))
    chunk_iters = (
        _iter_kernel_chunks(kernel, rows, others, threshold, to_probes.dtype)
        for others in (landmarks, probes)
    )
    buffer = np.empty((ROWS_PER_CHUNK, len(probes)), to_probes.dtype)
    for (_, active_landmarks, values), (_, active_probes, exact) in zip(*chunk_iters):
        # Put the probes within range first, so that the approximate columns align with the exact ones.
        order = np.arange(len(probes))
        order = np.append(order[active_probes], np.delete(order, active_probes))
        factors = (
            to_probes[active_landmarks]
            if exact.shape[1] == len(probes)
            else to_probes[active_landmarks].take(order, axis=1)
        )
        errors = np.matmul(values, factors, out=buffer[: len(values)])
        errors[:, : exact.shape[1]] -= exact
        sums[0, order] += np.einsum("ij,ij->j", errors, errors)
        sums[1, active_probes] += np.einsum("ij,ij->j", exact, exact)
    return sums


def _estimate_ratio_and_stderr(
    numerators: np.ndarray, denominators: np.ndarray
) -> tuple[float, float]:
    """Return the ratio of two sums over the probes, and its standard error."""
    if not denominators.any():
        return 0.0, 0.0
    ratio = numerators.sum() / denominators.sum()
    return ratio, np.linalg.norm(numerators - ratio * denominators) / denominators.sum()


def _least_error(training: TrainingSet, mapping: KernelFeatures) -> float:
    """Return a lower confidence bound on ``_relative_error``, estimated from pairs of sampled rows."""
    mapped = mapping(training.sample)
    probes = training.sample[:_ERROR_PROBES]
    exact = mapping.kernel(training.sample, probes)
    squares = np.square([exact - mapped @ mapped[:_ERROR_PROBES].T, exact])
    squares[:, *np.diag_indices(len(probes))] = 0
    error_sq, kernel_sq = (
        squares.sum(axis=1) * (training.n_rows - 1) / max(1, len(mapped) - 1)
    )
    ratio, stderr = _estimate_ratio_and_stderr(
        error_sq, kernel_sq + np.square(mapping.kernel.diagonal(probes))
    )
    return math.sqrt(max(0.0, ratio - _STANDARD_ERRORS * stderr))


def _relative_error(training: TrainingSet, mapping: KernelFeatures) -> float:
    """Return an upper confidence bound on the error, from all kernel matrix rows and a uniform sample of columns."""
    probes = training.sample[:_ERROR_PROBES]
    mapped = mapping(probes)
    precision = replace(mapping, error=_least_error(training, mapping)).precision
    to_probes = rounded(mapping.whitening @ mapped.T, precision)
    compute_squared_sums = partial(
        _compute_probe_squared_sums,
        mapping.kernel,
        mapping.landmarks,
        to_probes,
        probes,
    )
    error_sq, kernel_sq = training.blocks.sum(compute_squared_sums, (2, len(probes)))
    ratio, stderr = _estimate_ratio_and_stderr(
        np.maximum(error_sq - np.square(mapping.unexplained(probes, mapped)), 0),
        kernel_sq,
    )
    return math.sqrt(
        ratio + _STANDARD_ERRORS * stderr * math.sqrt(1 - len(probes) / training.n_rows)
    )
