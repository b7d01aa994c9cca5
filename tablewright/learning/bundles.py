"""Lay out large training sets so that a kernel model's per-row cost is linear, not quadratic, in the landmark count.

Two computations are quadratic. A row's own feature is constant, so it is computed once and cached. The Hessian is
sketched: the rows of a *bundle* are summed with random signs before taking outer products (Pilanci and Wainwright,
2017). Every row contributes, and the cross terms cancel in expectation. The Hessian is only used to propose steps:
the objective and its gradient are still exact sums over all rows, so the minimum is unchanged.

Nearby rows are grouped into a *tile*, one chunk of a block as given by ``iter_chunk_slices``. A narrow kernel needs
many landmarks, but only a few of them affect any given tile.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import xxhash64

from tablewright.learning.blocks import (
    ROWS_PER_CHUNK,
    Block,
    RowBlocks,
    iter_chunk_slices,
    to_list_array,
)
from tablewright.learning.kernels import KernelFeatures, rounded
from tablewright.learning.training import TrainingSet
from tablewright.learning.trees import hash_uint64

# A row's *leverage* is its influence on its own prediction; the leverages sum to the number of landmarks.
# This is the target leverage per bundle, and roughly the fraction of a step's improvement lost to sketching.
LEVERAGE_PER_BUNDLE = 1 / 32
MIN_BUNDLES = 8_192
# Bundles are mapped once per model, whereas mapped rows are shared by all models, so a smaller average saves nothing.
MIN_ROWS_PER_BUNDLE = 4
# Each block produces one Hessian per model, so keep blocks large.
ROWS_PER_BLOCK = 131_072
MIN_BLOCKS = 24

_SAMPLE_ROWS_PER_LANDMARK = 64
_MIN_SAMPLE_FRACTION = 1 / 32
_LEVERAGE_RIDGE = 1e-2


@dataclass(frozen=True)
class TiledSet(TrainingSet):
    """A training set of large blocks whose rows are sorted by tile."""


@dataclass(frozen=True)
class BundledSet(TrainingSet):
    """A training set with blocks of (features, labels, folds, ids, own squares, bundle size per tile)."""


def _partition_by_id(training: TrainingSet) -> RowBlocks:
    """Hash-partition rows into blocks by id, so that bundles do not depend on the input partitioning."""

    def to_batches(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray, ids: np.ndarray
    ) -> list[pa.RecordBatch]:
        vectors = to_list_array(features.ravel(), np.full(len(ids), features.shape[1]))
        return [
            pa.record_batch(
                {
                    "features": vectors,
                    "label": labels.astype(np.float64),
                    "fold": folds,
                    "id": ids,
                }
            )
        ]

    df = training.blocks.to_frame(
        to_batches, "features array<double>, label double, fold int, id bigint"
    )
    n_blocks = max(MIN_BLOCKS, math.ceil(training.n_rows / ROWS_PER_BLOCK))
    return RowBlocks.of_partitions(
        df.repartition(n_blocks, xxhash64("id")), training.blocks.n_partitions
    )


def _sort_into_tiles(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray, ids: np.ndarray
) -> Block:
    """Sort a block into tiles by recursively bisecting it along the feature with the highest variance."""

    def sort_recursively(indices: np.ndarray) -> np.ndarray:
        if len(indices) <= ROWS_PER_CHUNK:
            return indices
        indices = indices[
            np.argsort(
                features[indices, features[indices].var(axis=0).argmax()], kind="stable"
            )
        ]
        midpoint = math.ceil(len(indices) / ROWS_PER_CHUNK) // 2 * ROWS_PER_CHUNK
        return np.append(
            sort_recursively(indices[:midpoint]), sort_recursively(indices[midpoint:])
        )

    order = sort_recursively(np.argsort(hash_uint64(ids.astype(np.uint64))))
    return tuple(values[order] for values in (features, labels, folds, ids))


@contextmanager
def tiled(training: TrainingSet) -> Iterator[TrainingSet]:
    """Yield a cached, tiled training set for use with any kernel. A set too small to bundle is yielded unchanged."""
    if (
        isinstance(training, TiledSet)
        or training.n_rows <= MIN_BUNDLES * MIN_ROWS_PER_BUNDLE
    ):
        yield training
        return
    with _partition_by_id(training).map(_sort_into_tiles).cached() as blocks:
        yield TiledSet(
            training.spark,
            blocks,
            training.sample,
            _materialize_and_count(blocks),
            training.n_folds,
        )


def _materialize_and_count(blocks: RowBlocks) -> int:
    """Count the rows, materializing the cache so that concurrent jobs do not each compute it."""
    return int(blocks.sum(lambda features, *_: np.array([len(features)]), (1,))[0])


def _estimate_principal_axes(
    training: TrainingSet, mapping: KernelFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the eigenvalues and eigenvectors of the mapped rows' Gram matrix. These only affect bundle sizes."""
    fraction = min(
        1.0,
        max(
            _MIN_SAMPLE_FRACTION,
            _SAMPLE_ROWS_PER_LANDMARK * mapping.size / training.n_rows,
        ),
    )

    def compute_gram(
        features: np.ndarray, _labels: np.ndarray, _folds: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        sample = features[hash_uint64(ids.astype(np.uint64)) <= fraction * 2.0**64]
        gram = np.zeros((mapping.size, mapping.size))
        for _, nearby_landmarks, kernel_values in mapping.kernel_by_part(sample):
            mapped = kernel_values @ mapping.whitening[nearby_landmarks]
            gram += mapped.T @ mapped
        return gram

    return np.linalg.eigh(
        training.blocks.sum(compute_gram, (mapping.size, mapping.size)) / fraction
    )


def _assign_bundles(training: TiledSet, mapping: KernelFeatures) -> RowBlocks:
    """Choose each tile's bundle size from its mean leverage, and sort its rows by bundle."""
    eigenvalues, eigenvectors = _estimate_principal_axes(training, mapping)
    projection = rounded(mapping.whitening @ eigenvectors, mapping.precision)
    inverse_eigenvalues = (1 / (np.abs(eigenvalues) + _LEVERAGE_RIDGE)).astype(
        projection.dtype
    )
    min_bundles_per_row = MIN_BUNDLES / training.n_rows

    def bundle_block(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray, ids: np.ndarray
    ) -> Block:
        own_squares = np.empty(len(ids))
        order = np.empty(len(ids), np.intp)
        bundle_sizes = []
        buffer = np.empty((ROWS_PER_CHUNK, mapping.size), projection.dtype)
        for tile, nearby_landmarks, kernel_values in mapping.kernel_by_part(
            features, projection.dtype
        ):
            mapped = np.matmul(
                kernel_values,
                projection[nearby_landmarks],
                out=buffer[: len(kernel_values)],
            )
            own_squares[tile] = mapping.own_squares(features[tile], mapped)
            leverages = np.square(mapped, out=mapped) @ inverse_eigenvalues
            target_size = np.clip(
                1 / (leverages.mean() / LEVERAGE_PER_BUNDLE + min_bundles_per_row),
                1,
                ROWS_PER_CHUNK,
            )
            bundle_sizes.append(2 ** round(math.log2(target_size)))
            # Assign rows round-robin so that the highest-leverage rows end up in different bundles.
            positions = np.argsort(
                np.arange(len(kernel_values)) % bundle_sizes[-1], kind="stable"
            )
            order[tile.start + positions] = tile.start + np.argsort(
                -leverages.astype(np.float16), kind="stable"
            )
        return *(
            values[order] for values in (features, labels, folds, ids, own_squares)
        ), np.array(bundle_sizes)

    return training.blocks.map(bundle_block)


@contextmanager
def bundled(training: TrainingSet, mapping: KernelFeatures) -> Iterator[TrainingSet]:
    """Yield a cached, bundled training set for fits on ``mapping``. A set too small to bundle is yielded unchanged."""
    with tiled(training) as dataset:
        if not isinstance(dataset, TiledSet):
            yield dataset
            return
        with _assign_bundles(dataset, mapping).cached() as blocks:
            yield BundledSet(
                dataset.spark,
                blocks,
                dataset.sample,
                _materialize_and_count(blocks),
                dataset.n_folds,
            )
