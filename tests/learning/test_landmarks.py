import numpy as np

from tablewright.learning import kernels
from tablewright.learning.kernels import (
    KernelFeatures,
    RadialKernel,
    fit_kernel_features,
)
from tablewright.learning.trees import hash_uint64
from tests.learning.support import fit_on_split, make_ring_dataset, make_vector_split


def test_error_lower_bound_skips_full_scan_for_insufficient_landmarks(
    spark, monkeypatch
):
    measured_sizes = []
    original_relative_error = kernels._relative_error

    def spy_relative_error(train_set, feature_map):
        measured_sizes.append(feature_map.size)
        return original_relative_error(train_set, feature_map)

    monkeypatch.setattr(kernels, "_relative_error", spy_relative_error)
    split = make_vector_split(spark, *make_ring_dataset(3_000))
    feature_map = fit_on_split(split, fit_kernel_features, kernel=RadialKernel(1.0))
    assert measured_sizes == [feature_map.size]

    monkeypatch.setattr(kernels, "_least_error", lambda *_: 0.0)
    baseline_map = fit_on_split(split, fit_kernel_features, kernel=RadialKernel(1.0))
    np.testing.assert_array_equal(feature_map.landmarks, baseline_map.landmarks)


def test_landmark_sampling_matches_exact_weighted_sample_while_mapping_few_rows(spark):
    n_mapped = spark.sparkContext.accumulator(0)

    class CountingKernelFeatures(KernelFeatures):
        def __call__(self, rows):
            n_mapped.add(len(rows))
            return super().__call__(rows)

    rows, labels = make_ring_dataset(20_000)
    feature_map = CountingKernelFeatures(
        RadialKernel(1.0), rows[:0], np.zeros((0, 0))
    ).extended(rows[:64])
    exp_variates = -np.log(
        (hash_uint64(hash_uint64(np.arange(len(rows), dtype=np.uint64)) + 7) + 0.5)
        / 2.0**64
    )
    expected_indices = np.argsort(
        -feature_map.unexplained(rows, feature_map(rows)) / exp_variates
    )[:50]
    n_mapped.value = 0
    landmarks = fit_on_split(
        make_vector_split(spark, rows, labels),
        kernels._sample_landmarks,
        mapping=feature_map,
        n_draws=50,
        seed=7,
    )
    np.testing.assert_array_equal(landmarks, rows[expected_indices])
    assert n_mapped.value < len(rows) / 2
