from dataclasses import replace

import numpy as np
import pytest

from tablewright.learning import bundles, kernels, newton, svr
from tablewright.learning.kernels import KernelFeatures, RadialKernel
from tablewright.learning.losses import EpsilonInsensitiveLoss
from tablewright.learning.newton import Penalty, FitProblem, minimise
from tablewright.learning.trees import hash_uint64
from tests.learning.support import fit_on_split, make_vector_split


def make_noisy_sine_sum(n_rows):
    rng = np.random.default_rng(3)
    rows = rng.uniform(-4, 4, size=(n_rows, 2))
    return rows, np.sin(rows).sum(axis=1) + rng.normal(0, 0.2, n_rows)


def build_landmark_features(landmarks, gamma, feature_map_cls=KernelFeatures):
    return feature_map_cls(
        RadialKernel(gamma), landmarks[:0], np.zeros((0, 0))
    ).extended(landmarks)


def test_batching_costs_into_shared_passes_preserves_cv_errors(spark, monkeypatch):
    models_per_pass = []
    original_run_pass = newton._run_pass

    def spy_run_pass(train_set, plan, searches):
        models_per_pass.append(len(searches))
        original_run_pass(train_set, plan, searches)

    monkeypatch.setattr(newton, "_run_pass", spy_run_pass)
    split = make_vector_split(spark, *make_noisy_sine_sum(60))
    param_grid = {"costs": [10.0, 0.1], "gammas": [0.5]}
    batched = fit_on_split(split, svr.tune_svr, **param_grid)
    assert max(models_per_pass) == 10

    models_per_pass.clear()
    monkeypatch.setattr(svr, "HESSIAN_BYTES_PER_TASK", 1)
    assert fit_on_split(split, svr.tune_svr, **param_grid).cv_errors == pytest.approx(
        batched.cv_errors, rel=1e-8
    )
    assert max(models_per_pass) == 5


def test_tiling_prunes_landmarks_of_narrow_kernel_without_losing_accuracy():
    rows, labels = make_noisy_sine_sum(40_000)
    feature_map = build_landmark_features(rows[:300], 10.0)
    ids = np.arange(len(rows))
    sorted_rows, _, _, sorted_ids = bundles._sort_into_tiles(rows, labels, ids % 5, ids)
    np.testing.assert_array_equal(np.sort(sorted_ids), ids)
    assert (
        sum(values.size for _, _, values in feature_map.kernel_by_part(sorted_rows))
        < len(rows) * feature_map.size / 3
    )
    weights = np.random.default_rng(1).normal(size=feature_map.size)
    np.testing.assert_allclose(
        feature_map.weighted_sums(sorted_rows, weights),
        feature_map(sorted_rows) @ weights,
        atol=1e-7,
    )
    assert feature_map.weighted_sums(np.array([[1e6, 0.0]]), weights) == [0]


def test_coarse_feature_map_reaches_same_objective_in_single_precision(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "MIN_BUNDLES", 64)
    monkeypatch.setattr(bundles, "MIN_BLOCKS", 2)
    rows, labels = make_noisy_sine_sum(12_000)
    # Shift enough rows that entire tiles are out of range of every landmark.
    rows[-5_000:] += 1e4
    feature_map = replace(build_landmark_features(rows[:100], 3.0), error=0.2)
    assert (
        feature_map.precision == np.float32
        and replace(feature_map, error=1e-5).precision == np.float64
    )

    def compute_objectives(train_set):
        fit_args = (
            EpsilonInsensitiveLoss(0.1, 0.3),
            Penalty.L2,
            [FitProblem(10.0), FitProblem(0.1, 2)],
            feature_map,
        )
        with bundles.bundled(train_set, feature_map) as bundled_set:
            return [
                [fit.objective for fit in minimise(dataset, *fit_args)]
                for dataset in (train_set, bundled_set)
            ]

    baseline_objectives, tiled_objectives = fit_on_split(
        make_vector_split(spark, rows, labels), compute_objectives
    )
    assert tiled_objectives == pytest.approx(baseline_objectives, rel=2e-4)


def test_landmark_sampling_skips_full_mapping_for_most_low_residual_rows(spark):
    n_mapped = spark.sparkContext.accumulator(0)

    class CountingKernelFeatures(KernelFeatures):
        def __call__(self, rows):
            n_mapped.add(len(rows) * (self.size > 64))
            return super().__call__(rows)

    rows, labels = make_noisy_sine_sum(20_000)
    feature_map = build_landmark_features(rows[:80], 0.1, CountingKernelFeatures)
    exp_variates = -np.log(
        (hash_uint64(hash_uint64(np.arange(len(rows), dtype=np.uint64)) + 7) + 0.5)
        / 2.0**64
    )
    expected_indices = np.argsort(
        -feature_map.unexplained(rows, feature_map(rows)) / exp_variates
    )[:50]

    def draw_with_representative_and_biased_samples(train_set):
        n_mapped.value = 0
        landmarks = kernels._sample_landmarks(train_set, feature_map, 50, 7)
        assert 0 < n_mapped.value < len(rows) / 2
        return landmarks, kernels._sample_landmarks(
            replace(train_set, sample=train_set.sample + 100), feature_map, 50, 7
        )

    for landmarks in fit_on_split(
        make_vector_split(spark, rows, labels),
        draw_with_representative_and_biased_samples,
    ):
        np.testing.assert_array_equal(landmarks, rows[expected_indices])
