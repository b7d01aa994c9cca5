import numpy as np
import pytest

from tablewright.learning import bundles
from tablewright.learning.kernels import (
    CubicKernel,
    KernelFeatures,
    RadialKernel,
    fit_kernel_features,
)
from tablewright.learning.losses import EpsilonInsensitiveLoss
from tablewright.learning.newton import Penalty, FitProblem, minimise
from tablewright.learning.svr import tune_svr
from tests.learning.support import fit_on_split, make_vector_split


@pytest.fixture(autouse=True)
def bundles_of_few_rows(monkeypatch):
    monkeypatch.setattr(bundles, "MIN_BUNDLES", 64)
    monkeypatch.setattr(bundles, "MIN_BLOCKS", 3)


def make_noisy_sine(n_rows):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(n_rows, 1))
    features[:2, 0] = 30, -40
    return features, np.sin(2 * features[:, 0]) + rng.normal(0, 0.2, n_rows)


@pytest.mark.parametrize("kernel", [RadialKernel(0.5), CubicKernel(0.5)])
def test_bundled_fit_reaches_same_objective_without_remapping_rows_each_pass(
    spark, kernel
):
    n_mapped = spark.sparkContext.accumulator(0)

    class CountingKernelFeatures(KernelFeatures):
        def __call__(self, rows):
            n_mapped.add(len(rows))
            return super().__call__(rows)

    def fit_with_and_without_bundling(train_set):
        feature_map = CountingKernelFeatures(
            **vars(fit_kernel_features(train_set, kernel))
        )
        fit_args = (
            EpsilonInsensitiveLoss(0.1, 0.3),
            Penalty.L2,
            [FitProblem(10.0), FitProblem(1.0, 2)],
            feature_map,
        )
        baseline_fits = minimise(train_set, *fit_args)
        with bundles.bundled(train_set, feature_map) as bundled_set:
            n_mapped.value = 0
            assert bundled_set.n_rows == train_set.n_rows
            return baseline_fits, minimise(bundled_set, *fit_args)

    baseline_fits, bundled_fits = fit_on_split(
        make_vector_split(spark, *make_noisy_sine(20_000)),
        fit_with_and_without_bundling,
    )
    assert [fit.objective for fit in bundled_fits] == pytest.approx(
        [fit.objective for fit in baseline_fits], rel=2e-4
    )
    assert n_mapped.value < 20_000 / 2


def test_bundled_tuning_matches_unbundled_regardless_of_partitioning(
    spark, monkeypatch
):
    def compute_cv_errors(n_partitions):
        split = make_vector_split(spark, *make_noisy_sine(10_000), n_partitions)
        return fit_on_split(split, tune_svr, costs=[1.0], gammas=[1.0]).cv_errors

    bundled_errors = compute_cv_errors(2)
    assert compute_cv_errors(9) == pytest.approx(bundled_errors, rel=1e-8)
    monkeypatch.undo()
    assert compute_cv_errors(2) == pytest.approx(bundled_errors, rel=1e-3)
