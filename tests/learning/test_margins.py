import numpy as np
import pytest

from tablewright.errors import ConvergenceError
from tablewright.learning import blocks, kernels, newton, training
from tablewright.learning.kernels import (
    CubicKernel,
    RadialKernel,
    default_gamma,
    fit_kernel_features,
)
from tablewright.learning.losses import Path, EpsilonInsensitiveLoss
from tablewright.learning.margins import MarginClassifier, fit_logistic, fit_svm
from tablewright.learning.newton import Penalty
from tests import brute_force
from tests.learning.support import fit_on_split, make_ring_dataset, make_vector_split
from tests.support import make_df, collect_rows


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(blocks, "COLLECTED_PARTS", 2)
    row_blocks = blocks.RowBlocks.of(
        spark.range(10, numPartitions=16).selectExpr("array(id, 1)")
    )
    assert row_blocks.sum(lambda rows: rows.sum(axis=0), (2,)).tolist() == [45, 10]


@pytest.mark.parametrize("vector", [[1.0], [1.0, None], [1.0, float("nan")], None])
def test_rejects_ragged_or_missing_features(spark, vector):
    row_blocks = blocks.RowBlocks.of(
        make_df(spark, [([1.0, 2.0],), (vector,)], "features array<double>", 1)
    )
    with pytest.raises(Exception, match="same length"):
        row_blocks.sum(lambda rows: rows.sum(axis=0), (2,))


@pytest.mark.parametrize("kernel", [RadialKernel(0.3), CubicKernel(0.3)])
def test_feature_map_reproduces_kernel_with_enough_landmarks(spark, kernel):
    rows, labels = (np.repeat(values, 3, axis=0) for values in make_ring_dataset(40))
    feature_map = fit_on_split(
        make_vector_split(spark, rows, labels), fit_kernel_features, kernel=kernel
    )
    assert feature_map.size <= 40
    np.testing.assert_allclose(
        feature_map(rows) @ feature_map(rows).T, kernel(rows, rows), atol=1e-6
    )


def test_samples_landmarks_from_all_rows_until_tolerance_is_met(spark, monkeypatch):
    monkeypatch.setattr(training, "SAMPLE_ROWS", 300)
    rows, labels = make_ring_dataset(1_000)
    fit_kwargs = {"kernel": RadialKernel(2.0), "tolerance": 0.02}
    feature_map, repartitioned_map = (
        fit_on_split(
            make_vector_split(spark, rows, labels, n), fit_kernel_features, **fit_kwargs
        )
        for n in (2, 5)
    )
    exact = feature_map.kernel(rows, rows)
    approximate = feature_map(rows) @ feature_map(rows).T
    np.fill_diagonal(approximate, 1)
    assert (
        feature_map.size > 300
        and feature_map.error <= 0.02
        and np.array_equal(feature_map.landmarks, repartitioned_map.landmarks)
    )
    assert feature_map.error == pytest.approx(
        np.linalg.norm(exact - approximate) / np.linalg.norm(exact), rel=0.15
    )
    assert np.linalg.norm(exact - approximate) <= 0.02 * np.linalg.norm(exact)


def test_raises_when_kernel_needs_too_many_landmarks(spark, monkeypatch):
    monkeypatch.setattr(kernels, "FEASIBLE_LANDMARKS", 100)
    with pytest.raises(ConvergenceError, match="landmarks"):
        fit_on_split(
            make_vector_split(spark, *make_ring_dataset(500)),
            fit_kernel_features,
            kernel=RadialKernel(2.0),
            tolerance=1e-3,
        )


def test_loss_with_slack_matches_minimum_over_penalised_row_offset():
    residuals = np.linspace(-1, 1, 41)[None]
    offsets = np.linspace(-1, 1, 20_001)[:, None]
    expected_loss = (
        np.maximum(np.abs(residuals - offsets) - 0.1, 0) + offsets**2 / (2 * 0.4)
    ).min(axis=0)

    def compute_loss_terms(shift):
        return EpsilonInsensitiveLoss(0.1, 1.0)(
            Path([residuals + shift], [np.array([[0.05]])], give=0.4), np.zeros(41)
        )

    np.testing.assert_allclose(compute_loss_terms(0).loss[0], expected_loss, atol=1e-7)
    np.testing.assert_allclose(
        compute_loss_terms(0).slope,
        (sum(compute_loss_terms(1e-6)[:2]) - sum(compute_loss_terms(-1e-6)[:2])) / 2e-6,
        atol=1e-7,
    )


def test_fit_raises_when_max_passes_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError, match="1 passes"):
        fit_on_split(make_vector_split(spark, *make_ring_dataset(50)), fit_logistic)


def test_rbf_svm_matches_exact_objective_and_round_trips_through_save(spark, tmp_path):
    features, labels = make_ring_dataset(120)
    split = make_vector_split(spark, features, labels)
    gamma = fit_on_split(split, default_gamma)
    assert gamma == pytest.approx(1 / (4 * features.var()))
    model = fit_on_split(split, fit_svm, kernel="rbf")
    gram = np.exp(-gamma * np.square(features[:, None] - features).sum(axis=2))
    coefficients, _ = brute_force.exact_svm(gram, labels, tolerance=1e-6)
    dual_objective = np.abs(coefficients).sum() - coefficients @ gram @ coefficients / 2
    assert model.objective == pytest.approx(dual_objective, rel=2e-3)

    model.save(spark, str(tmp_path / "model"))
    loaded = MarginClassifier.load(spark, str(tmp_path / "model"))
    assert collect_rows(loaded.score(split.rows)) == collect_rows(
        model.score(split.rows)
    )


@pytest.mark.parametrize("penalty", [Penalty.L1, Penalty.L2])
def test_single_class_input_yields_finite_weights(spark, penalty):
    split = make_vector_split(spark, make_ring_dataset(20)[0], np.ones(20, int))
    model = fit_on_split(split, fit_logistic, penalty=penalty)
    assert (
        np.isfinite(model.weights).all()
        and model.score(split.rows).where("predicted = 0").isEmpty()
    )


def test_all_zero_features_predict_majority_class(spark):
    split = make_vector_split(
        spark, np.zeros((30, 2)), (np.arange(30) < 20).astype(int)
    )
    assert (
        fit_on_split(split, fit_svm, kernel="polynomial")
        .score(split.rows)
        .where("predicted = 0")
        .isEmpty()
    )


def test_fit_recovers_from_cache_eviction_and_leaks_no_cached_rdds(spark):
    def get_cached_rdd_ids():
        return list(spark.sparkContext._jsc.getPersistentRDDs())

    def fit_before_and_after_eviction(train_set):
        before = fit_logistic(train_set)
        [rdd_id] = get_cached_rdd_ids()
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            rdd_id, True
        )
        return before, fit_logistic(train_set)

    before, after = fit_on_split(
        make_vector_split(spark, *make_ring_dataset(100)), fit_before_and_after_eviction
    )
    assert (
        after.weights == pytest.approx(before.weights, rel=1e-9)
        and not get_cached_rdd_ids()
    )


def test_rejects_unknown_kernel(spark):
    with pytest.raises(ValueError, match="sigmoid"):
        fit_on_split(
            make_vector_split(spark, *make_ring_dataset(10)), fit_svm, kernel="sigmoid"
        )
