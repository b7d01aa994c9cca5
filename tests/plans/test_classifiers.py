"""Test each classifier for optimality, agreement with a brute-force reference or generalisation, as applicable."""

from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.tissue import classifiers, neighbours, study
from tablewright.sources.catalog import CELL_SAMPLES
from tests import brute_force
from tests.brute_force import sigmoid, add_intercept_column
from tests.support import (
    assign_reference_folds,
    make_df,
    collect_rows,
    assign_reference_splits,
)

METRICS = ("cosine", "euclidean", "manhattan")


def part(data_dir, split_name):
    pdf = assign_reference_splits(
        pd.read_parquet(CELL_SAMPLES.path_in(data_dir)), "sample_id"
    )
    pdf = pdf[pdf.split_name == split_name]
    labels = pdf.target.to_numpy()
    return SimpleNamespace(
        ids=pdf.sample_id.to_numpy(),
        features=np.stack(pdf.features),
        labels=labels,
        signs=2.0 * labels - 1,
    )


@pytest.fixture(scope="module")
def train(data_dir):
    return part(data_dir, "train")


@pytest.fixture(scope="module")
def held_out(data_dir):
    return part(data_dir, "test")


@pytest.fixture(scope="module")
def nearest_labels(train, held_out):
    """Return the labels of each test sample's 40 nearest training samples, keyed by distance metric."""
    return {
        metric: train.labels[
            [
                brute_force.find_nearest_neighbours(
                    metric, row, train.features, train.ids, 40
                )
                for row in held_out.features
            ]
        ]
        for metric in METRICS
    }


@pytest.fixture(scope="module")
def cv_accuracies(train):
    """Return the exact cross-validated accuracy for k = 1 to 40, keyed by distance metric."""
    folds = assign_reference_folds(train.labels)
    accuracies = {}
    for metric in METRICS:
        accuracies[metric] = [Fraction(0)] * 40
        for in_fold in (folds == fold for fold in range(5)):
            train_features, train_ids = train.features[~in_fold], train.ids[~in_fold]
            labels = train.labels[~in_fold][
                [
                    brute_force.find_nearest_neighbours(
                        metric, row, train_features, train_ids, 40
                    )
                    for row in train.features[in_fold]
                ]
            ]
            is_correct = (2 * labels.cumsum(axis=1) > np.arange(1, 41)) == train.labels[
                in_fold, None
            ]
            for k_index, n_correct in enumerate(is_correct.sum(axis=0).tolist()):
                accuracies[metric][k_index] += Fraction(n_correct, 5 * len(labels))
    return accuracies


def collect_in_sample_order(df, samples):
    pdf = df.toPandas().set_index("sample_id", verify_integrity=True)
    assert len(pdf) == len(samples.ids)
    return pdf.loc[samples.ids]


def collect_linear_fit(df):
    indices, weights, objectives = zip(*collect_rows(df))
    assert indices == tuple(range(31)) and len(set(objectives)) == 1
    return np.array(weights), objectives[0]


def assert_reported(spark, output_dir, held_out, predicted, scores):
    [metrics] = spark.read.parquet(str(output_dir / "metrics")).collect()
    assert metrics.accuracy == pytest.approx(np.mean(predicted == held_out.labels))
    assert metrics.roc_auc == pytest.approx(
        brute_force.area_under_roc(held_out.labels, scores), abs=1e-3
    )


def log_loss_and_gradient(train, weights):
    scores = add_intercept_column(train.features) @ weights
    return np.logaddexp(0, -train.signs * scores).sum(), add_intercept_column(
        train.features
    ).T @ (sigmoid(scores) - train.labels)


def log_loss_hessian(train, weights):
    probabilities = sigmoid(add_intercept_column(train.features) @ weights)
    return (
        add_intercept_column(train.features).T * probabilities * (1 - probabilities)
    ) @ add_intercept_column(train.features)


def test_l2_logistic_model_is_optimal_and_round_trips_through_storage(
    spark, data_dir, tmp_path, train, held_out
):
    weights, objective = collect_linear_fit(
        classifiers.logistic_l2(spark, data_dir, tmp_path)
    )
    loss, gradient = log_loss_and_gradient(train, weights)
    is_penalised = np.arange(31) > 0
    assert objective == pytest.approx(loss + weights[1:] @ weights[1:] / 2)
    gradient += is_penalised * weights
    hessian = log_loss_hessian(train, weights) + np.diag(is_penalised)
    assert gradient @ np.linalg.solve(hessian, gradient) < 1e-6 * objective
    probabilities = sigmoid(add_intercept_column(held_out.features) @ weights)
    assert_reported(spark, tmp_path, held_out, probabilities > 0.5, probabilities)

    scored_df = classifiers.score_with_saved_classifier(spark, data_dir)
    for split_name, samples in (("train", train), ("test", held_out)):
        pdf = collect_in_sample_order(
            scored_df.where(scored_df.split_name == split_name), samples
        )
        np.testing.assert_allclose(
            pdf.probability,
            sigmoid(add_intercept_column(samples.features) @ weights),
            atol=1e-8,
        )
        assert (pdf.predicted == (pdf.probability > 0.5)).all()


def test_l1_logistic_model_is_optimal_and_sparse(spark, data_dir, train):
    weights, objective = collect_linear_fit(classifiers.logistic_l1(spark, data_dir))
    loss, gradient = log_loss_and_gradient(train, weights)
    assert objective == pytest.approx(loss + np.abs(weights).sum())
    is_active = weights != 0
    hessian = log_loss_hessian(train, weights)
    kkt_residual = gradient[is_active] + np.sign(weights[is_active])
    newton_step = -np.linalg.solve(hessian[np.ix_(is_active, is_active)], kkt_residual)
    assert -kkt_residual @ newton_step < 1e-6 * objective
    assert (
        0 < is_active.sum() < 31
        and np.abs(gradient + hessian[:, is_active] @ newton_step)[~is_active].max()
        <= 1.001
    )


def test_linear_svm_objective_is_close_to_dual_lower_bound(
    spark, data_dir, tmp_path, train, held_out
):
    weights, objective = collect_linear_fit(
        classifiers.svm_linear(spark, data_dir, tmp_path)
    )
    signed_features = add_intercept_column(train.features) * train.signs[:, None]
    assert objective == pytest.approx(
        np.maximum(0, 1 - signed_features @ weights).sum()
        + weights[1:] @ weights[1:] / 2
    )

    # Iteratively reweighted least squares converges slowly to the optimum; its multipliers give the dual objective.
    penalty = np.diag(np.arange(31) > 0)
    irls_weights = weights
    for _ in range(1000):
        abs_residuals = np.maximum(np.abs(1 - signed_features @ irls_weights), 1e-5)
        irls_weights = np.linalg.solve(
            penalty + (signed_features.T / (2 * abs_residuals)) @ signed_features,
            signed_features.T @ (1 + 1 / abs_residuals) / 2,
        )
    multipliers = (1 + (1 - signed_features @ irls_weights) / abs_residuals) / 2
    assert -0.01 < multipliers.min() and multipliers.max() < 1.01
    assert objective <= 1.003 * (
        multipliers.sum() - irls_weights[1:] @ irls_weights[1:] / 2
    )
    margins = add_intercept_column(held_out.features) @ weights
    assert_reported(spark, tmp_path, held_out, margins > 0, margins)


def cubic(rows, others, gamma):
    return (gamma * rows @ others.T) ** 3


def radial(rows, others, gamma):
    return np.array(
        [np.exp(-gamma * np.square(others - row).sum(axis=1)) for row in rows]
    )


@pytest.mark.parametrize(
    ("query", "kernel"),
    [(classifiers.svm_polynomial, cubic), (classifiers.svm_rbf, radial)],
)
def test_kernel_svm_agrees_with_exact_solver(
    spark, data_dir, train, held_out, query, kernel
):
    scored = collect_in_sample_order(query(spark, data_dir), held_out)
    gamma = 1 / (30 * train.features.var())
    coefficients, intercept = brute_force.exact_svm(
        kernel(train.features, train.features, gamma), train.labels
    )
    margins = (
        kernel(held_out.features, train.features, gamma) @ coefficients + intercept
    )
    assert np.mean(scored.predicted == (margins > 0)) >= 0.98
    assert np.median(np.abs(scored.margin - margins)) < 0.05
    assert (scored.predicted == (scored.margin > 0)).all()
    assert scored.sort_values("margin").probability.is_monotonic_increasing
    assert (
        np.mean((scored.probability - scored.target) ** 2) < 0.8 * scored.target.var()
    )


def gini(weights, labels, is_left):
    class_weights = np.array(
        [
            [weights[(labels == label) & mask].sum() for label in (0, 1)]
            for mask in (is_left, ~is_left)
        ]
    )
    return sum(leaf.prod() / leaf.sum() for leaf in class_weights if leaf.any())


def test_adaboost_rounds_match_recomputation_on_training_data(
    spark, data_dir, tmp_path, train, held_out
):
    stumps = (
        classifiers.adaboost_stumps(spark, data_dir, tmp_path)
        .orderBy("round_no")
        .collect()
    )
    assert [stump.round_no for stump in stumps] == list(range(1, 101))
    coarse_grid = np.quantile(
        train.features, np.arange(1, 32) / 32, axis=0, method="lower"
    )
    weights = np.ones(len(train.labels))
    margins = np.zeros(len(held_out.labels))
    for stump in stumps:
        is_left = train.features[:, stump.feature_no - 1] <= stump.threshold
        if stump.round_no % 20 == 1:
            candidate_impurities = [
                gini(weights, train.labels, mask)
                for thresholds in coarse_grid
                for mask in (train.features <= thresholds).T
            ]
            assert gini(weights, train.labels, is_left) <= min(candidate_impurities) * (
                1 + 1e-9
            )
        is_misclassified = (
            np.where(is_left, stump.class_low, stump.class_high) != train.labels
        )
        error = weights[is_misclassified].sum() / weights.sum()
        assert (stump.weighted_error, stump.vote) == pytest.approx(
            (error, np.log((1 - error) / error))
        )
        weights[is_misclassified] *= np.exp(stump.vote)
        predictions = np.where(
            held_out.features[:, stump.feature_no - 1] <= stump.threshold,
            stump.class_low,
            stump.class_high,
        )
        margins += stump.vote * (2 * predictions - 1)
    assert np.mean((margins > 0) == held_out.labels) >= 0.8
    assert_reported(spark, tmp_path, held_out, margins > 0, margins)


def test_random_forest_generalises_to_test_set(spark, data_dir, tmp_path, held_out):
    scored = collect_in_sample_order(
        classifiers.random_forest(spark, data_dir, tmp_path), held_out
    )
    assert (
        scored.probability.between(0, 1).all()
        and (scored.predicted == (scored.probability > 0.5)).all()
    )
    assert np.mean(scored.predicted == held_out.labels) >= 0.86
    assert brute_force.area_under_roc(held_out.labels, scored.probability) >= 0.94
    assert_reported(spark, tmp_path, held_out, scored.predicted, scored.probability)


def test_knn_predicts_majority_label_of_five_neighbours(
    spark, data_dir, held_out, nearest_labels
):
    expected = [
        (metric, sample_id, label, probability, int(probability > 0.5))
        for metric in METRICS
        for sample_id, label, probability in zip(
            held_out.ids, held_out.labels, nearest_labels[metric][:, :5].mean(axis=1)
        )
    ]
    assert sorted(
        map(tuple, neighbours.knn_classify(spark, data_dir).collect())
    ) == sorted(expected)


def test_knn_tuning_matches_exact_cross_validation(spark, data_dir, cv_accuracies):
    assert collect_rows(neighbours.knn_tuning(spark, data_dir), "metric", "k") == [
        (
            metric,
            k_index + 1,
            float(accuracy),
            k_index == accuracies.index(max(accuracies)),
        )
        for metric, accuracies in cv_accuracies.items()
        for k_index, accuracy in enumerate(accuracies)
    ]


def test_fold_accuracies_average_to_cv_accuracy(spark, data_dir, train, cv_accuracies):
    actual = (
        neighbours.knn_fold_accuracy(spark, data_dir).toPandas().sort_values("fold_no")
    )
    assert len(actual) == 3 * 40 * 5 and actual.accuracy.equals(
        actual.n_correct / actual.n_samples
    )
    for (metric, k), folds in actual.groupby(["metric", "k"]):
        accuracies = cv_accuracies[metric]
        assert (
            folds.n_samples.tolist()
            == np.bincount(assign_reference_folds(train.labels)).tolist()
        )
        assert (
            sum(map(Fraction, folds.n_correct, folds.n_samples)) / 5
            == accuracies[k - 1]
        )
        expected_summary = (
            float(accuracies[k - 1]),
            pytest.approx(folds.accuracy.std(ddof=0)),
            k - 1 == accuracies.index(max(accuracies)),
        )
        assert (
            list(zip(folds.cv_accuracy, folds.cv_stddev, folds.is_best))
            == [expected_summary] * 5
        )


def test_roc_curves_have_one_point_per_test_sample(spark, data_dir, held_out):
    curves = study.classifier_roc_curves(spark, data_dir).toPandas().groupby("model")
    assert len(curves) == 10
    for name, curve in curves:
        assert sorted(curve.sample_id) == sorted(held_out.ids)
        is_predicted_positive = (
            curve.probability.to_numpy()[:, None] <= curve.probability.to_numpy()
        )
        for rate, target in (("fpr", 0), ("tpr", 1)):
            np.testing.assert_allclose(
                curve[rate],
                is_predicted_positive[:, curve.target == target].mean(axis=1),
            )
        np.testing.assert_allclose(
            curve.roc_auc, brute_force.area_under_roc(curve.target, curve.probability)
        )
        assert name.startswith("knn") or curve.roc_auc.min() >= 0.85


def test_approximate_neighbours_have_high_recall(spark, data_dir, train, held_out):
    neighbours_by_sample = (
        neighbours.approx_neighbours(spark, data_dir)
        .toPandas()
        .sort_values("rank_no")
        .groupby("sample_id")
    )
    index_by_id = pd.Series(range(len(train.ids)), train.ids)
    hits = []
    for sample_id, row in zip(held_out.ids, held_out.features):
        nearest = neighbours_by_sample.get_group(sample_id)
        distances = brute_force.distances("euclidean", row, train.features)
        assert nearest.rank_no.tolist() == [1, 2, 3, 4, 5]
        assert (
            nearest.neighbour_id.is_unique and nearest.distance.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            nearest.distance, distances[index_by_id[nearest.neighbour_id]]
        )
        np.testing.assert_array_equal(
            nearest.neighbour_target, train.labels[index_by_id[nearest.neighbour_id]]
        )
        hits.extend(nearest.distance <= np.sort(distances)[4] + 1e-9)
    assert np.mean(hits) >= 0.95


def test_best_ensemble_prefers_random_forest_on_tie(spark):
    rows = [
        ("adaboost", 0.9, 0.97),
        ("random_forest", 0.9, 0.95),
        ("svm_rbf", 1.0, 1.0),
    ]
    best_models_df = study.select_best_ensemble(
        make_df(spark, rows, "model string, accuracy double, roc_auc double")
    )
    assert collect_rows(best_models_df) == [
        ("accuracy", "random_forest", 0.9),
        ("roc_auc", "adaboost", 0.97),
    ]
