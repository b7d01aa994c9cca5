"""Tests for evaluation metrics, ROC curves and calibration."""

import math

import numpy as np
import pytest

from tablewright.errors import ConvergenceError
from tablewright.operators import calibration, metrics, roc
from tablewright.operators.calibration import apply_sigmoids, fit_sigmoids
from tests import brute_force
from tests.support import make_df, collect_rows

SCORES_SCHEMA = "model string, target int, score double"


@pytest.fixture(scope="module")
def models():
    """Return targets and scores by model name, covering typical and edge cases."""
    rng = np.random.default_rng(4)
    targets = rng.integers(0, 2, 3000)
    signal = targets + rng.normal(size=3000)
    return {
        "plain": (targets, signal),
        "inverted": (targets, -1e6 * signal),
        "crowded": (targets, 0.5 + 1e-7 * signal),
        "tied": (targets, np.round(signal)),
        "separable": (targets, targets + rng.random(3000) / 2),
        "one outlier": (targets, np.append(signal[:-1], 1e5)),
        "constant": (targets, np.full(3000, 0.1)),
        "one class": (np.ones(10, int), signal[:10]),
    }


@pytest.fixture(scope="module")
def log(spark, models):
    rows = [
        (name, *row)
        for name, (targets, scores) in models.items()
        for row in zip(targets.tolist(), scores.tolist())
    ]
    return make_df(
        spark,
        [*rows, ("plain", None, 1.0), ("plain", 1, math.nan), ("unscored", 1, None)],
        SCORES_SCHEMA,
    )


def test_r2_is_null_for_constant_actuals(spark):
    rows = [
        ("a", 1.0, 2.0),
        ("a", 3.0, 3.0),
        ("a", 5.0, math.nan),
        *[("b", 0.1, 0.1)] * 7,
        (None, 1.0, 1.0),
    ]
    metrics_df = metrics.compute_regression_metrics(
        make_df(spark, rows, "model string, actual double, predicted double"), ["model"]
    )
    assert collect_rows(metrics_df) == [
        ("a", 2, 0.5, 0.5, 0.5),
        ("b", 7, 0.0, 0.0, None),
    ]


def test_confusion_metrics_are_zero_when_denominator_is_zero(spark):
    df = make_df(spark, [(0, 0), (0, None), (None, 1)], "target int, predicted int")
    assert collect_rows(metrics.compute_confusion_metrics(df, [])) == [
        (0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0)
    ]


def test_tied_values_get_distinct_ranks(spark, without_adaptive_execution):
    df = make_df(
        spark,
        [("a", 0.5), ("b", 0.9), ("c", 0.5), ("d", None)],
        "model string, auc double",
    )
    assert [
        row[-1]
        for row in collect_rows(metrics.with_ranks(df, "model", {"auc": "place"}))
    ] == [3, 1, 2, None]


@pytest.mark.parametrize(
    ("area", "error"),
    [(roc.area_under_roc, 1e-12), (roc.approximate_area_under_roc, 0.002)],
)
def test_auc_equals_fraction_of_concordant_pairs(log, models, area, error):
    expected = {
        name: (
            targets.sum(),
            (1 - targets).sum(),
            pytest.approx(brute_force.area_under_roc(targets, scores), abs=error),
        )
        for name, (targets, scores) in models.items()
        if name != "one class"
    }
    assert {
        row.model: row[1:] for row in area(log, ["model"]).collect()
    } == expected | {"one class": (10, 0, None)}


def test_roc_curve_drops_collinear_intermediate_points(spark):
    rows = [
        ("a", target, float(9 - i)) for i, target in enumerate([1, 1, 1, 0, 0, 1, 0, 0])
    ] + [("b", 1, 0.5)]
    assert collect_rows(
        roc.roc_curve(make_df(spark, rows, SCORES_SCHEMA), ["model"]).drop("model")
    ) == [
        (0, None, 0.0, 0.0),
        (1, 9.0, 0.0, 0.25),
        (2, 7.0, 0.0, 0.75),
        (3, 5.0, 0.5, 0.75),
        (4, 4.0, 0.5, 1.0),
        (5, 2.0, 1.0, 1.0),
    ]


def test_sigmoid_fit_minimises_platt_loss_for_every_model(log, models):
    sigmoids_df = fit_sigmoids(log, ["model"])
    fits = {row.model: row for row in sigmoids_df.collect()}
    assert fits.keys() == models.keys()
    for name, fit in fits.items():
        loss, gradient = brute_force.platt_loss_and_gradient(
            *models[name], fit.slope, fit.intercept
        )
        assert (
            fit.mean_loss == pytest.approx(loss, abs=1e-9)
            and np.abs(gradient).max() < 1e-8
        ), name
    assert (
        fits["constant"].slope == fits["one class"].slope == 0
        and fits["inverted"].slope < 0
    )

    calibrated = apply_sigmoids(
        log.where("model = 'tied'"), sigmoids_df, ["model"]
    ).toPandas()
    assert calibrated.probability.mean() == pytest.approx(
        calibrated.target.mean(), abs=1e-3
    )


def test_sigmoid_fit_raises_when_max_passes_is_exceeded(log, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_PASSES", 0)
    with pytest.raises(ConvergenceError):
        fit_sigmoids(log, ["model"])
