"""Tests for the log queries that have no SQL equivalent."""

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.logs import quality, sql
from tablewright.sources.catalog import CLASSIFIER_LOG
from tests import brute_force


def test_approximate_auc_is_close_to_exact_auc(spark, data_dir, database):
    expected = {row[:3]: row[3] for row in database.sql(sql.ROC_AUC).fetchall()}
    actual = {
        row[:3]: row[3] for row in quality.approx_roc_auc(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=0.002)


def test_calibration_is_optimal_and_applied_to_every_valid_row(
    spark, data_dir, tmp_path
):
    fits = {
        row.model: row
        for row in quality.calibrate_scores(spark, data_dir, tmp_path).collect()
    }
    valid_by_model = (
        pd.read_parquet(CLASSIFIER_LOG.path_in(data_dir))
        .dropna(subset=["target", "score"])
        .groupby("model")
    )
    output_by_model = pd.read_parquet(tmp_path / "probabilities").groupby("model")
    assert (
        {name: fit.n_rows for name, fit in fits.items()}
        == valid_by_model.size().to_dict()
        == output_by_model.size().to_dict()
    )
    for name, rows in output_by_model:
        fit = fits[name]
        loss, gradient = brute_force.platt_loss_and_gradient(
            rows.target.to_numpy(), rows.score.to_numpy(), fit.slope, fit.intercept
        )
        assert (
            fit.mean_loss == pytest.approx(loss, abs=1e-9)
            and np.abs(gradient).max() < 1e-9
        )
        np.testing.assert_allclose(
            rows.probability,
            brute_force.sigmoid(fit.slope * rows.score + fit.intercept),
            atol=1e-12,
        )
