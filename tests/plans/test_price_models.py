"""Test the price models against in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tablewright.learning.kernels import KERNEL_TOLERANCE
from tablewright.plans.listings.estimates import listings_price_estimates
from tablewright.plans.listings.sql import (
    CONVERT_PRICES,
    IMPUTE_LISTING_SPECS,
    LISTINGS_CLEAN_EXPORT,
)
from tablewright.plans.prices import design, models, study
from tablewright.plans.prices.design import FEATURES
from tablewright.sources.catalog import LISTINGS, PRICED_CARS
from tablewright.streaming.cars import stream_price_scoring
from tests import brute_force
from tests.brute_force import add_intercept_column
from tests.support import (
    assign_reference_folds,
    make_df,
    collect_rows,
    assign_reference_splits,
)

ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
TERMS = ("intercept", *FEATURES)
HOLDOUT_SPLITS = ("test", "validation")


class InMemoryCarDataset:
    """In-memory car dataset with train/validation/test splits and standardised features."""

    def __init__(self, table, key):
        self.table = assign_reference_splits(table, key, with_validation=True)
        self.is_train = self.in_split("train")
        self.features, self.labels = (
            self.standardised(self.table[list(FEATURES)]),
            self.table.price_z.to_numpy(),
        )

    def in_split(self, name):
        return (self.table.split_name == name).to_numpy()

    def standardised(self, columns):
        values = columns.to_numpy(float)
        std = values[self.is_train].std(axis=0)
        return (values - values[self.is_train].mean(axis=0)) / np.where(std > 0, std, 1)

    def fit(self, method, *parameters, features=None):
        features = self.features if features is None else features
        weights = method(
            features[self.is_train], self.labels[self.is_train], *parameters
        )
        return weights, add_intercept_column(features) @ weights

    def errors(self, predictions, split_name):
        mask = self.in_split(split_name)
        return (mask.sum(), *brute_force.errors(self.labels[mask], predictions[mask]))

    def cv_error(self, method, alpha):
        features = self.features[self.is_train]
        labels = self.labels[self.is_train]
        folds = assign_reference_folds(np.zeros(len(labels)))
        fits = [
            (
                folds == fold,
                method(features[folds != fold], labels[folds != fold], alpha),
            )
            for fold in range(5)
        ]
        return np.mean(
            [
                np.mean(
                    (add_intercept_column(features[mask]) @ weights - labels[mask]) ** 2
                )
                for mask, weights in fits
            ]
        )

    def polynomial(self, degree):
        return self.fit(
            brute_force.least_squares,
            features=brute_force.monomial_columns(self.features, degree),
        )[1]


@pytest.fixture(scope="module")
def cars(data_dir):
    return InMemoryCarDataset(pd.read_parquet(PRICED_CARS.path_in(data_dir)), "car_id")


@pytest.fixture(scope="module")
def tuned(cars):
    """Return (CV error per alpha, best alpha, weights, predictions) for each regularised model."""
    results = {}
    for name, method in (("lasso", brute_force.lasso), ("ridge", brute_force.ridge)):
        cv_errors = {alpha: cars.cv_error(method, alpha) for alpha in ALPHAS}
        best_alpha = min(cv_errors, key=cv_errors.get)
        results[name] = (cv_errors, best_alpha, *cars.fit(method, best_alpha))
    return results


@pytest.fixture(scope="module")
def selection(cars):
    """Return the forward-selected features with their validation R², and the final model's predictions."""
    selected, predictions = {}, None
    while len(selected) < 4:
        candidates = {
            name: cars.fit(
                brute_force.least_squares,
                features=cars.standardised(cars.table[[*selected, name]]),
            )[1]
            for name in FEATURES
            if name not in selected
        }
        scores = {
            name: cars.errors(candidate, "validation")[-1]
            for name, candidate in candidates.items()
        }
        best_feature = max(scores, key=scores.get)
        if selected and scores[best_feature] <= max(selected.values()):
            break
        selected[best_feature], predictions = (
            scores[best_feature],
            candidates[best_feature],
        )
    return selected, predictions


def assert_errors(rows, cars, predictions, split_names=HOLDOUT_SPLITS):
    actual = {row.split_name: (row.n_rows, row.mse, row.mae, row.r2) for row in rows}
    assert actual == {
        name: pytest.approx(cars.errors(predictions, name), rel=1e-6)
        for name in split_names
    }


def collect_output(spark, output_dir, name="metrics"):
    return spark.read.parquet(str(output_dir / name)).collect()


@pytest.mark.parametrize(
    ("query", "method"),
    [
        (models.linreg_gradient_descent, brute_force.gradient_descent),
        (models.linreg_closed_form, brute_force.least_squares),
    ],
)
def test_unregularised_linear_models(spark, data_dir, tmp_path, cars, query, method):
    weights, predictions = cars.fit(method)
    assert dict(query(spark, data_dir, tmp_path).collect()) == pytest.approx(
        dict(zip(TERMS, weights)), abs=1e-10
    )
    assert_errors(collect_output(spark, tmp_path), cars, predictions)


def test_model_with_categorical_features(spark, data_dir, tmp_path, cars):
    encoded = pd.get_dummies(
        cars.table[[*FEATURES, "brand", "country"]], drop_first=True
    )
    weights, predictions = cars.fit(
        brute_force.least_squares, features=cars.standardised(encoded)
    )
    actual = dict(models.linreg_with_categories(spark, data_dir, tmp_path).collect())
    assert actual == pytest.approx(
        dict(zip(["intercept", *encoded], weights)), abs=1e-10
    )
    assert_errors(collect_output(spark, tmp_path), cars, predictions)


@pytest.mark.parametrize(
    ("name", "query"),
    [("lasso", models.lasso_grid_search), ("ridge", models.ridge_grid_search)],
)
def test_grid_search(spark, data_dir, tmp_path, cars, tuned, name, query):
    cv_errors, best_alpha, _, predictions = tuned[name]
    expected = [
        (alpha, pytest.approx(error, rel=1e-10), alpha == best_alpha)
        for alpha, error in cv_errors.items()
    ]
    assert collect_rows(query(spark, data_dir, tmp_path)) == expected
    assert_errors(collect_output(spark, tmp_path), cars, predictions)


def test_tuned_coefficients_have_exact_zeros(spark, data_dir, tuned):
    actual = {
        (row.model, row.term): row[2:]
        for row in models.tuned_model_coefficients(spark, data_dir).collect()
    }
    assert actual == {
        (name, term): (alpha, pytest.approx(weight, rel=1e-8, abs=0))
        for name, (_, alpha, weights, _) in tuned.items()
        for term, weight in zip(TERMS, weights)
    }


def test_actual_vs_predicted(spark, data_dir, cars, tuned):
    result = (
        models.actual_vs_predicted(spark, data_dir)
        .toPandas()
        .set_index(["model", "car_id"])
        .sort_index()
    )
    prices = cars.table.groupby("split_name").price_z
    for name, (*_, predictions) in tuned.items():
        expected = cars.table[["car_id", "split_name"]].assign(
            actual=cars.labels,
            predicted=predictions,
            actual_min=prices.transform("min"),
            actual_max=prices.transform("max"),
        )
        pd.testing.assert_frame_equal(
            result.loc[name], expected[~cars.is_train].set_index("car_id").sort_index()
        )


def test_errors_by_brand(spark, data_dir, cars):
    squared_errors = (cars.fit(brute_force.least_squares)[1] - cars.labels) ** 2
    holdout = cars.table.assign(squared=squared_errors)[~cars.is_train].fillna(
        {"brand": "no brand"}
    )
    actual = (
        models.price_errors_by_brand(spark, data_dir)
        .fillna({"brand": "no brand"})
        .collect()
    )
    assert {row.brand: row.mse for row in actual} == pytest.approx(
        holdout.groupby("brand").squared.mean().to_dict()
    )
    assert sum(row.n_rows for row in actual) == len(holdout)


def test_forward_selection(spark, data_dir, cars, selection):
    selected, predictions = selection
    test_r2 = pytest.approx(cars.errors(predictions, "test")[-1])
    expected = [
        (step, name, pytest.approx(r2), test_r2)
        for step, (name, r2) in enumerate(selected.items(), start=1)
    ]
    assert collect_rows(models.forward_selection(spark, data_dir)) == expected


def test_polynomial_sweep(spark, data_dir, cars):
    rows = models.polynomial_sweep(spark, data_dir).orderBy("degree").collect()
    for degree in (2, 3, 4):
        assert_errors(
            [row for row in rows if row.degree == degree],
            cars,
            cars.polynomial(degree),
            ("train", *HOLDOUT_SPLITS),
        )
    train_rows = [row for row in rows if row.split_name == "train"]
    assert [row.n_terms for row in train_rows] == [
        21,
        56,
        126,
        252,
        462,
        792,
        1287,
        2002,
        3003,
    ]
    assert np.diff([row.r2 for row in train_rows]).min() > -1e-6
    assert (
        len(rows) == 27
        and np.isfinite([(row.mse, row.mae, row.r2) for row in rows]).all()
    )


def write_outlier_and_compute_errors(table, data_dir):
    """Write the cars with a horsepower outlier in the last (training) row and return the exact polynomial fits' errors."""
    table = table.drop(columns="split_name")
    table.loc[table.index[-1], "horse_power"] = 1_000_000
    table.to_parquet(PRICED_CARS.path_in(data_dir), index=False)
    dataset = InMemoryCarDataset(table, "car_id")
    errors = {}
    for degree in (2, 3):
        terms = brute_force.monomial_columns(dataset.features, degree)
        _, predictions = dataset.fit(brute_force.balanced_least_squares, features=terms)
        for name in ("train", *HOLDOUT_SPLITS):
            errors[degree, name] = pytest.approx(
                dataset.errors(predictions, name), rel=1e-5
            )
    return errors


def test_sweep_low_degrees_stay_exact_with_extreme_outlier(spark, tmp_path, cars):
    expected = write_outlier_and_compute_errors(cars.table, tmp_path)
    rows = models.polynomial_sweep(spark, str(tmp_path)).orderBy("degree").collect()
    assert {row[:2]: row[3:] for row in rows if row.degree <= 3} == expected
    assert np.diff([row.r2 for row in rows if row.split_name == "train"]).min() > -1e-3


def test_study_low_degrees_stay_exact_with_extreme_outlier(spark, tmp_path, cars):
    expected = write_outlier_and_compute_errors(cars.table[-400:], tmp_path)
    actual = {
        row[:2]: row[2:]
        for row in study.price_regression_study(spark, str(tmp_path)).collect()
    }
    assert all(
        actual[f"polynomial_{degree}", name] == expected[degree, name]
        for degree in (2, 3)
        for name in HOLDOUT_SPLITS
    )


def test_svr_outperforms_linear_regression(spark, data_dir, tmp_path, cars):
    grid = models.svr_rbf_grid_search(spark, data_dir, tmp_path).toPandas()
    assert [
        row.relative_error <= KERNEL_TOLERANCE
        for row in collect_output(spark, tmp_path, "kernel_errors")
    ] == [True] * 4
    [best] = grid[grid.is_best].itertuples()
    assert len(grid) == 16 and best.cv_mse == grid.cv_mse.min()
    assert grid.test_r2.count() == grid.validation_r2.count() == 1
    _, linear_predictions = cars.fit(brute_force.least_squares)
    assert best.validation_r2 > cars.errors(linear_predictions, "validation")[-1] + 0.04
    assert best.test_r2 > cars.errors(linear_predictions, "test")[-1] + 0.04


def test_study_compares_fifteen_models(
    spark, data_dir, tmp_path, cars, tuned, selection
):
    rows = study.price_regression_study(spark, data_dir, tmp_path).collect()
    assert len({(row.model, row.split_name) for row in rows}) == len(rows) == 30
    reference_predictions = {
        "gradient_descent": cars.fit(brute_force.gradient_descent)[1],
        "closed_form": cars.fit(brute_force.least_squares)[1],
        "lasso": tuned["lasso"][-1],
        "ridge": tuned["ridge"][-1],
        "polynomial_2": cars.polynomial(2),
        "polynomial_3": cars.polynomial(3),
        "forward_selection": selection[1],
    }
    for name, predictions in reference_predictions.items():
        assert_errors([row for row in rows if row.model == name], cars, predictions)
    expected_counts = {
        "predictions": 15 * (~cars.is_train).sum(),
        "coefficients": 30,
        "chosen_parameters": 4,
    }
    assert {
        name: len(collect_output(spark, tmp_path, name)) for name in expected_counts
    } == expected_counts


def test_study_continues_when_closed_form_is_singular(spark, tmp_path, caplog):
    rows = [
        (i, None, 1.0 + i % 3, 4, 90 + i, 180 + 2 * i, None, None, 2 + i % 4, i / 10)
        for i in range(30)
    ]
    make_df(spark, rows, PRICED_CARS.ddl).write.parquet(PRICED_CARS.path_in(tmp_path))
    metrics = study.price_regression_study(spark, str(tmp_path)).toPandas()
    assert len(metrics) == 30 and set(metrics.n_rows) == {6}
    assert metrics[metrics.mse.isna()].model.tolist() == ["closed_form"] * 2
    assert "singular" in caplog.text
    assert dict(
        models.linreg_closed_form(spark, str(tmp_path)).collect()
    ) == dict.fromkeys(TERMS)


def test_listings_pipeline_model_stage_reruns_independently(
    spark, data_dir, database, tmp_path
):
    listings = InMemoryCarDataset(
        database.sql(LISTINGS_CLEAN_EXPORT).df(), "listing_id"
    )
    _, predictions = listings.fit(brute_force.least_squares)
    pipeline_rows = study.listings_to_price_model(spark, data_dir, tmp_path).collect()
    rerun_rows = study.model_cleaned_listings(
        spark, str(tmp_path / "cleaned.csv"), tmp_path
    ).collect()
    for rows in (pipeline_rows, rerun_rows):
        assert_errors(rows, listings, predictions, ("train", *HOLDOUT_SPLITS))
    assert {row.term for row in collect_output(spark, tmp_path, "coefficients")} == set(
        TERMS
    )


def test_every_listing_gets_a_usd_estimate(spark, data_dir, database):
    cleaned = InMemoryCarDataset(database.sql(LISTINGS_CLEAN_EXPORT).df(), "listing_id")
    weights, _ = cleaned.fit(
        brute_force.least_squares,
        features=cleaned.table[list(FEATURES)].to_numpy(float),
    )
    listings = database.sql(IMPUTE_LISTING_SPECS).df().set_index("listing_id")
    prices = database.sql(CONVERT_PRICES).df().set_index("listing_id")
    predicted_z_scores = (
        add_intercept_column(listings[list(FEATURES)].to_numpy(float)) @ weights
    )
    expected = listings[[]].assign(
        split_name=cleaned.table.set_index("listing_id").split_name,
        price_usd=prices.price_usd,
        estimated_usd=predicted_z_scores * prices.price_usd.std()
        + prices.price_usd.mean(),
    )
    actual = (
        listings_price_estimates(spark, data_dir).toPandas().set_index("listing_id")
    )
    pd.testing.assert_frame_equal(
        actual.sort_index(), expected.fillna({"split_name": "dropped"}).sort_index()
    )


@pytest.mark.parametrize(
    ("price", "seats"), [("USD {}", "many"), ("on request", "5 Seater")]
)
def test_estimates_are_null_when_a_feature_or_price_is_all_null(
    spark, tmp_path, price, seats
):
    rows = [
        (i, None, price.format(100 + i), "2.0", "4", "90", "180", seats, None, None)
        for i in range(10)
    ]
    make_df(spark, rows, LISTINGS.ddl).write.parquet(LISTINGS.path_in(tmp_path))
    assert [
        row.estimated_usd
        for row in listings_price_estimates(spark, str(tmp_path)).collect()
    ] == [None] * 10


def test_model_stage_rejects_missing_success_marker_or_wrong_header(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(
        "a,b,c,d,e,f,g,h,i,j\n1,x,2.0,4,90,180,x,x,5,0.5\n"
    )
    with pytest.raises(ValueError, match="no finished output"):
        study.model_cleaned_listings(spark, str(tmp_path))
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(Exception, match="header"):
        study.model_cleaned_listings(spark, str(tmp_path))


def test_streaming_predictions_match_batch_model(spark, data_dir, cars):
    expected = dict(zip(cars.table.car_id, cars.fit(brute_force.least_squares)[1]))
    actual = stream_price_scoring(spark, data_dir).collect()
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        expected, abs=1e-10
    )


def test_approx_iqr_filter_stays_within_error_bound(spark, data_dir, cars):
    flagged = design.approx_iqr_filter(spark, data_dir).toPandas()
    [q1], [q3], n_rows = set(flagged.q1), set(flagged.q3), len(cars.labels)
    for probability, estimate in ((0.25, q1), (0.75, q3)):
        assert (cars.labels < estimate).sum() <= (probability + 0.001) * n_rows + 1
        assert (cars.labels <= estimate).sum() >= (probability - 0.001) * n_rows - 1
    assert len(flagged) == n_rows
    assert flagged.is_kept.equals(
        flagged.price_z.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    )
