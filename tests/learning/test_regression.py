import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sin

from tablewright.errors import ConvergenceError
from tablewright.learning import categorical, linear, quadratics
from tablewright.learning.moments import SplitMoments
from tablewright.learning.polynomial import fit_polynomials
from tablewright.learning.quadratics import solve_l1
from tablewright.learning.svr import COST_GRID, GAMMA_GRID, tune_svr
from tablewright.operators.splits import FOLD, split_rows
from tests import brute_force
from tests.learning.support import fit_on_split, make_vector_split
from tests.support import count_jobs, assign_reference_splits


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 300))
    brand = rng.choice(["x", "y", "z", None], 300)
    columns = {
        "id": range(300),
        "a": a,
        "twice.a": 2 * a + 1,
        "b": 1e6 + b,
        "constant": 0.1,
        "brand": brand,
        "twin": brand,
    }
    table = assign_reference_splits(pd.DataFrame(columns), "id", with_validation=True)
    table.loc[0, "brand"] = "z only in test"
    table["model"] = ["a only in test", *(f"m{i % 70}" for i in range(299))]
    table["plate"] = table.id.astype(str)
    return table.assign(
        line=3 * table.a + 5,
        curve=table.a**3 - table.a * (table.b - 1e6) + (table.brand == "y"),
    )


@pytest.fixture(scope="module")
def split(spark, table):
    return split_rows(
        spark.createDataFrame(table.drop(columns="split_name")),
        "id",
        0.2,
        0.25,
        n_folds=5,
    )


def test_least_squares_splits_weight_evenly_across_collinear_features(split, table):
    moments = SplitMoments.of(split, ["a", "twice.a", "constant"], "line")
    with pytest.raises(linear.SingularSystemError):
        linear.closed_form(moments)
    half_weight = pytest.approx(1.5 * table.a[table.split_name == "train"].std(ddof=0))
    assert linear.fit_least_squares(moments).weights == {
        "a": half_weight,
        "twice.a": half_weight,
        "constant": 0.0,
    }


def test_forward_selection_picks_first_collinear_feature_and_stops_without_improvement(
    split,
):
    selection = linear.forward_selection(
        SplitMoments.of(split, ["constant", "b", "twice.a", "a"], "line")
    )
    assert selection.validation_r2 == {"twice.a": pytest.approx(1)}


def test_tune_penalty_breaks_ties_with_smaller_alpha(split):
    tuned = linear.tune_penalty(
        SplitMoments.of(split, ["a", "constant"], "line"),
        linear.lasso_weights,
        [100.0, 10.0],
    )
    assert tuned.alpha == 10 and set(tuned.model.weights.values()) == {0.0}


def test_linear_model_save_load_round_trip(spark, split, tmp_path):
    model = linear.fit_least_squares(SplitMoments.of(split, ["a", "b"], "curve"))
    model.save(spark, str(tmp_path / "model"))
    assert linear.LinearModel.load(spark, str(tmp_path / "model")) == model


@pytest.mark.parametrize("seed", range(20))
def test_l1_solution_meets_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 8)) + rng.normal(
        0, 0.01, (40, 8)
    )
    rows = np.column_stack(
        [rows * 10.0 ** rng.integers(-2, 3, 8), rows[:, 0], rows[:, 0], np.zeros(40)]
    )
    gram = rows.T @ rows
    rhs = rows.T @ rng.normal(size=40)
    weights = solve_l1(gram, rhs, 0.1)
    negative_gradient = rhs - gram @ weights
    np.testing.assert_allclose(
        negative_gradient[weights != 0], 0.1 * np.sign(weights[weights != 0]), atol=1e-6
    )
    assert np.abs(negative_gradient).max() <= 0.1 + 1e-6


def test_solve_l1_raises_when_max_steps_is_exceeded(monkeypatch):
    monkeypatch.setattr(quadratics, "MAX_STEPS_PER_VARIABLE", 1)
    with pytest.raises(ConvergenceError):
        solve_l1(np.eye(2), np.ones(2), 0.1)


@pytest.mark.parametrize("features", [["a", "b"], ["a", "twice.a", "b", "constant"]])
def test_polynomial_fit_is_exact_at_or_above_true_degree(split, features):
    df = split.rows.withColumn("cubic", expr("pow(a, 3) - a * (b - 1e6)"))
    moments = SplitMoments.of(split, features, "curve")
    predictions = fit_polynomials(
        df.where("split_name = 'train'"), moments, "cubic", [2, 3, 5]
    ).predictions()
    quadratic_error, cubic_error, quintic_error = df.agg(
        *(F.max(F.abs(value - col("cubic"))) for value in predictions.values())
    ).first()
    assert quadratic_error > 1 and cubic_error < 1e-7 and quintic_error < 1e-5


def test_polynomial_fit_on_constant_feature_predicts_mean(split, table):
    models = fit_polynomials(
        split.train, SplitMoments.of(split, ["constant"], "line"), "line", [2]
    )
    assert split.test.select(models.predictions()[2]).first()[0] == pytest.approx(
        table.line[table.split_name == "train"].mean()
    )


@pytest.mark.parametrize(
    "categories", [["brand", "twin"], ["brand", "model"], ["plate", "brand", "model"]]
)
def test_one_hot_features_get_minimum_norm_weights(split, table, categories):
    model = categorical.fit_with_categories(
        split, ["a", "constant"], categories, "curve"
    )

    encoded = pd.get_dummies(table[["a", *categories]], drop_first=True).astype(float)
    is_train = table.split_name == "train"
    scaled = (
        (encoded - encoded[is_train].mean())
        / encoded[is_train].std(ddof=0).replace(0, 1)
    ).to_numpy()
    expected_weights = brute_force.least_squares(
        scaled[is_train], table.curve[is_train].to_numpy()
    )
    coefficients = dict(model.coefficients().collect())
    assert coefficients.pop("constant") == coefficients["brand_z only in test"] == 0
    assert coefficients == pytest.approx(
        dict(zip(["intercept", *encoded], expected_weights)), abs=1e-8
    )
    predictions = dict(model.score(split.rows).select("id", "predicted").collect())
    assert predictions == pytest.approx(
        dict(
            zip(table.id, brute_force.add_intercept_column(scaled) @ expected_weights)
        ),
        abs=1e-7,
    )


def test_highest_cardinality_column_needs_no_extra_scans_and_has_no_size_limit(
    spark, split, monkeypatch
):
    monkeypatch.setattr(categorical, "MAX_DENSE_TERMS", 10)

    def count_fit_jobs(*categories):
        return count_jobs(
            spark,
            lambda: categorical.fit_with_categories(split, ["a"], categories, "curve"),
        )

    assert count_fit_jobs("twin", "plate") <= count_fit_jobs("twin", "brand") + 1
    with pytest.raises(ValueError, match="Only one"):
        count_fit_jobs("model", "plate")


def test_svr_cv_errors_match_exact_solver(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(200, 3))
    labels = (
        np.sin(features[:, 0])
        + features[:, 1] * features[:, 2] / 3
        + rng.normal(0, 0.2, 200)
    )
    split = make_vector_split(spark, features, labels)
    folds = np.array(
        [fold for _, fold in sorted(split.rows.select("id", FOLD).collect())]
    )

    def compute_exact_cv_error(cost, gamma):
        gram = np.exp(-gamma * np.square(features[:, None] - features).sum(axis=2))
        fold_errors = []
        for is_holdout in (folds == fold for fold in range(5)):
            coefficients, intercept = brute_force.exact_svr(
                gram[~is_holdout][:, ~is_holdout], labels[~is_holdout], cost
            )
            fold_errors.append(
                np.mean(
                    (
                        gram[is_holdout][:, ~is_holdout] @ coefficients
                        + intercept
                        - labels[is_holdout]
                    )
                    ** 2
                )
            )
        return np.mean(fold_errors)

    expected = {
        (cost, gamma): compute_exact_cv_error(cost, gamma)
        for cost in COST_GRID
        for gamma in GAMMA_GRID
    }
    assert fit_on_split(
        split, tune_svr, kernel_tolerance=1e-4
    ).cv_errors == pytest.approx(expected, rel=0.01)


def test_svr_fits_sine_wave_and_is_robust_to_outlier(spark):
    features = np.linspace(-3, 3, 200)[:, None]
    labels = np.sin(2 * features[:, 0]) + 5 * (np.arange(200) == 100)
    split = make_vector_split(spark, features, labels)
    tuned = fit_on_split(split, tune_svr, costs=[0.01, 10.0], gammas=[0.001, 1.0])
    assert (tuned.cost, tuned.gamma) == (10.0, 1.0)
    abs_error = F.abs(tuned.prediction(col("features")) - sin(2 * col("features")[0]))
    assert split.rows.agg(F.max(abs_error)).first()[0] == pytest.approx(0.1, abs=0.01)
