"""Standalone queries for each price model. Holdout metrics are written to ``metrics`` in the output directory."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablewright.learning import linear
from tablewright.learning.categorical import fit_with_categories
from tablewright.learning.kernels import kernel_errors
from tablewright.learning.linear import LinearModel, SingularSystemError, TunedModel
from tablewright.learning.moments import SplitMoments
from tablewright.learning.polynomial import count_terms, fit_polynomials
from tablewright.learning.svr import TunedSvr, tune_svr
from tablewright.learning.training import training_set
from tablewright.operators.metrics import compute_regression_metrics
from tablewright.operators.scaling import Scaler, fit_scaler
from tablewright.operators.splits import SPLIT, TEST, VALIDATION, Split
from tablewright.plans.prices.design import (
    FEATURES,
    KEY,
    LABEL,
    N_FOLDS,
    predict_by_model,
    compute_holdout_metrics,
    load_split,
)
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

REGULARIZED_SOLVERS = {"lasso": linear.lasso_weights, "ridge": linear.ridge_weights}
POLYNOMIAL_DEGREES = range(2, 11)
CATEGORICAL_COLUMNS = ("brand", "country")


def try_solve_normal_equations(moments: SplitMoments) -> LinearModel | None:
    """Solve the normal equations, or log a warning and return None if they are singular."""
    try:
        return linear.closed_form(moments)
    except SingularSystemError as error:
        logger.warning("The closed form is singular: %s", error)
        return None


def get_terms_or_nulls(model: LinearModel | None) -> Iterable[tuple[str, float | None]]:
    """Return a model's (term, weight) pairs, with null weights if ``model`` is None."""
    return (
        model.terms() if model else [(term, None) for term in ("intercept", *FEATURES)]
    )


def build_null_metrics(split: Split, model_name: str) -> DataFrame:
    """Return null metrics in the ``compute_holdout_metrics`` schema for a model that could not be fitted."""
    rows = [
        (model_name, subset, split.sizes[subset], None, None, None)
        for subset in (VALIDATION, TEST)
        if split.sizes[subset]
    ]
    schema = "model string, split_name string, n_rows bigint, mse double, mae double, r2 double"
    return create_small_dataframe(split.rows.sparkSession, rows, schema)


def tune_regularized_models(moments: SplitMoments) -> dict[str, TunedModel]:
    """Tune the lasso and ridge penalties by cross-validation."""
    return {
        name: linear.tune_penalty(moments, solver)
        for name, solver in REGULARIZED_SOLVERS.items()
    }


def tune_price_svr(split: Split, scaler: Scaler) -> TunedSvr:
    """Tune the SVR model by cross-validation on standardised features."""
    with training_set(split, scaler.vector(), LABEL) as training_data:
        return tune_svr(training_data)


def selection_steps_to_df(
    spark: SparkSession, selection: linear.FeatureSelection
) -> DataFrame:
    """Return one row per selected feature."""
    rows = [
        (step_no, *step, selection.test_r2)
        for step_no, step in enumerate(selection.validation_r2.items(), start=1)
    ]
    return create_small_dataframe(
        spark, rows, "step_no int, feature string, validation_r2 double, test_r2 double"
    )


def _load_split_and_moments(
    spark: SparkSession, data_dir: str, n_folds: int = 0
) -> tuple[Split, SplitMoments]:
    split = load_split(spark, data_dir, n_folds)
    return split, SplitMoments.of(split, FEATURES, LABEL)


def _report_linear_model(
    split: Split, model_name: str, model: LinearModel | None, output_dir: str | None
) -> DataFrame:
    """Write a linear model's holdout metrics and return its weights."""
    spark = split.rows.sparkSession
    metrics_df = (
        compute_holdout_metrics(split, {model_name: model.prediction()})
        if model
        else build_null_metrics(split, model_name)
    )
    OutputFolder(spark, output_dir).write("metrics", metrics_df)
    return create_small_dataframe(
        spark, get_terms_or_nulls(model), "term string, weight double"
    )


def linreg_gradient_descent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the weights after 1,000 iterations of full-batch gradient descent with learning rate 0.01."""
    split, moments = _load_split_and_moments(spark, data_dir)
    return _report_linear_model(
        split, "gradient_descent", linear.gradient_descent(moments), output_dir
    )


def linreg_closed_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the exact least-squares weights, or nulls if the solution is not unique."""
    split, moments = _load_split_and_moments(spark, data_dir)
    return _report_linear_model(
        split, "closed_form", try_solve_normal_equations(moments), output_dir
    )


def linreg_with_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the least-squares weights for the numeric features and the one-hot encoded brand and country."""
    split = load_split(spark, data_dir)
    model = fit_with_categories(split, FEATURES, CATEGORICAL_COLUMNS, LABEL)
    scored_df = model.score(split.held_out).withColumns(
        {"model": lit("with_categories"), "actual": col(LABEL)}
    )
    OutputFolder(spark, output_dir).write(
        "metrics", compute_regression_metrics(scored_df, ["model", SPLIT])
    )
    return model.coefficients()


def _grid_search(
    spark: SparkSession, data_dir: str, model_name: str, output_dir: str | None
) -> DataFrame:
    split, moments = _load_split_and_moments(spark, data_dir, N_FOLDS)
    tuned = linear.tune_penalty(moments, REGULARIZED_SOLVERS[model_name])
    OutputFolder(spark, output_dir).write(
        "metrics",
        compute_holdout_metrics(split, {model_name: tuned.model.prediction()}),
    )
    rows = [
        (alpha, cv_mse, alpha == tuned.alpha)
        for alpha, cv_mse in tuned.cv_errors.items()
    ]
    return create_small_dataframe(
        spark, rows, "alpha double, cv_mse double, is_best boolean"
    )


def lasso_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five-fold cross-validation MSE for each lasso alpha; the best model is refitted and evaluated."""
    return _grid_search(spark, data_dir, "lasso", output_dir)


def ridge_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five-fold cross-validation MSE for each ridge alpha; the best model is refitted and evaluated."""
    return _grid_search(spark, data_dir, "ridge", output_dir)


def tuned_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the tuned lasso and ridge models for comparison."""
    _, moments = _load_split_and_moments(spark, data_dir, N_FOLDS)
    rows = [
        (name, term, tuned.alpha, weight)
        for name, tuned in tune_regularized_models(moments).items()
        for term, weight in tuned.model.terms()
    ]
    return create_small_dataframe(
        spark, rows, "model string, term string, alpha double, weight double"
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout rows with the tuned lasso and ridge models, adding each split's identity line endpoints."""
    split, moments = _load_split_and_moments(spark, data_dir, N_FOLDS)
    predictions = {
        name: tuned.model.prediction()
        for name, tuned in tune_regularized_models(moments).items()
    }
    is_test = col(SPLIT) == TEST
    return predict_by_model(split.held_out, KEY, predictions).select(
        "model",
        KEY,
        SPLIT,
        "actual",
        "predicted",
        when(is_test, moments.test.low[-1])
        .otherwise(moments.validation.low[-1])
        .alias("actual_min"),
        when(is_test, moments.test.high[-1])
        .otherwise(moments.validation.high[-1])
        .alias("actual_max"),
    )


def price_errors_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordinary least squares holdout metrics per brand, to show where the features explain price poorly.

    Cars with a null brand form a separate group.
    """
    split, moments = _load_split_and_moments(spark, data_dir)
    model = linear.fit_least_squares(moments)
    scored_df = split.held_out.withColumns(
        {"actual": col(LABEL), "predicted": model.prediction()}
    )
    return compute_regression_metrics(scored_df, ["brand"], null_is_a_group=True)


def polynomial_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit polynomial models of degree 2 to 10 and return their metrics on all three splits."""
    split, moments = _load_split_and_moments(spark, data_dir)
    models = fit_polynomials(split.train, moments, LABEL, POLYNOMIAL_DEGREES)
    predictions = {
        str(degree): prediction for degree, prediction in models.predictions().items()
    }
    degree = col("model").cast("int")
    n_terms = lit(
        [
            count_terms(len(FEATURES), max_degree)
            for max_degree in range(POLYNOMIAL_DEGREES.stop)
        ]
    )[degree]
    metrics_df = compute_regression_metrics(
        predict_by_model(split.rows, KEY, predictions), ["model", SPLIT]
    )
    return metrics_df.select(
        degree.alias("degree"),
        SPLIT,
        n_terms.alias("n_terms"),
        "n_rows",
        "mse",
        "mae",
        "r2",
    )


def svr_rbf_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five-fold cross-validation MSE for each (C, gamma) pair, and the holdout R-squared of the best pair.

    Writes each kernel's approximation error to ``kernel_errors``.
    """
    split = load_split(spark, data_dir, N_FOLDS)
    scaler = fit_scaler(split.train, FEATURES, "z-score")
    tuned = tune_price_svr(split, scaler)
    metrics_df = compute_holdout_metrics(
        split, {"svr_rbf": tuned.prediction(scaler.vector())}
    )
    output = OutputFolder(spark, output_dir)
    output.write("kernel_errors", kernel_errors(spark, tuned.kernel_features.values()))
    r2_by_split = dict(
        output.write("metrics", metrics_df).select(SPLIT, "r2").collect()
    )
    best_result = {
        (tuned.cost, tuned.gamma): (
            True,
            r2_by_split.get(VALIDATION),
            r2_by_split.get(TEST),
        )
    }
    rows = [
        (*params, cv_mse, *best_result.get(params, (False, None, None)))
        for params, cv_mse in tuned.cv_errors.items()
    ]
    schema = "c double, gamma double, cv_mse double, is_best boolean, validation_r2 double, test_r2 double"
    return create_small_dataframe(spark, rows, schema)


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to four features by validation R-squared."""
    _, moments = _load_split_and_moments(spark, data_dir)
    return selection_steps_to_df(spark, linear.forward_selection(moments))
