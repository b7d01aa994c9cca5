"""Price modelling jobs: model comparison, end-to-end training from scraped listings, and model persistence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.learning import linear
from tablewright.learning.kernels import kernel_errors
from tablewright.learning.moments import SplitMoments
from tablewright.learning.polynomial import fit_polynomials
from tablewright.operators.metrics import compute_regression_metrics
from tablewright.operators.splits import SPLIT
from tablewright.plans.listings.cleaning import CLEANED_FILES, clean_listings
from tablewright.plans.prices import models
from tablewright.plans.prices.design import (
    FEATURES,
    KEY,
    LABEL,
    N_FOLDS,
    predict_by_model,
    train_validation_test_split,
)
from tablewright.session import run_concurrently
from tablewright.sources.catalog import CLEANED_LISTINGS, LISTINGS, PRICED_CARS
from tablewright.sources.csv_files import read_written_csv
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.paths import is_write_committed
from tablewright.sources.scratch import stage_to_parquet


def compare_price_models(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and tune fifteen price models on the same split, and return their validation and test metrics.

    Writes ``metrics``, every model's ``predictions``, the linear models' ``coefficients``, ``chosen_parameters``,
    ``selected_features`` and ``kernel_errors``. The closed-form model gets null metrics if its system is singular.
    """
    split = train_validation_test_split(
        PRICED_CARS.read(spark, input_path), n_folds=N_FOLDS
    )
    moments = SplitMoments.of(split, FEATURES, LABEL)
    regularized_models = models.tune_regularized_models(moments)
    selection = linear.forward_selection(moments)
    linear_models = {
        "gradient_descent": linear.gradient_descent(moments),
        "closed_form": models.try_solve_normal_equations(moments),
        **{name: tuned.model for name, tuned in regularized_models.items()},
        "forward_selection": selection.model,
    }
    nonlinear_fit_tasks = {
        "polynomials": lambda: fit_polynomials(
            split.train, moments, LABEL, models.POLYNOMIAL_DEGREES
        ),
        "svr": lambda: models.tune_price_svr(split, moments.scaler),
    }
    polynomials, svr = run_concurrently(spark, nonlinear_fit_tasks).values()

    predictions = {
        name: model.prediction() for name, model in linear_models.items() if model
    }
    predictions |= {
        f"polynomial_{degree}": prediction
        for degree, prediction in polynomials.predictions().items()
    }
    predictions["svr_rbf"] = svr.prediction(moments.scaler.vector())
    coefficients = [
        (name, *term)
        for name, model in linear_models.items()
        for term in models.get_terms_or_nulls(model)
    ]
    best_params = [
        (name, "alpha", tuned.alpha) for name, tuned in regularized_models.items()
    ]
    best_params += [("svr_rbf", "c", svr.cost), ("svr_rbf", "gamma", svr.gamma)]
    output = OutputFolder(spark, output_dir)
    tables = output.write_all(
        {
            "predictions": lambda: predict_by_model(split.held_out, KEY, predictions),
            "coefficients": lambda: create_small_dataframe(
                spark, coefficients, "model string, term string, weight double"
            ),
            "chosen_parameters": lambda: create_small_dataframe(
                spark, best_params, "model string, parameter string, value double"
            ),
            "selected_features": lambda: models.selection_steps_to_df(spark, selection),
            "kernel_errors": lambda: kernel_errors(spark, svr.kernel_features.values()),
        }
    )
    metrics_df = compute_regression_metrics(tables["predictions"], ["model", SPLIT])
    if linear_models["closed_form"] is None:
        metrics_df = metrics_df.unionByName(
            models.build_null_metrics(split, "closed_form")
        )
    return output.write("metrics", metrics_df)


def price_regression_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``compare_price_models`` on a data directory."""
    return compare_price_models(spark, PRICED_CARS.path_in(data_dir), output_dir)


def model_cleaned_listings(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Fit least squares on the committed CSV output of ``clean_listings``, and return the metrics per split.

    This stage depends only on those files, so it can be rerun independently. Writes ``coefficients`` and ``metrics``.
    """
    if not is_write_committed(spark, input_path):
        raise ValueError(f"{input_path} holds no finished output of the cleaning stage")
    key = CLEANED_LISTINGS.key
    cleaned_df = read_written_csv(spark, input_path, CLEANED_LISTINGS.schema)
    split = train_validation_test_split(
        stage_to_parquet(cleaned_df.select(key, *FEATURES, LABEL)), key
    )
    moments = SplitMoments.of(split, FEATURES, LABEL)
    model = linear.fit_least_squares(moments) if moments.train.n_rows else None
    prediction = model.prediction() if model else lit(None).cast("double")
    scored_df = split.rows.withColumns({"actual": col(LABEL), "predicted": prediction})
    builders = {
        "metrics": lambda: compute_regression_metrics(scored_df, [SPLIT]),
        "coefficients": lambda: create_small_dataframe(
            spark, models.get_terms_or_nulls(model), "term string, weight double"
        ),
    }
    return OutputFolder(spark, output_dir).write_all(builders)["metrics"]


def listings_to_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``clean_listings`` and then ``model_cleaned_listings`` on a data directory."""
    output = OutputFolder(spark, output_dir)
    clean_listings(spark, LISTINGS.path_in(data_dir), output.root)
    return model_cleaned_listings(spark, output.path(CLEANED_FILES), output.root)


def train_price_model(spark: SparkSession, input_path: str, model_path: str) -> None:
    """Fit least squares on the training set and save the model with its scaler."""
    split = train_validation_test_split(PRICED_CARS.read(spark, input_path))
    linear.fit_least_squares(SplitMoments.of(split, FEATURES, LABEL)).save(
        spark, model_path
    )
