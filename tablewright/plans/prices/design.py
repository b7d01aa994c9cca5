"""Features, label, data splits and evaluation helpers for the price models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.columns import double_literal
from tablewright.operators.encoding import polynomial_terms
from tablewright.operators.metrics import compute_regression_metrics
from tablewright.operators.outliers import compute_approx_bounds
from tablewright.operators.scaling import fit_scaler
from tablewright.operators.splits import FOLD, SPLIT, Split, split_rows
from tablewright.sources.catalog import PRICED_CARS

KEY = PRICED_CARS.key
FEATURES = ("engine_capacity", "cylinder", "horse_power", "top_speed", "num_seats")
LABEL = "price_z"
N_FOLDS = 5


def train_validation_test_split(
    cars_df: DataFrame, key: str = KEY, n_folds: int = 0
) -> Split:
    """Split cars 60/20/20 into train, validation and test sets."""
    return split_rows(
        cars_df, key, test_share=0.2, validation_share=0.25, n_folds=n_folds
    )


def load_split(spark: SparkSession, data_dir: str, n_folds: int = 0) -> Split:
    """Load the priced cars from a data directory and split them."""
    return train_validation_test_split(
        PRICED_CARS.load(spark, data_dir), n_folds=n_folds
    )


def predict_by_model(
    cars_df: DataFrame, key: str, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return (key, split_name, actual, model, predicted) for several models in a single scan."""
    wide_df = cars_df.withColumns({"actual": col(LABEL), **predictions})
    return wide_df.unpivot(
        [key, SPLIT, "actual"], list(predictions), "model", "predicted"
    )


def compute_holdout_metrics(
    split: Split, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return n_rows, mse, mae and r2 per model on the validation and test sets."""
    return compute_regression_metrics(
        predict_by_model(split.held_out, split.key, predictions), ["model", SPLIT]
    )


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every car to the train, validation or test set."""
    return load_split(spark, data_dir).rows.select(KEY, SPLIT)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every training row to one of five equal-sized folds."""
    return load_split(spark, data_dir, N_FOLDS).train.select(KEY, FOLD)


def scaled_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of all cars with a scaler fitted on the training set only, and add a bias column."""
    split = load_split(spark, data_dir)
    scaled_df = fit_scaler(split.train, FEATURES, "z-score").transform(split.rows)
    return scaled_df.select(KEY, SPLIT, lit(1.0).alias("bias"), *FEATURES, LABEL)


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each car's features into all polynomial terms up to degree three."""
    return PRICED_CARS.load(spark, data_dir).select(
        KEY, polynomial_terms(FEATURES, 3).alias("terms"), LABEL
    )


def approx_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cars whose price is within the IQR bounds, using single-pass approximate quartiles."""
    cars_df = PRICED_CARS.load(spark, data_dir)
    bounds = compute_approx_bounds(cars_df, LABEL)
    quartiles = double_literal(bounds.q1).alias("q1"), double_literal(bounds.q3).alias(
        "q3"
    )
    return cars_df.select(
        KEY, LABEL, *quartiles, bounds.contain(LABEL).alias("is_kept")
    )
