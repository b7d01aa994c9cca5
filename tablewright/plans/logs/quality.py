"""Evaluation metrics for logged model predictions. Log rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.calibration import apply_sigmoids, fit_sigmoids
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.metrics import (
    compute_confusion_metrics,
    compute_regression_metrics,
    with_ranks,
)
from tablewright.operators.roc import (
    approximate_area_under_roc,
    area_under_roc,
    roc_curve,
)
from tablewright.sources.catalog import CLASSIFIER_LOG, REGRESSOR_LOG
from tablewright.sources.outputs import OutputFolder

BY_MODEL = ["model"]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MSE, MAE and R-squared per model and split."""
    return compute_regression_metrics(
        REGRESSOR_LOG.load(spark, data_dir), [*BY_MODEL, "split_name"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts, accuracy, precision, recall and F1 per model."""
    return compute_confusion_metrics(CLASSIFIER_LOG.load(spark, data_dir), BY_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC per model."""
    return area_under_roc(CLASSIFIER_LOG.load(spark, data_dir), BY_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model to within 0.002, without sorting the scores."""
    return approximate_area_under_roc(CLASSIFIER_LOG.load(spark, data_dir), BY_MODEL)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC curve."""
    return roc_curve(CLASSIFIER_LOG.load(spark, data_dir), BY_MODEL)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all logged classifiers by accuracy and by ROC AUC."""
    log_df = CLASSIFIER_LOG.load(spark, data_dir)
    metrics_df = (
        log_df.select(*BY_MODEL)
        .distinct()
        .join(compute_confusion_metrics(log_df, BY_MODEL), BY_MODEL, "left")
        .join(area_under_roc(log_df, BY_MODEL), BY_MODEL, "left")
        .select(*BY_MODEL, "accuracy", "roc_auc")
    )
    return with_ranks(
        metrics_df, "model", {"accuracy": "accuracy_rank", "roc_auc": "auc_rank"}
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's sigmoid calibration parameters and write the calibrated input rows to ``probabilities``."""
    log_df = drop_incomplete(CLASSIFIER_LOG.load(spark, data_dir), ["target", "score"])
    sigmoids_df = fit_sigmoids(log_df, BY_MODEL)
    OutputFolder(spark, output_dir).write(
        "probabilities", apply_sigmoids(log_df, sigmoids_df, BY_MODEL)
    )
    return sigmoids_df
