"""Evaluate classifiers from a predictions DataFrame with model, target, predicted and probability columns."""

from pyspark.sql import DataFrame

from tablewright.operators.metrics import CONFUSION_COUNTS, compute_confusion_metrics
from tablewright.operators.roc import area_under_roc, roc_curve
from tablewright.sources.outputs import OutputFolder


def compute_classifier_metrics(predictions: DataFrame) -> DataFrame:
    """Return accuracy, precision, recall, f1 and roc_auc per model."""
    auc_scores = area_under_roc(predictions, ["model"], "probability").select(
        "model", "roc_auc"
    )
    return (
        compute_confusion_metrics(predictions, ["model"])
        .drop(*CONFUSION_COUNTS)
        .join(auc_scores, "model", "left")
    )


def roc_curves(predictions: DataFrame) -> DataFrame:
    """Return the vertices of each model's ROC curve."""
    return roc_curve(predictions, ["model"], "probability")


def report_predictions(predictions: DataFrame, output: OutputFolder) -> DataFrame:
    """Write ``predictions``, ``metrics`` and ``roc_curves``, and return the predictions read back from the output."""
    saved_predictions = output.write("predictions", predictions)
    output.write_all(
        {
            "metrics": lambda: compute_classifier_metrics(saved_predictions),
            "roc_curves": lambda: roc_curves(saved_predictions),
        }
    )
    return saved_predictions
