"""Margin-based binary classifiers: logistic regression and support vector machines."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablewright.functions.columns import column, quoted
from tablewright.functions.numbers import sigmoid
from tablewright.learning.blocks import map_vectors
from tablewright.learning.kernels import (
    KERNEL_TOLERANCE,
    KERNELS,
    KernelFeatures,
    default_gamma,
    fit_kernel_features,
)
from tablewright.learning.losses import HingeLoss, LogLoss
from tablewright.learning.newton import FitResult, Penalty, FitProblem, minimise
from tablewright.learning.training import TrainingSet
from tablewright.operators.calibration import platt_targets
from tablewright.sources.outputs import load_parameters, save_parameters


@dataclass(frozen=True)
class MarginClassifier:
    """Predicts class 1 where the margin is positive; the probability is a sigmoid of the margin.

    ``weights`` starts with the intercept and applies to the features, or to the output of ``kernel_features`` if set.
    """

    weights: Sequence[float]
    objective: float
    sigmoid_slope: float = 1.0
    sigmoid_intercept: float = 0.0
    kernel_features: KernelFeatures | None = None

    def margin(self, features_col: str) -> Column:
        """Return the decision value. Without a kernel it is a native SQL expression and needs no Python worker."""
        intercept, *weights = self.weights
        if mapping := self.kernel_features:
            return map_vectors(
                lambda x: mapping.weighted_sums(x, weights) + intercept,
                column(features_col),
                "double",
            )
        products = (
            f"{weight!r}D * {quoted(features_col)}[{index}]"
            for index, weight in enumerate(weights)
        )
        return expr(" + ".join([f"{intercept!r}D", *products]))

    def score(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``margin``, ``predicted`` and the ``probability`` of class 1."""
        margin = col("margin")
        probability = sigmoid(self.sigmoid_slope * margin + self.sigmoid_intercept)
        score_cols = {"predicted": (margin > 0).cast("int"), "probability": probability}
        return df.withColumn("margin", self.margin(features_col)).withColumns(
            score_cols
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model; the reloaded model produces identical scores."""
        kernel_parameters = (
            self.kernel_features and self.kernel_features.to_parameters()
        )
        save_parameters(
            spark, vars(self) | {"kernel_features": kernel_parameters}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        parameters = load_parameters(spark, path)
        kernel_parameters = parameters.pop("kernel_features")
        return cls(
            **parameters,
            kernel_features=kernel_parameters
            and KernelFeatures.from_parameters(kernel_parameters),
        )


def fit_logistic(
    training: TrainingSet, penalty: Penalty = Penalty.L2, cost: float = 1.0
) -> MarginClassifier:
    """Fit logistic regression on unscaled features, minimising the penalty plus ``cost`` times the total log-loss."""
    [fit] = minimise(training, LogLoss(), penalty, [FitProblem(cost)])
    return MarginClassifier(fit.weights.tolist(), fit.objective)


def _calibrate(
    training: TrainingSet,
    mapping: KernelFeatures | None,
    fold_fits: Sequence[FitResult],
) -> tuple[float, float]:
    """Fit Platt scaling to the out-of-fold margins and return the sigmoid's slope and intercept."""
    fold_weights = np.array([fit.weights for fit in fold_fits])

    def compute_margins(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray, ids: np.ndarray
    ) -> tuple:
        margins = (mapping.weighted_sums if mapping else np.matmul)(
            features, fold_weights[:, 1:].T
        ) + fold_weights[:, 0]
        return np.take_along_axis(margins, folds[:, None], axis=1), labels, folds, ids

    def count_classes(
        _margins: np.ndarray, labels: np.ndarray, *_: np.ndarray
    ) -> np.ndarray:
        return np.array([(labels == 1).sum(), (labels != 1).sum()])

    with training.blocks.map(compute_margins).cached() as margins:
        loss = LogLoss(*platt_targets(*margins.sum(count_classes, (2,))))
        calibration_set = replace(training, blocks=margins, sample=np.zeros((1, 1)))
        [fit] = minimise(calibration_set, loss, Penalty.NONE, [FitProblem()])
    intercept, slope = fit.weights.tolist()
    return slope, intercept


def fit_svm(
    training: TrainingSet,
    kernel: str = "linear",
    cost: float = 1.0,
    kernel_tolerance: float = KERNEL_TOLERANCE,
) -> MarginClassifier:
    """Fit a support vector classifier with a 'linear', 'polynomial' (cubic) or 'rbf' kernel.

    The cross-validation models used for probability calibration are fitted in the same passes as the main model.
    """
    if kernel != "linear" and kernel not in KERNELS:
        raise ValueError(
            f"Unknown kernel {kernel!r}; choose one of {('linear', *KERNELS)}"
        )
    if training.n_folds < 2:
        raise ValueError(
            "Calibrating probabilities needs a split with at least two folds"
        )
    mapping = None
    if kernel in KERNELS:
        mapping = fit_kernel_features(
            training, KERNELS[kernel](default_gamma(training)), kernel_tolerance
        )
    problems = [
        FitProblem(cost),
        *(FitProblem(cost, fold) for fold in range(training.n_folds)),
    ]
    fit, *fold_fits = minimise(training, HingeLoss(), Penalty.L2, problems, mapping)
    return MarginClassifier(
        fit.weights.tolist(),
        fit.objective,
        *_calibrate(training, mapping, fold_fits),
        mapping,
    )
