"""One query per classifier, each trained on all features without scaling.

Test set predictions are written to ``predictions`` in the output directory, and evaluation results to ``metrics``
and ``roc_curves``. Kernel models also write ``kernel_errors``.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.learning.boosting import BoostedStumps, fit_adaboost
from tablewright.learning.forest import RandomForest, fit_random_forest
from tablewright.learning.kernels import kernel_errors
from tablewright.learning.margins import MarginClassifier, fit_logistic, fit_svm
from tablewright.learning.newton import Penalty
from tablewright.learning.training import TrainingSet, training_set
from tablewright.operators.splits import SPLIT, Split
from tablewright.plans.tissue.evaluation import report_predictions
from tablewright.plans.tissue.samples import (
    KEY,
    LABEL,
    N_FOLDS,
    load_split,
    read_samples,
    split_samples,
)
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.outputs import OutputFolder

Classifier = MarginClassifier | BoostedStumps | RandomForest

CLASSIFIER_TRAINERS: dict[str, Callable[[TrainingSet], Classifier]] = {
    "adaboost": fit_adaboost,
    "random_forest": fit_random_forest,
    "svm_rbf": partial(fit_svm, kernel="rbf"),
    "svm_polynomial": partial(fit_svm, kernel="polynomial"),
    "svm_linear": partial(fit_svm, kernel="linear"),
    "logistic_l1": partial(fit_logistic, penalty=Penalty.L1),
    "logistic_l2": partial(fit_logistic, penalty=Penalty.L2),
}


def score(model: Classifier, samples: DataFrame) -> DataFrame:
    """Score the samples with a model, adding ``probability`` and ``predicted`` columns."""
    return (
        model.score(samples, KEY)
        if isinstance(model, RandomForest)
        else model.score(samples)
    )


def write_kernel_errors(models: Iterable[Classifier], output: OutputFolder) -> None:
    """Write ``kernel_errors`` if any of the models uses a kernel approximation."""
    feature_maps = [
        model.kernel_features for model in models if isinstance(model, MarginClassifier)
    ]
    if any(feature_maps):
        output.write(
            "kernel_errors", kernel_errors(output.spark, filter(None, feature_maps))
        )


def _fit_classifier(split: Split, model_name: str) -> Classifier:
    with training_set(split, col("features"), LABEL) as training_data:
        return CLASSIFIER_TRAINERS[model_name](training_data)


def _fit_and_report(
    split: Split, model_name: str, output_dir: str | None
) -> tuple[Classifier, DataFrame]:
    model = _fit_classifier(split, model_name)
    predictions = (
        score(model, split.test.select(KEY, LABEL, "features"))
        .drop("features")
        .withColumn("model", lit(model_name))
    )
    output = OutputFolder(predictions.sparkSession, output_dir)
    write_kernel_errors([model], output)
    return model, report_predictions(predictions, output)


def _fit_linear_weights(
    split: Split, model_name: str, output_dir: str | None
) -> DataFrame:
    model, _ = _fit_and_report(split, model_name, output_dir)
    rows = [
        (term_no, weight, model.objective)
        for term_no, weight in enumerate(model.weights)
    ]
    return create_small_dataframe(
        split.rows.sparkSession, rows, "term_no int, weight double, objective double"
    )


def logistic_l1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the intercept (term 0) and weights of an L1-regularised logistic regression.

    The intercept is also penalised.
    """
    return _fit_linear_weights(load_split(spark, data_dir), "logistic_l1", output_dir)


def logistic_l2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the intercept (term 0) and weights of an L2-regularised logistic regression."""
    return _fit_linear_weights(load_split(spark, data_dir), "logistic_l2", output_dir)


def svm_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the intercept (term 0) and weights of a linear SVM."""
    return _fit_linear_weights(
        load_split(spark, data_dir, N_FOLDS), "svm_linear", output_dir
    )


def svm_polynomial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set using an SVM with a degree-3 polynomial kernel."""
    _, predictions = _fit_and_report(
        load_split(spark, data_dir, N_FOLDS), "svm_polynomial", output_dir
    )
    return predictions.select(KEY, LABEL, "margin", "predicted", "probability")


def svm_rbf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set using an SVM with a radial basis function (RBF) kernel."""
    _, predictions = _fit_and_report(
        load_split(spark, data_dir, N_FOLDS), "svm_rbf", output_dir
    )
    return predictions.select(KEY, LABEL, "margin", "predicted", "probability")


def adaboost_stumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return up to 100 AdaBoost decision stumps, one per boosting round, with 1-based feature indices."""
    model, _ = _fit_and_report(load_split(spark, data_dir), "adaboost", output_dir)
    rows = [
        (round_no, *stump._replace(feature=stump.feature + 1))
        for round_no, stump in enumerate(model.stumps, start=1)
    ]
    schema = """round_no int, feature_no int, threshold double, class_low int, class_high int,
        weighted_error double, vote double"""
    return create_small_dataframe(spark, rows, schema)


def random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set using a random forest of 100 unpruned trees."""
    _, predictions = _fit_and_report(
        load_split(spark, data_dir), "random_forest", output_dir
    )
    return predictions.select(KEY, LABEL, "probability", "predicted")


def train_classifier(spark: SparkSession, input_path: str, model_path: str) -> None:
    """Fit an L2-regularised logistic regression on the training set and save it to ``model_path``."""
    _fit_classifier(split_samples(read_samples(spark, input_path)), "logistic_l2").save(
        spark, model_path
    )


def score_samples(
    spark: SparkSession, input_path: str, model_path: str, output_dir: str | None = None
) -> DataFrame:
    """Score samples with a saved model and write the ``scores`` table. Labels are not required."""
    predictions = MarginClassifier.load(spark, model_path).score(
        read_samples(spark, input_path, labelled=False)
    )
    return OutputFolder(spark, output_dir).write(
        "scores", predictions.select(KEY, "probability", "predicted")
    )


def score_with_saved_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression as ``model``, reload it, and write ``scores`` for the train and test sets."""
    split = load_split(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    _fit_classifier(split, "logistic_l2").save(spark, output.path("model"))
    predictions = MarginClassifier.load(spark, output.path("model")).score(split.rows)
    return output.write(
        "scores", predictions.select(KEY, SPLIT, "probability", "predicted")
    )
