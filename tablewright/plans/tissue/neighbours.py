"""k-nearest-neighbour (k-NN) queries on the samples: classification, hyperparameter tuning and approximate search."""

from collections.abc import Sequence
from statistics import pstdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, posexplode

from tablewright.learning.approximate_neighbours import approximate_neighbours
from tablewright.learning.distances import METRICS
from tablewright.learning.knn import KnnTuning, extract_neighbour_labels, tune_k, vote
from tablewright.learning.neighbours import nearest_neighbours
from tablewright.learning.training import NO_FOLD, to_labelled_points
from tablewright.operators.splits import Split
from tablewright.plans.tissue.evaluation import report_predictions
from tablewright.plans.tissue.samples import KEY, LABEL, N_FOLDS, load_split
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import stage_to_parquet

DEFAULT_K = 5
MAX_K = 40


def _get_test_and_train(split: Split) -> tuple[DataFrame, DataFrame]:
    points = to_labelled_points(split, col("features"), LABEL)
    return points.where(col("fold") == NO_FOLD), points.where(col("fold") != NO_FOLD)


def _format_knn_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "metric",
        col("id").alias(KEY),
        col("label").alias(LABEL),
        "probability",
        "predicted",
    )


def tuned_neighbour_models(
    split: Split, metrics: Sequence[str] = tuple(METRICS)
) -> tuple[KnnTuning, DataFrame]:
    """Tune k per distance metric and classify the test set with the best k, naming each model ``knn_<metric>``.

    Tuning and prediction share one neighbour search: training samples exclude neighbours from their own fold,
    while test samples have no fold and search the whole training set.
    """
    points = to_labelled_points(split, col("features"), LABEL)
    is_training = col("fold") != NO_FOLD
    neighbour_labels = stage_to_parquet(
        extract_neighbour_labels(
            nearest_neighbours(points, points.where(is_training), MAX_K, metrics)
        )
    )
    tuning = tune_k(neighbour_labels.where(is_training), MAX_K)
    predictions = _format_knn_predictions(
        tuning.classify(neighbour_labels.where(~is_training))
    )
    return tuning, predictions.withColumn("model", concat(lit("knn_"), "metric")).drop(
        "metric"
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test sample by majority vote of its five nearest training samples, per distance metric."""
    test, train = _get_test_and_train(load_split(spark, data_dir))
    neighbours = nearest_neighbours(test, train, DEFAULT_K, list(METRICS))
    return _format_knn_predictions(
        vote(extract_neighbour_labels(neighbours), DEFAULT_K)
    )


def knn_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five-fold cross-validation accuracy for each distance metric and each k from 1 to 40.

    Also evaluates each metric's best k on the test set and writes the results.
    """
    tuning, predictions = tuned_neighbour_models(load_split(spark, data_dir, N_FOLDS))
    report_predictions(predictions, OutputFolder(spark, output_dir))
    best_k = tuning.best_k
    rows = [
        (metric, k, float(accuracy), k == best_k[metric])
        for metric, accuracy_by_k in tuning.accuracies.items()
        for k, accuracy in accuracy_by_k.items()
    ]
    return create_small_dataframe(
        spark, rows, "metric string, k int, cv_accuracy double, is_best boolean"
    )


def knn_fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold accuracy for each distance metric and k, to show the spread around the cross-validation mean."""
    _, train = _get_test_and_train(load_split(spark, data_dir, N_FOLDS))
    tuning = tune_k(
        extract_neighbour_labels(
            nearest_neighbours(train, train, MAX_K, list(METRICS))
        ),
        MAX_K,
    )
    rows = []
    for metric, best_k in tuning.best_k.items():
        for k, fold_scores in tuning.scores[metric].items():
            cv_summary = (
                float(tuning.accuracies[metric][k]),
                pstdev(score.accuracy for score in fold_scores),
                k == best_k,
            )
            rows += [
                (metric, k, *score, float(score.accuracy), *cv_summary)
                for score in fold_scores
            ]
    schema = """metric string, k int, fold_no int, n_samples bigint, n_correct bigint, accuracy double,
        cv_accuracy double, cv_stddev double, is_best boolean"""
    return create_small_dataframe(spark, rows, schema)


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours in the training set for each test sample.

    Recall against an exact search is high but not guaranteed to be 100%.
    """
    test, train = _get_test_and_train(load_split(spark, data_dir))
    neighbours = approximate_neighbours(test, train, DEFAULT_K)
    return neighbours.select(
        "id", posexplode("neighbours").alias("place", "neighbour")
    ).select(
        col("id").alias(KEY),
        (col("place") + 1).alias("rank_no"),
        "neighbour.neighbour_id",
        col("neighbour.neighbour_label").alias("neighbour_target"),
        "neighbour.distance",
    )
