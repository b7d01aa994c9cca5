"""Train, tune and compare ten classifiers on the same train/test split."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, max_by, struct

from tablewright.learning.distances import METRICS
from tablewright.learning.knn import KnnTuning
from tablewright.learning.training import training_set
from tablewright.operators.profile import describe_columns
from tablewright.operators.roc import with_roc_coordinates
from tablewright.operators.splits import TEST, TRAIN, Split
from tablewright.plans.tissue.classifiers import (
    CLASSIFIER_TRAINERS,
    Classifier,
    write_kernel_errors,
    score,
)
from tablewright.plans.tissue.evaluation import compute_classifier_metrics, roc_curves
from tablewright.plans.tissue.neighbours import tuned_neighbour_models
from tablewright.plans.tissue.samples import (
    KEY,
    LABEL,
    N_FOLDS,
    compute_class_densities,
    expand_feature_vector,
    build_pair_plot_points,
    read_samples,
    split_samples,
)
from tablewright.session import run_concurrently
from tablewright.sources.catalog import CELL_SAMPLES
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import stage_to_parquet

NEIGHBOUR_MODELS = {f"knn_{metric}": metric for metric in METRICS}
MODELS = (*NEIGHBOUR_MODELS, *CLASSIFIER_TRAINERS)
# Order matters: ties on a metric are broken in favour of the later entry.
ENSEMBLES = ("adaboost", "random_forest")


def _write_exploration_tables(
    samples: DataFrame, split: Split, output: OutputFolder
) -> None:
    split_sizes = [(name, split.sizes[name]) for name in (TRAIN, TEST)]
    output.write_all(
        {
            "class_densities": lambda: compute_class_densities(samples),
            "pair_points": lambda: build_pair_plot_points(samples),
            "table_profile": lambda: describe_columns(expand_feature_vector(samples)),
            "split_sizes": lambda: create_small_dataframe(
                output.spark, split_sizes, "split_name string, n_rows bigint"
            ),
        }
    )


def _build_model_metrics(
    predictions: DataFrame, split: Split, tuning: KnnTuning
) -> DataFrame:
    best_k_rows = [
        (f"knn_{metric}", k, float(tuning.accuracies[metric][k]))
        for metric, k in tuning.best_k.items()
    ]
    best_k_df = create_small_dataframe(
        predictions.sparkSession,
        best_k_rows,
        "model string, best_k int, cv_accuracy double",
    )
    size_columns = (
        lit(split.sizes[name]).cast("bigint").alias(f"n_{name}")
        for name in (TRAIN, TEST)
    )
    metrics = compute_classifier_metrics(predictions)
    return metrics.join(best_k_df, "model", "left").select(
        "model", *size_columns, "best_k", "cv_accuracy", *metrics.columns[1:]
    )


def select_best_ensemble(metrics: DataFrame) -> DataFrame:
    """Return the best ensemble model and its score for each of accuracy and ROC AUC."""
    ensemble_metrics = metrics.where(col("model").isin(*ENSEMBLES))
    unpivoted = ensemble_metrics.unpivot(
        "model", ["accuracy", "roc_auc"], "metric", "figure"
    )
    sort_key = struct("figure", array_position(lit(list(ENSEMBLES)), col("model")))
    return unpivoted.groupBy("metric").agg(
        max_by("model", sort_key).alias("winner"), F.max("figure").alias("figure")
    )


def _write_predictions(
    split: Split, models: Sequence[str], output: OutputFolder
) -> tuple[DataFrame, KnnTuning]:
    """Fit the models concurrently on a shared cached training set, and write their test set ``predictions``."""
    test = stage_to_parquet(split.test.select(KEY, LABEL, "features"))
    distance_metrics = [
        metric for name, metric in NEIGHBOUR_MODELS.items() if name in models
    ]
    with training_set(split, col("features"), LABEL) as training_data:

        def fit_and_score(model_name: str) -> tuple[Classifier, DataFrame]:
            model = CLASSIFIER_TRAINERS[model_name](training_data)
            return model, score(model, test).select(
                KEY, LABEL, "probability", "predicted", lit(model_name).alias("model")
            )

        jobs = (
            {"neighbours": partial(tuned_neighbour_models, split, distance_metrics)}
            if distance_metrics
            else {}
        )
        jobs |= {
            name: partial(fit_and_score, name)
            for name in CLASSIFIER_TRAINERS
            if name in models
        }
        fitted_models, prediction_dfs = zip(
            *run_concurrently(output.spark, jobs).values()
        )
    write_kernel_errors(fitted_models, output)
    return output.write("predictions", reduce(DataFrame.unionByName, prediction_dfs)), (
        fitted_models[0] if distance_metrics else KnnTuning({})
    )


def trace_roc_curves(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Train the selected classifiers, and return each test sample's ROC coordinates (FPR, TPR) per model.

    Writes the result to ``sample_places``, the curve vertices to ``roc_curves``, and the test set ``predictions``.
    """
    if not models or not set(models) <= set(MODELS):
        raise ValueError(f"Choose one or more models from {MODELS}, not {list(models)}")
    output = OutputFolder(spark, output_dir)
    predictions, _ = _write_predictions(
        split_samples(read_samples(spark, input_path), N_FOLDS), models, output
    )

    def build_sample_roc_points() -> DataFrame:
        roc_points = with_roc_coordinates(predictions, ["model"], "probability")
        return roc_points.select(
            "model", KEY, LABEL, "probability", "fpr", "tpr", "roc_auc"
        )

    table_builders = {
        "sample_places": build_sample_roc_points,
        "roc_curves": partial(roc_curves, predictions),
    }
    return output.write_all(table_builders)["sample_places"]


def classifier_roc_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``trace_roc_curves`` with all ten classifiers on the samples in ``data_dir``."""
    return trace_roc_curves(spark, CELL_SAMPLES.path_in(data_dir), output_dir)


def compare_classifiers(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and tune all classifiers on the same train/test split, and return their test set metrics.

    Writes ``metrics``, ``predictions``, ``roc_curves``, ``kernel_errors`` and ``better_ensemble``, plus the
    exploratory tables ``table_profile``, ``split_sizes``, ``pair_points`` and ``class_densities``.
    """
    samples = read_samples(spark, input_path)
    output = OutputFolder(spark, output_dir)
    split = split_samples(samples, N_FOLDS)
    jobs = {
        "models": partial(_write_predictions, split, MODELS, output),
        "description": partial(_write_exploration_tables, samples, split, output),
    }
    predictions, tuning = run_concurrently(spark, jobs)["models"]
    tables = output.write_all(
        {
            "metrics": partial(_build_model_metrics, predictions, split, tuning),
            "roc_curves": partial(roc_curves, predictions),
        }
    )
    output.write("better_ensemble", select_best_ensemble(tables["metrics"]))
    return tables["metrics"]


def classifier_comparison_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``compare_classifiers`` on the samples in ``data_dir``."""
    return compare_classifiers(spark, CELL_SAMPLES.path_in(data_dir), output_dir)
