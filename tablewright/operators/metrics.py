"""Evaluation metrics for the predictions of any number of models at once.

Regression inputs have ``actual`` and ``predicted`` columns; classification inputs have ``target`` and ``predicted``,
with 1 as the positive class. Rows missing one of these values or a grouping key are excluded by default.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    var_pop,
    when,
)

from tablewright.functions.columns import column, stack_rows
from tablewright.functions.numbers import ratio_or_zero
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.ordered import RangePartitionedRows
from tablewright.sources.scratch import checkpoint

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")


def compute_regression_metrics(
    predictions: DataFrame, by: Sequence[str], null_is_a_group: bool = False
) -> DataFrame:
    """Return n_rows, mse, mae and r2 per group; r2 is null when the group's actual values are all equal."""
    error = col("actual") - col("predicted")
    mse = avg(error * error)
    r2 = when(F.min("actual") < F.max("actual"), 1 - try_divide(mse, var_pop("actual")))
    return (
        drop_incomplete(
            predictions, ["actual", "predicted", *([] if null_is_a_group else by)]
        )
        .groupBy(*map(column, by))
        .agg(
            count("*").alias("n_rows"),
            mse.alias("mse"),
            avg(F.abs(error)).alias("mae"),
            r2.alias("r2"),
        )
    )


def compute_confusion_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the confusion matrix counts, accuracy, precision, recall and f1 per group.

    A metric with a zero denominator is 0. This is a single aggregation, so it also supports streaming DataFrames.
    """
    actual_positive = col("target") == 1
    predicted_positive = col("predicted") == 1
    counts = (
        drop_incomplete(predictions, [*by, "target", "predicted"])
        .groupBy(*map(column, by))
        .agg(
            count_if(predicted_positive & actual_positive).alias("tp"),
            count_if(predicted_positive & ~actual_positive).alias("fp"),
            count_if(~predicted_positive & actual_positive).alias("fn"),
            count_if(~predicted_positive & ~actual_positive).alias("tn"),
        )
    )
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def with_ranks(
    scores: DataFrame, key: str, rank_columns: Mapping[str, str]
) -> DataFrame:
    """Rank rows by each metric in descending order; ``rank_columns`` maps each metric to its output column.

    ``scores`` has one row per ``key``. Ties are broken by descending ``key``. A null metric has a null rank.
    """
    scores = checkpoint(scores)
    stacked_metrics = stack_rows(
        {"_metric": lit(metric), "_value": column(metric)} for metric in rank_columns
    )
    unpivoted_df = scores.select(column(key), stacked_metrics).where(
        col("_value").isNotNull()
    )
    ordered_rows = RangePartitionedRows.by_sorting(
        unpivoted_df, ["_value", key], by=["_metric"], descending=True
    )
    rank_exprs = [
        F.max(when(col("_metric") == metric, col("_place")))
        .cast("int")
        .alias(rank_column)
        for metric, rank_column in rank_columns.items()
    ]
    return scores.join(
        ordered_rows.with_row_numbers("_place")
        .result()
        .groupBy(column(key))
        .agg(*rank_exprs),
        key,
        "left",
    )
