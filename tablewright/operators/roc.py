"""Compute ROC curves and ROC AUC for any number of models at once.

Rows have a ``target`` of 0 or 1 and a score that should be higher for class 1. Rows with a missing target,
score or group key are excluded.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tablewright.functions.columns import as_double, column, double_literal
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.joins import join_lookup
from tablewright.operators.ordered import RangePartitionedRows
from tablewright.operators.partitioning import coalesce_to_cores
from tablewright.sources.scratch import checkpoint

_CLASS_COUNT_COLUMNS = ("negatives", "positives")


def select_scored_rows(
    predictions: DataFrame, by: Sequence[str], score: str
) -> DataFrame:
    """Select the group columns, ``target`` and ``score``, dropping rows with missing values."""
    return drop_incomplete(
        predictions.select(*map(column, by), "target", as_double(score).alias("score"))
    )


def _count_by_threshold(
    predictions: DataFrame, by: Sequence[str], score: str
) -> RangePartitionedRows:
    """Compute per-score and cumulative class counts, highest score first. Ties are aggregated before the shuffle."""
    scored_df = select_scored_rows(predictions, by, score)
    count_exprs = [
        count_if(col("target") == target).alias(name)
        for target, name in enumerate(_CLASS_COUNT_COLUMNS)
    ]
    counts_df = scored_df.groupBy(*map(column, by), "score").agg(*count_exprs)
    return RangePartitionedRows.by_number(
        counts_df, "score", by, descending=True, source=scored_df
    ).with_running_totals(_CLASS_COUNT_COLUMNS)


def _roc_rate_columns() -> dict[str, Column]:
    return {
        rate: col(f"{name}_running") / col(f"{name}_total")
        for rate, name in zip(("fpr", "tpr"), _CLASS_COUNT_COLUMNS)
    }


def _auc_expr() -> Column:
    """Aggregate per-threshold counts into the AUC. Pair counts use decimals to avoid overflow and rounding."""
    negatives = col("negatives").cast("decimal(19,0)")
    numerator = F.sum(negatives * (2 * col("positives_running") - col("positives")))
    denominator = 2 * F.sum("negatives").cast("decimal(19,0)") * F.sum("positives")
    return try_divide(numerator.cast("double"), denominator.cast("double")).alias(
        "roc_auc"
    )


def area_under_roc(
    predictions: DataFrame, by: Sequence[str], score: str = "score"
) -> DataFrame:
    """Return the class sizes and exact AUC: the fraction of (positive, negative) pairs ranked correctly.

    Tied pairs count as 0.5. The AUC is null for a group with only one class.
    """
    totals_df = _count_by_threshold(predictions, by, score).result()
    class_sizes = F.max("positives_total").alias("n_positive"), F.max(
        "negatives_total"
    ).alias("n_negative")
    return totals_df.groupBy(*map(column, by)).agg(*class_sizes, _auc_expr())


def with_roc_coordinates(
    predictions: DataFrame, by: Sequence[str], score: str = "score"
) -> DataFrame:
    """Add ``fpr``, ``tpr`` and ``roc_auc``, using each row's score as the inclusive threshold for class 1.

    Rows with equal scores share a point. All three columns are null for a group with only one class.
    """
    totals_df = checkpoint(_count_by_threshold(predictions, by, score).result())
    totals_df = totals_df.where("negatives_total > 0 AND positives_total > 0")
    points_df = join_lookup(
        totals_df, checkpoint(totals_df.groupBy(*map(column, by)).agg(_auc_expr())), by
    ).withColumns(_roc_rate_columns())
    points_df = checkpoint(
        points_df.select(
            *map(column, by), col("score").alias(score), "fpr", "tpr", "roc_auc"
        )
    )
    return join_lookup(predictions, points_df, [*by, score], "left")


def approximate_area_under_roc(
    predictions: DataFrame,
    by: Sequence[str],
    score: str = "score",
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate the AUC to within ``max_error`` in one pass, shuffling only a quantile sketch per group and class.

    Each class is approximated by evenly spaced quantiles of its scores. Its CDF error is at most half the
    quantile spacing plus the sketch's rank error, and the AUC error is at most the sum of both CDF errors.
    """
    n_quantiles = math.ceil(2 / max_error)
    accuracy = math.ceil(10 / max_error)
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    group_cols = [column(name) for name in by]
    sketches_df = (
        coalesce_to_cores(select_scored_rows(predictions, by, score))
        .groupBy(*group_cols, "target")
        .agg(
            count("*").alias("size"),
            percentile_approx("score", probabilities, accuracy).alias("points"),
        )
    )
    is_positive = col("target") == 1
    counts_df = (
        sketches_df.withColumn("score", explode("points"))
        .groupBy(*group_cols, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.max(when(is_positive, col("size")).otherwise(0)).alias("n_positive"),
            F.max(when(~is_positive, col("size")).otherwise(0)).alias("n_negative"),
        )
    )
    # Each group has at most 2 * n_quantiles rows here, so a regular window is safe.
    score_desc_window = Window.partitionBy(*group_cols).orderBy(desc("score"))
    totals_df = counts_df.withColumn(
        "positives_running", F.sum("positives").over(score_desc_window)
    )
    return totals_df.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in ("n_positive", "n_negative")), _auc_expr()
    )


def roc_curve(
    predictions: DataFrame, by: Sequence[str], score: str = "score"
) -> DataFrame:
    """Return each group's exact ROC curve as (point_no, threshold, fpr, tpr), with the origin as point 0.

    A threshold whose class counts equal those of the next lower one is collinear with its neighbours and is
    dropped, unless it is the first. A group with only one class produces no rows.
    """
    thresholds = _count_by_threshold(predictions, by, score).with_next_values(
        _CLASS_COUNT_COLUMNS
    )
    vertices_df = thresholds.rows.where(
        """negatives_total > 0 AND positives_total > 0 AND (
            negatives_running + positives_running = negatives + positives
            OR NOT (negatives <=> negatives_next AND positives <=> positives_next))"""
    )
    count_cols = [
        f"{name}{suffix}"
        for name in _CLASS_COUNT_COLUMNS
        for suffix in ("", "_running", "_total", "_next")
    ]
    points = thresholds.with_rows(
        checkpoint(vertices_df.withColumns(_roc_rate_columns()).drop(*count_cols))
    ).with_row_numbers("point_no")

    point = struct("point_no", col("score").alias("threshold"), "fpr", "tpr")
    origin = struct(
        lit(0).cast("bigint").alias("point_no"),
        double_literal(None).alias("threshold"),
        lit(0.0).alias("fpr"),
        lit(0.0).alias("tpr"),
    )
    points_with_origin = when(col("point_no") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return points.result().select(*map(column, by), inline(points_with_origin))
