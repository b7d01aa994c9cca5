"""Value counts and top-k reports for categorical columns.

The reports take precomputed counts (``value_counts``), so several of them can share one scan.
Strings are compared exactly, and ranking ties are broken by ascending key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tablewright.functions.columns import column

COUNT_COLUMN = "n_rows"


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per combination of ``keys`` as ``n_rows``, excluding rows with a null key."""
    for key in keys:
        df = df.where(column(key).isNotNull())
    return df.groupBy(*map(column, keys)).agg(count("*").alias(COUNT_COLUMN))


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of several string columns in one pass, returning (column_name, category, n_rows)."""
    unpivoted_df = df.unpivot(
        [], [column(name) for name in columns], "column_name", "category"
    )
    return value_counts(unpivoted_df, ["column_name", "category"])


def roll_up(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate counts by a subset of their grouping keys."""
    return counts.groupBy(*map(column, keys)).agg(
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
    )


def _rank_sort_order(keys: Sequence[str]) -> list[Column]:
    return [desc(COUNT_COLUMN), *map(column, keys)]


def top_k_counts(counts: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent combinations of ``keys``, with a 1-based rank in ``rank_no``."""
    top_k_df = roll_up(counts, keys).orderBy(*_rank_sort_order(keys)).limit(k)
    # The unpartitioned window is safe because the limit leaves at most k rows.
    return top_k_df.select(
        row_number().over(Window.orderBy(*_rank_sort_order(keys))).alias("rank_no"), "*"
    )


def top_k_values(counts: DataFrame, key: str, k: int) -> list:
    """Return the ``k`` most frequent values of ``key`` in descending order of frequency."""
    return [
        row[0]
        for row in roll_up(counts, [key]).orderBy(*_rank_sort_order([key])).take(k)
    ]


def filter_top_k_values(df: DataFrame, key: str, k: int) -> DataFrame:
    """Keep the rows whose ``key`` is among its ``k`` most frequent values. The filter supports predicate pushdown."""
    return df.where(column(key).isin(top_k_values(value_counts(df, [key]), key, k)))


def top_k_counts_with_other(
    counts: DataFrame, keys: Sequence[str], k: int, other_labels: Sequence
) -> DataFrame:
    """Return the top ``k`` rows plus a final "other" row keyed by ``other_labels``, each with ``percent_share``.

    The grand total is carried through the top-k as an extra row, so ``counts`` is read only once.
    """
    key_columns = [column(key) for key in keys]
    with_total_df = counts.groupingSets([key_columns, []], *key_columns).agg(
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN), (grouping_id() > 0).alias("is_rest")
    )
    top_k_df = with_total_df.orderBy(desc("is_rest"), *_rank_sort_order(keys)).limit(
        k + 1
    )
    entry = struct((-col(COUNT_COLUMN)).alias("order"), *key_columns, COUNT_COLUMN)
    summary_df = top_k_df.agg(
        sort_array(collect_list(when(~col("is_rest"), entry))).alias("top"),
        coalesce(F.sum(when(~col("is_rest"), col(COUNT_COLUMN))), lit(0)).alias(
            "in_top"
        ),
        coalesce(F.max(COUNT_COLUMN), lit(0)).alias("total"),
    )
    other_entry = struct(
        lit(0).cast("bigint").alias("order"),
        *(lit(value).alias(key) for key, value in zip(keys, other_labels, strict=True)),
        (col("total") - col("in_top")).alias(COUNT_COLUMN),
    )
    exploded_df = summary_df.select(
        "top",
        "total",
        posexplode(concat("top", array(other_entry))).alias("place", "entry"),
    )
    return exploded_df.select(
        (col("place") + 1).alias("rank_no"),
        *(col("entry")[name].alias(name) for name in [*keys, COUNT_COLUMN]),
        try_divide(100.0 * col("entry")[COUNT_COLUMN], col("total")).alias(
            "percent_share"
        ),
        (col("place") == size("top")).alias("is_rest"),
    )


def top_k_crosstab(
    counts: DataFrame, row_key: str, column_key: str, n_rows: int, n_columns: int
) -> DataFrame:
    """Cross-tabulate the top values of ``row_key`` against the top values of ``column_key`` within those rows.

    The result is in long format, with 0 for combinations that do not occur. ``counts`` is read three times.
    """
    top_rows_df = counts.where(
        column(row_key).isin(top_k_values(counts, row_key, n_rows))
    )
    column_values = top_k_values(top_rows_df, column_key, n_columns)
    cell_counts_df = roll_up(
        top_rows_df.where(column(column_key).isin(column_values)), [row_key, column_key]
    )
    row_maps_df = cell_counts_df.groupBy(column(row_key)).agg(
        map_from_entries(collect_list(struct(column(column_key), COUNT_COLUMN))).alias(
            "cells"
        )
    )
    column_value = explode(
        lit(column_values).cast(
            f"array<{counts.schema[column_key].dataType.simpleString()}>"
        )
    )
    return row_maps_df.withColumn(column_key, column_value).select(
        column(row_key),
        column(column_key),
        coalesce(col("cells")[column(column_key)], lit(0)).alias(COUNT_COLUMN),
    )


def top_k_trend(counts: DataFrame, period: str, key: str, k: int) -> DataFrame:
    """Return counts per period for the ``k`` most frequent values of ``key`` across all periods."""
    return roll_up(
        counts.where(column(key).isin(top_k_values(counts, key, k))), [period, key]
    )
