"""Impute or drop missing values. Null and NaN count as missing; zero and empty strings do not."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from tablewright.functions.columns import (
    as_double,
    column,
    double_literal,
    nan_to_null,
    numeric_columns,
    quoted,
    text_columns,
)
from tablewright.operators.frequencies import COUNT_COLUMN, count_categories
from tablewright.operators.ordered import RangePartitionedRows
from tablewright.operators.quantiles import exact_quantiles
from tablewright.sources.frames import create_small_dataframe


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=[quoted(name) for name in columns or df.columns])


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each numeric column."""
    return (
        dict(zip(columns, df.agg(*(avg(as_double(name)) for name in columns)).first()))
        if columns
        else {}
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each numeric column."""
    return {
        name: median for name, [median] in exact_quantiles(df, columns, [0.5]).items()
    }


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, omitting all-null columns. The smallest value breaks ties."""
    if not columns:
        return {}
    mode = F.min(struct(-col(COUNT_COLUMN), "category"))["category"]
    return dict(
        count_categories(df, columns).groupBy("column_name").agg(mode).collect()
    )


def fill_numeric_columns(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and fill their missing values."""
    return df.withColumns(
        {
            name: coalesce(as_double(name), double_literal(value))
            for name, value in fill_values.items()
        }
    )


def fill_constants(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill nulls in the given columns with constants, preserving the column types."""
    schema = df.schema
    return df.withColumns(
        {
            name: coalesce(column(name), lit(value).cast(schema[name].dataType))
            for name, value in fill_values.items()
        }
    )


def fill_directional(
    df: DataFrame, order_by: str, columns: Sequence[str], backward: bool = False
) -> DataFrame:
    """Forward-fill nulls, or backward-fill them if ``backward`` is set, with no limit on the fill distance.

    ``order_by`` must be a unique, non-null numeric column. The table is shuffled once.
    """
    return (
        RangePartitionedRows.by_number(df, order_by, descending=backward)
        .with_gaps_filled(columns)
        .result()
    )


def fill_mean_and_mode(df: DataFrame, key: str) -> DataFrame:
    """Impute numeric columns with their mean and string columns with their mode, leaving ``key`` unchanged."""
    means = column_means(df, numeric_columns(df, exclude=[key]))
    return fill_constants(
        fill_numeric_columns(df, means),
        column_modes(df, text_columns(df, exclude=[key])),
    )


def fill_median_and_neighbour(
    df: DataFrame,
    key: str,
    backward: bool = False,
    medians: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Impute numeric columns with their median, and forward- or backward-fill string columns in ``key`` order."""
    if medians is None:
        medians = column_medians(df, numeric_columns(df, exclude=[key]))
    return fill_directional(
        fill_numeric_columns(df, medians), key, text_columns(df), backward
    )


def imputation_strategies(
    df: DataFrame, key: str
) -> dict[str, Callable[[], DataFrame]]:
    """Map each of the four strategy names to a function that builds the resulting DataFrame."""
    medians = column_medians(df, numeric_columns(df, exclude=[key]))
    return {
        "mean_mode": partial(fill_mean_and_mode, df, key),
        "median_forward_fill": partial(
            fill_median_and_neighbour, df, key, medians=medians
        ),
        "median_backward_fill": partial(
            fill_median_and_neighbour, df, key, backward=True, medians=medians
        ),
        "drop_rows": partial(drop_incomplete, df),
    }


def preview_imputation_strategies(df: DataFrame, key: str) -> DataFrame:
    """Report the shape and completeness that each strategy would produce, without applying it.

    Mean, median and mode imputation fill every missing value unless the whole column is missing. Forward fill
    leaves only leading nulls and backward fill only trailing nulls; a second scan of just the key counts these.
    """
    string_columns = text_columns(df, exclude=[key])
    fillable_columns = {*numeric_columns(df), *string_columns}
    value_columns = [name for name in df.columns if name != key]
    key_column = column(key)
    masked_keys = [when(column(name).isNotNull(), key_column) for name in value_columns]
    is_complete = reduce(and_, (column(name).isNotNull() for name in value_columns))
    key_stats = (
        struct(count(masked_key), F.min(masked_key), F.max(masked_key))
        for masked_key in masked_keys
    )
    n_rows, n_complete, *key_stats = (
        nan_to_null(df).agg(count("*"), count_if(is_complete), *key_stats).first()
    )

    n_unfillable = 0
    leading_nulls = lit(0)
    trailing_nulls = lit(0)
    for name, (n_present, min_key, max_key) in zip(value_columns, key_stats):
        if name not in fillable_columns or not n_present:
            n_unfillable += n_rows - n_present
        elif name in string_columns:
            leading_nulls = leading_nulls + count_if(key_column < min_key)
            trailing_nulls = trailing_nulls + count_if(key_column > max_key)
    n_leading, n_trailing = df.agg(leading_nulls, trailing_nulls).first()

    outcomes = {
        "mean_mode": (n_rows, n_unfillable),
        "median_forward_fill": (n_rows, n_unfillable + n_leading),
        "median_backward_fill": (n_rows, n_unfillable + n_trailing),
        "drop_rows": (n_complete, 0),
    }
    rows = [
        (strategy, row_count, len(value_columns), n_missing, n_missing == 0)
        for strategy, (row_count, n_missing) in outcomes.items()
    ]
    schema = "strategy string, n_rows bigint, n_columns int, missing_cells bigint, is_complete boolean"
    return create_small_dataframe(df.sparkSession, rows, schema)
