"""Preprocess the registrations for modelling: imputation, outlier removal, encoding and scaling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.columns import (
    deduplicate_column_names,
    nan_to_null,
    require_columns,
)
from tablewright.operators.encoding import (
    concat_columns,
    one_hot_encode,
    one_hot_sparse,
)
from tablewright.operators.imputation import (
    drop_incomplete,
    fill_mean_and_mode,
    fill_median_and_neighbour,
    preview_imputation_strategies,
    imputation_strategies,
)
from tablewright.operators.outliers import remove_outliers
from tablewright.operators.profile import summarize_completeness, missing_values
from tablewright.operators.scaling import validate_scaling_args, scale_columns
from tablewright.plans.registrations.columns import KEY, NUMERIC_COLUMNS
from tablewright.session import run_concurrently
from tablewright.sources.catalog import REGISTRATIONS
from tablewright.sources.outputs import OutputFolder

# Expected category levels per column, so an input missing a level still gets the same indicator columns.
DEFAULT_CATEGORY_LEVELS = {"ev_type": ("BEV", "PHEV")}


def _encode_complete_rows(registrations: DataFrame, column: str) -> DataFrame:
    """Drop incomplete rows, one-hot encode ``column``, and lowercase and deduplicate the column names.

    Uses the column's default category levels, if any, unless the input contains other values.
    """
    levels = DEFAULT_CATEGORY_LEVELS.get(column)
    if levels and registrations.where(~col(column).isin(*levels)).count():
        levels = None
    encoded = one_hot_encode(drop_incomplete(registrations), column, levels)
    return encoded.toDF(
        *deduplicate_column_names([name.lower() for name in encoded.columns])
    )


def clean_registrations(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    encoded_column: str = "ev_type",
    scaled_columns: Sequence[str] = ("electric_range",),
    scaling_method: str = "min-max",
) -> DataFrame:
    """Drop incomplete rows, one-hot encode ``encoded_column``, scale ``scaled_columns``, and write the result as CSV.

    Writes ``encoded.csv`` (before scaling), ``cleaned.csv``, and the reports ``missing_values`` and
    ``missing_value_strategies``. Returns the rows read back from ``cleaned.csv``.
    """
    registrations = REGISTRATIONS.read(spark, input_path)
    require_columns(registrations, [encoded_column])
    validate_scaling_args(
        registrations.drop(encoded_column), scaled_columns, scaling_method
    )
    encoded = _encode_complete_rows(registrations, encoded_column)
    output = OutputFolder(spark, output_dir)
    jobs = {
        "cleaned": lambda: output.write_csv(
            "cleaned.csv", scale_columns(encoded, scaled_columns, scaling_method)
        ),
        "encoded": lambda: output.write_csv("encoded.csv", encoded),
        "gaps": lambda: output.write("missing_values", missing_values(registrations)),
        "strategies": lambda: output.write(
            "missing_value_strategies",
            preview_imputation_strategies(registrations, KEY),
        ),
    }
    return run_concurrently(spark, jobs)["cleaned"]


def registrations_clean_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``clean_registrations`` on the registrations in ``data_dir``."""
    return clean_registrations(spark, REGISTRATIONS.path_in(data_dir), output_dir)


def impute_mean_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the mean and string columns with the mode."""
    return fill_mean_and_mode(REGISTRATIONS.load(spark, data_dir), KEY)


def impute_median_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the median and forward-fill string columns."""
    return fill_median_and_neighbour(REGISTRATIONS.load(spark, data_dir), KEY)


def impute_median_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the median and backward-fill string columns."""
    return fill_median_and_neighbour(
        REGISTRATIONS.load(spark, data_dir), KEY, backward=True
    )


def imputation_strategy_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table per missing-value strategy, and return the shape and completeness of each written table."""
    tables = OutputFolder(spark, output_dir).write_all(
        imputation_strategies(REGISTRATIONS.load(spark, data_dir), KEY)
    )
    summaries = (
        summarize_completeness(df, [KEY]).select(lit(strategy).alias("strategy"), "*")
        for strategy, df in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def imputation_strategy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the shape and completeness of each missing-value strategy's output without building the four tables."""
    return preview_imputation_strategies(REGISTRATIONS.load(spark, data_dir), KEY)


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the registrations whose electric range lies within the interquartile range (IQR) fences."""
    filtered = remove_outliers(REGISTRATIONS.load(spark, data_dir), ["electric_range"])
    return filtered.select(KEY, "make", "model", "model_year", "electric_range")


def combine_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate make and model into ``make_model``, and county and city into ``county_city``."""
    combinations = {"make_model": ["make", "model"], "county_city": ["county", "city"]}
    return concat_columns(
        nan_to_null(REGISTRATIONS.load(spark, data_dir)), combinations
    )


def one_hot_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode make and model in sparse form: one row per non-zero indicator."""
    return one_hot_sparse(REGISTRATIONS.load(spark, data_dir), KEY, ["make", "model"])


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every numeric column to [0, 1]."""
    return scale_columns(
        REGISTRATIONS.load(spark, data_dir).select(KEY, *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        "min-max",
    )


def scale_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every numeric column to mean 0 and population standard deviation 1."""
    return scale_columns(
        REGISTRATIONS.load(spark, data_dir).select(KEY, *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        "z-score",
    )
