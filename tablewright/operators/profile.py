"""Profile a table's shape, missing values and summary statistics. Null and NaN count as missing."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
)
from pyspark.sql.types import DataType, NumericType, StringType

from tablewright.functions.columns import as_double, column, nan_to_null
from tablewright.operators.quantiles import exact_quantiles
from tablewright.sources.frames import create_small_dataframe


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numerical"
    return "categorical" if isinstance(data_type, StringType) else "other"


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, data type, kind, non-missing count and the table's shape."""
    fields = df.schema.fields
    non_null_counts = array(*(count(column(field.name)) for field in fields))
    totals_df = nan_to_null(df).agg(
        count("*").alias("n_rows"), non_null_counts.alias("present")
    )
    index = col("place")
    return totals_df.select(
        "n_rows", posexplode("present").alias("place", "n_present")
    ).select(
        lit([field.name for field in fields])[index].alias("column_name"),
        (index + 1).alias("ordinal"),
        lit([field.dataType.simpleString() for field in fields])[index].alias(
            "data_type"
        ),
        lit([_classify_data_type(field.dataType) for field in fields])[index].alias(
            "kind"
        ),
        "n_rows",
        lit(len(fields)).alias("n_columns"),
        "n_present",
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    n_missing = col("n_rows") - col("n_present")
    percent_missing = try_divide(100.0 * n_missing, col("n_rows"))
    missing_df = describe_columns(df).where(n_missing > 0)
    return missing_df.select(
        "column_name",
        n_missing.alias("n_missing"),
        percent_missing.alias("percent_missing"),
    )


def summarize_completeness(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return one row with the table's shape, its missing cell count and an ``is_complete`` flag."""
    columns = [name for name in df.columns if name not in exclude]
    missing_per_row = sum(
        (column(name).isNull().cast("int") for name in columns), lit(0)
    )
    totals_df = nan_to_null(df).agg(
        count("*").alias("n_rows"),
        lit(len(columns)).alias("n_columns"),
        coalesce(F.sum(missing_per_row), lit(0)).alias("missing_cells"),
    )
    return totals_df.withColumn("is_complete", col("missing_cells") == 0)


def summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, exact median and sample standard deviation per numeric column. Scans ``df`` several times."""
    schema = (
        "column_name string, n_rows bigint, mean double, median double, stddev double"
    )
    if not columns:
        return create_small_dataframe(df.sparkSession, [], schema)
    values = [as_double(name) for name in columns]
    moments = df.agg(
        *(struct(count(value), avg(value), stddev_samp(value)) for value in values)
    ).first()
    medians = exact_quantiles(df, columns, [0.5])
    rows = [
        (name, n_rows, mean, medians[name][0], stddev)
        for name, (n_rows, mean, stddev) in zip(columns, moments)
    ]
    return create_small_dataframe(df.sparkSession, rows, schema)
