"""Encode categorical and vector columns as model features."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, expr, lit

from tablewright.functions.columns import column, quoted, require_columns
from tablewright.operators.frequencies import COUNT_COLUMN, count_categories
from tablewright.operators.joins import join_lookup
from tablewright.operators.ordered import RangePartitionedRows
from tablewright.sources.scratch import checkpoint

MAX_INDICATOR_COLUMNS = 1_000


def concat_columns(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]], separator: str = "_"
) -> DataFrame:
    """Replace each group of string columns with their concatenation, which is null if any input is null."""
    source_cols = [name for names in column_groups.values() for name in names]
    require_columns(df, source_cols)
    concatenated = {
        output: reduce(
            lambda left, right: concat(left, lit(separator), right), map(column, names)
        )
        for output, names in column_groups.items()
    }
    return df.withColumns(concatenated).drop(*source_cols)


def one_hot_encode(
    df: DataFrame, name: str, levels: Sequence | None = None
) -> DataFrame:
    """Replace a column with 0/1 indicators ``<name>_<level>``, dropping the first level. Nulls encode as all zeros.

    ``levels`` defaults to the column's sorted distinct values. Passing it avoids a scan and gives a fixed schema.
    """
    require_columns(df, [name])
    if levels is None:
        values = df.select(column(name)).where(column(name).isNotNull()).distinct()
        levels = [
            row[0]
            for row in values.orderBy(column(name)).take(MAX_INDICATOR_COLUMNS + 1)
        ]
    if len(levels) > MAX_INDICATOR_COLUMNS:
        raise ValueError(
            f"{name} has over {MAX_INDICATOR_COLUMNS} levels; encode it with one_hot_sparse"
        )
    indicators = {
        f"{name}_{level}": column(name).eqNullSafe(level).cast("int")
        for level in levels[1:]
    }
    return df.select(
        "*", *(indicator.alias(output) for output, indicator in indicators.items())
    ).drop(name)


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each string column's distinct values from 0 in code point order: (column_name, category, level_no)."""
    values = count_categories(df, columns).drop(COUNT_COLUMN)
    indexed = (
        RangePartitionedRows.by_sorting(values, ["category"], by=["column_name"])
        .with_row_numbers("level_no")
        .result()
    )
    return checkpoint(indexed.withColumn("level_no", (col("level_no") - 1).cast("int")))


def one_hot_sparse(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One-hot encode string columns of any cardinality in long format, with one row per non-zero indicator."""
    require_columns(df, [key, *columns])
    levels = index_categories(df, columns).where(col("level_no") > 0)
    melted = df.unpivot(
        [column(key)], [column(name) for name in columns], "column_name", "category"
    )
    return join_lookup(melted, levels, ["column_name", "category"]).select(
        column(key),
        col("column_name").alias("source_column"),
        "level_no",
        concat_ws("_", "column_name", "category").alias("indicator"),
    )


def extract_vector_elements(
    vector_col: str, indices: Mapping[str, int]
) -> list[Column]:
    """Extract array elements at zero-based ``indices`` as named columns. Missing or NaN elements become null."""
    return [
        expr(f"nanvl(get({quoted(vector_col)}, {index}), NULL)").alias(name)
        for name, index in indices.items()
    ]


def monomials(n_factors: int, degree: int) -> list[tuple[int, ...]]:
    """Return all monomials up to ``degree`` as tuples of factor indices, sorted by degree, then lexicographically."""
    return [
        term
        for size in range(degree + 1)
        for term in combinations_with_replacement(range(n_factors), size)
    ]


def polynomial_terms(columns: Sequence[str], degree: int) -> Column:
    """Return an array column of all ``monomials`` of the numeric columns, starting with the constant 1."""
    factors = [f"double({quoted(name)})" for name in columns]
    products = [
        " * ".join(factors[i] for i in term) or "1D"
        for term in monomials(len(columns), degree)
    ]
    return expr(f"array({', '.join(products)})")
