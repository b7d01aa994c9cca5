"""Outlier detection using Tukey's rule: outliers lie more than 1.5 interquartile ranges (IQR) below Q1 or above Q3."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, lit

from tablewright.functions.columns import column
from tablewright.operators.quantiles import approximate_quartiles, exact_quantiles
from tablewright.sources.frames import create_small_dataframe

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class IqrBounds:
    """A column's quartiles (None if it has no values) and the outlier bounds derived from them."""

    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        """The inclusive lower bound for non-outliers."""
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def upper(self) -> float | None:
        """The inclusive upper bound for non-outliers."""
        return (
            None if self.q3 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    def contain(self, name: str) -> Column:
        """Return a predicate that is true for values within the inclusive bounds and false for missing values."""
        if self.q1 is None:
            return lit(False)
        # Spark orders NaN above every number, so the upper bound excludes it and the predicate can be pushed down.
        return column(name).isNotNull() & column(name).between(self.lower, self.upper)


def compute_exact_bounds(df: DataFrame, name: str) -> IqrBounds:
    """Compute a column's IQR bounds from its exact quartiles."""
    return IqrBounds(*exact_quantiles(df, [name], [0.25, 0.75])[name])


def compute_approx_bounds(df: DataFrame, name: str) -> IqrBounds:
    """Compute a column's IQR bounds from approximate quartiles in a single pass."""
    return IqrBounds(*approximate_quartiles(df, [name]).select("q1", "q3").first())


def compute_sequential_bounds(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, IqrBounds]:
    """Compute IQR bounds for each column in order, using only rows within the bounds of the preceding columns."""
    bounds_by_column: dict[str, IqrBounds] = {}
    for name in columns:
        bounds_by_column[name] = compute_exact_bounds(
            filter_within_bounds(df, bounds_by_column), name
        )
    return bounds_by_column


def filter_within_bounds(
    df: DataFrame, bounds_by_column: Mapping[str, IqrBounds]
) -> DataFrame:
    """Keep the rows that are within the bounds of every given column."""
    for name, bounds in bounds_by_column.items():
        df = df.where(bounds.contain(name))
    return df


def remove_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove outliers and missing values column by column; the order of ``columns`` matters."""
    return filter_within_bounds(df, compute_sequential_bounds(df, columns))


def audit_outlier_steps(
    df: DataFrame, bounds_by_column: Mapping[str, IqrBounds]
) -> DataFrame:
    """Return one row per filter step with its bounds and its input and output row counts."""
    predicates = [lit(True)]
    for name, bounds in bounds_by_column.items():
        predicates.append(predicates[-1] & bounds.contain(name))
    row_counts = df.agg(array(*map(count_if, predicates))).first()[0]
    rows = [
        (
            step + 1,
            name,
            row_counts[step],
            bounds.q1,
            bounds.q3,
            bounds.lower,
            bounds.upper,
            row_counts[step + 1],
        )
        for step, (name, bounds) in enumerate(bounds_by_column.items())
    ]
    schema = """step_no int, column_name string, rows_in bigint, q1 double, q3 double,
        lower_fence double, upper_fence double, rows_out bigint"""
    return create_small_dataframe(df.sparkSession, rows, schema)
