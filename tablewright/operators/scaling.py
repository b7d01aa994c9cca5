"""Scale numeric columns using statistics that are fitted once and can be applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, stddev_pop, stddev_samp, when

from tablewright.functions.columns import (
    as_double,
    double_literal,
    numeric_columns,
    require_columns,
)

SCALING_METHODS = ("min-max", "z-score", "sample-z-score")


@dataclass(frozen=True)
class Scaler:
    """Scales each column as (value - offset) / unit. Missing values and undefined statistics yield null."""

    offsets: Mapping[str, float | None]
    units: Mapping[str, float | None]

    def scaled(self, name: str) -> Column:
        """Return the scaled value of one column."""
        return (as_double(name) - double_literal(self.offsets[name])) / double_literal(
            self.units[name]
        )

    def unscaled(self, name: str, value: Column) -> Column:
        """Inverse-transform a scaled value to the column's original units."""
        return value * double_literal(self.units[name]) + double_literal(
            self.offsets[name]
        )

    def vector(self) -> Column:
        """Return the scaled values of all fitted columns as an array."""
        return array(*map(self.scaled, self.offsets))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with its scaled value."""
        return df.withColumns({name: self.scaled(name) for name in self.offsets})


def validate_scaling_args(df: DataFrame, columns: Sequence[str], method: str) -> None:
    """Raise ``ValueError`` for an unknown method, or for a missing or non-numeric column."""
    if method not in SCALING_METHODS:
        raise ValueError(
            f"Unknown scaling method {method!r}; choose one of {SCALING_METHODS}"
        )
    require_columns(df, columns)
    if non_numeric_cols := sorted(set(columns) - set(numeric_columns(df))):
        raise ValueError(f"Only numeric columns can be scaled, not {non_numeric_cols}")


def fit_scaler(df: DataFrame, columns: Sequence[str], method: str) -> Scaler:
    """Fit a scaler in a single pass.

    'min-max' scales to [0, 1] and 'z-score' uses the population standard deviation; both map a constant
    column to 0. 'sample-z-score' uses the sample standard deviation and maps a constant column to null.
    """
    validate_scaling_args(df, columns, method)
    stddev_fn = stddev_samp if method == "sample-z-score" else stddev_pop
    agg_exprs = []
    for value in map(as_double, columns):
        min_value, max_value = F.min(value), F.max(value)
        offset, unit = (
            (min_value, max_value - min_value)
            if method == "min-max"
            else (avg(value), stddev_fn(value))
        )
        # Detect constant columns by min and max, since floating-point error can give them a tiny nonzero stddev.
        fallback_params = array(
            min_value, double_literal(None if method == "sample-z-score" else 1.0)
        )
        agg_exprs.append(
            when((min_value < max_value) & (unit > 0), array(offset, unit)).otherwise(
                fallback_params
            )
        )
    offsets, units = zip(*df.agg(*agg_exprs).first()) if columns else ((), ())
    return Scaler(dict(zip(columns, offsets)), dict(zip(columns, units)))


def scale_columns(
    df: DataFrame, columns: Sequence[str] | None = None, method: str = "min-max"
) -> DataFrame:
    """Fit a scaler on ``df`` and apply it to ``columns`` (all numeric columns by default)."""
    return fit_scaler(
        df, numeric_columns(df) if columns is None else columns, method
    ).transform(df)
