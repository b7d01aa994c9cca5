"""Prepare data points for scatter plots and pair plots."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.functions.columns import as_double, column, require_columns, stack_rows
from tablewright.operators.frequencies import value_counts
from tablewright.operators.sampling import hash_sample_per_group

logger = logging.getLogger(__name__)

POINT_COLUMNS = ["x_column", "y_column", "x", "y"]


def _filter_valid_pairs(
    df: DataFrame, pairs: Sequence[Sequence[str]]
) -> list[Sequence[str]]:
    valid_pairs = []
    for pair in pairs:
        if isinstance(pair, str) or len(pair) != 2:
            logger.warning(
                "Skipping %r: a scatter chart needs exactly two columns", pair
            )
        else:
            require_columns(df, pair)
            valid_pairs.append(pair)
    if not valid_pairs:
        raise ValueError("No pair of columns to plot")
    return valid_pairs


def scatter_points(
    df: DataFrame, pairs: Sequence[Sequence[str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and one point per row and column pair, dropping points with a missing value.

    An entry of ``pairs`` that does not name exactly two columns is logged and skipped.
    """
    points = stack_rows(
        dict(zip(POINT_COLUMNS, (lit(x), lit(y), as_double(x), as_double(y))))
        for x, y in _filter_valid_pairs(df, pairs)
    )
    return df.select(*map(column, keep), points).dropna(subset=["x", "y"])


def scatter_counts(df: DataFrame, pairs: Sequence[Sequence[str]]) -> DataFrame:
    """Return the distinct points of each column pair, with their counts in ``n_rows``."""
    return value_counts(scatter_points(df, pairs), POINT_COLUMNS)


def sample_scatter_points(
    df: DataFrame, key: str, pairs: Sequence[Sequence[str]], size: int = 1_000
) -> DataFrame:
    """Sample ``size`` points per column pair, uniformly and deterministically; ``key`` must be a unique row key."""
    return hash_sample_per_group(
        scatter_points(df, pairs, keep=[key]), ["x_column", "y_column"], key, size
    )
