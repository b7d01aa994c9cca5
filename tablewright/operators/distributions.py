"""Compute statistics for histograms, box plots and kernel density estimates."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    stddev_samp,
    when,
)
from pyspark.sql.types import FractionalType

from tablewright.functions.columns import as_double, column, require_columns, stack_rows
from tablewright.functions.text import number_label
from tablewright.operators.frequencies import value_counts
from tablewright.operators.joins import join_lookup
from tablewright.operators.outliers import IQR_MULTIPLIER
from tablewright.operators.partitioning import repartition_small_scan
from tablewright.operators.quantiles import QUARTILES, group_quantiles
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.scratch import checkpoint

_BOX_GROUP_COLUMNS = ["column_name", "group_column", "group_value"]
# The KDE grid extends this many bandwidths beyond the minimum and maximum values.
_KDE_GRID_PADDING = 3


def _compute_bin_edges(low: float, high: float, n_bins: int) -> list[Fraction]:
    padding = Fraction(1, 2) if low == high else 0
    start = Fraction(low) - padding
    end = Fraction(high) + padding
    return [start + i * (end - start) / n_bins for i in range(n_bins + 1)]


def _find_bin_index(
    value: Column, edges: Sequence[Fraction], first: int, last: int
) -> Column:
    """Find the bin by binary search. Rounding each edge up to the nearest double keeps the comparison exact."""
    if first == last:
        return lit(first)
    middle = (first + last + 1) // 2
    nearest = float(edges[middle])
    threshold = (
        nearest if nearest >= edges[middle] else math.nextafter(nearest, math.inf)
    )
    below = _find_bin_index(value, edges, first, middle - 1)
    above = _find_bin_index(value, edges, middle, last)
    return when(value < threshold, below).otherwise(above)


def histogram(df: DataFrame, columns: Sequence[str], n_bins: int = 20) -> DataFrame:
    """Count each column's values in equal-width bins from its minimum to its maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. The range of a constant column
    is padded by 0.5 on each side, and a column with no values produces no rows.
    """
    require_columns(df, columns)
    bounds = df.agg(
        *(array(F.min(value), F.max(value)) for value in map(as_double, columns))
    ).first()
    edges = {
        name: _compute_bin_edges(low, high, n_bins)
        for name, (low, high) in zip(columns, bounds)
        if low is not None
    }
    bins = create_small_dataframe(
        df.sparkSession,
        [
            (name, i, float(edges[name][i]), float(edges[name][i + 1]))
            for name in edges
            for i in range(n_bins)
        ],
        "column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    if not edges:
        return bins.withColumn("n_rows", lit(0).cast("bigint"))
    binned = stack_rows(
        {
            "column_name": lit(name),
            "bin_no": when(
                as_double(name).isNotNull(),
                _find_bin_index(as_double(name), edges[name], 0, n_bins - 1),
            ),
        }
        for name in edges
    )
    counts = value_counts(df.select(binned), ["column_name", "bin_no"])
    return bins.join(counts, ["column_name", "bin_no"], "left").fillna({"n_rows": 0})


def _group_label(df: DataFrame, name: str) -> Column:
    is_fractional = isinstance(df.schema[name].dataType, FractionalType)
    return (
        number_label(as_double(name)) if is_fractional else column(name).cast("string")
    )


@dataclass(frozen=True)
class BoxPlots:
    """Box plot statistics for numeric columns under several groupings, with exact quartiles from a single scan."""

    observations: DataFrame
    counts: DataFrame
    boxes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, plots: Mapping[str, Sequence[str]]) -> Self:
        """Compute quartiles and fences; ``plots`` maps each grouping column to the numeric columns to plot.

        A row with a missing group or value is excluded only from the affected plot.
        """
        pairs = list(
            dict.fromkeys(
                (group, name) for group, names in plots.items() for name in names
            )
        )
        require_columns(df, [key, *(name for pair in pairs for name in pair)])
        entries = (
            dict(
                zip(
                    [*_BOX_GROUP_COLUMNS, "_value"],
                    (lit(name), lit(group), _group_label(df, group), as_double(name)),
                )
            )
            for group, name in pairs
        )
        observations = df.select(column(key), stack_rows(entries)).dropna(
            subset=["group_value", "_value"]
        )
        counts = checkpoint(value_counts(observations, [*_BOX_GROUP_COLUMNS, "_value"]))
        fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
        fences = {
            "lower_fence": col("q1") - fence_offset,
            "upper_fence": col("q3") + fence_offset,
        }
        boxes = (
            group_quantiles(counts, _BOX_GROUP_COLUMNS, "_value", QUARTILES)
            .drop("n_rows")
            .withColumns(fences)
        )
        return cls(observations, counts, checkpoint(boxes))

    def statistics(self) -> DataFrame:
        """Return row count, quartiles, whiskers and outlier count per group. Whiskers end at a value or box edge."""
        value = col("_value")
        within_lower = value >= col("lower_fence")
        within_upper = value <= col("upper_fence")
        return (
            join_lookup(self.counts, self.boxes, _BOX_GROUP_COLUMNS)
            .groupBy(*_BOX_GROUP_COLUMNS)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                *(F.first(quartile).alias(quartile) for quartile in QUARTILES),
                F.min(least(when(within_lower, value), "q1")).alias("whisker_low"),
                F.max(greatest(when(within_upper, value), "q3")).alias("whisker_high"),
                F.sum(
                    when(within_lower & within_upper, 0).otherwise(col("n_rows"))
                ).alias("n_outliers"),
            )
        )

    def outliers(self) -> DataFrame:
        """Return the rows strictly outside their group's fences, with ``side`` set to 'low' or 'high'."""
        value = col("_value")
        side = when(value < col("lower_fence"), "low").when(
            value > col("upper_fence"), "high"
        )
        key = column(self.observations.columns[0])
        outliers_df = join_lookup(
            self.observations, self.boxes, _BOX_GROUP_COLUMNS
        ).where(side.isNotNull())
        return outliers_df.select(
            *_BOX_GROUP_COLUMNS, key, value.alias("value"), side.alias("side")
        )


def _build_kde_grids(values_by_curve: GroupedData, n_points: int) -> DataFrame:
    """Return each curve's class size, bandwidth (null if its values are constant), grid start and grid step."""
    bandwidth = stddev_samp("value") * F.pow(count("*"), -0.2)
    padding = _KDE_GRID_PADDING * bandwidth
    return values_by_curve.agg(
        count("*").alias("class_size"),
        when(F.min("value") < F.max("value"), bandwidth).alias("bandwidth"),
        (F.min("value") - padding).alias("start"),
        ((F.max("value") - F.min("value") + 2 * padding) / (n_points - 1)).alias(
            "step"
        ),
    )


def estimate_density_curves(
    df: DataFrame, columns: Sequence[str], label: str, n_points: int = 200
) -> DataFrame:
    """Estimate each column's density per class with a Gaussian kernel and Scott's bandwidth.

    All values are used, without binning. Each curve is weighted by its class's proportion of the rows, so a
    column's curves together integrate to about 1. Classes with constant values produce no curve.
    """
    require_columns(df, [*columns, label])
    curve_keys = ["column_no", "_class"]
    values = posexplode(array(*map(as_double, columns))).alias("column_no", "value")
    melted = df.select(column(label).alias("_class"), values).dropna()

    grids = checkpoint(_build_kde_grids(melted.groupBy(*curve_keys), n_points))
    counts_by_column = dict(grids.groupBy("column_no").sum("class_size").collect())
    n_values = lit([float(counts_by_column.get(i, 0)) for i in range(len(columns))])[
        col("column_no")
    ]

    distinct_values = repartition_small_scan(
        checkpoint(value_counts(melted, [*curve_keys, "value"]))
    )
    x = col("start") + col("point_no") * col("step")
    distance = (x - col("value")) / col("bandwidth")
    kernel_sums = (
        join_lookup(distinct_values, grids.where(col("bandwidth") > 0), curve_keys)
        .withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .groupBy(*curve_keys, "point_no")
        .agg(
            F.first(x).alias("x"),
            F.first("bandwidth").alias("bandwidth"),
            F.sum(col("n_rows") * exp(-0.5 * distance * distance)).alias("kernel_sum"),
        )
    )
    return kernel_sums.select(
        lit(list(columns))[col("column_no")].alias("feature"),
        col("_class").alias(label),
        "point_no",
        "x",
        "bandwidth",
        (
            col("kernel_sum") / (n_values * col("bandwidth") * math.sqrt(2 * math.pi))
        ).alias("density"),
    )
