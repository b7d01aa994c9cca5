"""Running totals and forward fills over a global ordering, without moving a whole group into one task.

Rows are split into ranges of roughly equal size, and a window function runs within each range. Each range
is also aggregated to one summary row. A second window over the summaries computes the value carried into
each range from the preceding ranges, and that carry is joined back to the rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tablewright.functions.columns import as_double, column
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.sources.scratch import checkpoint

ROWS_PER_RANGE = 100_000
MAX_RANGES = 100_000
RANGES_PER_CORE = 4
SAMPLES_PER_RANGE = 32

RANGE_COLUMN = "_range"


def sample_range_bounds(
    df: DataFrame, columns: Sequence[str], n_rows: int, rows_per_range: int
) -> list[np.ndarray]:
    """Return ascending boundaries that split each numeric column into ranges of roughly equal size.

    The boundaries only affect load balancing, never the results.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        MAX_RANGES, max(RANGES_PER_CORE * cores, math.ceil(n_rows / rows_per_range))
    )
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(n_rows, 1))
    sample = df.select(*map(as_double, columns)).sample(fraction, seed=0).toArrow()
    bounds = []
    for values in (arrow_column.to_numpy() for arrow_column in sample.columns):
        finite = np.sort(values[np.isfinite(values)])
        bounds.append(
            np.unique(finite[:: max(1, len(finite) // n_ranges)]) + 0.0
            if len(finite)
            else np.zeros(1)
        )
    return bounds


def with_range_ids(
    df: DataFrame, bounds: Mapping[str, np.ndarray], output_columns: Sequence[str]
) -> DataFrame:
    """Add a range ID for each column in ``bounds``: the number of boundaries at or below the row's value."""
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
    keys = {f"_key_{index}": as_double(name) + 0.0 for index, name in enumerate(bounds)}
    bucket_columns = [f"{key}_bucket" for key in keys]
    splits = [[-math.inf, *values.tolist(), math.inf] for values in bounds.values()]
    bucketed_df = Bucketizer(
        splitsArray=splits, inputCols=list(keys), outputCols=bucket_columns
    ).transform(df.withColumns(keys))
    range_ids = {
        name: col(bucket).cast("int")
        for name, bucket in zip(output_columns, bucket_columns, strict=True)
    }
    return bucketed_df.withColumns(range_ids).drop(*keys, *bucket_columns)


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows grouped by ``by``, ordered by ``keys`` within each group, and tagged with a range ID.

    The sort keys must be unique within a group. Sort keys and grouping columns must be non-null.
    """

    rows: DataFrame
    keys: Sequence[str]
    by: Sequence[str] = ()
    descending: bool = False
    n_partitions: int | None = None

    @classmethod
    def by_number(
        cls,
        df: DataFrame,
        key: str,
        by: Sequence[str] = (),
        descending: bool = False,
        source: DataFrame | None = None,
    ) -> Self:
        """Order by one numeric column. Range boundaries are sampled, so assigning ranges needs no shuffle.

        If ``df`` is an aggregate, pass its input as ``source`` to avoid computing the aggregate just for sampling.
        """
        source_df = df if source is None else source
        n_rows = source_df.count()
        [bounds] = sample_range_bounds(source_df, [key], n_rows, ROWS_PER_RANGE)
        # A non-nullable range ID stops later joins from adding a null filter that would repeat the bucket search.
        ranged_df = with_range_ids(df, {key: bounds}, [RANGE_COLUMN]).withColumn(
            RANGE_COLUMN, coalesce(RANGE_COLUMN, lit(0))
        )
        return cls(
            ranged_df,
            [key],
            by,
            descending,
            choose_shuffle_partitions(df.sparkSession, n_rows),
        )

    @classmethod
    def by_sorting(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        by: Sequence[str] = (),
        descending: bool = False,
    ) -> Self:
        """Order by columns of any type. Range IDs come from ``repartitionByRange``, checkpointed to keep them stable."""
        ranged_df = df.repartitionByRange(*map(column, [*by, *keys])).withColumn(
            RANGE_COLUMN, spark_partition_id()
        )
        return cls(checkpoint(ranged_df), keys, by, descending)

    def with_rows(self, rows: DataFrame) -> Self:
        """Return a copy with the same ordering over ``rows``, which must be derived from ``self.rows``."""
        return replace(self, rows=rows)

    def result(self) -> DataFrame:
        """Return the rows without the range ID column."""
        return self.rows.drop(RANGE_COLUMN)

    def with_running_totals(self, columns: Sequence[str]) -> Self:
        """Add the inclusive cumulative sum ``<column>_running`` and the group total ``<column>_total``."""
        range_sums_df = self._per_range(
            [F.sum(column(name)).alias(name) for name in columns]
        )
        preceding_window = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, -1
        )
        group_window = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = self._within_range().rowsBetween(Window.unboundedPreceding, 0)
        carries, totals, running_totals = {}, {}, {}
        for name in columns:
            total = F.sum(column(name))
            carry_column = f"_before_{name}"
            carries[carry_column] = coalesce(total.over(preceding_window), lit(0))
            totals[f"{name}_total"] = total.over(group_window)
            running_totals[f"{name}_running"] = total.over(running_window) + column(
                carry_column
            )
        return self.with_rows(
            self._joined(range_sums_df, carries | totals)
            .withColumns(running_totals)
            .drop(*carries)
        )

    def with_row_numbers(self, output_column: str) -> Self:
        """Add a 1-based row number within each group."""
        numbered = self.with_rows(
            self.rows.withColumn("_one", lit(1))
        ).with_running_totals(["_one"])
        return self.with_rows(
            numbered.rows.withColumnRenamed("_one_running", output_column).drop(
                "_one", "_one_total"
            )
        )

    def with_gaps_filled(self, columns: Sequence[str]) -> Self:
        """Forward-fill nulls with the last non-null value in sort order. Leading nulls remain null."""
        if not columns:
            return self
        last_values_df = self._per_range(
            [self._outermost(name, last=True).alias(name) for name in columns]
        )
        preceding_window = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_range().rowsBetween(Window.unboundedPreceding, 0)
        carries, filled_values = {}, {}
        for name in columns:
            last_non_null = F.last(column(name), ignorenulls=True)
            carry_column = f"_before_{name}"
            carries[carry_column] = last_non_null.over(preceding_window)
            filled_values[name] = coalesce(
                last_non_null.over(running_window), column(carry_column)
            )
        return self.with_rows(
            self._joined(last_values_df, carries)
            .withColumns(filled_values)
            .drop(*carries)
        )

    def with_next_values(self, columns: Sequence[str]) -> Self:
        """Add ``<column>_next``, the value in the next row. The columns must not contain nulls."""
        first_values_df = self._per_range(
            [self._outermost(name, last=False).alias(name) for name in columns]
        )
        carries, next_values = {}, {}
        for name in columns:
            lead = F.lead(column(name))
            carry_column = f"_after_{name}"
            carries[carry_column] = lead.over(self._across_ranges())
            next_values[f"{name}_next"] = coalesce(
                lead.over(self._within_range()), column(carry_column)
            )
        return self.with_rows(
            self._joined(first_values_df, carries)
            .withColumns(next_values)
            .drop(*carries)
        )

    def _directed(self, names: Sequence[str]) -> list[Column]:
        return [
            column(name).desc() if self.descending else column(name) for name in names
        ]

    def _within_range(self) -> WindowSpec:
        return Window.partitionBy(*map(column, self.by), RANGE_COLUMN).orderBy(
            *self._directed(self.keys)
        )

    def _across_ranges(self) -> WindowSpec:
        """Return the window over a group's summary rows (one per range)."""
        return Window.partitionBy(*map(column, self.by)).orderBy(
            *self._directed([RANGE_COLUMN])
        )

    def _outermost(self, name: str, last: bool) -> Column:
        """Return an aggregate expression for the first or last non-null value of a column."""
        agg_func = max_by if last != self.descending else min_by
        sort_key = (
            struct(*map(column, self.keys))
            if len(self.keys) > 1
            else column(self.keys[0])
        )
        return agg_func(column(name), when(column(name).isNotNull(), sort_key))

    def _per_range(self, aggregates: Sequence[Column]) -> DataFrame:
        return self.rows.groupBy(*map(column, self.by), RANGE_COLUMN).agg(*aggregates)

    def _joined(self, summary_df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Evaluate ``exprs`` over the per-range ``summary_df`` and join the results on the window partition keys."""
        join_keys = [*self.by, RANGE_COLUMN]
        carry_df = summary_df.select(
            *map(column, join_keys), *(expr.alias(name) for name, expr in exprs.items())
        )
        rows = (
            self.rows.repartition(self.n_partitions, *map(column, join_keys))
            if self.n_partitions
            else self.rows
        )
        return rows.join(carry_df, join_keys).select(
            *map(column, [*self.rows.columns, *exprs])
        )
