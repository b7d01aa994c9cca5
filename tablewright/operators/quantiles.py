"""Exact and approximate quantiles.

Quantile p lies at position p * (n - 1) of the sorted values and is interpolated linearly. Spark's built-in
``percentile`` and ``median`` are avoided because they collect all distinct values of a group in one task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    posexplode,
    rand,
    when,
)

from tablewright.functions.columns import as_double, column, stack_rows
from tablewright.operators.ordered import RangePartitionedRows
from tablewright.operators.partitioning import coalesce_to_cores

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Limits on the sample size per bracket in each pass.
MIN_SAMPLE_SIZE = 1_000
MAX_SAMPLE = 250_000
# Half-width of the next bracket as a multiple of sqrt(sample size), equivalent to five standard deviations.
MARGIN = 2.5


@dataclass(frozen=True)
class _Bracket:
    """A closed interval expected to contain a target rank, covering about ``size`` of a column's ``n_values``."""

    name: str
    n_values: int
    size: int
    low: float = -math.inf
    high: float = math.inf

    @property
    def sampled_share(self) -> float:
        """The smallest sampling fraction that lets an equally sized second pass read all remaining candidates."""
        sample_size = min(
            MAX_SAMPLE, max(MIN_SAMPLE_SIZE, (3 * MARGIN * self.n_values) ** (2 / 3))
        )
        return min(1.0, sample_size / max(self.size, 1))

    def summary_value(self) -> Column:
        """Keep the endpoints and a sample of the interior; map the rest to -inf (below), NaN (inside) or inf (above)."""
        value = as_double(self.name)
        should_keep = (
            value.isNull()
            | value.isin(self.low, self.high)
            | (rand(0) < self.sampled_share)
        )
        out_of_range = when(value < self.low, -math.inf).when(
            value > self.high, math.inf
        )
        return out_of_range.when(should_keep, value).otherwise(math.nan)

    def locate(
        self, rank: int, values: np.ndarray, counts: np.ndarray
    ) -> "float | _Bracket":
        """Return the value at ``rank`` if the sorted summary determines it, otherwise the next bracket to search."""
        n_below = int(counts[values < self.low].sum())
        n_above = int(counts[values > self.high].sum())
        interior_start = int(counts[values <= self.low].sum())
        interior_end = self.n_values - int(counts[values >= self.high].sum())
        if rank < n_below:
            return _Bracket(self.name, self.n_values, n_below, high=self.low)
        if rank >= self.n_values - n_above:
            return _Bracket(self.name, self.n_values, n_above, low=self.high)
        if not interior_start <= rank < interior_end:
            return self.low if rank < interior_start else self.high

        interior_mask = (values > self.low) & (values < self.high)
        candidates = np.concatenate([[self.low], values[interior_mask], [self.high]])
        cumulative_counts = np.concatenate([[0], np.cumsum(counts[interior_mask])])
        if self.sampled_share == 1.0:
            return float(
                candidates[
                    np.searchsorted(
                        cumulative_counts, rank - interior_start, side="right"
                    )
                ]
            )
        n_interior = interior_end - interior_start
        n_sampled = max(int(cumulative_counts[-1]), 1)
        expected_rank = (rank - interior_start) * n_sampled / n_interior
        margin = MARGIN * math.sqrt(n_sampled)
        low, high = candidates[
            np.searchsorted(
                cumulative_counts,
                [expected_rank - margin, expected_rank + margin],
                side="right",
            )
        ].tolist()
        return _Bracket(
            self.name,
            self.n_values,
            math.ceil(n_interior * min(1.0, 2 * margin / n_sampled)),
            low,
            high,
        )


def _summarize_brackets(
    df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, tuple[np.ndarray, np.ndarray]]:
    """Return the sorted summary values and their counts for every bracket, computed in one pass."""
    unpivoted_df = df.select(
        posexplode(array(*(bracket.summary_value() for bracket in brackets))).alias(
            "no", "value"
        )
    )
    table = (
        unpivoted_df.where(col("value").isNotNull())
        .groupBy("no", "value")
        .count()
        .toArrow()
        .sort_by("value")
    )
    bracket_ids, values, counts = (
        arrow_column.to_numpy() for arrow_column in table.columns
    )
    return {
        bracket: (values[bracket_ids == index], counts[bracket_ids == index])
        for index, bracket in enumerate(brackets)
    }


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return exact quantiles per column, ignoring null and NaN. Quantiles of a column without values are None.

    Uses sampling-based selection (Floyd and Rivest, 1975). Each pass counts the values around a bracket
    exactly and samples its interior to narrow it by up to 100x, until the interior is small enough to
    read in full. The input is never sorted and only the samples are shuffled. Samples guide the search but
    exact counts determine the result, so an unrepresentative sample only costs an extra pass.
    """
    if not columns:
        return {}
    counts = dict(
        zip(columns, df.agg(*(count(as_double(name)) for name in columns)).first())
    )
    positions = {
        name: [p * (n_values - 1) for p in probabilities]
        for name, n_values in counts.items()
        if n_values
    }
    search_state: dict[tuple[str, int], float | _Bracket] = {
        (name, rank): _Bracket(name, n_values=counts[name], size=counts[name])
        for name in positions
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        target: state
        for target, state in search_state.items()
        if isinstance(state, _Bracket)
    }:
        summaries = _summarize_brackets(df, list(dict.fromkeys(unresolved.values())))
        for (name, rank), bracket in unresolved.items():
            search_state[name, rank] = bracket.locate(rank, *summaries[bracket])

    def interpolate(name: str, position: float) -> float:
        lower = search_state[name, math.floor(position)]
        upper = search_state[name, math.ceil(position)]
        return lower if lower == upper else lower + (position % 1) * (upper - lower)

    return {
        name: (
            [interpolate(name, position) for position in positions[name]]
            if n_values
            else [None] * len(probabilities)
        )
        for name, n_values in counts.items()
    }


def group_quantiles(
    counts: DataFrame, by: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_rows`` and the named exact quantiles per group, for any number of groups of any size.

    ``counts`` has one row per group and distinct ``value``, with its frequency in ``n_rows``.
    """
    cumulative_df = (
        RangePartitionedRows.by_number(counts, value, by)
        .with_running_totals(["n_rows"])
        .result()
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("n_rows_running") > rank, column(value)))

    quantiles = []
    for name, probability in probabilities.items():
        position = (col("n_rows_total") - 1) * probability
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        quantiles.append((lower + F.max(position % 1) * (upper - lower)).alias(name))
    return cumulative_df.groupBy(*map(column, by)).agg(
        F.sum("n_rows").alias("n_rows"), *quantiles
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles in a single pass using mergeable sketches, returning one row per column.

    Each estimate is an actual value of the column whose rank is off by at most ``rank_error`` times the count.
    """
    accuracy = math.ceil(2 / rank_error)
    aggregates, rows = [], []
    for index, name in enumerate(columns):
        sketch = percentile_approx(as_double(name), list(QUARTILES.values()), accuracy)
        aggregates += [
            count(as_double(name)).alias(f"count_{index}"),
            sketch.alias(f"sketch_{index}"),
        ]
        estimates = {
            quartile: col(f"sketch_{index}")[quartile_index]
            for quartile_index, quartile in enumerate(QUARTILES)
        }
        rows.append(
            {"column_name": lit(name), "n_values": col(f"count_{index}"), **estimates}
        )
    return coalesce_to_cores(df).agg(*aggregates).select(stack_rows(rows))
