"""Deterministic, hash-based uniform sampling that is independent of row order and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tablewright.functions.columns import column
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import checkpoint


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), column(key))


def _is_sample_candidate(key_hash: Column, size: int, n_rows: Column | int) -> Column:
    """Match the smallest hashes: about ``size`` rows, plus twelve standard deviations to avoid undersampling."""
    return (key_hash / 2.0**64 + 0.5) * n_rows <= size + 12 * math.sqrt(size) + 100


def hash_sample(
    df: DataFrame, key: str, size: int, n_rows: int, seed: int = 42
) -> DataFrame:
    """Return the ``size`` rows with the smallest hash of the unique ``key``; ``n_rows`` is the row count of ``df``.

    Rows are prefiltered by hash, so the final top-k does not receive ``size`` rows from every partition.
    """
    key_hash = _seeded_hash(key, seed)
    return (
        df.where(_is_sample_candidate(key_hash, size, n_rows))
        .orderBy(key_hash, column(key))
        .limit(size)
    )


def hash_sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = 42
) -> DataFrame:
    """Take a ``hash_sample`` of each group. Prefiltering keeps window partitions small regardless of group size."""
    key_hash = _seeded_hash(key, seed)
    group_sizes_df = checkpoint(
        df.groupBy(*map(column, by)).agg(count("*").alias("_group_size"))
    )
    candidates_df = join_lookup(df, group_sizes_df, by).where(
        _is_sample_candidate(key_hash, size, col("_group_size"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, by)).orderBy(key_hash, column(key))
    )
    return (
        candidates_df.withColumn("_place", row_number)
        .where(col("_place") <= size)
        .drop("_group_size", "_place")
    )
