"""Helpers for partition sizing and scoped caching."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows per task: MIN justifies using an idle core, TARGET justifies any extra task, and MAX is where spilling starts.
MIN_ROWS_PER_TASK = 2_000
TARGET_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_TASKS = 200_000
TASKS_PER_CORE = 2


def repartition_small_scan(df: DataFrame, n_rows: float = math.inf) -> DataFrame:
    """Repartition a small scan evenly across the cores before expensive per-row work.

    A scan with few input splits leaves cores idle, especially as splits without their own row group are empty.
    A large scan already has enough partitions and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(min(cores, n_rows / MIN_ROWS_PER_TASK))
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and df.rdd.getNumPartitions() < 2 * cores
        else df
    )


def choose_shuffle_partitions(
    spark: SparkSession,
    n_rows: int | None = None,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> int:
    """Return a partition count for a CPU-bound stage, whose size in bytes understates its cost.

    Defaults to the session setting, with at least one partition per core. ``n_rows`` adjusts it to bound task size.
    """
    cores = spark.sparkContext.defaultParallelism
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_rows is None:
        return max(cores, configured_partitions)
    return max(
        1,
        min(cores, n_rows // MIN_ROWS_PER_TASK),
        min(configured_partitions, n_rows // TARGET_ROWS_PER_TASK),
        min(MAX_TASKS, n_rows // max_rows_per_task),
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce without a shuffle, so that per-task sketches number a few per core rather than one per input split."""
    return df.coalesce(TASKS_PER_CORE * choose_shuffle_partitions(df.sparkSession))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
