"""The training rows of a split, prepared once and shared by all the models that are fitted on them."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablewright.functions.columns import column
from tablewright.learning.blocks import RowBlocks, to_numpy
from tablewright.operators.partitioning import repartition_small_scan
from tablewright.operators.sampling import hash_sample
from tablewright.operators.splits import FOLD, SPLIT, TRAIN, Split

NO_FOLD = -1
SAMPLE_ROWS = 2_048


def to_labelled_points(split: Split, features: Column, label: str) -> DataFrame:
    """Return all rows as (features, label, fold, id), with ``NO_FOLD`` marking exactly the held-out rows.

    The split's key must be an integer, and classification labels must be 0 or 1.
    """
    fold = when(col(SPLIT) == TRAIN, col(FOLD) if split.n_folds else lit(0)).otherwise(
        NO_FOLD
    )
    return split.rows.select(
        features.cast("array<double>").alias("features"),
        column(label).alias("label"),
        fold.alias("fold"),
        column(split.key).cast("bigint").alias("id"),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Cached ``blocks`` of (features, labels, folds, ids), and a ``sample`` of the feature vectors.

    The sample is only used to initialise the quantile search and to estimate kernel approximation error.
    Models are always fitted on all rows.
    """

    spark: SparkSession
    blocks: RowBlocks
    sample: np.ndarray
    n_rows: int
    n_folds: int

    @property
    def n_features(self) -> int:
        """The length of a feature vector."""
        return self.sample.shape[1]


@contextmanager
def training_set(split: Split, features: Column, label: str) -> Iterator[TrainingSet]:
    """Cache the training rows for the duration of a ``with`` block; ``features`` is a numeric array column."""
    n_rows = split.sizes[TRAIN]
    if not n_rows:
        raise ValueError("There are no training rows to fit a model on")
    train_df = to_labelled_points(split, features, label).where(col("fold") != NO_FOLD)
    sample = to_numpy(
        hash_sample(train_df, "id", SAMPLE_ROWS, n_rows)
        .select("features")
        .toArrow()["features"]
    )
    with RowBlocks.of(repartition_small_scan(train_df, n_rows)).cached() as blocks:
        yield TrainingSet(train_df.sparkSession, blocks, sample, n_rows, split.n_folds)
