"""Helpers for building small synthetic datasets and fitting models on them."""

import numpy as np
from pyspark.sql.functions import col

from tablewright.learning.training import training_set
from tablewright.operators.splits import split_rows
from tests.support import make_df


def make_vector_split(spark, features, labels, n_partitions=3):
    """Return a five-fold split with every row in the training set."""
    rows = zip(range(len(labels)), features.tolist(), labels.tolist())
    schema = f"id bigint, features array<double>, label {'int' if labels.dtype.kind == 'i' else 'double'}"
    return split_rows(
        make_df(spark, rows, schema, n_partitions), "id", test_share=0, n_folds=5
    )


def fit_on_split(split, fit_fn, **fit_kwargs):
    with training_set(split, col("features"), "label") as train_set:
        return fit_fn(train_set, **fit_kwargs)


def make_ring_dataset(n_rows, seed=5):
    """Return four features and a binary label that thresholds the noisy Euclidean norm of the first two."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 4))
    return features, (
        np.hypot(features[:, 0], features[:, 1]) + rng.normal(0, 0.1, n_rows) > 1.2
    ).astype(int)
