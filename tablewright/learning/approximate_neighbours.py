"""An approximate Euclidean neighbour join with a fixed fan-out: an inverted file (Jégou, Douze and Schmid, 2011).

Candidates live in the cell of their nearest k-means centre. A query visits the same small number of nearest cells
whatever its radius, and the candidates there are ranked exactly. Centres and fan-out come from a bounded sample and
the number of candidates, so the result does not depend on the cluster.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.learning.blocks import map_vectors
from tablewright.learning.neighbours import (
    CandidateIndex,
    sample_candidates,
    drop_excess_duplicates,
)
from tablewright.sources.scratch import stage_to_parquet

MAX_CELLS = 4_096
MIN_ROWS_PER_CELL = 256
SAMPLES_PER_CELL = 64

_KMEANS_ITERATIONS = 10
_CALIBRATION_QUERIES = 1_024
_DISTANCES_PER_BATCH = 2**22


def find_nearest_indices(
    points: np.ndarray, others: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return, for each point, the row numbers of the ``n_nearest`` of ``others``, nearest first."""
    origin = others.mean(axis=0)
    others = others - origin
    lengths, found = np.square(others).sum(axis=1), []
    for part in np.array_split(
        points, len(points) * len(others) // _DISTANCES_PER_BATCH + 1
    ):
        distances = lengths - (part - origin) @ (2 * others.T)
        nearest = np.argpartition(distances, n_nearest - 1)[:, :n_nearest]
        found.append(
            np.take_along_axis(
                nearest, np.argsort(np.take_along_axis(distances, nearest, 1)), 1
            )
        )
    return np.vstack(found).astype(np.int32)


def fit_centroids(sample: np.ndarray, n_cells: int, min_members: int) -> np.ndarray:
    """Run k-means from the first rows of a shuffled sample, dropping centres with too few members."""
    centres = np.unique(sample[:n_cells], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        _, homes, sizes = np.unique(
            find_nearest_indices(sample, centres, 1)[:, 0],
            return_inverse=True,
            return_counts=True,
        )
        centres = (
            np.column_stack([np.bincount(homes, values) for values in sample.T])
            / sizes[:, None]
        )
    sizes = np.bincount(
        find_nearest_indices(sample, centres, 1)[:, 0], minlength=len(centres)
    )
    return centres[sizes >= min(min_members, sizes.max())]


def estimate_n_probes(
    centres: np.ndarray, sample: np.ndarray, queries: np.ndarray, k: int, recall: float
) -> int:
    """Return in how many nearest cells the ``queries`` find the share ``recall`` of their k nearest in ``sample``.

    Neighbours among all candidates are closer than those in a sample, so the real recall is higher.
    """
    if not len(queries):
        return len(centres)
    homes = find_nearest_indices(sample, centres, 1)[:, 0][
        find_nearest_indices(queries, sample, min(k, len(sample)))
    ]
    ranks = np.argsort(find_nearest_indices(queries, centres, len(centres)))
    return (
        int(np.quantile(np.take_along_axis(ranks, homes, 1), recall, method="higher"))
        + 1
    )


def approximate_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Like ``nearest_neighbours`` under the Euclidean metric, but aim at finding only the share ``recall`` of them.

    Every cell holds at least k candidates, so a query whose fold has none of them always gets k, or all there are.
    """
    n_candidates = candidates.count()
    n_cells = max(
        1, min(MAX_CELLS, math.isqrt(n_candidates), n_candidates // MIN_ROWS_PER_CELL)
    )
    drawn = sample_candidates(
        candidates,
        max(SAMPLES_PER_CELL, 2 * k) * n_cells + _CALIBRATION_QUERIES,
        n_candidates,
    )
    trial_queries, sample = np.split(
        drawn, [min(_CALIBRATION_QUERIES, len(drawn) // 2)]
    )
    centres = fit_centroids(sample, n_cells, k) if n_candidates else sample

    def in_nearest_cells(points: DataFrame, n_nearest: int) -> DataFrame:
        def nearest_cells(vectors: np.ndarray) -> np.ndarray:
            return find_nearest_indices(vectors, centres, n_nearest)

        cells = (
            map_vectors(nearest_cells, "features", "array<int>")
            if n_candidates
            else lit([0])
        )
        added = {
            "cells": cells,
            "metric": lit("euclidean"),
            "label": col("label").cast("int"),
        }
        return stage_to_parquet(points.withColumns(added))

    homes = in_nearest_cells(drop_excess_duplicates(candidates, k), 1)
    residents = CandidateIndex.of(
        homes.withColumn("cell", col("cells")[0]).drop("cells"), n_candidates
    )
    visitors = in_nearest_cells(
        queries, estimate_n_probes(centres, sample, trial_queries, k, recall)
    )
    return residents.search(
        visitors.withColumns({"cell": col("cells")[0], "radius": lit(math.inf)}), k
    )
