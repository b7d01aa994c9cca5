"""k-nearest neighbours classification by majority vote, with k tuned by cross-validation.

A single search for the largest k covers every smaller k, whose neighbours are a prefix of the same list.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from statistics import mean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    create_map,
    explode,
    lit,
    sequence,
    size,
    when,
)

from tablewright.functions.numbers import ratio_or_zero
from tablewright.operators.frequencies import value_counts


def extract_neighbour_labels(neighbours_df: DataFrame) -> DataFrame:
    """Replace the ``neighbours`` column from ``nearest_neighbours`` with their ``labels``, nearest first."""
    return neighbours_df.withColumn("labels", col("neighbours.neighbour_label")).drop(
        "neighbours"
    )


def vote(labels_df: DataFrame, k: Column | int) -> DataFrame:
    """Add ``probability``, the fraction of class 1 in the first k ``labels``, and ``predicted``; ties predict 0."""
    labels = F.slice("labels", 1, k)
    scored_df = labels_df.withColumn(
        "probability", ratio_or_zero(size(array_remove(labels, 0)), size(labels))
    )
    return scored_df.withColumn("predicted", (col("probability") > 0.5).cast("int"))


def compute_fold_scores(labels_df: DataFrame, max_k: int) -> DataFrame:
    """Count rows and correct predictions per metric, fold and k from 1 to ``max_k``."""
    # Aggregate before exploding: most rows share their neighbours' class, so there are few distinct label arrays.
    counts_df = value_counts(labels_df, ["metric", "fold", "label", "labels"])
    votes_df = vote(
        counts_df.withColumn("k", explode(sequence(lit(1), lit(max_k)))), col("k")
    )
    n_correct = F.sum(
        when(col("predicted") == col("label"), col("n_rows")).otherwise(0)
    )
    return votes_df.groupBy("metric", "k", "fold").agg(
        F.sum("n_rows").alias("n_rows"), n_correct.alias("n_correct")
    )


class FoldScore(NamedTuple):
    """The row count and number of correct predictions for one held-out fold."""

    fold: int
    n_rows: int
    n_correct: int

    @property
    def accuracy(self) -> Fraction:
        """The proportion of correct predictions, as an exact fraction so that ties compare equal."""
        return Fraction(self.n_correct, self.n_rows)


@dataclass(frozen=True)
class KnnTuning:
    """Cross-validation scores of the non-empty folds, by metric and k."""

    scores: Mapping[str, Mapping[int, Sequence[FoldScore]]]

    @cached_property
    def accuracies(self) -> dict[str, dict[int, Fraction]]:
        """The unweighted mean accuracy across folds, by metric and k."""
        return {
            metric: {
                k: mean(score.accuracy for score in fold_scores)
                for k, fold_scores in scores_by_k.items()
            }
            for metric, scores_by_k in self.scores.items()
        }

    @property
    def best_k(self) -> dict[str, int]:
        """Return the most accurate k for each metric, breaking ties by the smallest k."""
        return {
            metric: max(sorted(by_k), key=by_k.get)
            for metric, by_k in self.accuracies.items()
        }

    def classify(self, labels_df: DataFrame) -> DataFrame:
        """Classify each row by majority vote, using the best k for its metric."""
        k_map = create_map(
            *(lit(x) for item in self.best_k.items() for x in item)
        ).cast("map<string, int>")
        return vote(labels_df, k_map[col("metric")])


def tune_k(labels_df: DataFrame, max_k: int) -> KnnTuning:
    """Cross-validate k using each training row's out-of-fold neighbours."""
    scores = {}
    for metric, k, *score in sorted(compute_fold_scores(labels_df, max_k).collect()):
        scores.setdefault(metric, {}).setdefault(k, []).append(FoldScore(*score))
    return KnnTuning(scores)
