"""Test that results are unchanged when tasks fail midway and their retries read rows in a different order."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tablewright.learning.forest import fit_random_forest
from tablewright.learning.neighbours import nearest_neighbours
from tablewright.learning.training import to_labelled_points
from tablewright.operators import joins, quantiles
from tablewright.operators.imputation import fill_directional
from tablewright.operators.splits import split_rows
from tests.learning.support import fit_on_split, make_ring_dataset
from tests.support import make_df, collect_rows


def inject_task_failures(df):
    """Fail the first attempt of every task that reads ``df``, and reverse the rows of each batch on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise ConnectionError("a failure made up for the test")
            yield batch.take(np.arange(len(batch))[::-1])

    return df.mapInArrow(fail_first_attempt, df.schema)


def quartiles(df):
    return quantiles.exact_quantiles(
        df.selectExpr("features[0] AS value"), ["value"], [0.25, 0.75]
    )


def forward_fill(df):
    return collect_rows(
        fill_directional(
            df.selectExpr("id", "IF(label = 1, id, NULL) AS mark"), "id", ["mark"]
        )
    )


def salted_join(df):
    lookup_df = make_df(
        df.sparkSession, [(0, "inside"), (1, "outside")], "label int, name string"
    )
    return collect_rows(joins.join_lookup(df, lookup_df, ["label"]), "id")


def neighbours(df):
    points = to_labelled_points(
        split_rows(df, "id", test_share=0, n_folds=2), col("features"), "label"
    )
    return collect_rows(nearest_neighbours(points, points, 3, ["euclidean"]), "id")


def forest(df):
    return collect_rows(
        fit_on_split(split_rows(df, "id"), fit_random_forest, n_trees=5).score(df, "id")
    )


@pytest.mark.parametrize(
    "job", [quartiles, forward_fill, salted_join, neighbours, forest]
)
def test_results_are_deterministic_under_task_retries(spark, monkeypatch, job):
    monkeypatch.setattr(quantiles, "MAX_SAMPLE", 200)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    features, labels = make_ring_dataset(400)
    rows = zip(range(400), features.tolist(), labels.tolist())
    df = make_df(
        spark, rows, "id bigint, features array<double>, label int", n_partitions=2
    )
    assert job(inject_task_failures(df)) == job(df)
