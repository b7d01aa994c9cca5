"""Helpers for building small DataFrames and comparing results."""

import hashlib
import math
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tablewright.sources.frames import create_small_dataframe


def make_df(spark, rows, schema, n_partitions=3):
    """Build a DataFrame with multiple partitions to mimic real input."""
    return create_small_dataframe(spark, rows, schema).repartition(n_partitions)


def collect_rows(df, *order_by):
    """Collect rows as tuples, ordered by the given columns (the first column by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or [1])).collect()]


def evaluate(spark, column_fn, values, value_type="string"):
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(values), f"no int, value {value_type}"
    ).repartition(2)
    return [
        value for _, value in sorted(df.select("no", column_fn(df["value"])).collect())
    ]


def check(spark, column_fn, cases, value_type="string"):
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    assert dict(zip(cases, evaluate(spark, column_fn, cases, value_type))) == cases


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action):
    """Return the number of Spark jobs that ``action`` triggers."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def open_views(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    assert [field.type for field in scalar_fields] == [
        expected.schema.field(field.name).type for field in scalar_fields
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type) or pa.types.is_list(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            values = (
                np.array(column.drop_null().to_pylist())
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=1e-10, err_msg=field.name
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name


def assert_matches_sql(df, database, sql):
    assert_same_table(df.toArrow(), pa.table(database.sql(sql)))


def assign_reference_splits(table: pd.DataFrame, key, with_validation=False):
    """Sort all rows by the seeded MD5 hash of ``key`` and assign ``split_name`` by position."""
    digests = table[key].map(
        lambda value: hashlib.md5(f"42:{value}".encode()).hexdigest()
    )
    table = table.iloc[np.argsort(digests.to_numpy())].reset_index(drop=True)
    n_test = math.ceil(len(table) / 5)
    n_validation = math.ceil((len(table) - n_test) / 4) if with_validation else 0
    sizes = [n_test, n_validation, len(table) - n_test - n_validation]
    return table.assign(split_name=np.repeat(["test", "validation", "train"], sizes))


def assign_reference_folds(strata, n_folds=5):
    """Split each stratum into contiguous folds; any extra rows go to the earlier folds."""
    strata = np.asarray(strata)
    folds = np.zeros(len(strata), int)
    for stratum in np.unique(strata):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(strata == stratum), n_folds)
        ):
            folds[indices] = fold
    return folds
