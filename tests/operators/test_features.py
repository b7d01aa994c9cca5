"""Tests for encoding, scaling and outlier removal."""

import math

import pytest

from tablewright.operators import encoding, joins
from tablewright.operators.outliers import (
    IqrBounds,
    audit_outlier_steps,
    compute_sequential_bounds,
    remove_outliers,
)
from tablewright.operators.scaling import fit_scaler, scale_columns
from tests.support import make_df, collect_rows


@pytest.fixture
def kinds(spark):
    return make_df(spark, enumerate(["B", "A", "C", None]), "id int, `the.kind` string")


def test_one_hot_drops_first_category(kinds):
    encoded_df = encoding.one_hot_encode(kinds, "the.kind")
    assert encoded_df.columns == ["id", "the.kind_B", "the.kind_C"]
    assert collect_rows(encoded_df) == [(0, 1, 0), (1, 0, 0), (2, 0, 1), (3, 0, 0)]


def test_high_cardinality_requires_sparse_encoding(kinds, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_INDICATOR_COLUMNS", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with pytest.raises(ValueError, match="one_hot_sparse"):
        encoding.one_hot_encode(kinds, "the.kind")
    sparse_df = encoding.one_hot_sparse(kinds, "id", ["the.kind"])
    assert collect_rows(sparse_df) == [
        (0, "the.kind", 1, "the.kind_B"),
        (2, "the.kind", 2, "the.kind_C"),
    ]


def test_concat_columns_propagates_nulls(spark):
    df = make_df(spark, [(0, "a", ""), (1, "a", None)], "id int, x string, y string")
    assert collect_rows(encoding.concat_columns(df, {"both": ["x", "y"]})) == [
        (0, "a_"),
        (1, None),
    ]


def test_nan_and_out_of_bounds_vector_elements_are_null(spark):
    df = make_df(spark, [([1.0, math.nan],)], "vector array<double>")
    assert collect_rows(
        df.select(*encoding.extract_vector_elements("vector", {"a": 0, "b": 1, "c": 2}))
    ) == [(1.0, None, None)]


@pytest.mark.parametrize(
    ("method", "low", "high", "constant"),
    [
        ("min-max", 0.0, 1.0, 0.0),
        ("z-score", -1.0, 1.0, 0.0),
        ("sample-z-score", -(0.5**0.5), 0.5**0.5, None),
    ],
)
def test_scaling_methods(spark, method, low, high, constant):
    rows = [
        (str(i), value, 0.1, None)
        for i, value in enumerate([1e12 + 1, 1e12 + 3, math.nan, None])
    ]
    scaled_rows = collect_rows(
        scale_columns(
            make_df(spark, rows, "id string, `a.b` double, constant double, empty int"),
            method=method,
        )
    )
    assert [row[1] for row in scaled_rows] == [
        pytest.approx(low),
        pytest.approx(high),
        None,
        None,
    ]
    assert {row[2:] for row in scaled_rows} == {(constant, None)}


@pytest.mark.parametrize(
    ("name", "method"),
    [("id", "robust"), ("absent", "min-max"), ("the.kind", "min-max")],
)
def test_fit_scaler_rejects_invalid_method_or_column(kinds, name, method):
    with pytest.raises(ValueError):
        fit_scaler(kinds, [name], method)


@pytest.mark.parametrize(("last", "n_kept"), [(7.0, 5), (7.5, 4)])
def test_iqr_bounds_are_inclusive(spark, last, n_kept):
    df = make_df(
        spark,
        [(value,) for value in (1.0, 2.0, 3.0, 4.0, last, None, math.nan)],
        "value double",
    )
    assert remove_outliers(df, ["value"]).count() == n_kept


def test_sequential_bounds_exclude_rows_removed_by_earlier_steps(spark):
    rows = [
        (1, 10, None),
        (2, 20, None),
        (3, 30, None),
        (4, None, None),
        (99, 1000, None),
    ]
    df = make_df(spark, rows, "a int, b int, empty double")
    bounds = compute_sequential_bounds(df, ["a", "b", "empty"])
    assert bounds == {
        "a": IqrBounds(2, 4),
        "b": IqrBounds(15, 25),
        "empty": IqrBounds(None, None),
    }
    assert collect_rows(
        audit_outlier_steps(df, bounds).select("step_no", "rows_in", "rows_out")
    ) == [(1, 5, 4), (2, 4, 3), (3, 3, 0)]
