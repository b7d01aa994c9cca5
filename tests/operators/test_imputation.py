import math

import pytest

from tablewright.operators import imputation
from tablewright.operators.profile import (
    summarize_completeness,
    missing_values,
    summary_statistics,
)
from tests.support import make_df, collect_rows

SCHEMA = "id bigint, `size.cm` double, `colour name` string, empty string"


@pytest.fixture
def gappy(spark):
    sizes = [1.0, 2.0, math.nan, 3.0, 10.0, None, None]
    colours = [None, "b", None, "", "b", "", None]
    return make_df(
        spark,
        [
            (10 * i, size, colour, None)
            for i, (size, colour) in enumerate(zip(sizes, colours))
        ],
        SCHEMA,
    )


def collect_value_columns(df):
    return [list(values) for values in zip(*collect_rows(df))][1:]


def test_each_strategy_imputes_only_missing_values(gappy):
    actual = {
        name: collect_value_columns(build())
        for name, build in imputation.imputation_strategies(gappy, "id").items()
    }
    median_filled = [1.0, 2.0, 2.5, 3.0, 10.0, 2.5, 2.5]
    all_null = [None] * 7
    assert actual == {
        "mean_mode": [
            [1.0, 2.0, 4.0, 3.0, 10.0, 4.0, 4.0],
            ["", "b", "", "", "b", "", ""],
            all_null,
        ],
        "median_forward_fill": [
            median_filled,
            [None, "b", "b", "", "b", "", ""],
            all_null,
        ],
        "median_backward_fill": [
            median_filled,
            ["b", "b", "", "", "b", "", None],
            all_null,
        ],
        "drop_rows": [],
    }


def test_preview_matches_imputation_results(gappy):
    strategies = imputation.imputation_strategies(gappy, "id")
    expected = [
        (name, *summarize_completeness(build(), ["id"]).first())
        for name, build in strategies.items()
    ]
    assert collect_rows(
        imputation.preview_imputation_strategies(gappy, "id")
    ) == sorted(expected)


def test_forward_fill_spans_all_null_range_partitions(spark):
    df = make_df(
        spark,
        [(i, {5: "a", 900: "b"}.get(i)) for i in range(1000)],
        "id int, text string",
    )
    assert collect_value_columns(imputation.fill_directional(df, "id", ["text"])) == [
        [None] * 5 + ["a"] * 895 + ["b"] * 100
    ]


def test_drop_incomplete_accepts_column_subset(gappy):
    assert imputation.drop_incomplete(gappy, ["size.cm", "colour name"]).count() == 3


def test_nan_counts_as_missing_but_empty_string_does_not(gappy):
    assert collect_rows(missing_values(gappy)) == [
        ("colour name", 3, 300 / 7),
        ("empty", 7, 100.0),
        ("size.cm", 3, 300 / 7),
    ]
    assert missing_values(gappy.limit(0)).isEmpty()


def test_summary_statistics_are_null_with_too_few_rows(gappy):
    assert collect_rows(summary_statistics(gappy.where("id = 0"), ["size.cm"])) == [
        ("size.cm", 1, 1.0, 1.0, None)
    ]
    assert collect_rows(summary_statistics(gappy.limit(0), ["size.cm"])) == [
        ("size.cm", 0, None, None, None)
    ]
