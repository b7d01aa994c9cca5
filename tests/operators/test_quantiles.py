import math

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import quantiles
from tablewright.operators.frequencies import value_counts
from tests.support import make_df

PROBABILITIES = [0.0, 0.25, 0.5, 0.999, 1.0]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(2)
    return pd.DataFrame(
        {
            "heavy tails": rng.standard_cauchy(6000),
            "mostly.zero": np.where(rng.random(6000) < 0.6, 0.0, rng.normal(size=6000)),
            "two halves": np.repeat([1.0, 5.0], 3000),
        }
    )


@pytest.mark.parametrize(
    "margin", [quantiles.MARGIN, 0.2], ids=["brackets hold", "brackets miss"]
)
def test_iterative_bracketing_finds_exact_quantiles(spark, table, monkeypatch, margin):
    monkeypatch.setattr(quantiles, "MAX_SAMPLE", 300)
    monkeypatch.setattr(quantiles, "MARGIN", margin)
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(table), list(table), PROBABILITIES
    )
    assert actual == {
        name: pytest.approx(np.quantile(table[name], PROBABILITIES), rel=1e-12)
        for name in table
    }


def test_missing_values_are_skipped(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.nan]
    df = make_df(
        spark,
        [(value, None, zero) for value, zero in zip(values, [0.0, -0.0] * 3)],
        "a double, b int, c double",
    )
    assert quantiles.exact_quantiles(df, ["a", "b", "c"], [0.5]) == {
        "a": [2.5],
        "b": [None],
        "c": [0.0],
    }


def test_group_quantiles_are_exact(spark, table):
    melted = pd.concat(
        [table.melt(), pd.DataFrame({"variable": ["single"], "value": [7.0]})]
    )
    counts_df = value_counts(spark.createDataFrame(melted), ["variable", "value"])
    actual = quantiles.group_quantiles(
        counts_df, ["variable"], "value", quantiles.QUARTILES
    ).collect()
    assert {name: stats for name, *stats in actual} == {
        name: pytest.approx([len(values), *values.quantile([0.25, 0.5, 0.75])])
        for name, values in melted.groupby("variable").value
    }
