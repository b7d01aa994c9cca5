import math

import numpy as np
import pytest

from tablewright.operators.distributions import (
    BoxPlots,
    estimate_density_curves,
    histogram,
)
from tablewright.operators.scatter import sample_scatter_points, scatter_counts
from tests.support import make_df, collect_rows


def test_histogram_closes_last_bin_and_widens_constant_range(spark):
    df = make_df(
        spark,
        [(i, 7.0, None) for i in range(21)],
        "`a.b` int, constant double, empty double",
    )
    bins = (
        histogram(df, df.columns)
        .toPandas()
        .sort_values("bin_no")
        .groupby("column_name")
    )
    assert set(bins.groups) == {"a.b", "constant"}
    assert bins.get_group("a.b").n_rows.tolist() == [1] * 19 + [2]
    constant_bins = bins.get_group("constant")
    assert constant_bins.n_rows.tolist() == [0] * 10 + [21] + [0] * 9
    assert (constant_bins.lower_edge.min(), constant_bins.upper_edge.max()) == (
        6.5,
        7.5,
    )


def test_bin_edges_are_exact_fractions(spark):
    # As doubles, 0.15 lies just below 3/20 and 0.1 just above 2/20.
    df = make_df(spark, [(0.0,), (0.1,), (0.15,), (1.0,), (math.nan,)], "value double")
    assert collect_rows(
        histogram(df, ["value"]).where("n_rows > 0").select("bin_no", "n_rows")
    ) == [(0, 1), (2, 2), (19, 1)]


def test_whiskers_end_at_data_point_or_quartile(spark):
    groups = {
        1.0: [0, 5, 5, 5, 5, 9],
        2.0: [0, 0, 0, 100],
        3.0: [4, None],
        None: [1],
        math.nan: [1],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    box_plots = BoxPlots.of(
        make_df(
            spark, [(i, *row) for i, row in enumerate(rows)], "id int, g double, v int"
        ),
        "id",
        {"g": ["v"]},
    )
    assert collect_rows(box_plots.statistics().drop("column_name", "group_column")) == [
        ("1", 6, 5.0, 5.0, 5.0, 5.0, 5.0, 2),
        ("2", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
        ("3", 1, 4.0, 4.0, 4.0, 4.0, 4.0, 0),
    ]
    assert collect_rows(box_plots.outliers().select("id", "side")) == [
        (0, "low"),
        (5, "high"),
        (9, "high"),
    ]


def test_density_integrates_to_group_fraction_of_rows(spark):
    rows = [(0, 3.0), (0, 3.0), *((1, float(value)) for value in range(6)), (1, None)]
    df = make_df(spark, rows, "label int, value double")
    curves = estimate_density_curves(df, ["value"], "label").toPandas().sort_values("x")
    assert set(curves.label) == {1} and len(curves) == 200
    assert np.trapezoid(curves.density, curves.x) == pytest.approx(6 / 8, abs=0.001)


def test_malformed_column_pairs_are_logged_and_skipped(spark, caplog):
    df = make_df(
        spark, [(1, 2.0), (1, 2.0), (1, math.nan), (None, 2.0)], "a int, b double"
    )
    assert collect_rows(
        scatter_counts(df, [("a",), ("a", "b"), ("a", "b", "a"), "ab"])
    ) == [("a", "b", 1.0, 2.0, 2)]
    assert caplog.text.count("exactly two columns") == 3


def test_sample_is_independent_of_partitioning(spark):
    def collect_sample(n_rows, n_partitions):
        df = (
            spark.range(n_rows)
            .selectExpr("id", "id % 7 AS a", "nullif(id % 3, 0) AS b")
            .repartition(n_partitions)
        )
        return collect_rows(
            sample_scatter_points(df, "id", [("a", "b")], size=50), "id"
        )

    assert collect_sample(5000, 1) == collect_sample(5000, 7)
    assert len(collect_sample(5000, 2)) == 50 and len(collect_sample(30, 2)) == 20
