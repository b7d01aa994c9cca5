"""Test the registration queries that have no SQL equivalent, and the output files of the jobs."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.registrations import custom_report, exploration, preparation, sql
from tablewright.plans.registrations.columns import NUMERIC_COLUMNS
from tablewright.sources.catalog import REGISTRATIONS
from tests import brute_force
from tests.support import assert_matches_sql, make_df, collect_rows


@pytest.fixture(scope="module")
def registrations(data_dir):
    return pd.read_parquet(REGISTRATIONS.path_in(data_dir))


def tau_from_contingency_table(x, y):
    """Compute Kendall's tau-b by scanning x in sorted order with running counts of the y values."""
    x, y = sorted((x, y), key=pd.Series.nunique)
    levels, codes = np.unique(y, return_inverse=True)
    y_counts = np.zeros(len(levels))
    net_concordant = 0.0
    for _, indices in sorted(x.groupby(x).indices.items()):
        cumulative_counts = np.cumsum(y_counts)
        net_concordant += (2 * cumulative_counts - y_counts - cumulative_counts[-1])[
            codes[indices]
        ].sum()
        np.add.at(y_counts, codes[indices], 1)
    untied_pairs = [
        (len(values) ** 2 - (values.value_counts() ** 2).sum()) / 2 for values in (x, y)
    ]
    return net_concordant / np.sqrt(untied_pairs[0] * untied_pairs[1])


def test_points_per_region(spark, data_dir, database):
    points = database.sql(
        f"SELECT longitude x, latitude y, count(*) n FROM ({sql.VEHICLE_POINTS}) GROUP BY ALL"
    ).df()
    expected = set()
    regions = database.sql(
        "SELECT region_id, region_name, boundary FROM county_subdivisions"
    ).fetchall()
    for region_id, name, boundary in regions:
        rings = brute_force.parse_wkt_rings(boundary)
        vertices = np.concatenate(rings)
        in_bbox = points[
            (
                (points[["x", "y"]] >= vertices.min(axis=0))
                & (points[["x", "y"]] <= vertices.max(axis=0))
            ).all(axis=1)
        ]
        expected.add(
            (
                region_id,
                name,
                sum(
                    n
                    for x, y, n in in_bbox.itertuples(index=False)
                    if brute_force.covers_point(rings, x, y)
                ),
            )
        )
    assert (
        set(exploration.vehicle_points_by_region(spark, data_dir).collect()) == expected
    )


def test_scatter_samples_match_source_distribution(spark, data_dir, registrations):
    samples = (
        exploration.scatter_sample(spark, data_dir)
        .toPandas()
        .groupby(["x_column", "y_column"])
    )
    assert set(samples.groups) == set(exploration.SCATTER_PAIRS)
    for pair, sample in samples:
        population = (
            registrations[["row_id", *pair]]
            .dropna()
            .set_axis(["row_id", "x", "y"], axis=1)
        )
        assert len(sample) == sample.merge(population).row_id.nunique() == 1000
        for name in population:
            ecdfs = [
                np.searchsorted(np.sort(pdf[name]), population[name], "right")
                / len(pdf)
                for pdf in (sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.08


def test_cleaning_is_idempotent_and_writes_unscaled_table(
    spark, data_dir, database, tmp_path
):
    preparation.registrations_clean_export(spark, data_dir, tmp_path)
    cleaned_df = preparation.registrations_clean_export(spark, data_dir, tmp_path)
    encoded = pd.concat(
        pd.read_csv(path) for path in (tmp_path / "encoded.csv").glob("*.csv")
    )
    expected = database.sql(
        f"SELECT count(*), sum(electric_range) FROM ({sql.COMPLETE_REGISTRATIONS})"
    ).fetchall()
    assert [
        (len(encoded), encoded.electric_range.sum())
    ] == expected and cleaned_df.count() == len(encoded)
    for name, query in (
        ("missing_values", sql.MISSING_REPORT),
        ("missing_value_strategies", sql.IMPUTATION_STRATEGY_COMPARISON),
    ):
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), database, query)


@pytest.mark.parametrize(
    "mistake",
    [
        {"encoded_column": "colour"},
        {"scaled_columns": ["make"]},
        {"scaling_method": "log"},
    ],
)
def test_cleaning_rejects_invalid_options_before_writing(
    spark, data_dir, tmp_path, mistake
):
    with pytest.raises(ValueError):
        preparation.clean_registrations(
            spark, REGISTRATIONS.path_in(data_dir), tmp_path, **mistake
        )
    assert not list(tmp_path.iterdir())


def test_custom_report_matches_pandas(spark, data_dir, registrations):
    rows = custom_report.registrations_custom_report(spark, data_dir).collect()
    actual = {tuple(row[:4]): row.figure for row in rows}
    complete, expected = registrations.dropna(), {}
    for (column_a, column_b), coefficient in (
        complete[list(NUMERIC_COLUMNS)].corr("spearman").stack().items()
    ):
        if column_a != column_b and abs(coefficient) > 0.5:
            expected["correlation", column_a, column_b, "coefficient"] = coefficient

    def get_top_n(values, n):
        return (
            values.value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index[:n]
        )

    in_top_cities = complete[complete.city.isin(get_top_n(complete.city, 25))]
    for (city, make), count in (
        pd.crosstab(in_top_cities.city, in_top_cities.make)[
            get_top_n(in_top_cities.make, 5)
        ]
        .stack()
        .items()
    ):
        expected["city_makes", city, make, "n_vehicles"] = count
    for name in ("base_msrp", "dol_vehicle_id"):
        counts, edges = np.histogram(registrations[name].dropna(), 20)
        for statistic, values in {
            "lower_edge": edges[:-1],
            "upper_edge": edges[1:],
            "n_rows": counts,
        }.items():
            expected |= {
                ("histogram", name, str(i), statistic): value
                for i, value in enumerate(values)
            }
    for group_column, name in product(
        ("city", "ev_type"), ("electric_range", "base_msrp", "model_year")
    ):
        for group, values in registrations.dropna(subset=name).groupby(group_column)[
            name
        ]:
            q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
            inliers = [
                value
                for value in values
                if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
            ]
            stats = {
                "n_rows": len(values),
                "q1": q1,
                "median": median,
                "q3": q3,
                "n_outliers": len(values) - len(inliers),
            }
            stats |= {
                "whisker_low": min(q1, *inliers),
                "whisker_high": max(q3, *inliers),
            }
            expected |= {
                (f"box_{group_column}", name, group, statistic): value
                for statistic, value in stats.items()
            }
    assert len(rows) == len(expected) and actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "mistake",
    [{"correlation_method": "cosine"}, {"histograms": ["city"]}, {"n_makes": -1}],
)
def test_report_rejects_invalid_settings_before_writing(
    spark, data_dir, tmp_path, mistake
):
    settings = custom_report.ReportSettings(**mistake)
    with pytest.raises(ValueError):
        custom_report.report_on_registrations(
            spark, REGISTRATIONS.path_in(data_dir), tmp_path, settings
        )
    assert not list(tmp_path.iterdir())


def test_regions_with_duplicate_names_each_get_the_city_count(spark):
    counts_df = make_df(
        spark,
        [("Ash", 2), ("Ash", 3), ("Oak", 7), ("Yew", 1)],
        "city string, n_rows bigint",
    )
    rows = [(1, "Ash", ""), (2, "Ash", ""), (3, "OAK", ""), (4, "Elm", "")]
    regions_df = make_df(
        spark, rows, "region_id bigint, region_name string, boundary string"
    )
    actual = collect_rows(
        exploration.count_vehicles_by_region_name(counts_df, regions_df)
    )
    assert [row[-1] for row in actual] == [5, 5, -10_000, -10_000]
