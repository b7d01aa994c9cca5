import pytest

from tablewright.operators import frequencies
from tests.support import make_df, physical_plan, collect_rows


@pytest.fixture
def vehicles(spark):
    pair_counts = {
        ("x", "A"): 3,
        ("x", "B"): 1,
        ("y", "A"): 2,
        ("y ", "C"): 1,
        ("z", "D"): 1,
        (None, "D"): 9,
    }
    return make_df(
        spark,
        [pair for pair, count in pair_counts.items() for _ in range(count)],
        "`city.name` string, make string",
    )


@pytest.fixture
def counts(vehicles):
    return frequencies.value_counts(vehicles, ["city.name", "make"])


def test_top_k_breaks_ties_by_smaller_key_and_returns_k_rows(counts):
    assert collect_rows(frequencies.top_k_counts(counts, ["city.name"], 3)) == [
        (1, "x", 4),
        (2, "y", 2),
        (3, "y ", 1),
    ]


def test_other_bucket_is_always_included(counts):
    def collect_top_k(counts_df, k):
        return collect_rows(
            frequencies.top_k_counts_with_other(counts_df, ["make"], k, ["rest"])
        )

    assert collect_top_k(counts, 2) == [
        (1, "A", 5, 62.5, False),
        (2, "B", 1, 12.5, False),
        (3, "rest", 2, 25.0, True),
    ]
    assert collect_top_k(counts, 9)[-1] == (5, "rest", 0, 0.0, True)
    assert collect_top_k(counts.limit(0), 2) == [(1, "rest", 0, None, True)]


def test_crosstab_keeps_zero_cells_but_drops_all_zero_rows(counts):
    crosstab_df = frequencies.top_k_crosstab(counts, "city.name", "make", 3, 2)
    assert sorted(crosstab_df.collect()) == [
        ("x", "A", 3),
        ("x", "B", 1),
        ("y", "A", 2),
        ("y", "B", 0),
    ]
    assert frequencies.top_k_crosstab(
        counts.limit(0), "city.name", "make", 3, 2
    ).isEmpty()


def test_top_k_filter_is_pushed_down_to_scan(spark, vehicles, tmp_path):
    vehicles.write.parquet(str(tmp_path / "vehicles"))
    filtered_df = frequencies.filter_top_k_values(
        spark.read.parquet(str(tmp_path / "vehicles")), "make", 2
    )
    assert "PushedFilters: [In(make" in physical_plan(
        filtered_df
    ) and "Exchange" not in physical_plan(filtered_df)
    assert filtered_df.count() == 15
