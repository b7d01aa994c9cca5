import pandas as pd
import pytest

from tablewright.operators import splits
from tests.support import (
    assign_reference_folds,
    make_df,
    physical_plan,
    collect_rows,
    assign_reference_splits,
)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 7, 100, 569])
def test_splits_and_folds_match_full_sort_reference(spark, monkeypatch, n_rows):
    monkeypatch.setattr(splits, "DIGITS_PER_PASS", 1)
    pdf = pd.DataFrame(
        {
            "id": [2**62 - 3 * i for i in range(n_rows)],
            "label": [i % 5 // 3 for i in range(n_rows)],
        }
    )
    df = make_df(spark, pdf.itertuples(index=False), "id bigint, label int")
    split = splits.split_rows(df, "id", 0.2, 0.25, n_folds=5, stratify_folds_by="label")

    expected = assign_reference_splits(pdf, "id", with_validation=True)
    train = expected[expected.split_name == "train"]
    fold_by_id = dict(zip(train.id, assign_reference_folds(train.label)))
    assert collect_rows(split.rows) == sorted(
        (*row, fold_by_id.get(row.id)) for row in expected.itertuples(index=False)
    )
    assert split.sizes == {
        name: (expected.split_name == name).sum()
        for name in ("train", "validation", "test")
    }


def test_split_assignment_does_not_shuffle(spark):
    split = splits.split_rows(spark.range(569), "id", n_folds=5)
    assert "Exchange" not in physical_plan(split.rows)
    assert (split.train.count(), split.test.count()) == (455, 114)


def test_different_seeds_produce_different_splits(spark):
    first, second = (
        collect_rows(splits.split_rows(spark.range(50), "id", seed=seed).test)
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 10 and first != second


def test_duplicate_keys_are_assigned_to_same_split(spark):
    split = splits.split_rows(spark.range(12).selectExpr("id % 2 AS id"), "id")
    assert split.rows.distinct().count() == 2


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.split_rows(spark.range(5), "id", test_share=20)
    with pytest.raises(ValueError, match="classes"):
        splits.split_rows(spark.range(500), "id", n_folds=5, stratify_folds_by="id")
