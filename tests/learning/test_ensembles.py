import numpy as np
import pytest

from tablewright.learning import forest, training
from tablewright.learning.binning import Bins
from tablewright.learning.boosting import Stump, fit_adaboost
from tablewright.learning.trees import TreeGrower, find_leaves, create_leaves
from tests.brute_force import quantile_thresholds
from tests.learning.support import fit_on_split, make_ring_dataset, make_vector_split


def test_value_equal_to_threshold_falls_in_lower_bin():
    values = np.array([[1.0], [2.0], [2.0], [4.0], [8.0]])
    bins = Bins(quantile_thresholds(values, 4))
    test_values = np.append(values, bins.thresholds)[:, None]
    for bin_index, threshold in enumerate(bins.thresholds[0]):
        np.testing.assert_array_equal(
            bins(test_values) <= bin_index, test_values <= threshold
        )


@pytest.mark.parametrize("sample_rows", [10, 1_000])
def test_bin_thresholds_are_exact_regardless_of_sample_size(
    spark, monkeypatch, sample_rows
):
    monkeypatch.setattr(training, "SAMPLE_ROWS", sample_rows)
    features, labels = make_ring_dataset(1000)
    features[:, 1], features[:, 2], features[:, 3] = (
        np.round(features[:, 1]),
        7.0,
        np.exp(9 * features[:, 3]),
    )
    bins = fit_on_split(
        make_vector_split(spark, features, labels), Bins.at_quantiles, n_bins=64
    )
    np.testing.assert_array_equal(bins.thresholds, quantile_thresholds(features, 64))


def test_adaboost_stops_early_on_perfect_stump(spark):
    features = np.column_stack([np.zeros(10), np.arange(10.0)])
    model = fit_on_split(
        make_vector_split(spark, features, (features[:, 1] < 4).astype(int)),
        fit_adaboost,
    )
    assert model.stumps == [
        Stump(
            feature=1,
            threshold=3.5,
            class_low=1,
            class_high=0,
            weighted_error=0.0,
            vote=1.0,
        )
    ]


def test_adaboost_discards_stump_no_better_than_chance(spark):
    split = make_vector_split(
        spark, np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]]), np.array([0, 1, 1, 0])
    )
    model = fit_on_split(split, fit_adaboost)
    assert not model.stumps and {
        row.probability for row in model.score(split.rows).collect()
    } == {0.5}


def test_tree_grows_until_pure_leaves_or_max_depth():
    features, labels = make_ring_dataset(500)
    rows = np.column_stack(
        [Bins(quantile_thresholds(features, 64))(features), labels, np.ones(500)]
    ).astype(np.uint8)
    root = create_leaves(np.ones(1, np.uint64), 500, np.nan, 0)
    nodes = TreeGrower(
        n_features=4, features_per_split=1, n_bins=64, max_depth=64
    ).grow(root, rows)
    np.testing.assert_array_equal(nodes["share"][find_leaves(nodes, rows, 0)], labels)
    assert (
        TreeGrower(n_features=4, features_per_split=4, n_bins=64, max_depth=3)
        .grow(root, rows)["depth"]
        .max()
        == 3
    )


@pytest.mark.parametrize("n_rows", [0, 5_000])
def test_row_packing_is_lossless_and_uses_under_one_byte_per_value(n_rows):
    rows = np.random.default_rng(2).integers(0, 64, (n_rows, 32), np.uint8)
    packed = forest._pack_rows_by_node(np.arange(n_rows, dtype=np.int32) // 2_000, rows)
    np.testing.assert_array_equal(forest._unpack_rows(packed, 32), rows)
    assert sum(map(len, packed["rows"].to_pylist())) <= 0.8 * rows.size


@pytest.mark.parametrize(
    "task_rows", [forest.MIN_TASK_ROWS, 200], ids=["in tasks", "across tasks"]
)
def test_forest_finds_only_non_constant_feature(spark, monkeypatch, task_rows):
    monkeypatch.setattr(forest, "MIN_TASK_ROWS", task_rows)
    features = np.ones((900, 30))
    features[:, 17] = np.random.default_rng(1).random(900)
    labels = (features[:, 17] > 0.36).astype(int)
    model = fit_on_split(
        make_vector_split(spark, features[:600], labels[:600]),
        forest.fit_random_forest,
        n_trees=8,
    )
    scored = model.score(
        make_vector_split(spark, features[600:], labels[600:]).rows, "id"
    ).toPandas()
    assert np.mean(scored.predicted == scored.label) > 0.95


def test_forest_scores_match_for_task_local_and_distributed_training(
    spark, monkeypatch
):
    features, labels = make_ring_dataset(900)
    features[:300] = features[0]
    test_df = make_vector_split(spark, *make_ring_dataset(300, seed=7)).rows

    def fit_and_score(n_partitions):
        model = fit_on_split(
            make_vector_split(spark, features, labels, n_partitions),
            forest.fit_random_forest,
            n_trees=12,
        )
        return len(model.groves), model.score(test_df, "id").toPandas().sort_values(
            "id", ignore_index=True
        )

    n_tree_groups, local_scores = fit_and_score(2)
    assert (
        n_tree_groups == 1
        and len(local_scores) == 300
        and np.mean(local_scores.predicted == local_scores.label) > 0.85
    )
    limits = {
        "MIN_TASK_ROWS": 100,
        "MAX_TOP_NODES": 500,
        "NODES_PER_PASS": 20,
        "ROWS_PER_PARCEL": 16,
        "PARCELS_PER_SHARD": 4,
    }
    for name, value in limits.items():
        monkeypatch.setattr(forest, name, value)
    n_tree_groups, distributed_scores = fit_and_score(5)
    assert n_tree_groups == 2 and distributed_scores.probability.equals(
        local_scores.probability
    )
