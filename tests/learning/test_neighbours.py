import numpy as np
import pytest
from pyspark.sql.functions import count

from tablewright.learning import neighbours, tiles
from tablewright.learning.approximate_neighbours import (
    approximate_neighbours,
    estimate_n_probes,
    fit_centroids,
)
from tablewright.learning.cells import KDTree
from tablewright.learning.distances import METRICS
from tablewright.learning.knn import extract_neighbour_labels, vote
from tests import brute_force
from tests.support import make_df, collect_rows

POINTS_SCHEMA = "features array<double>, label int, fold int, id bigint"


def test_knn_join_is_exact_with_duplicates_zero_vectors_and_outliers(
    spark, monkeypatch
):
    for name, value in {
        "ROWS_PER_CELL_AND_CELL": 30,
        "ROWS_PER_BLOCK": 70,
        "QUERIES_PER_SHARD": 50,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(tiles, "ROWS_PER_PATCH", 20)
    rng = np.random.default_rng(8)
    features = rng.normal(size=(600, 3)) * [10, 1, 0.1]
    features[:200], features[200:230], features[230] = features[0], 0, 1e9
    ids = rng.permutation(600)
    folds = rng.integers(0, 3, 600)
    points_df = make_df(
        spark,
        zip(features.tolist(), (ids % 2).tolist(), folds.tolist(), ids.tolist()),
        POINTS_SCHEMA,
    )

    results = neighbours.nearest_neighbours(
        points_df, points_df, 7, list(METRICS)
    ).collect()
    assert len(results) == 3 * 600
    for row in results:
        [query_index], is_candidate = np.flatnonzero(ids == row.id), folds != row.fold
        nearest = brute_force.find_nearest_neighbours(
            row.metric,
            features[query_index],
            features[is_candidate],
            ids[is_candidate],
            7,
        )
        assert [neighbour[1:] for neighbour in row.neighbours] == [
            (point_id, point_id % 2) for point_id in ids[is_candidate][nearest]
        ]


def test_vote_uses_all_candidates_when_fewer_than_k_and_breaks_ties_to_class_zero(
    spark,
):
    candidates_df = make_df(spark, [([1.0], 0, 0, 1), ([2.0], 1, 0, 2)], POINTS_SCHEMA)
    queries_df = make_df(spark, [([9.0], 1, -1, 3), ([9.0], 1, 0, 4)], POINTS_SCHEMA)
    votes_df = vote(
        extract_neighbour_labels(
            neighbours.nearest_neighbours(queries_df, candidates_df, 5, ["manhattan"])
        ),
        5,
    )
    assert collect_rows(votes_df.select("id", "probability", "predicted")) == [
        (3, 0.5, 0),
        (4, 0.0, 0),
    ]


@pytest.mark.parametrize("power", [1, 2])
def test_radius_query_prunes_cells_without_missing_neighbours(power):
    points = np.random.default_rng(9).normal(size=(4000, 3))
    tree = KDTree.fit(points[::4], depth=6)
    cell_ids = tree.home(points)
    assert np.bincount(cell_ids).max() < 2 * 4000 / 64
    query_indices, visited_cells = tree.within(
        points[:200], np.full(200, 0.3**power), power
    )
    assert len(query_indices) < 200 * 8
    for i in range(200):
        is_near = (np.abs(points - points[i]) ** power).sum(axis=1) <= 0.3**power
        assert set(cell_ids[is_near]) <= set(visited_cells[query_indices == i])


def test_bounding_boxes_prune_cells_with_points_far_from_split_planes():
    rng = np.random.default_rng(9)
    points = rng.normal(size=(16, 30))[rng.integers(0, 16, 4000)] + rng.normal(
        0, 0.15, (4000, 30)
    )
    tree = KDTree.fit(points, depth=6)
    squared_radii = np.full(200, 1.0)
    query_indices, visited_cells = tree.occupied_within(
        points[:200], squared_radii, 2, tree.corners(points)
    )
    assert len(query_indices) < 0.7 * len(
        tree.within(points[:200], squared_radii, 2)[0]
    )
    for i in range(200):
        assert set(
            tree.home(points[np.square(points - points[i]).sum(axis=1) <= 1])
        ) <= set(visited_cells[query_indices == i])


def test_search_radius_is_finite_when_query_cell_has_no_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_CELL_AND_CELL", 1)
    radii = []
    original_search = neighbours.CandidateIndex.search

    def spy_search(index, queries_df, k):
        radii.extend(row.radius for row in queries_df.collect())
        return original_search(index, queries_df, k)

    monkeypatch.setattr(neighbours.CandidateIndex, "search", spy_search)
    points_df = make_df(
        spark, [([float(i)], 0, i // 32, i) for i in range(64)], POINTS_SCHEMA
    )
    result = (
        neighbours.nearest_neighbours(points_df, points_df, 2, ["euclidean"])
        .where("id = 0")
        .first()
    )
    assert [neighbour.neighbour_id for neighbour in result.neighbours] == [32, 33]
    assert len(radii) == 64 and np.isfinite(radii).all()


def test_replication_factor_does_not_grow_with_cell_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_SHARD", 50)
    points_df = spark.range(4_400).selectExpr(
        "id", "'euclidean' AS metric", "int(id < 400) AS cell"
    )
    index = neighbours.CandidateIndex.of(points_df, 4_400)
    assert index.shards(index.blocks, 3 * count("*")).candidates.count() == 4_400
    assert index.shards(index.blocks, 40 * count("*")).candidates.count() == 44_000


def test_only_neighbours_from_other_cells_are_shuffled(spark, monkeypatch):
    n_shuffled = spark.sparkContext.accumulator(0)
    original_search_away = neighbours._search_away

    def spy_search_away(*args):
        results = original_search_away(*args)
        n_shuffled.add(len(results["neighbours"].combine_chunks().flatten()))
        return results

    monkeypatch.setattr(neighbours, "_search_away", spy_search_away)
    points_df = make_df(
        spark, [([float(i)], 0, i % 2, i) for i in range(400)], POINTS_SCHEMA
    )
    results = neighbours.nearest_neighbours(
        points_df, points_df, 4, ["euclidean"]
    ).collect()
    assert [len(row.neighbours) for row in results] == [
        4
    ] * 400 and 0 < n_shuffled.value < 20


def test_probe_count_grows_sublinearly_with_cell_count():
    points = np.random.default_rng(4).normal(size=(17_000, 30))

    def count_probes(n_cells):
        sample = points[: 64 * n_cells]
        return estimate_n_probes(
            fit_centroids(sample, n_cells, 5), sample, points[-500:], k=5, recall=0.9
        )

    assert count_probes(256) < 6 * count_probes(16) and count_probes(256) < 256 / 4


def test_approximate_search_reaches_90_percent_recall_on_unclustered_features(spark):
    features = np.random.default_rng(4).normal(size=(8_200, 30))
    features[-2_000:] = features[-1]
    rows = [
        (vector, 0, -1 if i < 200 else 0, i)
        for i, vector in enumerate(features.tolist())
    ]

    def run_search(n_partitions):
        points_df = make_df(spark, rows, POINTS_SCHEMA, n_partitions)
        return collect_rows(
            approximate_neighbours(
                points_df.where("fold < 0"), points_df.where("fold = 0"), 5
            ),
            "id",
        )

    results, n_true_positives = run_search(2), 0
    for _, query_id, _, _, query_neighbours in results:
        kth_distance = np.sort(
            brute_force.distances("euclidean", features[query_id], features[200:])
        )[4]
        n_true_positives += sum(
            neighbour.distance <= kth_distance + 1e-9 for neighbour in query_neighbours
        )
    assert (
        {len(row[-1]) for row in results} == {5}
        and n_true_positives >= 0.9 * 5 * 200
        and results == run_search(7)
    )


@pytest.mark.parametrize("n_candidates", [0, 1, 3])
def test_approximate_search_returns_all_candidates_when_fewer_than_k(
    spark, n_candidates
):
    candidates_df = make_df(
        spark, [([float(i)], 0, 0, i) for i in range(n_candidates)], POINTS_SCHEMA
    )
    [result] = approximate_neighbours(
        make_df(spark, [([-1.0], 0, -1, 9)], POINTS_SCHEMA), candidates_df, 5
    ).collect()
    assert [neighbour.neighbour_id for neighbour in result.neighbours] == list(
        range(n_candidates)
    )


def test_rejects_unknown_metric(spark):
    points_df = make_df(spark, [], POINTS_SCHEMA)
    with pytest.raises(ValueError, match="hamming"):
        neighbours.nearest_neighbours(points_df, points_df, 1, ["hamming"])
