import numpy as np
import pytest

from ebbline.operators.neighbours import exact, pivots
from ebbline.operators.neighbours.pivots import find_neighbours_with_pivots
from ebbline.sources.tables import create_small_df


def points(spark, vectors):
    rows = [
        (point_id, vector, point_id % 3)
        for point_id, vector in enumerate(vectors.tolist())
    ]
    return create_small_df(spark, rows, "id bigint, vector array<double>, label int")


def assert_matches_brute_force(spark, train, queries, k):
    rows = sorted(
        find_neighbours_with_pivots(
            points(spark, train), points(spark, queries), k
        ).collect()
    )
    for query, row in zip(queries, rows, strict=True):
        squared_distances = np.square(train - query).sum(axis=1)
        nearest_ids = np.argsort(squared_distances.round(9), kind="stable")[:k]
        assert [neighbour.id for neighbour in row.neighbours] == nearest_ids.tolist()
        assert [neighbour.distance for neighbour in row.neighbours] == np.sqrt(
            squared_distances[nearest_ids]
        ).tolist()
    return rows


def test_high_dimensional_clusters_match_brute_force_with_most_pairs_pruned(spark):
    rng = np.random.default_rng(0)
    centres = 3 * rng.normal(size=(20, 64))
    vectors = centres[rng.integers(20, size=20_300)] + rng.normal(0, 0.5, (20_300, 64))
    rows = assert_matches_brute_force(spark, vectors[300:], vectors[:300], 5)
    assert np.mean([row.compared for row in rows]) < 0.15 * 20_000


def test_handles_ties_duplicates_and_outliers_in_small_split_cells(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(pivots, "POINTS_PER_CELL", 12)
    monkeypatch.setattr(pivots, "MAX_TASK_ENTRIES", 150)
    monkeypatch.setattr(exact, "QUERIES_PER_LANE", 60)
    rng = np.random.default_rng(1)
    grid = 1e4 + 0.1 * rng.integers(3, size=(700, 6))
    train = np.vstack([grid[100:], np.tile(grid[0], (300, 1)), np.full(6, -50.0)])
    assert_matches_brute_force(spark, train, np.vstack([grid[:100], np.zeros(6)]), 7)


@pytest.mark.parametrize("n_train", [0, 2])
def test_returns_all_training_points_when_fewer_than_k(spark, n_train):
    result_df = find_neighbours_with_pivots(
        points(spark, np.eye(3)[:n_train]), points(spark, np.eye(3)), 5
    )
    assert [len(row.neighbours) for row in result_df.collect()] == [n_train] * 3 * bool(
        n_train
    )


def test_one_hot_vectors_match_brute_force_with_most_pairs_pruned(spark, monkeypatch):
    monkeypatch.setattr(pivots, "MIN_REGIONS", 2)
    categories = np.random.default_rng(2).integers(4, size=(20_100, 7))
    vectors = np.eye(4)[categories].reshape(len(categories), -1)
    rows = assert_matches_brute_force(spark, vectors[100:], vectors[:100], 5)
    assert np.mean([row.compared for row in rows]) < 0.2 * 20_000
