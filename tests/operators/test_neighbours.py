from collections import Counter

import numpy as np
import pytest

from ebbline.operators.neighbours import approximate, exact
from ebbline.operators.neighbours.cells import KDTreePartitioner
from ebbline.operators.sampling import assign_folds
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows

SCHEMA = "id bigint, vector array<double>, label int"


def create_points_df(spark, vectors, labels):
    return create_small_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )


def make_edge_case_points(count, width=2):
    """Generate a grid with tied distances, a tight cluster, identical points (a third of the total) and outliers."""
    rng = np.random.default_rng(1)
    group_size = count // 3
    groups = [
        rng.integers(-8, 8, (group_size, width)) / 4,
        rng.normal(1, 0.001, (group_size - 5, width)),
        np.full((group_size, width), 0.25),
        rng.normal(0, 1e4, (5, width)),
    ]
    return rng.permutation(np.concatenate(groups)), rng.integers(1, 4, 3 * group_size)


def reference_knn(vectors, query, k, candidates=slice(None)):
    ids = np.arange(len(vectors))[candidates]
    return ids[np.lexsort((ids, np.square(vectors[ids] - query).sum(axis=1)))][:k]


def winner(labels):
    return min(Counter(labels.tolist()).items(), key=lambda item: (-item[1], item[0]))


@pytest.mark.parametrize("width", [2, 5])
def test_neighbours_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(exact, "QUERIES_PER_LANE", 200)
    monkeypatch.setattr(exact, "MAX_POINTS_PER_TASK", 100)
    vectors, labels = make_edge_case_points(3_000, width)
    points_df = create_points_df(spark, vectors, labels)
    result_df = exact.find_nearest_neighbours(points_df, points_df, 4).selectExpr(
        "id", "neighbours.id AS ids"
    )
    assert collect_sorted_rows(result_df) == [
        (i, reference_knn(vectors, v, 4).tolist()) for i, v in enumerate(vectors)
    ]


def test_collinear_points_are_partitioned_evenly():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(64_000, 2))
    points[:30_000, 0] = 0.1
    partitioner = KDTreePartitioner(rng.permutation(points)[:4_096], min_size=128)
    assert np.bincount(partitioner.home(points)).max() < 1.5 * len(points) / len(
        partitioner.members
    )


def test_tied_vote_with_fewer_than_k_points_predicts_smallest_label(spark):
    train_df = create_points_df(
        spark, np.array([[0.0, 1.0], [3.0, 4.0]]), np.array([2, 1])
    )
    query_df = create_points_df(spark, np.zeros((1, 2)), np.array([0]))
    assert collect_sorted_rows(exact.knn_classify(train_df, query_df)) == [
        (0, 1, 1, 5.0)
    ]
    assert exact.knn_classify(train_df.limit(0), query_df).isEmpty()


def test_validation_curve_matches_brute_force(spark):
    vectors, labels = make_edge_case_points(240)
    points_df = create_points_df(spark, vectors, labels)
    folds = np.array(
        [
            fold
            for _, fold in collect_sorted_rows(
                assign_folds(points_df, ["id"], 3), "id", "fold"
            )
        ]
    )

    def compute_accuracy(k, query_ids, candidates):
        predictions = [
            winner(labels[reference_knn(vectors, vectors[i], k, candidates)])[0]
            for i in query_ids
        ]
        return np.mean(predictions == labels[query_ids])

    def compute_cv_accuracy(k):
        return np.mean(
            [
                compute_accuracy(k, np.flatnonzero(folds == f), folds != f)
                for f in range(3)
            ]
        )

    all_ids = np.arange(240)
    expected = [
        (k, compute_accuracy(k, all_ids, all_ids), compute_cv_accuracy(k))
        for k in range(1, 7)
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(exact.knn_validation_curve(points_df, 6, 3)), expected
    )


def test_approximate_neighbours_are_within_tolerance_and_report_exact_distances(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(5, 1, (800, 24))
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[:200] + rng.normal(0, 0.01, (200, 24)),
            np.ones((500, 24)),
        ]
    )
    result_df = approximate.find_approximate_neighbours(
        create_points_df(spark, vectors, np.zeros(1_500, int))
    )
    rows = collect_sorted_rows(
        result_df.selectExpr(
            "id", "neighbours.id AS ids", "neighbours.squared_distance"
        )
    )
    approximate_total = exact_total = 0.0
    for point_id, neighbour_ids, squared_distances in rows:
        exact_squared_distances = np.square(vectors - vectors[point_id]).sum(axis=1)
        assert len(set(neighbour_ids) - {point_id}) == 5
        assert (
            squared_distances
            == sorted(squared_distances)
            == pytest.approx(exact_squared_distances[neighbour_ids].tolist())
        )
        approximate_total += np.sqrt(squared_distances).sum()
        exact_total += np.sqrt(np.sort(exact_squared_distances)[1:6]).sum()
    assert len(rows) == 1_500
    assert approximate_total <= 1.05 * exact_total


def test_raises_when_distance_bound_is_exceeded(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 4))
    with pytest.raises(ArithmeticError, match="too far"):
        approximate.find_approximate_neighbours(
            create_points_df(spark, vectors, np.zeros(60, int)), slack=-0.1
        )


@pytest.mark.parametrize("points", [10**3, 10**6, 10**9])
def test_final_search_budget_covers_exact_search_cost(points):
    *_, (n_orderings, block_rows) = approximate.generate_search_params(points)
    assert (
        n_orderings * block_rows >= 3 * points and block_rows <= approximate.MAX_BLOCK
    )


def test_single_vector_has_no_approximate_neighbours(spark):
    single_point_df = create_points_df(spark, np.ones((1, 3)), np.array([1]))
    assert collect_sorted_rows(
        approximate.find_approximate_neighbours(single_point_df)
    ) == [(0, [])]
