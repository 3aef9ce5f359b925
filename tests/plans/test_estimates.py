"""Test sampling, approximation and encoding plans against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from ebbline.plans import churn_features, event_log, matrices, points
from ebbline.sources.tables import get_table_path
from tests.support import get_sample_data_dir, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.01")


def test_downsample_keeps_full_history_for_ten_percent_of_users(spark):
    users_pdf = event_log.user_downsample(
        spark, get_sample_data_dir("sf0.1")
    ).toPandas()
    assert users_pdf.sampled.sum() == round(len(users_pdf) / 10)
    assert (users_pdf.kept_rows == users_pdf.n_rows * users_pdf.sampled).all()


def test_approx_log_cardinality_is_within_tolerance(spark, data_dir):
    log_pdf = pd.read_parquet(get_table_path(data_dir, "listen_log"))
    estimates = collect_sorted_rows(event_log.approx_log_cardinality(spark, data_dir))
    assert len(estimates) == 7
    for column, non_null_count, distinct_count in estimates:
        assert non_null_count == log_pdf[column].count()
        assert distinct_count == pytest.approx(log_pdf[column].nunique(), rel=0.05)


def test_approx_log_quantiles_are_within_rank_error_bound(spark, data_dir):
    table_by_split = {"train": "listen_log", "test": "scoring_log"}
    estimates = event_log.approx_log_quantiles(spark, data_dir).collect()
    assert len(estimates) == 16
    for row in estimates:
        values = pd.read_parquet(get_table_path(data_dir, table_by_split[row.side]))[
            row.column_name
        ]
        values = values[np.isfinite(values)]
        probability = row.percent / 100
        assert (values < row.value).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row.value).sum() >= (probability - 0.001) * len(values) - 1


def test_drift_curves_are_densities(spark, data_dir):
    curves_pdf = (
        churn_features.feature_drift_curves(spark, data_dir).toPandas().sort_values("x")
    )
    areas = [
        np.trapezoid(curve.density, curve.x)
        for _, curve in curves_pdf.groupby(["feature", "side"])
    ]
    assert areas and all(0.5 < area < 1.01 for area in areas)


def test_1nn_overfits_and_cv_accuracy_matches_leave_one_out(spark, data_dir):
    points_pdf = pd.read_parquet(get_table_path(data_dir, "labelled_points")).dropna()
    features = points_pdf[["x1", "x2"]].to_numpy()
    labels = points_pdf.label.to_numpy()
    squared_distances = np.square(features[:, None] - features).sum(axis=2)
    np.fill_diagonal(squared_distances, np.inf)
    k1_scores = points.knn_validation_curve(spark, data_dir).where("k = 1").first()
    leave_one_out_accuracy = np.mean(labels[squared_distances.argmin(axis=1)] == labels)
    assert (
        k1_scores.train_accuracy
        > k1_scores.cv_accuracy
        == pytest.approx(leave_one_out_accuracy, abs=0.03)
    )


def test_approx_neighbours_total_distance_is_within_five_percent_of_exact(spark):
    sample_dir = get_sample_data_dir("sf0.1")
    x = np.stack(
        pd.read_parquet(get_table_path(sample_dir, "embeddings")).embedding
    ).astype(float)
    squared_norms = np.square(x).sum(axis=1)
    exact_total_distance = np.sqrt(
        np.sort(squared_norms[:, None] + squared_norms - 2 * x @ x.T, axis=1)[:, 1:6]
    ).sum()
    approx_distances = np.stack(
        matrices.approx_nearest_neighbours(spark, sample_dir).toPandas().distances
    )
    assert approx_distances.shape == (len(x), 5)
    assert approx_distances.sum() <= 1.05 * exact_total_distance
