"""Test plans that have no SQL equivalent, using NumPy references or holdout accuracy."""

import json

import numpy as np
import pandas as pd
import pytest

from ebbline.plans import (
    cars,
    cars_sql,
    census,
    churn_features,
    churn_features_sql,
    matrices,
)
from ebbline.sources.tables import get_table_path
from tests.support import get_sample_data_dir, collect_sorted_rows, run_duckdb_sql


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def people(data_dir):
    census_pdf = pd.read_parquet(get_table_path(data_dir, "census")).dropna(
        subset="income_class"
    )
    return census_pdf.assign(
        label=census_pdf.income_class.str.contains(">").astype(int)
    )


@pytest.fixture(scope="module")
def majority(people):
    return people.label.value_counts(normalize=True).max()


@pytest.fixture(scope="module")
def passenger_spread(data_dir):
    return pd.read_parquet(get_table_path(data_dir, "flights")).log_pax.std()


def test_car_fit_matches_minimum_norm_least_squares_solution(spark, data_dir):
    train_pdf = (
        run_duckdb_sql(cars_sql.CAR_INGEST, data_dir).to_pandas().sort_values("line_id")
    )
    features = train_pdf[list(cars.FEATURE_COLUMNS)].to_numpy()
    features_with_new_car = np.vstack(
        [features, [6, 225, 100, 3233, 15.4, 117, 1, 0, 0]]
    )
    design_matrix = np.insert(
        (features_with_new_car - features.mean(axis=0)) / features.std(axis=0),
        0,
        1,
        axis=1,
    )
    solution = np.linalg.lstsq(design_matrix[:-1], train_pdf.mpg, rcond=1e-5)[0]

    fit_pdf = cars.car_least_squares(spark, data_dir).toPandas().set_index("term")
    np.testing.assert_allclose(
        fit_pdf.coefficient[["intercept", *cars.FEATURE_COLUMNS]], solution
    )
    np.testing.assert_allclose(
        fit_pdf.residual_norm,
        np.linalg.norm(design_matrix[:-1] @ solution - train_pdf.mpg),
    )
    assert set(fit_pdf.design_rank) == {9}
    predictions = collect_sorted_rows(cars.car_mpg_prediction(spark, data_dir))
    np.testing.assert_allclose(
        [row[-1] for row in predictions], design_matrix @ solution
    )


def test_matrix_plans_match_numpy(spark, data_dir):
    embeddings_pdf = pd.read_parquet(
        get_table_path(data_dir, "embeddings")
    ).sort_values("vec_id")
    x = np.stack(embeddings_pdf.embedding).astype(float)
    singular_values = [
        value
        for _, value, *_ in collect_sorted_rows(
            matrices.singular_spectrum(spark, data_dir)
        )
    ]
    np.testing.assert_allclose(singular_values, np.linalg.svdvals(x))
    ridge_coefs = [
        value
        for _, value in collect_sorted_rows(
            matrices.ridge_coefficients(spark, data_dir)
        )
    ]
    np.testing.assert_allclose(
        x.T @ (embeddings_pdf.label - x @ ridge_coefs),
        1e-5 * np.array(ridge_coefs),
        atol=1e-9,
    )
    gram_stddevs = [
        row[1] for row in collect_sorted_rows(matrices.gram_summary(spark, data_dir))
    ]
    np.testing.assert_allclose(gram_stddevs, (x.T @ x).std(axis=0))

    final_iteration = collect_sorted_rows(
        matrices.power_iteration_trace(spark, data_dir, 200).where("iteration = 200")
    )
    first_component = collect_sorted_rows(
        matrices.deflated_components(spark, data_dir).where("component = 1")
    )
    u, v = ([row[3] for row in first_component if row[1] == side] for side in "uv")
    np.testing.assert_allclose(v, x.T @ u / np.linalg.norm(x.T @ u))
    np.testing.assert_allclose(v, [row[2] for row in final_iteration])


def test_approx_window_diversity_is_close_to_exact_distinct_counts(spark, data_dir):
    sort_keys = ["user_id", "cutoff_ts"]
    exact_pdf = (
        run_duckdb_sql(churn_features_sql.LEGACY_FEATURE_TABLE, data_dir)
        .to_pandas()
        .sort_values(sort_keys)
    )
    approx_pdf = (
        churn_features.approx_window_diversity(spark, data_dir)
        .orderBy(sort_keys)
        .toPandas()
    )
    count_columns = [
        "unique_artists_last_7d",
        "unique_artists_last_30d",
        "unique_songs_last_30d",
        "total_sessions",
    ]
    np.testing.assert_allclose(
        approx_pdf.iloc[:, 3:], exact_pdf[count_columns], rtol=0.03
    )


def test_strided_centring_applies_shift_and_validates_its_length(spark, data_dir):
    shifted_pdf = matrices.strided_column_centring(
        spark, data_dir, 60, 0, -30, shift=[1, 2]
    ).toPandas()
    vectors = (
        pd.read_parquet(get_table_path(data_dir, "embeddings"))
        .set_index("vec_id")
        .embedding
    )
    expected = [
        float(vectors[vec_id][60 - 30 * j]) + j + 1
        for vec_id, j in zip(shifted_pdf.vec_id, shifted_pdf.j)
    ]
    assert (
        len(shifted_pdf) == 2 * len(vectors) and shifted_pdf.value.tolist() == expected
    )
    with pytest.raises(ValueError, match="keeps 22 columns"):
        matrices.strided_column_centring(spark, data_dir, shift=[1, 2])
