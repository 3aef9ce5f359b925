import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import functions as F

from ebbline.learning import logistic
from ebbline.learning.learners import Logistic
from ebbline.learning.logistic import BaggedLogistic, ConvergedLogistic, LogisticCV
from tests.support import session_setting


def gradient(dataset, coefficients, c, weights=1.0):
    features, labels = dataset
    design = np.column_stack([features, np.ones(len(features))])
    errors = weights * (1 / (1 + np.exp(-design @ coefficients)) - labels)
    return errors @ design + np.append(coefficients[:-1], 0) / c


def test_both_solvers_converge_to_same_minimum(rows, planted):
    [exact] = np.array(ConvergedLogistic(0.5).fit(rows).coefficients)
    np.testing.assert_allclose(gradient(planted, exact, 0.5), 0, atol=1e-6)
    iterative = Logistic(0.5).fit(rows)
    np.testing.assert_allclose(
        [*iterative.coefficients, iterative.intercept], exact, atol=1e-3
    )


def test_batched_fit_uses_per_model_weights_columns_and_penalty(
    rows, planted, monkeypatch
):
    monkeypatch.setattr(logistic, "MAX_SUMS", 32)
    columns = np.array([[0, 1], [1, 4], [0, 2]])
    c_values = [0.1, 1.0, 10.0]
    models = logistic.fit_logistic_models(
        rows, F.col("id"), lambda ids: ids[:, None] % [2, 3, 4], c_values, columns
    )
    for i, coefficients in enumerate(models):
        grad = gradient(planted, coefficients, c_values[i], np.arange(600) % (i + 2))
        assert np.flatnonzero(coefficients).tolist() == [*columns[i], 5]
        np.testing.assert_allclose(grad[[*columns[i], 5]], 0, atol=1e-6)


def test_wide_model_solver_matches_newton_solver(rows, monkeypatch):
    learners = ConvergedLogistic(), BaggedLogistic(bags=2)
    newton_coefficients = [learner.fit(rows).coefficients for learner in learners]
    monkeypatch.setattr(logistic, "MAX_NEWTON_INPUTS", 2)
    for learner, expected in zip(learners, newton_coefficients):
        np.testing.assert_allclose(learner.fit(rows).coefficients, expected, atol=1e-3)


def test_all_negative_labels_predict_zero_probability(rows):
    model = ConvergedLogistic().fit(rows.filter("label = 0"))
    assert model.transform(rows).first().probability == pytest.approx(0, abs=1e-12)


def test_bagged_models_are_distinct_and_deterministic(rows):
    bags = np.array(BaggedLogistic(bags=6).fit(rows).coefficients)
    assert (np.count_nonzero(bags[:, :-1], axis=1) == 4).all()
    assert len(set(bags[:, -1])) == 6
    np.testing.assert_allclose(
        BaggedLogistic(bags=6).fit(rows.repartition(3)).coefficients, bags
    )


def test_cross_validation_rejects_excessive_penalty_and_refits_on_all_rows(
    rows, planted
):
    model = LogisticCV([1e-6, 1.0], folds=3).fit(rows)
    assert model.c == 1.0
    assert model.accuracies[0] == pytest.approx(1 - planted[1].mean(), abs=0.005)
    np.testing.assert_allclose(
        gradient(planted, np.array(model.coefficients[0]), 1.0), 0, atol=1e-6
    )


def test_weighted_grams_match_einsum_for_dense_sparse_and_zero_columns():
    rng = np.random.default_rng(0)
    design = rng.normal(size=(300, 6)) * (
        rng.random((300, 6)) < [0.1, 1, 0, 0.6, 0.02, 0.4]
    )
    weights = rng.random((300, 4))
    expected = np.einsum("rm,ri,rj->mij", weights, design, design)
    np.testing.assert_allclose(
        logistic._weighted_grams(design, weights), expected, atol=1e-12
    )


def test_large_batch_is_aggregated_in_bounded_chunks(spark, rows, planted, monkeypatch):
    chunk_sizes = []
    original_weighted_grams = logistic._weighted_grams

    def spy_weighted_grams(design, weights):
        chunk_sizes.append(design.size)
        grams = original_weighted_grams(design, weights)
        np.testing.assert_allclose(
            grams, np.einsum("ri,rj,rm->mij", design, design, weights)
        )
        return grams

    def sum_single_batch(df, summand, shape):
        return summand(*df.toArrow().combine_chunks().to_batches())

    monkeypatch.setattr(logistic, "_weighted_grams", spy_weighted_grams)
    monkeypatch.setattr(logistic, "sum_over_batches", sum_single_batch)
    repeated_df = rows.withColumn("copy", F.expr("explode(sequence(1, 40))"))
    [coefficients] = np.array(ConvergedLogistic(0.5).fit(repeated_df).coefficients)
    assert max(chunk_sizes) <= 2**16
    np.testing.assert_allclose(gradient(planted, coefficients, 0.5, 40), 0, atol=40e-6)


def test_training_passes_read_packed_batches_without_vector_conversion(
    rows, planted, monkeypatch
):
    input_dfs = []
    original_sum_over_batches = logistic.sum_over_batches

    def spy_sum_over_batches(df, *args):
        input_dfs.append(df)
        return original_sum_over_batches(df, *args)

    monkeypatch.setattr(logistic, "sum_over_batches", spy_sum_over_batches)
    with session_setting(
        rows.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"
    ):
        [coefficients] = np.array(
            ConvergedLogistic(0.5).fit(rows.coalesce(1)).coefficients
        )
        assert input_dfs[0].count() == 6
    np.testing.assert_allclose(gradient(planted, coefficients, 0.5), 0, atol=1e-6)


def test_dense_log_odds_match_sparse_without_calling_stored_entries(spark, monkeypatch):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(50, 7))
    coefficients = rng.normal(size=(4, 8))
    vector_pairs = [
        (DenseVector(row), SparseVector(7, range(7), row)) for row in features
    ]
    df = spark.createDataFrame(vector_pairs, ["dense", "sparse"])
    arrow_table = df.select(
        *(F.unwrap_udt(name).alias(name) for name in df.columns)
    ).toArrow()
    dense, sparse = (column.combine_chunks()[3:] for column in arrow_table.columns)
    expected = logistic._log_odds(sparse, coefficients)
    mixed = logistic._log_odds(pa.concat_arrays([dense[:9], sparse[9:]]), coefficients)
    monkeypatch.delattr(logistic, "stored_entries")
    np.testing.assert_array_equal(
        [logistic._log_odds(dense, coefficients), mixed], [expected] * 2
    )
