import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from ebbline.learning import logistic, penalty_path
from ebbline.learning.encoding import ColumnPipeline, OneHotEncoder, ColumnRoute
from ebbline.learning.logistic import LogisticCV
from ebbline.learning.validation import prepare_model_rows
from ebbline.sources.tables import create_small_df

C_VALUES = (0.1, 1.0, 10.0)


@pytest.fixture(scope="module")
def wide(spark):
    """Return one-hot encoded rows: `a` is skewed, `b` is derived from `a`, and `c` is uniform."""
    rng = np.random.default_rng(3)
    a = rng.zipf(1.3, 1_500) % 400
    c = rng.integers(90, size=1_500)
    labels = rng.normal(size=400)[a] + rng.logistic(size=1_500) > 0
    records = zip(range(1_500), a, a % 7, c, labels.astype(int))
    raw_df = create_small_df(spark, records, "id int, a int, b int, c int, y int")
    train_df = prepare_model_rows(raw_df, ["id"], "y")
    return (
        ColumnPipeline([ColumnRoute("abc", [OneHotEncoder("abc")])])
        .fit(train_df)
        .transform(train_df)
        .checkpoint()
    )


def test_regularization_path_matches_cold_start_fits_in_fewer_passes(
    wide, passes, monkeypatch
):
    model = LogisticCV(C_VALUES).fit(wide)
    assert model.path.shape[1] > logistic.MAX_NEWTON_INPUTS
    cold_passes = 0
    for c, coefficients in zip(C_VALUES, model.path):
        cold_model = LogisticRegression(
            regParam=1 / (c * 1_500), standardization=False, maxIter=1_000, tol=1e-10
        ).fit(wide)
        np.testing.assert_allclose(
            coefficients, [*cold_model.coefficients, cold_model.intercept], atol=5e-3
        )
        cold_passes += cold_model.summary.totalIterations
    # Cold-start fits would repeat those passes for each of the five folds.
    assert len(passes) < 6 * cold_passes / 4

    monkeypatch.setattr(logistic, "MAX_NEWTON_INPUTS", 1_000)
    newton_model = LogisticCV(C_VALUES).fit(wide)
    np.testing.assert_allclose(model.path, newton_model.path, atol=3e-3)
    assert model.c == newton_model.c and model.accuracies == pytest.approx(
        newton_model.accuracies, abs=1e-3
    )


def test_pass_count_stays_bounded_with_large_sample_weights(wide, passes, monkeypatch):
    monkeypatch.setattr(penalty_path, "CORE_INPUTS", 300)
    columns = np.arange(logistic.get_vector_size(wide))[None]
    fit_args = (
        wide,
        wide.label * 0 + 1_000,
        lambda weights: weights[:, None],
        [1.0],
        columns,
    )
    actual = logistic.fit_logistic_models(*fit_args)
    assert 0 < len(passes) < 150
    monkeypatch.setattr(logistic, "MAX_NEWTON_INPUTS", 1_000)
    np.testing.assert_allclose(
        actual, logistic.fit_logistic_models(*fit_args), atol=0.05
    )


@pytest.mark.parametrize("filled", [0.03, 0.8])
def test_core_hessian_matches_dense_matrix_product(filled):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 90)) * (rng.random((200, 90)) < filled)
    weights = rng.random(200)
    core_indices = np.append(rng.permutation(90)[:60], 90)
    design = np.column_stack([features, np.ones(200)])[:, core_indices]
    actual = penalty_path._core_hessian(
        (*features.nonzero(), features[features != 0]), weights, core_indices
    )
    np.testing.assert_allclose(actual, design.T * weights @ design, atol=1e-12)
