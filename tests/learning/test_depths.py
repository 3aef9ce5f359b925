import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator

from ebbline.learning import learners, search, validation
from ebbline.learning.trees.depths import fit_depth_family
from tests.support import collect_sorted_rows


@pytest.fixture
def fitted_depths(monkeypatch):
    """Record the `maxDepth` of every tree that MLlib fits during the test."""
    depths, original_fit = [], JavaEstimator._fit

    def fit_spy(estimator, dataset):
        depths.append(estimator.getMaxDepth())
        return original_fit(estimator, dataset)

    monkeypatch.setattr(JavaEstimator, "_fit", fit_spy)
    return depths


@pytest.mark.parametrize("family", [learners.tree_classifier, learners.tree_regressor])
def test_truncated_trees_match_independently_fitted_trees(rows, family):
    trees = [family(depth) for depth in (3, 9, 1, 5)]
    models = [*fit_depth_family(trees, rows), *(tree.fit(rows) for tree in trees)]
    _, scores = zip(
        *collect_sorted_rows(learners.with_scores(rows, models), "id", "scores")
    )
    np.testing.assert_allclose(*np.hsplit(np.array(scores), 2), rtol=1e-12)


def test_grid_search_fits_one_tree_per_fold_and_criterion(rows, fitted_depths):
    param_grid = search.build_param_grid(criterion=["gini", "entropy"], depth=[1, 3, 2])
    search.search_params(
        validation.make_fold_splits(rows, 1),
        learners.tree_classifier,
        param_grid,
        "accuracy",
    )
    assert fitted_depths == [3, 3]


def test_depth_validation_curve_fits_one_tree(rows, fitted_depths):
    [split] = validation.make_fold_splits(rows, 1)
    curve = search.validation_curve(split, learners.tree_regressor, "depth", [1, 2, 3])
    assert fitted_depths == [3]
    assert collect_sorted_rows(curve.groupBy("depth").count()) == [
        (1, 600),
        (2, 600),
        (3, 600),
    ]
