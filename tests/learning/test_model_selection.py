import itertools
import time

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ebbline import session
from ebbline.learning import learners, search, validation
from ebbline.learning.encoding import ColumnPipeline, ColumnRoute, Standardizer
from ebbline.learning.knn import KNNClassifier
from ebbline.learning.logistic import LogisticCV
from ebbline.learning.rules import RuleTree
from ebbline.learning.search import ParamRange
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows


def test_out_of_fold_predictions_use_model_trained_on_other_folds(rows, planted):
    features, labels = planted
    design = np.column_stack([features, np.ones(600)])
    fold = np.arange(600) % 3
    coefficients = np.array(
        [np.linalg.lstsq(design[fold != f], labels[fold != f])[0] for f in range(3)]
    )
    expected = (design * coefficients[fold]).sum(axis=1)

    scored_df = validation.out_of_fold_predict(
        validation.make_fold_splits(rows, 3), [learners.linear_regression()]
    )
    np.testing.assert_allclose(
        [score for _, [score] in collect_sorted_rows(scored_df, "id", "scores")],
        expected,
    )
    [result] = validation.compute_fold_scores(scored_df, ["mse"])
    fold_mses = [np.square(expected - labels)[fold == f].mean() for f in range(3)]
    np.testing.assert_allclose(
        [*result["mse"].values, result["mse"].std], [*fold_mses, np.std(fold_mses)]
    )


def test_encoder_fit_excludes_held_out_fold(spark):
    df = spark.range(4, numPartitions=1).selectExpr("id AS x", "id DIV 2 AS fold")
    splits = validation.encode_splits(
        validation.make_fold_splits(df, 2),
        ColumnPipeline([ColumnRoute(["x"], [Standardizer(["x"])])]),
    )
    assert [split.encoder.steps[0].means["x"] for split in splits] == [2.5, 0.5]


def test_majority_baseline_excludes_held_out_fold_and_predicts_zero_on_ties(spark):
    df = create_small_df(spark, [(0, 1), (0, 1), (1, 1), (1, 0)], "fold int, label int")
    assert set(
        collect_sorted_rows(validation.with_majority_baseline(df), "fold", "baseline")
    ) == {(0, 0), (1, 1)}


def test_tree_size_is_limited_only_by_hyperparameters(spark):
    features = array_to_vector(F.array(*(F.rand(seed) for seed in range(4))))
    noise_df = spark.range(20_000).select(
        features.alias("features"), F.rand(9).alias("label")
    )
    fine_model, coarse_model = (
        learners.forest_regressor(1, min_leaf=n).fit(noise_df) for n in (1, 10)
    )
    assert fine_model.totalNumNodes > 4 * coarse_model.totalNumNodes > 4 * 2 * 256


def test_most_expensive_fits_are_scheduled_first(rows, monkeypatch):
    monkeypatch.setattr(session, "CONCURRENT_JOBS", 1)
    candidates = [
        learners.tree_classifier(2),
        learners.forest_classifier(3, 2),
        learners.boosted_classifier(rounds=2),
        learners.tree_classifier(4),
    ]
    completion_order = []
    validation.fit_with_callback(
        validation.make_fold_splits(rows, 1),
        candidates,
        lambda _, models: completion_order.extend(models),
    )
    assert completion_order == [2, 1, 3, 0]


def test_nested_cv_excludes_outer_fold_from_tuning(rows):
    tuner = LogisticCV((1e-6, 1.0), folds=2)
    [model], scores = validation.nested_cv(
        validation.make_fold_splits(rows, 1), tuner, "accuracy"
    )
    flipped_df = rows.withColumn("label", F.expr("IF(fold = 0, 1 - label, label)"))
    [flipped_model], flipped_scores = validation.nested_cv(
        validation.make_fold_splits(flipped_df, 1), tuner, "accuracy"
    )
    assert (model.c, model.accuracies) == (1.0, flipped_model.accuracies)
    assert 0.7 < scores.mean == pytest.approx(1 - flipped_scores.mean)


def test_scoring_works_after_session_uses_observation(rows):
    rows.observe(Observation(), F.count("*")).count()
    estimators = (
        learners.forest_classifier(2, 2),
        learners.Logistic(),
        learners.linear_regression(),
    )
    models = [estimator.fit(rows) for estimator in estimators]
    assert len(learners.with_scores(rows, models).first().scores) == 3
    assert all(model.hasSummary for model in models)


def test_grid_search_breaks_ties_by_earliest_trial(rows):
    trials = search.search_params(
        validation.make_fold_splits(rows, 3),
        learners.tree_regressor,
        search.build_param_grid(depth=[12, 3, 3]),
        "rmse",
    )
    assert [trial.is_best for trial in trials] == [False, True, False]


def test_cross_validate_supports_knn_classifier(rows, planted):
    features, labels = planted
    held_out = np.arange(600) % 3 == 0
    nearest = (
        np.square(features[held_out, None] - features[~held_out])
        .sum(axis=2)
        .argmin(axis=1)
    )
    first_fold = validation.make_fold_splits(rows, 1)
    [result] = validation.cross_validate(first_fold, [KNNClassifier(1)], ["accuracy"])
    assert result["accuracy"].values == [
        (labels[~held_out][nearest] == labels[held_out]).mean()
    ]


def test_sampled_params_cover_search_space_from_first_trial():
    search_space = {
        "rounds": ParamRange(100, 1000),
        "c": ParamRange(0.01, 10.0, log=True),
        "depth": ParamRange(1, 3),
        "kind": "ab",
    }
    assert search.sample_params(search_space, 300) == search.sample_params(
        search_space, 300
    )
    samples = [search.sample_params(search_space, 1, seed)[0] for seed in range(300)]
    low, median, high = np.quantile(
        [params["rounds"] for params in samples], [0, 0.5, 1]
    )
    assert 100 <= low < 150 and 450 < median < 650 and 950 < high <= 1000
    assert {(params["depth"], params["kind"]) for params in samples} == set(
        itertools.product([1, 2, 3], "ab")
    )
    assert (
        0.01 <= min(s["c"] for s in samples) < np.median([s["c"] for s in samples]) < 1
    )


def test_rule_tree_breaks_ties_by_column_then_value_and_stops_at_zero_gain(spark):
    df = create_small_df(
        spark, [(x, x, int(x == 1)) for x in (0, 1, 2)], "b int, a int, label int"
    )
    model = RuleTree(["b", "a"], leaves=5).fit(df)
    assert (model.splits, model.shares) == ([(1, "b", 0), (2, "b", 1)], [0, 1, 0])
    assert collect_sorted_rows(model.transform(df), "b", "leaf") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_large_fits_limit_concurrency_and_free_shuffles(spark, monkeypatch):
    running = set()
    concurrency_samples = []
    cleanup_calls = []

    class SlowLogistic(learners.Logistic):
        def _fit(self, dataset):
            running.add(self.c)
            time.sleep(0.3)
            concurrency_samples.append(len(running))
            running.remove(self.c)
            return self.c

    monkeypatch.setattr(validation, "free_shuffles", cleanup_calls.append)
    large_df = spark.range(9, numPartitions=5 * spark.sparkContext.defaultParallelism)
    results = validation.fit_on_splits(
        [validation.make_refit_split(large_df)], [*map(SlowLogistic, range(5))]
    )
    assert (
        results == [[0, 1, 2, 3, 4]]
        and max(concurrency_samples) <= 2
        and len(cleanup_calls) == 5
    )
