import itertools

import numpy as np
import pytest

from ebbline.learning import metrics
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows


def create_scores_df(spark, pairs):
    return create_small_df(spark, pairs, "score double, label int")


def test_roc_auc_matches_pairwise_comparison(as_if_large, spark):
    rng = np.random.default_rng(8)
    scores = rng.integers(0, 30, 200) / 30
    labels = rng.integers(0, 2, 200)
    pairs = itertools.product(scores[labels == 1], scores[labels == 0])
    expected = np.mean([(pos > neg) + (pos == neg) / 2 for pos, neg in pairs])
    assert metrics.roc_auc(
        create_scores_df(spark, zip(scores, labels))
    ).first().auc == pytest.approx(expected)


def test_roc_auc_is_null_for_single_class(spark):
    assert collect_sorted_rows(
        metrics.roc_auc(create_scores_df(spark, [(0.2, 1)]))
    ) == [(1, 0, None)]


def test_score_equal_to_threshold_is_predicted_positive(spark):
    boundary_rows = [
        (x, 1)
        for step in range(101)
        for x in (step / 100, np.nextafter(step / 100, -1))
    ]
    sweep_df = metrics.threshold_sweep(create_scores_df(spark, boundary_rows))
    assert collect_sorted_rows(sweep_df, "step", "fn") == [
        (step, 2 * step + 1) for step in range(100)
    ]


def test_threshold_sweep_breaks_ties_by_lowest_threshold(spark):
    sweep_df = metrics.threshold_sweep(create_scores_df(spark, [(0.29, 0), (0.8, 1)]))
    assert collect_sorted_rows(sweep_df.filter("is_best")) == [
        (30, 0.3, 1, 0, 0, 1.0, True)
    ]


def test_classification_report_returns_zero_for_undefined_metrics(spark):
    report_df = metrics.classification_report(
        create_scores_df(spark, [(0.1, 0)] * 3 + [(0.2, 1)])
    )
    assert collect_sorted_rows(
        report_df, "scope", "support", "precision", "recall"
    ) == [
        ("0", 3, 0.75, 1.0),
        ("1", 1, 0.0, 0.0),
        ("macro", 4, 0.375, 0.5),
        ("weighted", 4, 0.5625, 0.75),
    ]


def test_regression_metrics(spark):
    assert collect_sorted_rows(
        metrics.regression_metrics(create_scores_df(spark, [(1.0, 0), (0.0, 7)]))
    ) == [(2, 25, 5)]
