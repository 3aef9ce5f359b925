import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from ebbline.learning import validation
from ebbline.learning.learners import with_scores
from ebbline.learning.trees import binning, boosting
from ebbline.learning.trees.boosting import BoostedModel, Booster, boost_together
from ebbline.operators import blocks
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows


def predict_scores(df, models):
    return np.array(
        [
            scores
            for _, scores in collect_sorted_rows(
                with_scores(df, models), "id", "scores"
            )
        ]
    )


def reference_boosting(features, labels, thresholds, booster):
    """Return boosted probabilities by exhaustive split search, storing trees as lists of leaves."""
    split_masks = [
        features[:, j] > edge for j, edges in enumerate(thresholds) for edge in edges
    ]
    stride = 1 if booster.overlap else booster.depth
    base_margin = np.log(labels.mean() / (1 - labels.mean()))
    trees = [[(np.ones(len(labels), bool), True)] for _ in range(booster.rounds)]
    tree_outputs = np.zeros((booster.rounds, len(labels)))
    for step in range((booster.rounds - 1) * stride + booster.depth):
        for tree_index in reversed(range(booster.rounds)):
            if not 0 <= step - tree_index * stride < booster.depth:
                continue
            probs = 1 / (
                1 + np.exp(-base_margin - tree_outputs[:tree_index].sum(axis=0))
            )
            gradient, hessian = probs - labels, probs * (1 - probs)

            def newton_step(mask):
                return gradient[mask].sum() / (hessian[mask].sum() + booster.l2)

            def score_split(masks):
                return sum(gradient[mask].sum() * newton_step(mask) for mask in masks)

            def is_valid_leaf(mask):
                return (
                    mask.sum() >= booster.min_leaf
                    and hessian[mask].sum() >= booster.min_weight
                )

            new_leaves = []
            for leaf, is_splittable in trees[tree_index]:
                candidate_splits = (
                    [leaf & mask, leaf & ~mask] for mask in split_masks if is_splittable
                )
                valid_splits = (
                    children
                    for children in candidate_splits
                    if all(map(is_valid_leaf, children))
                )
                best_split = max([[leaf], *valid_splits], key=score_split)
                new_leaves += [(mask, len(best_split) > 1) for mask in best_split]
            trees[tree_index] = new_leaves
            for leaf, _ in new_leaves:
                tree_outputs[tree_index, leaf] = -booster.rate * newton_step(leaf)
    return 1 / (1 + np.exp(-base_margin - tree_outputs.sum(axis=0)))


def test_boosting_matches_exhaustive_search_with_and_without_overlap(
    rows, planted, monkeypatch
):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 4)
    boosters = [
        Booster(rounds=9, rate=0.3, depth=3),
        Booster(rounds=4, rate=0.5, depth=3, overlap=False),
        Booster(rounds=3, depth=5, min_leaf=25, min_weight=3.0, l2=7.0),
    ]
    [models] = validation.fit_on_splits([validation.make_refit_split(rows)], boosters)
    expected = [
        reference_boosting(*planted, models[0].thresholds, booster)
        for booster in boosters
    ]
    np.testing.assert_allclose(predict_scores(rows, models).T, expected, atol=1e-5)


def test_regression_matches_mllib_with_equivalent_params(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(12, size=(500, 4)).astype(float)
    labels = features[:, 0] * features[:, 1] + 5 * rng.normal(size=500)
    df = create_small_df(
        spark,
        zip(range(500), features.tolist(), labels),
        "id int, x array<double>, label double",
    ).withColumn("features", array_to_vector("x"))
    # MLlib applies no shrinkage to its first tree, and its gradient is twice the residual.
    mllib_gbt = GBTRegressor(maxIter=5, stepSize=0.5, maxDepth=3)
    booster = Booster("squared", rounds=5, rate=1.0, depth=3, l2=0.0, overlap=False)
    np.testing.assert_allclose(
        *predict_scores(df, [booster.fit(df), mllib_gbt.fit(df)]).T, atol=1e-3
    )


def test_cross_validation_scores_are_comparable_to_mllib(rows):
    learners = [
        GBTClassifier(maxIter=20, stepSize=0.2, maxDepth=3),
        Booster(rounds=20, rate=0.2, depth=3),
        Booster(rounds=20, rate=0.2, depth=3, row_share=0.7, column_share=0.8),
    ]
    mllib_scores, *booster_scores = validation.cross_validate(
        validation.make_fold_splits(rows, 3), learners, ["auc", "accuracy"]
    )
    for scores in booster_scores:
        assert scores["auc"].mean > mllib_scores["auc"].mean - 0.005
        assert scores["accuracy"].mean == pytest.approx(
            mllib_scores["accuracy"].mean, abs=0.04
        )


def test_model_is_invariant_to_partitioning_and_batched_training(rows, monkeypatch):
    subsampled_booster = Booster(rounds=5, depth=3, row_share=0.6, column_share=0.6)
    standalone_model = subsampled_booster.fit(rows)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(boosting, "MAX_SUMS_PER_TASK", 3_000)
    boosters = {
        (0, 0): Booster(rounds=2),
        (1, 0): subsampled_booster,
        (1, 1): Booster(rounds=6, depth=2),
    }
    results = boost_together([rows.filter("fold = 0"), rows.repartition(5)], boosters)
    [batched_model] = [
        models[0] for table_index, models in results if table_index == 1 and 0 in models
    ]
    assert batched_model.nodes.tobytes() == standalone_model.nodes.tobytes()
    split_features = standalone_model.nodes[["tree", "feature"]][
        standalone_model.nodes["cut"] < 255
    ]
    assert np.bincount(np.unique(split_features)["tree"]).max() <= 3


def test_boosters_and_folds_share_data_passes(rows, passes):
    boosters = [Booster(rounds=rounds, depth=4) for rounds in (2, 7, 12)]
    validation.fit_on_splits(validation.make_fold_splits(rows, 3), boosters)
    assert len(passes) == 12 + 4 - 1


def test_save_and_load_preserves_scores(rows, tmp_path):
    model = Booster(rounds=3).fit(rows)
    model.save(str(tmp_path / "model"))
    loaded = BoostedModel.load(str(tmp_path / "model"))
    np.testing.assert_array_equal(*predict_scores(rows, [model, loaded]).T)


def test_degenerate_input_predicts_prior_and_empty_input_raises(rows, planted):
    negatives_df = rows.filter("label = 0")
    assert (
        predict_scores(negatives_df, [Booster(rounds=2).fit(negatives_df)]).max() < 1e-6
    )
    constant_df = rows.withColumn("features", array_to_vector(F.lit([1.0])))
    probs = predict_scores(constant_df, [Booster(rounds=2).fit(constant_df)])
    np.testing.assert_allclose(probs, planted[1].mean(), rtol=1e-5)
    with pytest.raises(ValueError, match="without rows"):
        Booster().fit(rows.limit(0))


def test_column_major_and_row_major_blocks_produce_same_trees(rows, monkeypatch):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 4)
    feature_array = F.expr(
        "array(id % 2, id % 3, 7, id % 5 + label, sin(id) + label, cos(id))"
    )
    split = validation.make_refit_split(
        rows.withColumn("features", array_to_vector(feature_array))
    )
    boosters = [
        Booster(rounds=7, depth=3),
        Booster(rounds=6, depth=4, row_share=0.6, column_share=0.6, min_leaf=9),
        Booster("squared", rounds=2, depth=9, row_share=0.9, min_leaf=2),
    ]
    [row_models] = validation.fit_on_splits([split], boosters)
    monkeypatch.setattr(binning, "COLUMN_ROWS", range(2, 40_001))
    [block] = binning.bin_tables([split.train], by_column=True)[1].stored.collect()
    assert np.isfortran(block["codes"]) and "cells" not in block
    [column_models] = validation.fit_on_splits([split], boosters)
    assert [model.nodes.tobytes() for model in column_models] == [
        model.nodes.tobytes() for model in row_models
    ]
