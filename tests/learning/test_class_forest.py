import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ebbline.learning import learners, validation
from ebbline.learning.trees import binning, class_forest
from ebbline.learning.trees.class_forest import (
    ForestClassifierModel,
    fit_forest_classifier,
)
from ebbline.learning.trees.nodes import LEAF_CUT
from tests.support import collect_sorted_rows


def weighted_gini_impurity(weights, labels):
    positive_weight = weights @ labels
    return 2 * positive_weight * (1 - positive_weight / max(weights.sum(), 1))


def test_splits_minimize_gini_and_leaves_predict_positive_rate(rows, planted):
    features, labels = planted
    model = fit_forest_classifier(rows, trees=2, depth=8, min_leaf=3, n_drawn=5, seed=1)
    row_hashes = np.array(
        collect_sorted_rows(rows.withColumn("h", F.xxhash64("row_id")), "id", "h")
    )[:, 1]
    split_masks = [
        features[:, j] > edge
        for j, edges in enumerate(model.thresholds)
        for edge in edges
    ]
    expected = np.zeros(len(labels))
    importances = np.zeros(5)
    for nodes, multiplier in zip(
        model.trees, binning.tree_multipliers(1, 2), strict=True
    ):
        sample_counts = class_forest._bootstrap_counts(
            row_hashes.view(np.uint64), multiplier
        ).astype(int)
        assert (
            0.85 < sample_counts.mean() < 1.15
            and 0.3 < (sample_counts == 0).mean() < 0.44
        )
        node_masks = {0: np.ones(len(labels), bool)}
        gains = np.zeros(5)
        for node_id, node in enumerate(nodes):
            weights = sample_counts * node_masks[node_id]
            candidate_impurities = [
                weighted_gini_impurity(weights * mask, labels)
                + weighted_gini_impurity(weights * ~mask, labels)
                for mask in split_masks
                if node["depth"] < 8 and 3 <= weights @ mask <= weights.sum() - 3
            ]
            min_impurity = min(
                [weighted_gini_impurity(weights, labels), *candidate_impurities]
            )
            if node["cut"] == LEAF_CUT:
                assert weighted_gini_impurity(weights, labels) == pytest.approx(
                    min_impurity
                )
                expected += node_masks[node_id] * (weights @ labels) / weights.sum() / 2
                continue
            right = (
                features[:, node["feature"]]
                > model.thresholds[node["feature"]][node["cut"]]
            )
            split_impurity = weighted_gini_impurity(
                weights * right, labels
            ) + weighted_gini_impurity(weights * ~right, labels)
            assert split_impurity == pytest.approx(min_impurity)
            gains[node["feature"]] += (
                weighted_gini_impurity(weights, labels) - split_impurity
            )
            node_masks[node["left"]] = node_masks[node_id] & ~right
            node_masks[node["left"] + 1] = node_masks[node_id] & right
        importances += gains / gains.sum() / 2
    scored = collect_sorted_rows(learners.with_scores(rows, [model]), "id", "scores")
    np.testing.assert_allclose([score for _, [score] in scored], expected, atol=1e-6)
    np.testing.assert_allclose(model.featureImportances.toArray(), importances)


def test_forest_is_invariant_to_partitioning_and_histogram_size_limit(
    rows, monkeypatch, passes
):
    params = {"trees": 3, "depth": 4, "min_leaf": 1, "n_drawn": 3, "seed": 5}
    baseline_model = fit_forest_classifier(rows, **params)
    assert len(passes) == 4
    monkeypatch.setattr(class_forest, "MAX_SUMS_PER_TASK", 5 * 3 * 2 * binning.MAX_BINS)
    low_memory_model = fit_forest_classifier(rows.repartition(3), **params)
    assert [tree.tobytes() for tree in low_memory_model.trees] == [
        tree.tobytes() for tree in baseline_model.trees
    ]
    for _, levels in passes[4:]:
        feature_subsets = np.hstack([level.features for level in levels.values()]).T
        assert len(feature_subsets) <= 5 and all(
            len(set(subset)) == 3 for subset in feature_subsets
        )


def test_large_table_uses_one_pass_per_level_with_auc_comparable_to_mllib(
    spark, passes
):
    df = spark.range(12_000, numPartitions=2).withColumn(
        "x", F.array(*map(F.randn, range(6)))
    )
    label = (F.expr("x[0] + x[2] * x[4]") + F.randn(99) / 2 > 0).cast("int")
    columns = {
        "features": array_to_vector("x"),
        "label": label,
        "fold": F.col("id") % 2,
    }
    forest = learners.forest_classifier(trees=30, depth=8)
    first_fold = validation.make_fold_splits(df.withColumns(columns), 1)
    forest_scores, mllib_scores = validation.cross_validate(
        first_fold, [forest, forest.in_mllib()], ["auc"]
    )
    assert len(passes) == 8
    assert forest_scores["auc"].mean > mllib_scores["auc"].mean - 0.01 > 0.85


def test_predicts_prior_for_single_class_or_constant_features(rows, planted):
    constant_df = rows.withColumn("features", array_to_vector(F.lit([1.0])))
    for df, prior in (rows.filter("label = 1"), 1), (constant_df, planted[1].mean()):
        scored = fit_forest_classifier(df, 20, 3, 1, 1, seed=0).transform(df).first()
        assert list(scored.probability) == pytest.approx([1 - prior, prior], abs=0.02)
        assert scored.prediction == round(prior)


def test_save_and_load_preserves_scores_and_importances(rows, tmp_path):
    model = fit_forest_classifier(rows, trees=3, depth=3, min_leaf=1, n_drawn=2, seed=0)
    model.save(str(tmp_path / "model"))
    loaded = ForestClassifierModel.load(str(tmp_path / "model"))
    assert loaded.importances == model.importances
    assert (
        learners.with_scores(rows, [model, loaded])
        .filter("scores[0] != scores[1]")
        .isEmpty()
    )
