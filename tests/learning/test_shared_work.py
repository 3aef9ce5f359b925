import numpy as np
import pytest

from ebbline.learning import encoding, validation
from ebbline.learning.learners import forest_classifier
from ebbline.learning.trees import binning, class_forest
from ebbline.learning.trees.boosting import Booster
from ebbline.operators.blocks import Blocks


def test_boosters_and_forests_bin_large_table_once_per_split(rows, monkeypatch):
    monkeypatch.setattr("ebbline.learning.learners.MANY_FOREST_ROWS", 100)
    monkeypatch.setattr(binning, "COLUMN_ROWS", range(2, 201))
    monkeypatch.setattr("ebbline.learning.trees.boosting.PASSES_PER_CHECKPOINT", 2)
    splits = validation.make_fold_splits(rows.repartition(5, "row_id"), 2)
    booster = Booster(rounds=3, depth=2, row_share=0.7)
    forest = forest_classifier(2, 2)
    converted_dfs = []
    created_blocks = []
    original_blocks_of = Blocks.of

    def spy_blocks_of(dfs, *functions):
        converted_dfs.extend(dfs)
        created_blocks.append(original_blocks_of(dfs, *functions))
        return created_blocks[-1]

    monkeypatch.setattr(Blocks, "of", spy_blocks_of)
    _, (booster_model, forest_model) = validation.fit_on_splits(
        splits, [booster, forest]
    )
    assert len(converted_dfs) == len(splits)
    assert not any(blocks.stored.is_cached for blocks in created_blocks)
    assert booster_model.nodes.tobytes() == booster.fit(splits[1].train).nodes.tobytes()
    standalone_model = forest.fit(splits[1].train)
    assert [tree.tobytes() for tree in forest_model.trees] == [
        tree.tobytes() for tree in standalone_model.trees
    ]


@pytest.mark.parametrize("long_leaf_rows", [0, 10**9])
def test_class_counts_match_reference_for_large_and_small_leaves(
    monkeypatch, long_leaf_rows
):
    monkeypatch.setattr(class_forest, "LONG_LEAF_ROWS", long_leaf_rows)
    rng, n_rows = np.random.default_rng(3), 20_001
    codes = rng.integers(32, size=(n_rows, 6), dtype=np.uint8)
    labels = np.arange(n_rows) % 2
    ids = rng.integers(2**63, size=n_rows, dtype=np.uint64)
    row_indices = np.arange(n_rows)
    config = class_forest._TrainingConfig(32, 1, np.dtype(np.uint32))
    tree = class_forest._TreeState(binning.tree_multipliers(0, 1)[0], 6, 3)
    while len(tree.waiting):
        state = config, {0: (level := tree.level(7))}
        block = {"codes": codes, "labels": labels, "ids": ids}
        [(_, counts)] = class_forest._count_classes(state, [block])
        leaves = class_forest.traverse_nodes(
            level.nodes, codes, np.zeros_like(row_indices), row_indices, 8
        )
        bootstrap_counts = class_forest._bootstrap_counts(ids, level.multiplier)
        for (draw, slot), feature in np.ndenumerate(level.features):
            weights = bootstrap_counts * (leaves == level.open_nodes[slot])
            expected = np.bincount(labels * 32 + codes[:, feature], weights, 64)
            np.testing.assert_array_equal(counts[draw, slot].ravel(), expected)
        tree.advance(
            level.open_nodes, *class_forest._choose_splits(state, 0, counts), 8
        )


def test_numeric_imputer_and_scaler_are_fitted_in_one_python_pass(spark, monkeypatch):
    df = spark.range(7).selectExpr(
        "nullif(id * id, 4) AS `a.b`", "IF(id = 0, double('NaN'), id % 3) AS c"
    )
    calls = []
    original_summaries = encoding._batch_summaries
    monkeypatch.delattr(encoding, "wide_to_long")
    monkeypatch.setattr(
        encoding,
        "_batch_summaries",
        lambda *args: calls.append(args) or original_summaries(*args),
    )
    route = encoding.numeric_route(df.columns)
    imputer, scaler = encoding.ColumnPipeline([route]).fit(df).steps
    imputed_values = np.array([[0, 1, 12.5, 9, 16, 25, 36], [1, 1, 2, 0, 1, 2, 0]])
    assert len(calls) == 1
    assert imputer.fills == {"a.b": 12.5, "c": 1}
    assert list(scaler.means.values()) == pytest.approx(imputed_values.mean(axis=1))
    assert list(scaler.scales.values()) == pytest.approx(imputed_values.std(axis=1))
