import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ebbline.learning import validation
from ebbline.learning.trees import binning, boosting
from ebbline.learning.trees.boosting import Booster
from ebbline.learning.trees.bundles import unpack_block_codes
from ebbline.learning.trees.nodes import Histograms


def test_small_partitions_are_coalesced_up_to_max_block_size(rows, monkeypatch):
    monkeypatch.setattr(binning, "COLUMN_ROWS", range(2, 301))
    _, blocks = binning.bin_tables([rows.repartition(6)], by_column=True)
    assert blocks.partitions == 2
    assert sum(len(block["labels"]) for block in blocks.stored.collect()) == 600


def test_boosters_are_distributed_across_idle_cores(rows, monkeypatch, passes):
    boosters = [Booster(rounds=2, depth=depth) for depth in (2, 4, 3)]
    nodes_per_run = []
    for cores in 1, 2:
        monkeypatch.setattr(
            type(rows.sparkSession.sparkContext), "defaultParallelism", cores
        )
        [models] = validation.fit_on_splits(
            [validation.make_refit_split(rows)], boosters
        )
        nodes_per_run.append([model.nodes.tobytes() for model in models])
    assert nodes_per_run[0] == nodes_per_run[1]
    assert [[level.table for level in passes[i]] for i in (0, 5)] == [
        [0, 0, 0],
        [0, 1, 1],
    ]


def test_bundling_features_from_same_category_produces_identical_trees(
    rows, monkeypatch
):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 4)
    category = "(id % 7 + label)"
    topic_weights = [F.expr(f"sin({category} * {topic})") for topic in range(1, 13)]
    indicators = [F.expr(f"double({category} = {value})") for value in range(8)]
    features = F.array(
        F.expr("sin(id) + label"), *topic_weights, *indicators, F.cos("id")
    )
    split = validation.make_refit_split(
        rows.withColumn("features", array_to_vector(features))
    )
    boosters = [
        Booster(rounds=7, depth=3),
        Booster(rounds=6, depth=4, row_share=0.6, column_share=0.6, min_leaf=9),
        Booster(rounds=6, depth=3, column_share=0.1),
        Booster("squared", rounds=2, depth=9, row_share=0.9, min_leaf=2),
    ]
    [unbundled_block] = binning.bin_tables([split.train])[1].stored.collect()
    [unbundled_models] = validation.fit_on_splits([split], boosters)
    monkeypatch.setattr(binning, "COLUMN_ROWS", range(2, 40_001))
    [bundled_block] = binning.bin_tables([split.train], by_column=True)[
        1
    ].stored.collect()
    assert bundled_block["plain"] == [0, 21]
    np.testing.assert_array_equal(
        unpack_block_codes(bundled_block), unbundled_block["codes"]
    )
    [bundled_models] = validation.fit_on_splits([split], boosters)
    assert [m.nodes.tobytes() for m in bundled_models] == [
        m.nodes.tobytes() for m in unbundled_models
    ]


def test_row_counts_are_packed_into_hessian_sums_only_when_exact(planted, monkeypatch):
    features, labels = planted
    bin_edges = [binning._compute_bin_edges(column).tolist() for column in features.T]
    codes = np.array([*map(np.searchsorted, bin_edges, features.T)], np.uint8).T
    call_sizes = []
    original_add_columns = Histograms.add_columns

    def spy_add_columns(histograms, by_code, *args):
        call_sizes.append(len(by_code))
        original_add_columns(histograms, by_code, *args)

    monkeypatch.setattr(Histograms, "add_columns", spy_add_columns)
    for unit, expected_size in (2.0**-24, 1), (2.0**-44, 2):
        profile = binning.TableProfile(len(labels), 0.375, unit, bin_edges)
        cells = Histograms(profile.cuts).cells(codes)
        row_block = {
            "table": 0,
            "labels": labels,
            "codes": codes.copy(),
            "cells": cells,
        }
        columnar_block = {
            "table": 0,
            "labels": labels,
            **binning.bundle_features(codes, profile.cuts),
        }
        state = boosting._BoosterState(
            0, 0, Booster(rounds=4, depth=3, min_leaf=30), profile
        )
        call_sizes.clear()
        while state.passes_left:
            levels = [state.level()]
            (_, expected), (_, actual) = boosting._sum_gradients(
                levels, [row_block, columnar_block]
            )
            np.testing.assert_array_equal(actual, expected)
            state.advance(*boosting._choose_splits(levels, 0, actual))
        assert set(call_sizes) == {expected_size}
