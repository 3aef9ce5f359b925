import numpy as np
import pytest

from ebbline.learning.trees import binning, routing
from ebbline.learning.trees.nodes import NodeBuffer, Splits, find_leaves


def make_random_trees(rng, max_depths):
    nodes = NodeBuffer()
    roots = frontier = nodes.add_leaves(range(len(max_depths)), 0, 0)
    for depth in range(max(max_depths)):
        split_data = np.zeros((len(frontier), 9))
        split_data[:, :2] = rng.integers([0, 8], [12, 24], size=(len(frontier), 2))
        can_split = np.array(max_depths)[nodes.array["tree"][frontier]] > depth
        split_data[:, 2] = can_split & ((rng.random(len(frontier)) < 0.9) | (depth < 2))
        frontier = nodes.split(Splits.of(frontier, split_data))
    return nodes.array, roots


@pytest.mark.parametrize("n_rows", [1, 3_001, 110_003])
def test_router_finds_correct_leaves_with_bounded_split_cache(monkeypatch, n_rows):
    monkeypatch.setattr(routing, "MAX_CUT_BYTES", 100_000)
    rng = np.random.default_rng(0)
    nodes, roots = make_random_trees(rng, [0, 1, 6, 9, 11])
    codes = np.asfortranarray(rng.integers(32, size=(n_rows, 12), dtype=np.uint8))
    router = routing.TreeRouter(codes)
    subset = np.arange(0, n_rows, 2)
    for root, expected in zip(roots, find_leaves(nodes, roots, codes), strict=True):
        np.testing.assert_array_equal(np.take(*router.places(nodes, root)), expected)
        np.testing.assert_array_equal(
            np.take(*router.places(nodes, root, subset)), expected[subset]
        )
    assert sum(map(len, router._passed.values())) <= 100_000


def test_integer_row_sampling_matches_float_sampling():
    ids = np.random.default_rng(0).integers(2**64, size=1_000, dtype=np.uint64)
    multipliers = binning.tree_multipliers(1, 1)
    [draws] = binning.row_uniform_draws(ids, multipliers)
    for fraction in 0, 0.6, 1 - 1e-12, draws[0], np.nextafter(draws[0], 1):
        np.testing.assert_array_equal(
            binning.is_sampled(ids, multipliers[0], fraction), draws < fraction
        )
