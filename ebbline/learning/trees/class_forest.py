"""Binary random forest classification for large tables, training all trees in shared passes.

In each pass, a task routes its rows through the trees and counts them by open leaf, sampled
feature, bin and class. The counts are reduced across tasks, and only the selected splits are
collected. Bootstrap counts are derived from row hashes, so no per-row, per-tree state is stored.
"""

import itertools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.learning.steps import FittedStep
from ebbline.learning.trees.binning import (
    SharedBins,
    Thresholds,
    bin_tables,
    iter_block_slices,
    to_bin_codes,
    tree_multipliers,
)
from ebbline.learning.trees.bundles import unpack_block_codes
from ebbline.learning.trees.nodes import (
    CACHE_CHUNK_SIZE,
    MAX_SUMS_PER_TASK,
    NodeBuffer,
    Splits,
    traverse_nodes,
    gather,
)
from ebbline.learning.trees.routing import TreeRouter
from ebbline.operators.blocks import Block

# Poisson(1) bootstrap counts, looked up by the top bits of a row's random draw.
_DRAW_BITS = 16
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)])),
    (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS),
).astype(np.uint8)
# Sampled rows per batch, sized so that their bin codes stay in the CPU cache between features.
_ROW_BATCH_SIZE = 1 << 13
# Count one leaf at a time when leaves average at least this many sampled rows.
LONG_LEAF_ROWS = 4_500


@dataclass(eq=False)
class ForestClassifierModel(FittedStep):
    """Adds `rawPrediction`, `probability` and `prediction`, like an MLlib random forest.

    A node's value is its fraction of positive labels. `importances` holds each feature's
    normalized Gini gain, averaged over the trees.
    """

    thresholds: Thresholds
    trees: list[np.ndarray]
    importances: list[float]

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.importances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        thresholds, trees = self.thresholds, self.trees

        def sum_tree_probabilities(codes: np.ndarray) -> np.ndarray:
            rows = np.arange(len(codes))
            total = np.zeros(len(codes))
            for nodes in trees:
                leaves = traverse_nodes(
                    nodes, codes, np.zeros_like(rows), rows, nodes["depth"][-1]
                )
                total += nodes["value"][leaves]
            return total

        def compute_votes(vectors: pa.Array) -> pa.Array:
            blocks = (
                to_bin_codes(chunk, thresholds)
                for chunk in iter_block_slices(vectors, len(thresholds))
            )
            return pa.array(
                np.concatenate([sum_tree_probabilities(codes) for codes in blocks])
            )

        votes_df = dataset.withColumn(
            "_votes", F.arrow_udf(compute_votes, "double")(F.unwrap_udt("features"))
        )
        negative_votes = len(trees) - F.col("_votes")
        positive_votes = F.col("_votes")
        output_cols = {
            "rawPrediction": array_to_vector(F.array(negative_votes, positive_votes)),
            "probability": array_to_vector(
                F.array(negative_votes / len(trees), positive_votes / len(trees))
            ),
            "prediction": (positive_votes > negative_votes).cast("double"),
        }
        return votes_df.withColumns(output_cols).drop("_votes")


def fit_forest_classifier(
    dataset: DataFrame,
    trees: int,
    depth: int,
    min_leaf: int,
    n_drawn: int,
    seed: int,
    shared: SharedBins | None = None,
) -> ForestClassifierModel:
    """Fit a forest on a 0/1 `label` using Gini impurity and `n_drawn` sampled features per split.

    The model depends on the rows and `seed`, but not on row order or partitioning.
    Rows are binned first, unless `shared` provides their bins.
    """
    if shared:
        profile, blocks = shared
    else:
        [profile], blocks = bin_tables([dataset], by_column=True)
    width = len(profile.thresholds)
    n_bins = int(profile.cuts.max()) + 1
    count_type = np.min_scalar_type(profile.n_rows * int(_POISSON_LOOKUP[-1]))
    config = _TrainingConfig(max(n_bins, 2), min_leaf, count_type)
    tree_states = [
        _TreeState(multiplier, width, n_drawn)
        for multiplier in tree_multipliers(seed, trees)
    ]
    while levels := _schedule_next_levels(
        tree_states, max(MAX_SUMS_PER_TASK // (2 * n_bins * n_drawn), 1)
    ):
        for number, result in blocks.aggregate(
            (config, levels), _count_classes, _choose_splits
        ).items():
            tree_states[number].advance(levels[number].open_nodes, *result, depth)
    if not shared:
        blocks.release()

    importances = sum(tree.gains / (tree.gains.sum() or 1) for tree in tree_states)
    nodes = [tree.nodes.array.copy() for tree in tree_states]
    return ForestClassifierModel(
        profile.thresholds, nodes, (importances / (importances.sum() or 1)).tolist()
    )


class _TrainingConfig(NamedTuple):
    bins: int
    min_leaf: int
    count_type: np.dtype


class _LevelState(NamedTuple):
    """Tree state sent to tasks for one pass. `features` is indexed by candidate and open node."""

    multiplier: np.uint64
    nodes: np.ndarray
    open_nodes: np.ndarray
    features: np.ndarray


class _TreeState:
    """Training state for one tree. `waiting` is a FIFO queue of leaves to split."""

    def __init__(self, multiplier: np.uint64, width: int, n_drawn: int):
        self.nodes = NodeBuffer()
        self.gains = np.zeros(width)
        self.waiting = self.nodes.add_leaves([0], 0, 0)
        self._multiplier = multiplier
        self._n_drawn = n_drawn
        self._random = np.random.default_rng(int(multiplier))

    def level(self, max_leaves: int) -> _LevelState:
        """Dequeue up to `max_leaves` leaves and sample features for each with Floyd's algorithm."""
        open_nodes, self.waiting = np.split(self.waiting, [max_leaves])
        width = len(self.gains)
        upper_bounds = np.arange(width - self._n_drawn, width)
        draws = self._random.random((len(open_nodes), self._n_drawn)) * (
            upper_bounds + 1
        )
        features = np.ascontiguousarray(draws.T, np.min_scalar_type(width))
        for candidate, feature_ids in enumerate(features):
            feature_ids[(features[:candidate] == feature_ids).any(axis=0)] = (
                upper_bounds[candidate]
            )
        return _LevelState(self._multiplier, self.nodes.array, open_nodes, features)

    def advance(
        self,
        open_nodes: np.ndarray,
        positive_rates: np.ndarray,
        best_splits: np.ndarray,
        depth: int,
    ) -> None:
        """Set the values of `open_nodes` to their positive rates and apply their best splits."""
        self.nodes.array["value"][open_nodes] = positive_rates
        splits = Splits.of(open_nodes, best_splits)
        children = self.nodes.split(splits)
        np.add.at(self.gains, splits.feature, splits.gain)
        below_max_depth = self.nodes.array["depth"][children] < depth
        self.waiting = np.append(
            self.waiting, children[splits.divisible & below_max_depth]
        )


def _schedule_next_levels(
    trees: list[_TreeState], leaf_budget: int
) -> dict[int, _LevelState]:
    """Schedule the next level of as many trees as fit within `leaf_budget` open leaves per task."""
    levels = {}
    for number, tree in enumerate(trees):
        if leaf_budget and len(tree.waiting):
            levels[number] = tree.level(leaf_budget)
            leaf_budget -= len(levels[number].open_nodes)
    return levels


def _bootstrap_counts(ids: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    draws = ids * multiplier
    draws >>= np.uint64(64 - _DRAW_BITS)
    return gather(_POISSON_LOOKUP, draws.view(np.int64))


def _count_classes(
    state: tuple[_TrainingConfig, Mapping[int, _LevelState]], blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's sampled row counts by candidate feature, open leaf, class and bin."""
    config, levels = state
    for block in blocks:
        counter = _ClassCounter(block)
        for number, level in levels.items():
            yield number, counter.counts(config, level)


class _ClassCounter:
    """Builds class histograms from one block for any number of trees."""

    def __init__(self, block: Block):
        self._codes = np.asfortranarray(unpack_block_codes(block))
        self._ids = block["ids"]
        self._labels, self._router = block["labels"].astype(np.uint8), TreeRouter(
            self._codes
        )
        self._classed = None

    def counts(self, config: _TrainingConfig, level: _LevelState) -> np.ndarray:
        bootstrap_counts = _bootstrap_counts(self._ids, level.multiplier)
        n_open = len(level.open_nodes)
        rows = np.flatnonzero(bootstrap_counts > 0)
        leaves, leaf_positions = self._router.places(level.nodes, 0, rows)
        slot_by_node = np.full(len(level.nodes), -1)
        slot_by_node[level.open_nodes] = np.arange(n_open)
        counts = np.zeros((*level.features.shape, 2, config.bins), config.count_type)
        add_counts = (
            self._add_by_leaf
            if len(rows) >= LONG_LEAF_ROWS * len(leaves)
            else self._add_by_row
        )
        add_counts(
            counts,
            level.features.astype(np.intp),
            slot_by_node[leaves],
            leaf_positions,
            rows,
            bootstrap_counts,
        )
        return counts

    def _add_by_leaf(
        self,
        counts: np.ndarray,
        features: np.ndarray,
        slot_by_leaf: np.ndarray,
        leaf_positions: np.ndarray,
        rows: np.ndarray,
        bootstrap_counts: np.ndarray,
    ) -> None:
        """Count large leaves two features at a time, using their joint histogram's marginals."""
        order = leaf_positions.argsort(kind="stable")
        n_bins = counts.shape[3]
        starts = gather(leaf_positions, order).searchsorted(
            np.arange(1, len(slot_by_leaf), dtype=leaf_positions.dtype)
        )
        for slot, leaf_rows in zip(
            slot_by_leaf.tolist(), np.split(gather(rows, order), starts)
        ):
            if slot < 0 or not len(leaf_rows):
                continue
            weights = gather(bootstrap_counts, leaf_rows).astype(float)
            class_offsets = gather(self._labels, leaf_rows) * np.uint16(n_bins)
            for pair in itertools.batched(range(len(features)), 2):
                codes = [
                    gather(self._codes[:, features[candidate, slot]], leaf_rows)
                    for candidate in pair
                ]
                keys = (class_offsets + codes[0]) * n_bins + codes[-1]
                joint_counts = np.bincount(keys, weights, 2 * n_bins**2).reshape(
                    2, n_bins, n_bins
                )
                counts[pair[0], slot], counts[pair[-1], slot] = joint_counts.sum(
                    2
                ), joint_counts.sum(1)

    def _add_by_row(
        self,
        counts: np.ndarray,
        features: np.ndarray,
        slot_by_leaf: np.ndarray,
        leaf_positions: np.ndarray,
        rows: np.ndarray,
        bootstrap_counts: np.ndarray,
    ) -> None:
        """Count many small leaves. Features are looked up per row, so codes are stored row-major."""
        if self._classed is None:
            class_offsets = self._labels[:, None] * counts.shape[3]
            self._classed = np.ascontiguousarray(self._codes + class_offsets)
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            batch_rows = rows[batch]
            slots = gather(slot_by_leaf, leaf_positions[batch])
            if slots.min() < 0:
                open_row_indices = np.flatnonzero(slots >= 0)
                batch_rows = gather(batch_rows, open_row_indices)
                slots = gather(slots, open_row_indices)
            weights = gather(bootstrap_counts, batch_rows).astype(counts.dtype)
            row_offsets = batch_rows * self._codes.shape[1]
            slot_offsets = slots * counts[0, 0].size
            for candidate_counts, feature_ids in zip(counts, features):
                keys = gather(feature_ids, slots)
                keys += row_offsets
                keys[:] = gather(self._classed, keys)
                keys += slot_offsets
                np.add.at(candidate_counts.ravel(), keys, weights)


def _choose_splits(
    state: tuple[_TrainingConfig, Mapping[int, _LevelState]],
    number: int,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each open leaf's positive rate and its best split as a row for `Splits.of`."""
    config, levels = state
    n_chunks = min(math.ceil(counts.size / CACHE_CHUNK_SIZE), counts.shape[1])
    chunked_inputs = (
        np.array_split(array, n_chunks, axis=1)
        for array in (counts, levels[number].features)
    )
    positive_rates, splits = zip(
        *(_find_best_splits(*chunk, config.min_leaf) for chunk in zip(*chunked_inputs))
    )
    return np.concatenate(positive_rates), np.concatenate(splits)


def _find_best_splits(
    counts: np.ndarray, features: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    # Left-child counts by leaf, candidate feature and cut. The last cut includes all rows.
    left_neg, left_pos = np.ascontiguousarray(
        counts.transpose(2, 1, 0, 3), float
    ).cumsum(axis=3)
    left_pos, left_count = left_pos.reshape(len(left_pos), -1), (
        left_neg + left_pos
    ).reshape(len(left_pos), -1)
    total_pos = left_pos[:, -1:]
    total_count = left_count[:, -1:]
    # Gini impurity decrease times row count, in a form that is exactly 0 for equal positive rates.
    gain = 2 * np.square(left_pos * total_count - total_pos * left_count)
    gain /= np.maximum(left_count * (total_count - left_count) * total_count, 1)
    gain *= (left_count >= min_leaf) & (left_count <= total_count - min_leaf)

    best = np.arange(len(gain)), gain.argmax(axis=1)
    candidate, cut = np.divmod(best[1], counts.shape[3])
    sizes = np.column_stack([left_count[best], total_count[:, 0] - left_count[best]])
    values = np.column_stack(
        [left_pos[best], total_pos[:, 0] - left_pos[best]]
    ) / np.maximum(sizes, 1)
    is_splittable = (sizes >= 2 * min_leaf) & (values > 0) & (values < 1)
    splits = np.column_stack(
        [features[candidate, best[0]], cut, gain[best], values, sizes, is_splittable]
    )
    return (total_pos / np.maximum(total_count, 1))[:, 0], splits
