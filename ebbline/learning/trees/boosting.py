"""Gradient boosting with one aggregation per tree level for all hyperparameter sets and folds.

In each pass, a task routes its rows through the in-progress trees of every fit and sums their
gradients by node and bin. The sums are reduced across tasks, and only the selected splits are
collected. Row margins are checkpointed periodically, and trees added since the last checkpoint are
reapplied in each pass, so tasks are stateless.

Successive trees also *overlap*: each pass starts a new tree while earlier trees advance to their
next levels. The new tree uses their partial predictions. Its final splits and all its leaf values
are set once they are complete, so every tree is still a Newton step from all preceding trees. A fit
then takes `rounds` + `depth` - 1 passes instead of `rounds` * `depth`.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.draws import DEFAULT_SEED
from ebbline.learning.steps import FittedStep, Step
from ebbline.learning.trees.binning import (
    TableProfile,
    SharedBins,
    Thresholds,
    iter_block_slices,
    is_sampled,
    count_columnar_partitions,
    quantize,
    row_uniform_draws,
    persist_binned_blocks,
    profile_tables,
    to_bin_codes,
    tree_multipliers,
)
from ebbline.learning.trees.bundles import unpack_block_codes
from ebbline.learning.trees.nodes import (
    CACHE_CHUNK_SIZE,
    DEEPEST,
    MAX_SUMS_PER_TASK,
    MAX_TREES,
    NodeBuffer,
    Histograms,
    LeafConstraints,
    Splits,
    sum_by_key,
    gather,
    find_leaves,
    picked,
)
from ebbline.learning.trees.routing import TreeRouter
from ebbline.learning.vectors import sigmoid
from ebbline.operators.blocks import Block, Blocks

# Checkpointing margins costs about three empty passes. It runs four times as often when a task
# routes more than MIN_ROWS_FOR_ROUTER rows, because reapplying the newer trees costs more.
PASSES_PER_CHECKPOINT = 32
MIN_ROWS_FOR_ROUTER = 20_000
# Number of trees evaluated at once when scoring a block.
TREE_BATCH_SIZE = 64
# If a tree's open leaves hold less than this fraction of a block's rows, filter to them first.
_OPEN_ROW_FRACTION_THRESHOLD = 0.7
# Approximate cost of summing one (combination, leaf) key, relative to adding one row's bin code.
_KEY_COST = 6
# Maximum bit width of integers that a double represents exactly.
_FLOAT64_PRECISION_BITS = 53

Loss = Literal["logistic", "squared"]


@dataclass(eq=False)
class BoostedModel(FittedStep):
    """Adds `probability` for logistic loss, otherwise `prediction`. `gains` are per feature."""

    loss: Loss
    base: float
    thresholds: Thresholds
    nodes: np.ndarray
    gains: list[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base = self.base
        thresholds = self.thresholds
        nodes = self.nodes
        is_logistic = self.loss == "logistic"

        def predict(vectors: pa.Array) -> pa.Array:
            roots = np.flatnonzero(nodes["depth"] == 0)
            root_batches = np.array_split(
                roots, math.ceil(len(roots) / TREE_BATCH_SIZE)
            )
            blocks = (
                to_bin_codes(chunk, thresholds)
                for chunk in iter_block_slices(vectors, len(thresholds))
            )
            sums = [
                sum(_sum_leaf_values(nodes, batch, codes) for batch in root_batches)
                for codes in blocks
            ]
            margins = base + np.concatenate(sums)
            return pa.array(sigmoid(margins) if is_logistic else margins)

        score_col = F.arrow_udf(predict, "double")(F.unwrap_udt("features"))
        return dataset.withColumn(
            "probability" if is_logistic else "prediction", score_col
        )


@dataclass(eq=False)
class Booster(Step):
    """Fits `rounds` trees with learning rate `rate`, subsampling rows and columns per tree.

    A leaf requires at least `min_leaf` rows and a Hessian sum of `min_weight`, and `l2` regularizes
    its value. Without `overlap`, trees are grown sequentially. The model depends on the rows and
    `seed`, but not on row order, partitioning or other fits that share a pass.
    """

    loss: Loss = "logistic"
    rounds: int = 100
    rate: float = 0.1
    depth: int = 3
    row_share: float = 1.0
    column_share: float = 1.0
    min_leaf: int = 1
    min_weight: float = 1.0
    l2: float = 1.0
    overlap: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        super().__post_init__()
        if not (1 <= self.rounds <= MAX_TREES and 1 <= self.depth <= DEEPEST):
            raise ValueError(
                f"A booster has 1 to {MAX_TREES} rounds of depth 1 to {DEEPEST}."
            )

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        [(_, models)] = boost_together([dataset], {(0, 0): self})
        return models[0]


def boost_together(
    tables: Sequence[DataFrame],
    boosters: Mapping[tuple[int, int], Booster],
    shared: Mapping[int, SharedBins] | None = None,
) -> Iterator[tuple[int, dict[int, BoostedModel]]]:
    """Fit boosters keyed by (table index, booster ID) in shared passes.

    Yields a table index and its newly completed models as soon as they finish. If there are fewer
    columnar partitions than cores, a table's boosters are distributed across replicas of it, which
    adds no histograms, unlike using smaller partitions. Tables are binned first, unless `shared`
    provides the bins for every table that has a booster.
    """
    used_tables = sorted({table for table, _ in boosters})
    if shared:
        profiles = {table: shared[table].profile for table in used_tables}
    else:
        profiles = dict(
            zip(used_tables, profile_tables([tables[table] for table in used_tables]))
        )
    n_partitions = sum(
        count_columnar_partitions(tables[table], profiles[table])
        for table in used_tables
    )
    n_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    source_tables, groups = zip(
        *_group_boosters(boosters, max(n_cores // n_partitions, 1))
    )
    if shared:
        blocks = Blocks.together([shared[table].blocks for table in source_tables])
    else:
        replicas = [tables[table] for table in source_tables]
        blocks = persist_binned_blocks(
            replicas, [profiles[table] for table in source_tables], by_column=True
        )
    fits = [
        _BoosterState(
            replica_id, booster_id, boosters[table, booster_id], profiles[table]
        )
        for replica_id, (table, group) in enumerate(zip(source_tables, groups))
        for booster_id in group
    ]
    rows_per_task = (
        sum(profiles[table].n_rows for table, _ in boosters)
        / len(groups)
        / blocks.partitions
    )
    checkpoint_interval = math.ceil(
        PASSES_PER_CHECKPOINT / (4 if rows_per_task > MIN_ROWS_FOR_ROUTER else 1)
    )
    for pass_number in itertools.count(1):
        scheduled_fits = _select_fits_for_pass(fits)
        levels = [fit.level() for fit in scheduled_fits]
        results = blocks.aggregate(levels, _sum_gradients, _choose_splits)
        completed_models = defaultdict(dict)
        for key, fit in enumerate(scheduled_fits):
            fit.advance(*results[key])
            if not fit.passes_left:
                completed_models[source_tables[fit.table]][fit.number] = fit.model()
                fits.remove(fit)
        yield from completed_models.items()
        if not fits:
            return blocks.release()
        if pass_number % checkpoint_interval == 0:
            blocks = blocks.rewritten([fit.level() for fit in fits], _update_margins)
            margin_row_counters = defaultdict(itertools.count)
            for fit in fits:
                fit.margins_stored(next(margin_row_counters[fit.table]))


class _LevelState(NamedTuple):
    """Fit state sent to tasks for one pass. Node indices start at the first uncheckpointed tree."""

    table: int
    cuts: np.ndarray
    loss: Loss
    base: float
    unit: float
    limits: LeafConstraints
    row_share: float
    margin_row: int | None
    nodes: np.ndarray
    complete_roots: np.ndarray
    growing_roots: np.ndarray
    multipliers: np.ndarray
    open_nodes: np.ndarray
    allowed: np.ndarray | None


class _BoosterState:
    """Driver-side training state for one booster."""

    def __init__(
        self, table: int, number: int, booster: Booster, profile: TableProfile
    ):
        self.table = table
        self.number = number
        self._booster = booster
        self._profile = profile
        self._stride = 1 if booster.overlap else booster.depth
        self.passes_left = (booster.rounds - 1) * self._stride + booster.depth
        self._passes = 0
        self._stored = 0
        self._margin_row = None
        self._cuts = profile.cuts
        self._base = profile.mean
        if booster.loss == "logistic":
            positive_rate = min(max(profile.mean, profile.unit), 1 - profile.unit)
            self._base = float(
                quantize(math.log(positive_rate / (1 - positive_rate)), profile.unit)
            )

        n_features = len(self._cuts)
        feature_mask = np.arange(n_features) < max(
            round(booster.column_share * n_features), 1
        )
        rng = np.random.default_rng([booster.seed, n_features])
        self._columns = rng.permuted(np.tile(feature_mask, (booster.rounds, 1)), axis=1)
        self._multipliers = tree_multipliers(booster.seed, booster.rounds)
        self._nodes = NodeBuffer()
        self._gains = np.zeros(n_features)
        self._roots = self._open = self._nodes.add_leaves([0], 0, 0)

    @property
    def n_sums(self) -> int:
        """Estimated number of doubles a task holds for the next level."""
        n_uncheckpointed = len(self._nodes.array) - self._roots[self._stored]
        return 3 * len(self._open) * int(self._cuts.sum()) + 4 * n_uncheckpointed

    @property
    def _complete(self) -> int:
        return max((self._passes - self._booster.depth) // self._stride + 1, 0)

    def level(self) -> _LevelState:
        booster = self._booster
        node_offset = self._roots[self._stored]
        nodes = self._nodes.array[node_offset:].copy()
        nodes["left"] -= node_offset
        allowed = self._columns[self._nodes.array["tree"][self._open]]
        return _LevelState(
            table=self.table,
            cuts=self._cuts,
            loss=booster.loss,
            base=self._base,
            unit=self._profile.unit,
            limits=LeafConstraints(booster.l2, booster.min_weight, booster.min_leaf),
            row_share=booster.row_share,
            margin_row=self._margin_row,
            nodes=nodes,
            complete_roots=self._roots[self._stored : self._complete] - node_offset,
            growing_roots=self._roots[self._complete :] - node_offset,
            multipliers=self._multipliers[self._complete : len(self._roots)],
            open_nodes=self._open - node_offset,
            allowed=None if booster.column_share >= 1 else allowed,
        )

    def advance(self, newton_steps: np.ndarray, best_splits: np.ndarray) -> None:
        """Apply the leaf values and splits from a pass, and start a new tree if one is due."""
        nodes = self._nodes.array[self._roots[self._stored] :]
        is_growing = nodes["tree"] >= self._complete
        nodes["value"][is_growing] = self._shrunk(newton_steps[is_growing])
        splits = Splits.of(self._open, best_splits)
        children = self._nodes.split(
            splits._replace(values=self._shrunk(splits.values))
        )
        np.add.at(self._gains, splits.feature, splits.gain)
        below_max_depth = self._nodes.array["depth"][children] < self._booster.depth
        self._open = children[splits.divisible & below_max_depth]

        self._passes, self.passes_left = self._passes + 1, self.passes_left - 1
        if self._passes % self._stride == 0 and len(self._roots) < self._booster.rounds:
            root = self._nodes.add_leaves([len(self._roots)], 0, 0)
            self._roots, self._open = np.append(self._roots, root), np.append(
                self._open, root
            )

    def margins_stored(self, margin_row: int) -> None:
        """Record that `margin_row` of the blocks' margins now includes all completed trees."""
        self._stored, self._margin_row = self._complete, margin_row

    def model(self) -> BoostedModel:
        thresholds = self._profile.thresholds
        nodes = self._nodes.array.copy()
        return BoostedModel(
            self._booster.loss, self._base, thresholds, nodes, self._gains.tolist()
        )

    def _shrunk(self, values: np.ndarray) -> np.ndarray:
        return quantize(self._booster.rate * values, self._profile.unit)


def _group_boosters(
    boosters: Mapping[tuple[int, int], Booster], max_groups: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (table index, booster IDs) for up to `max_groups` load-balanced groups per table."""
    costs_by_table = defaultdict(dict)
    for (table, booster_id), booster in sorted(boosters.items()):
        costs_by_table[table][booster_id] = (
            booster.depth**2 * booster.row_share * booster.column_share
        )
    for table, costs in costs_by_table.items():
        groups = [[] for _ in range(min(max_groups, len(costs)))]
        for booster_id in sorted(costs, key=costs.get, reverse=True):
            min(groups, key=lambda group: sum(map(costs.get, group))).append(booster_id)
        yield from ((table, sorted(group)) for group in groups)


def _select_fits_for_pass(fits: Sequence[_BoosterState]) -> list[_BoosterState]:
    """Select fits up to the task memory budget, prioritizing those with the most passes left."""
    scheduled_fits = []
    load_by_table = defaultdict(int)
    for fit in sorted(fits, key=lambda fit: -fit.passes_left):
        if (
            not load_by_table[fit.table]
            or load_by_table[fit.table] + fit.n_sums <= MAX_SUMS_PER_TASK
        ):
            load_by_table[fit.table] += fit.n_sums
            scheduled_fits.append(fit)
    return scheduled_fits


def _sum_leaf_values(
    nodes: np.ndarray, roots: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    if np.isfortran(codes):
        return _add_trees_to_margins(
            np.zeros(len(codes)), nodes, roots, TreeRouter(codes)
        )
    return gather(nodes["value"].astype(float), find_leaves(nodes, roots, codes)).sum(
        axis=0
    )


def _add_trees_to_margins(
    margins: np.ndarray, nodes: np.ndarray, roots: np.ndarray, router: TreeRouter
) -> np.ndarray:
    margins = margins.copy()
    for root in roots.tolist():
        leaves, leaf_positions = router.places(nodes, root)
        _add_leaf_values(margins, nodes["value"][leaves].astype(float), leaf_positions)
    return margins


def _add_leaf_values(
    margins: np.ndarray, values: np.ndarray, leaf_positions: np.ndarray
) -> None:
    for chunk in _cache_sized_slices(len(margins)):
        margins[chunk] += gather(values, leaf_positions[chunk])


def _cache_sized_slices(n_rows: int) -> Iterator[slice]:
    chunk_size = CACHE_CHUNK_SIZE // 4
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _get_stored_margins(level: _LevelState, block: Block) -> np.ndarray:
    if level.margin_row is None:
        return np.full(len(block["labels"]), level.base)
    return block["margins"][level.margin_row]


def _get_split_features(levels: Iterable[_LevelState]) -> list[int]:
    split_features = np.concatenate([level.nodes["feature"] for level in levels])
    return np.flatnonzero(np.bincount(split_features)).tolist()


def _update_margins(levels: Sequence[_LevelState], block: Block) -> Iterator[Block]:
    if table_levels := [level for level in levels if level.table == block["table"]]:
        codes = unpack_block_codes(block, _get_split_features(table_levels))
        margins = [
            _get_stored_margins(level, block)
            + _sum_leaf_values(level.nodes, level.complete_roots, codes)
            for level in table_levels
        ]
        yield block | {"margins": margins}


def _sum_gradients(
    levels: Sequence[_LevelState], blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    for block in blocks:
        table_levels = {
            key: level
            for key, level in enumerate(levels)
            if level.table == block["table"]
        }
        if table_levels:
            histograms = Histograms(next(iter(table_levels.values())).cuts)
            compute_sums = (
                _compute_level_sums
                if "cells" in block
                else _compute_level_sums_by_column
            )
            codes = unpack_block_codes(
                block, split_features := _get_split_features(table_levels.values())
            )
            prepared_block = block | {
                "codes": codes,
                "tested": set(split_features),
                "router": TreeRouter(codes),
            }
            for key, level in table_levels.items():
                yield key, compute_sums(level, prepared_block, histograms)


def _compute_loss_derivatives(
    level: _LevelState, margins: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient and Hessian of the loss for each row."""
    if level.loss == "squared":
        return [quantize(margins - labels, level.unit), np.ones(len(labels))]
    probs = np.tanh(margins * 0.5)
    probs *= 0.5
    probs += 0.5
    return [
        quantize(probs - labels, level.unit),
        quantize(probs * (1 - probs), level.unit),
    ]


def _compute_level_sums(
    level: _LevelState, block: Block, histograms: Histograms
) -> np.ndarray:
    """Return per-leaf gradient and Hessian sums for growing trees, then open-leaf histograms."""
    codes = block["codes"]
    leaf_ids = find_leaves(
        level.nodes, np.append(level.complete_roots, level.growing_roots), codes
    )
    leaf_values = gather(level.nodes["value"].astype(float), leaf_ids)
    n_complete = len(level.complete_roots)
    base_margins = _get_stored_margins(level, block) + leaf_values[:n_complete].sum(
        axis=0
    )
    margins = np.array(
        list(itertools.accumulate(leaf_values[n_complete:-1], initial=base_margins))
    )

    rows = np.tile(np.arange(len(codes)), len(margins))
    leaf_ids, flat_margins = leaf_ids[n_complete:].ravel(), margins.ravel()
    if level.row_share < 1:
        sample_indices = np.flatnonzero(
            row_uniform_draws(block["ids"], level.multipliers) < level.row_share
        )
        rows, leaf_ids, flat_margins = (
            gather(values, sample_indices) for values in (rows, leaf_ids, flat_margins)
        )
    stats, ones = _compute_loss_derivatives(
        level, flat_margins, gather(block["labels"], rows)
    ), np.ones(len(rows))
    totals = [np.bincount(leaf_ids, values, len(level.nodes)) for values in stats]

    slot_by_node = np.full(len(level.nodes), -1)
    slot_by_node[level.open_nodes] = np.arange(len(level.open_nodes))
    slots = gather(slot_by_node, leaf_ids)
    open_row_indices = np.flatnonzero(slots >= 0)
    stats = [
        gather(values, open_row_indices)
        for values in stats + [ones] * (level.limits.min_rows > 1)
    ]
    cells = block["cells"].take(gather(rows, open_row_indices), axis=0)
    sums = histograms.sums(
        cells, gather(slots, open_row_indices), stats, len(level.open_nodes)
    )
    return np.concatenate([*totals, sums.ravel()])


def _compute_level_sums_by_column(
    level: _LevelState, block: Block, histograms: Histograms
) -> np.ndarray:
    """Columnar `_compute_level_sums`: process one tree at a time, using only its sampled columns."""
    router = block["router"]
    nodes = level.nodes
    needs_counts = level.limits.min_rows > 1
    margins = _add_trees_to_margins(
        _get_stored_margins(level, block), nodes, level.complete_roots, router
    )
    shape = 2 + needs_counts, histograms.n_cells + 1, len(level.open_nodes)
    result = np.empty(2 * len(nodes) + math.prod(shape))
    totals = np.zeros(len(nodes), complex)
    sums = result[2 * len(nodes) :].reshape(shape)
    values = nodes["value"].astype(float)
    open_trees = nodes["tree"][level.open_nodes]
    for root, multiplier in zip(level.growing_roots.tolist(), level.multipliers):
        rows, (leaves, leaf_positions) = None, router.places(nodes, root)
        if level.row_share < 1:
            rows = np.flatnonzero(is_sampled(block["ids"], multiplier, level.row_share))
        grad_hess = _pack_derivatives(level, margins, block["labels"], rows)
        _add_leaf_values(margins, values[leaves], leaf_positions)
        leaf_positions = picked(leaf_positions, rows)
        np.add.at(totals, leaves, sum_by_key(leaf_positions, grad_hess, len(leaves)))

        # A tree's open leaves are contiguous. One extra slot collects rows from its other leaves.
        if not len(tree_slots := np.flatnonzero(open_trees == nodes["tree"][root])):
            continue
        slot_by_node = np.full(
            len(nodes), len(tree_slots), np.min_scalar_type(len(tree_slots))
        )
        slot_by_node[level.open_nodes[tree_slots]] = np.arange(len(tree_slots))
        slots = gather(slot_by_node[leaves], leaf_positions)
        n_open_rows = np.count_nonzero(is_open := slots < len(tree_slots))
        if n_open_rows < (_OPEN_ROW_FRACTION_THRESHOLD if rows is None else 1) * len(
            slots
        ):
            open_row_indices = np.flatnonzero(is_open)
            slots = gather(slots, open_row_indices)
            grad_hess = gather(grad_hess, open_row_indices)
            rows = open_row_indices if rows is None else gather(rows, open_row_indices)
        stats = [grad_hess]
        tree_totals = totals[level.open_nodes[tree_slots]]
        counts = None
        count_offset = 0
        # With squared loss, the Hessian sum already equals the row count.
        if needs_counts and level.loss == "logistic":
            counts = np.bincount(slots, minlength=len(tree_slots))[: len(tree_slots)]
            if count_offset := _count_packing_offset(
                tree_totals.imag, counts, level.unit
            ):
                grad_hess += 1j * count_offset
                tree_totals += 1j * count_offset * counts
            else:
                stats.append(np.ones(len(slots)))
        sums_by_code = histograms.sums_by_code(
            stats, len(tree_slots) + int(n_open_rows < len(slots))
        )
        allowed = (
            level.cuts if level.allowed is None else level.allowed[tree_slots[0]]
        ).tolist()
        for args in _iter_histogram_inputs(
            block, rows, allowed, slots, stats, sums_by_code[0].shape[1]
        ):
            histograms.add_columns(sums_by_code, *args)

        cell_sums = histograms.in_cells(sums_by_code[0], tree_totals)
        tree_sums = sums[:, :, tree_slots[0] : tree_slots[-1] + 1]
        tree_sums[0], tree_sums[1:] = cell_sums.real, cell_sums.imag
        if count_offset:
            tree_sums[2] = np.floor(cell_sums.imag / count_offset)
            tree_sums[1] -= tree_sums[2] * count_offset
        elif len(stats) > 1:
            tree_sums[2] = histograms.in_cells(sums_by_code[1], counts)
    result[: 2 * len(nodes)] = np.append(totals.real, totals.imag)
    return result


def _count_packing_offset(
    hessian_sums: np.ndarray, counts: np.ndarray, unit: float
) -> float:
    """Return a per-row offset that packs row counts into the high bits of the Hessian sums.

    The offset is a power of two above every leaf's Hessian sum, or 0 if it would lose precision.
    """
    offset = math.ldexp(1, math.frexp(max(hessian_sums.max(), unit))[1])
    return (
        offset
        if offset * (counts.max() + 1) <= unit * 2**_FLOAT64_PRECISION_BITS
        else 0
    )


def _pack_derivatives(
    level: _LevelState, margins: np.ndarray, labels: np.ndarray, rows: np.ndarray | None
) -> np.ndarray:
    grad_hess = np.empty(len(labels if rows is None else rows), complex)
    for chunk in _cache_sized_slices(len(grad_hess)):
        inputs = (
            array[chunk] if rows is None else gather(array, rows[chunk])
            for array in (margins, labels)
        )
        grad_hess.real[chunk], grad_hess.imag[chunk] = _compute_loss_derivatives(
            level, *inputs
        )
    return grad_hess


def _iter_histogram_inputs(
    block: Block,
    rows: np.ndarray | None,
    allowed: Sequence[bool],
    slots: np.ndarray,
    stats: Sequence[np.ndarray],
    n_slots: int,
) -> Iterator[tuple]:
    """Yield `add_columns` arguments, pre-aggregated by combination if cheaper, else row-level."""
    row_columns = {
        feature: block["codes"][:, feature]
        for feature in block["plain"]
        if allowed[feature]
    }
    for features, codes_by_feature, combination_ids in block["bundles"]:
        sampled_codes = {
            feature: codes
            for feature, codes in zip(features, codes_by_feature)
            if allowed[feature]
        }
        n_keys = codes_by_feature.shape[1] * n_slots
        if _KEY_COST * n_keys > (len(sampled_codes) - 2) * len(slots):
            row_columns |= {
                feature: block["codes"][:, feature]
                for feature in sampled_codes
                if feature in block["tested"]
            }
            if packed_features := sampled_codes.keys() - block["tested"]:
                keys = combination_ids.astype(np.intp)
                row_columns |= {
                    feature: gather(sampled_codes[feature], keys)
                    for feature in packed_features
                }
            continue
        keys = (
            picked(combination_ids, rows).astype(np.min_scalar_type(n_keys)) * n_slots
            + slots
        )
        key_sums = [sum_by_key(keys, values, n_keys) for values in stats]
        nonzero_keys = np.flatnonzero(key_sums[-1] != 0)
        combinations = nonzero_keys // n_slots
        columns = {
            feature: gather(codes, combinations)
            for feature, codes in sampled_codes.items()
        }
        yield columns, nonzero_keys - combinations * n_slots, [
            gather(sums, nonzero_keys) for sums in key_sums
        ]
    yield row_columns, slots, stats, rows


def _choose_splits(
    levels: Sequence[_LevelState], key: int, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step for every leaf and the best split for each open leaf."""
    level = levels[key]
    gradient, hessian, histogram_sums = np.split(
        sums, [len(level.nodes), 2 * len(level.nodes)]
    )
    newton_steps = -gradient / np.maximum(hessian + level.limits.l2, level.unit)
    if not len(level.open_nodes):
        return newton_steps, np.zeros(0)
    histograms = Histograms(level.cuts)
    cell_sums = histogram_sums.reshape(
        -1, histograms.n_cells + 1, len(level.open_nodes)
    )
    return newton_steps, histograms.best_splits(cell_sums, level.limits, level.allowed)
