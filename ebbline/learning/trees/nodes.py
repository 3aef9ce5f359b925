"""Flat array storage for tree nodes, and split finding from gradient histograms."""

import itertools
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# A row goes to `left`, or to `left + 1` if its bin code for `feature` exceeds `cut`. A leaf's
# `left` points to itself, and its cut is one that no code can exceed.
NODE_DTYPE = np.dtype(
    {
        "names": ["value", "left", "feature", "tree", "depth", "cut"],
        "formats": ["f4", "i4", "i4", "u2", "u1", "u1"],
    }
)
MAX_TREES = 65_535
DEEPEST = LEAF_CUT = 255

# Approximate limit on the number of doubles in a task's histograms during one pass.
MAX_SUMS_PER_TASK = 1 << 24
# Features share a joint histogram only while it averages about this many rows per entry.
_ROWS_PER_JOINT_SUM = 4
# Maximum number of joint histograms whose keys are in memory at once.
_JOINT_BATCH_SIZE = 8
# Arrays of this size stay in the CPU cache between operations.
CACHE_CHUNK_SIZE = 1 << 15
# Number of complex accumulators and of input rows that fit in the CPU cache together.
_CACHED_SUMS, _CACHED_ROWS = 18_000, 1 << 14


class LeafConstraints(NamedTuple):
    """L2 regularization of leaf values, and the minimum hessian sum and row count per leaf."""

    l2: float
    min_weight: float
    min_rows: int = 1

    @property
    def penalty(self) -> float:
        """`l2`, clamped above 0 to avoid division by zero for an empty leaf."""
        return max(self.l2, 1e-100)


class Splits(NamedTuple):
    """The best split per node. `values` and `weights` interleave the left and right children."""

    nodes: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    divisible: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, results: np.ndarray) -> "Splits":
        """Build from `Histograms.best_splits` results, keeping the `nodes` with positive gain."""
        results = results.reshape(len(nodes), 9)
        has_gain = results[:, 2] > 0
        feature, cut, gain = results[has_gain, :3].T
        values, weights, splittable = (
            results[has_gain, i : i + 2].ravel() for i in (3, 5, 7)
        )
        return cls(
            nodes[has_gain],
            feature.astype(int),
            cut,
            gain,
            values,
            weights,
            splittable > 0,
        )


class NodeBuffer:
    """A growable `array` of nodes."""

    def __init__(self) -> None:
        self.array = self._room = np.zeros(0, NODE_DTYPE)

    def add_leaves(
        self, tree: Sequence[int], depth: object, value: object
    ) -> np.ndarray:
        """Append leaves and return their indices."""
        start = len(self.array)
        end = len(self.array) + len(tree)
        if end > len(self._room):
            self._room = np.concatenate([self.array, np.zeros(end, NODE_DTYPE)])
        self.array, added, indices = (
            self._room[:end],
            self._room[start:end],
            np.arange(start, end),
        )
        added["tree"], added["depth"], added["value"] = tree, depth, value
        added["left"], added["cut"] = indices, LEAF_CUT
        return indices

    def split(self, splits: Splits) -> np.ndarray:
        """Split the given leaves and return the indices of their new children."""
        tree, depth = (
            self.array[name][splits.nodes].repeat(2) for name in ("tree", "depth")
        )
        children = self.add_leaves(tree, depth + 1, splits.values)
        self.array["left"][splits.nodes] = children[::2]
        self.array["feature"][splits.nodes] = splits.feature
        self.array["cut"][splits.nodes] = splits.cut
        return children


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at flat indices, which must be valid. Wrapping is twice as fast as checking."""
    return values.take(indices, mode="wrap")


def picked(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    """Return the values at `rows`, or all values if `rows` is None."""
    return values if rows is None else gather(values, rows)


def sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    """Sum values by key. Unlike `np.bincount`, this supports complex values."""
    sums = np.zeros(n_keys, values.dtype)
    scatter_add([(sums, keys)], values)
    return sums


def scatter_add(
    targets: Sequence[tuple[np.ndarray, np.ndarray]], values: np.ndarray
) -> None:
    """Accumulate `values` by key into each `(sums, keys)` target, in place.

    Works in chunks, so values stay cached across targets and keys are upcast one chunk at a time.
    """
    for start in range(0, len(values), _CACHED_ROWS):
        chunk_values = values[chunk := slice(start, start + _CACHED_ROWS)]
        for sums, keys in targets:
            np.add.at(sums, keys[chunk].astype(np.intp, copy=False), chunk_values)


def traverse_nodes(
    nodes: np.ndarray,
    codes: np.ndarray,
    node: np.ndarray,
    rows: np.ndarray,
    levels: int,
) -> np.ndarray:
    """Move the `rows` of `codes` down at most `levels` from their `node`; return the new nodes."""
    left = nodes["left"].astype(np.intp)
    feature = nodes["feature"].astype(np.intp)
    cut = nodes["cut"].copy()
    starts = rows * codes.shape[1]
    if np.isfortran(codes):
        codes, starts, feature = codes.T, rows, feature * len(codes)
    for _ in range(levels):
        node = gather(left, node) + (
            gather(codes, starts + gather(feature, node)) > gather(cut, node)
        )
    return node


def find_leaves(nodes: np.ndarray, roots: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the leaf index for each root and each row of `codes`."""
    root_nodes = nodes.take(roots)
    heights = np.zeros(int(nodes["tree"].max()) + 1, np.uint8)
    np.maximum.at(heights, nodes["tree"], nodes["depth"])
    heights = heights[root_nodes["tree"]]
    rows = np.arange(len(codes))
    node = root_nodes["left"].astype(np.intp)[:, None] + (
        codes.T[root_nodes["feature"]] > root_nodes["cut"][:, None]
    )
    for depth, height in itertools.pairwise(
        sorted({1, *heights[heights > 1].tolist()})
    ):
        is_deeper = heights > depth
        node[is_deeper] = traverse_nodes(
            nodes, codes, node[is_deeper], rows, height - depth
        )
    return node


class Histograms:
    """Gradient histograms by node and *cell*, where a cell is any bin but a feature's lowest.

    Scoring a split needs only its right-side sums and the node total. Omitting the lowest bins
    means zeros in one-hot columns cost nothing. Cells are stored in tiers, starting with each
    feature's highest bin, so a cumulative sum over the tiers gives every cut's right-side sums.
    """

    def __init__(self, cuts: np.ndarray):
        cuts = cuts.astype(np.intp)
        feature_order = np.argsort(-cuts, kind="stable")
        tier, rank = np.nonzero(
            np.arange(cuts.max(initial=0))[:, None] < cuts[feature_order]
        )
        self.n_cells = len(tier)
        self._tiers = np.append(np.flatnonzero(rank == 0), self.n_cells).tolist()
        # An extra cell stores the totals and is the sentinel for "no split".
        self._feature = np.append(feature_order[rank], 0)
        self._cut = np.append(cuts[feature_order[rank]] - 1 - tier, LEAF_CUT)
        self._bins = (cuts + 1).tolist()
        self._lowest = np.cumsum(cuts + 1) - cuts - 1
        self._cell = np.full((cuts + 1).sum(), self.n_cells, np.int32)
        self._code_of_cell = np.append(
            (self._lowest[self._feature] + self._cut + 1)[:-1], 0
        )
        self._cell[self._code_of_cell[:-1]] = np.arange(self.n_cells)

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's cell indices, padded to the length of the longest row."""
        cells = np.sort(self._cell.take(codes + self._lowest), axis=1)
        width = np.count_nonzero(cells.min(axis=0) < self.n_cells)
        return cells[:, :width].astype(np.min_scalar_type(self.n_cells))

    def sums(
        self,
        cells: np.ndarray,
        slots: np.ndarray,
        stats: Sequence[np.ndarray],
        n_slots: int,
    ) -> np.ndarray:
        """Sum by statistic, cell and slot. `stats` holds gradients, hessians and optional ones."""
        keys = np.multiply(cells, n_slots, dtype=np.intp)
        keys += slots[:, None]
        sums = np.empty((len(stats), self.n_cells + 1, n_slots))
        for hist, values in zip(sums, stats):
            hist.ravel()[:] = np.bincount(
                keys.ravel(), values.repeat(cells.shape[1]), hist.size
            )
            hist[-1] = np.bincount(slots, values, n_slots)
        return sums

    def sums_by_code(
        self, stats: Sequence[np.ndarray], n_slots: int
    ) -> list[np.ndarray]:
        """Allocate a zeroed (bin, slot) array per statistic, to be filled by `add_columns`."""
        return [np.zeros((len(self._cell), n_slots), values.dtype) for values in stats]

    def add_columns(
        self,
        bin_sums: Sequence[np.ndarray],
        columns: dict[int, np.ndarray],
        slots: np.ndarray,
        stats: Sequence[np.ndarray],
        rows: np.ndarray | None = None,
    ) -> None:
        """Fill the `sums_by_code` arrays for the features in `columns` from a large row batch.

        A statistic may pack gradient and hessian into a complex number, so one addition updates
        both. Each addition also covers several features, whose sums are the marginals of their
        joint histogram. `slots` and `stats` align with `rows`, or with all rows if it is None.
        """
        n_slots = bin_sums[0].shape[1]
        max_bins = min(len(slots) // _ROWS_PER_JOINT_SUM, _CACHED_SUMS) // n_slots
        slots = slots.astype(np.min_scalar_type(n_slots * max(max_bins, *self._bins)))
        groups = list(self._joint_groups(list(columns), max_bins))
        max_hist_size = n_slots * max((n_joint for _, n_joint in groups), default=1)
        batch_size = min(max(_CACHED_SUMS // max_hist_size, 1), _JOINT_BATCH_SIZE)
        for batch in itertools.batched(groups, batch_size):
            keys = [
                self._joint_codes(columns, features, slots.dtype, rows)
                for features, _ in batch
            ]
            for group_keys in keys:
                group_keys *= n_slots
                group_keys += slots
            for sums, values in zip(bin_sums, stats):
                joint_hists = [
                    np.zeros(n_joint * n_slots, sums.dtype) for _, n_joint in batch
                ]
                scatter_add(list(zip(joint_hists, keys)), values)
                for (features, _), joint in zip(batch, joint_hists):
                    self._set_margins(sums, features, joint)

    def in_cells(self, bin_sums: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Convert one `sums_by_code` array to the `sums` layout, for the slots in `totals`."""
        cell_sums = bin_sums[self._code_of_cell, : len(totals)]
        cell_sums[-1] = totals
        return cell_sums

    def _joint_groups(
        self, features: list[int], max_bins: int
    ) -> Iterator[tuple[list[int], int]]:
        """Yield feature groups, each sorted by ascending bin count, with their joint bin counts.

        Only a single-feature group can exceed `max_bins`.
        """
        bins = self._bins
        pending = deque(
            sorted((f for f in features if bins[f] > 1), key=bins.__getitem__)
        )
        while pending:
            group = [pending.pop()]
            n_joint = bins[group[0]]
            while pending and n_joint * bins[pending[0]] <= max_bins:
                largest_fits = n_joint * bins[pending[-1]] <= max_bins
                group.append(pending.pop() if largest_fits else pending.popleft())
                n_joint *= bins[group[-1]]
            yield sorted(group, key=bins.__getitem__), n_joint

    def _joint_codes(
        self,
        columns: dict[int, np.ndarray],
        features: list[int],
        code_type: np.dtype,
        rows: np.ndarray | None,
    ) -> np.ndarray:
        codes = columns[features[0]].astype(code_type)
        for feature in features[1:]:
            codes *= self._bins[feature]
            codes += columns[feature]
        return picked(codes, rows)

    def _set_margins(
        self, bin_sums: np.ndarray, features: list[int], joint: np.ndarray
    ) -> None:
        bin_sums, joint = bin_sums.view(float), joint.view(float)
        *outer, inner = (bin_sums[self._lowest[f] :][: self._bins[f]] for f in features)
        for marginal in outer:
            joint = joint.reshape(len(marginal), -1, marginal.shape[1])
            np.matmul(np.ones(joint.shape[1]), joint, out=marginal)
            joint = joint.sum(axis=0)
        inner[:] = joint.reshape(inner.shape)

    def right_of_cuts(self, sums: np.ndarray) -> np.ndarray:
        """Accumulate `sums` in place into the right-side sums of each cell's cut."""
        for hist in sums:
            for prev_start, start, end in zip(
                self._tiers, self._tiers[1:], self._tiers[2:]
            ):
                hist[start:end] += hist[prev_start : prev_start + end - start]
        return sums

    def best_splits(
        self,
        sums: np.ndarray,
        limits: LeafConstraints,
        feature_mask: np.ndarray | None = None,
    ) -> np.ndarray:
        """Find each slot's best split by the second-order gain of Chen and Guestrin (2016).

        Returns one row per slot for `Splits.of`. `feature_mask` marks the features that each slot
        may use. `sums` is overwritten.
        """
        return self.best_cuts(self.right_of_cuts(sums), limits, feature_mask)

    def best_cuts(
        self,
        right: np.ndarray,
        limits: LeafConstraints,
        feature_mask: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute `best_splits` from the output of `right_of_cuts`, without modifying it."""
        total = right[:, -1]
        score = np.empty(right.shape[1:])
        step = max(CACHE_CHUNK_SIZE // max(total.size, 1), 1)
        for start in range(0, len(score), step):
            score[start : start + step] = _split_scores(
                right[:, start : start + step], total, limits
            )
        if feature_mask is not None:
            score *= feature_mask.T[self._feature]
        best = score.argmax(axis=0)
        slots = np.arange(score.shape[1])
        return self._described(
            best, score[best, slots], right[:, best, slots], total, limits
        )

    def passed_cuts(self, codes: np.ndarray) -> np.ndarray:
        """Return bitsets by 64-bit word and row; a cell's bit is set if the row exceeds its cut."""
        padding = 0, -len(self._cut) % 64
        feature = np.pad(self._feature, padding)
        cut = np.pad(self._cut, padding, "edge")
        is_right = codes.take(feature, axis=1, mode="wrap") > cut.astype(np.uint8)
        return np.packbits(is_right, axis=1, bitorder="little").view("<i8").T.copy()

    def best_divisions(
        self, bitsets: np.ndarray, stats: np.ndarray, limits: LeafConstraints
    ) -> np.ndarray:
        """Compute `best_splits` for small nodes by scoring every row subset a cut can separate.

        `bitsets` holds `passed_cuts` by word, row and slot; `stats` is by statistic, row and slot.
        """
        n_words, n_rows, n_slots = bitsets.shape
        # A subset's index is a bitmask of its rows. The last row is always excluded.
        cuts = np.empty((n_words, 1 << n_rows - 1, n_slots), bitsets.dtype)
        sums = np.empty((len(stats), *cuts.shape[1:]))
        cuts[:, 0], sums[:, 0] = -1, 0
        for row in range(n_rows - 1):
            without_row = slice(1 << row)
            with_row = slice(1 << row, 2 << row)
            separating_cuts = (
                cuts[:, without_row] & (bitsets[:, row] ^ bitsets[:, -1])[:, None]
            )
            cuts[:, with_row] = separating_cuts
            cuts[:, without_row] ^= separating_cuts
            sums[:, with_row] = sums[:, without_row] + stats[:, row, None]

        total = stats.sum(axis=1)
        score = _split_scores(sums, total, limits) * (np.bitwise_or.reduce(cuts) != 0)
        best_score = score.max(axis=0)
        tied_cuts = np.bitwise_or.reduce(cuts * (score == best_score), axis=1).T.copy()
        best = np.unpackbits(
            tied_cuts.view(np.uint8), axis=1, bitorder="little"
        ).argmax(axis=1)
        is_right = bitsets[best // 64, :, np.arange(n_slots)].T >> best % 64 & 1
        return self._described(
            best, best_score, (stats * is_right).sum(axis=1), total, limits
        )

    def _described(
        self,
        cells: np.ndarray,
        score: np.ndarray,
        right: np.ndarray,
        total: np.ndarray,
        limits: LeafConstraints,
    ) -> np.ndarray:
        parent_score = _loss_reduction(total[0].copy(), total[1].copy(), limits.penalty)
        # The tolerance keeps rounding error from counting as gain in a pure node.
        gain = np.where(score > parent_score * (1 + 1e-12), score - parent_score, 0)
        children = np.stack([total - right, right], axis=2)
        minimums = np.array([limits.min_weight, limits.min_rows])[
            : len(children) - 1, None, None
        ]
        values = -children[0] / (children[1] + limits.penalty)
        splittable = (children[1:] >= 2 * minimums).all(axis=0)
        return np.column_stack(
            [
                self._feature[cells],
                self._cut[cells],
                gain,
                values,
                children[1],
                splittable,
            ]
        )


def _split_scores(
    child: np.ndarray, total: np.ndarray, limits: LeafConstraints
) -> np.ndarray:
    """Score splitting `total` into `child` and its complement; 0 if either is too small."""
    score = _loss_reduction(total[0] - child[0], total[1] - child[1], limits.penalty)
    score += _loss_reduction(child[0].copy(), child[1].copy(), limits.penalty)
    for sums, parent, minimum in zip(
        child[1:], total[1:], (limits.min_weight, limits.min_rows)
    ):
        score *= (sums >= minimum) & (sums <= parent - minimum)
    return score


def _loss_reduction(
    gradients: np.ndarray, hessians: np.ndarray, l2: float
) -> np.ndarray:
    """Compute each leaf's loss reduction from its sums, overwriting both input arrays."""
    gradients *= gradients
    hessians += l2
    gradients /= hessians
    return gradients
