"""Route a large block of rows to their leaves in many trees.

Each node's rows are stored as a bitset, so one byte operation routes eight rows through a split.
Trees in an ensemble often test the same cuts, so the result of each cut is cached.
"""

import numpy as np

from ebbline.learning.trees.nodes import LEAF_CUT, traverse_nodes, gather, picked

# Bitsets are faster while a level has at least this many rows per split, up to this height.
# Deeper levels use per-row traversal.
_ROWS_PER_SPLIT, _MASKED_HEIGHT = 400, 9
# Maximum size in bytes of the cached cut bitsets for one block.
MAX_CUT_BYTES = 1 << 25


class TreeRouter:
    """Routes the rows of `codes`, ideally column-major, through any number of trees."""

    def __init__(self, codes: np.ndarray):
        self._codes, self._passed = codes, {}
        self._all_rows = np.packbits(np.ones(len(codes), bool))
        self._height = min((len(codes) // _ROWS_PER_SPLIT).bit_length(), _MASKED_HEIGHT)

    def places(
        self, nodes: np.ndarray, root: int, rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an array of node indices, and the position of each row's leaf in that array.

        `rows` defaults to all rows and should otherwise cover most of the block.
        """
        height = int(nodes["depth"][nodes["tree"] == nodes["tree"][root]].max())
        depth = min(height, self._height)
        path_nodes, right_masks = self._right_turns(nodes, root, depth)
        paths = np.zeros(len(self._codes), np.min_scalar_type(len(path_nodes) - 1))
        for right_mask in right_masks[::-1]:
            paths += paths
            paths += np.unpackbits(right_mask, count=len(paths))
        paths = picked(paths, rows)
        if depth == height:
            return path_nodes, paths
        rows = np.arange(len(paths)) if rows is None else rows
        leaves = traverse_nodes(
            nodes, self._codes, gather(path_nodes, paths), rows, height - depth
        )
        return np.arange(len(nodes)), leaves

    def _right_turns(
        self, nodes: np.ndarray, root: int, height: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's final node, and a bitset per depth of the rows that branch right.

        Bit d of a path's index is set if the path branches right at depth d.
        """
        splits = nodes[["left", "feature", "cut", "depth"]]
        path_nodes = np.full(1 << height, root)
        right_masks = np.zeros((height, len(self._all_rows)), np.uint8)
        stack = [(root, 0, self._all_rows)]
        while stack:
            node, path, row_mask = stack.pop()
            left, feature, cut, depth = splits.item(node)
            if cut == LEAF_CUT or depth == height:
                path_nodes[path] = node
                continue
            right_mask = row_mask & self._right_of(feature, cut)
            right_masks[depth] |= right_mask
            stack += (left, path, row_mask ^ right_mask), (
                left + 1,
                path | 1 << depth,
                right_mask,
            )
        return path_nodes, right_masks

    def _right_of(self, feature: int, cut: int) -> np.ndarray:
        if (mask := self._passed.get((feature, cut))) is None:
            mask = np.packbits(self._codes[:, feature] > cut)
            if (len(self._passed) + 1) * len(mask) <= MAX_CUT_BYTES:
                self._passed[feature, cut] = mask
        return mask
