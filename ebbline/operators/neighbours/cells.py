"""K-d tree partitioning of space into cells with equal numbers of points."""

from typing import NamedTuple

import numpy as np


class _LevelSplits(NamedTuple):
    """The split axis, split value and tie-break threshold of each cell at one tree level."""

    axis: np.ndarray
    value: np.ndarray
    tie: np.ndarray


class KDTreePartitioner:
    """Recursively splits points at the median of the highest-variance axis, down to `min_size`.

    Dense regions get small cells and sparse regions large ones; the outer cells are unbounded.
    `members` holds the point indices of each cell, padded with -1.
    """

    def __init__(self, points: np.ndarray, min_size: int):
        self._points = points
        self._levels: list[_LevelSplits] = []
        depth = max((len(points) // min_size).bit_length() - 1, 0)
        # One row of point indices per cell. Out-of-range indices wrap around and act as padding.
        indices = np.arange(len(points) + -len(points) % 2**depth)[None, :]
        for _ in range(depth):
            coords = points[indices % len(points)]
            cell_ids = np.arange(len(indices))
            middle = indices.shape[1] // 2
            axis = coords.std(axis=1).argmax(axis=1)
            order = np.lexsort(
                (_compute_tie_break_keys(coords), coords[cell_ids, :, axis])
            )
            median = coords[cell_ids, order[:, middle]]
            self._levels.append(
                _LevelSplits(
                    axis, median[cell_ids, axis], _compute_tie_break_keys(median)
                )
            )
            indices = np.take_along_axis(indices, order, axis=1).reshape(-1, middle)
        self.members = np.where(indices < len(points), indices, -1)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each vector."""
        row_idx = np.arange(len(vectors))
        tie_keys = _compute_tie_break_keys(vectors)
        cell = np.zeros(len(vectors), dtype=np.int64)
        for axis, split, tie_split in self._levels:
            coord = vectors[row_idx, axis[cell]]
            cell = 2 * cell + np.where(
                coord == split[cell], tie_keys >= tie_split[cell], coord > split[cell]
            )
        return cell

    def within(
        self, vectors: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vector indices and cell ids for all pairs within squared distance `sq_radius`."""
        row_idx = np.arange(len(vectors))
        cell = np.zeros(len(vectors), dtype=np.int64)
        # Per-axis offset between each vector and its candidate cell.
        cell_offsets = np.zeros_like(vectors)
        for axis, split, _ in self._levels:
            split_offset = vectors[row_idx, axis[cell]] - split[cell]
            near_child = 2 * cell + (split_offset >= 0)
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(row_idx)), axis[cell]] = split_offset
            crosses_split = np.square(far_offsets).sum(axis=1) <= sq_radius[row_idx]
            row_idx = np.concatenate([row_idx, row_idx[crosses_split]])
            cell = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return row_idx, cell

    def distances(
        self,
        vectors: np.ndarray,
        cell: np.ndarray,
        folds: np.ndarray,
        skip_folds: np.ndarray,
    ) -> np.ndarray:
        """Return the squared distances from each vector to the points in its `cell`.

        Distances are NaN for padding and for points whose fold is the vector's `skip_folds` entry.
        """
        members = self.members[cell]
        sq_distances = np.square(self._points[members] - vectors[:, None, :]).sum(
            axis=2
        )
        return np.where(
            (members < 0) | (folds[members] == skip_folds[:, None]),
            np.nan,
            sq_distances,
        )

    def reach(
        self, vectors: np.ndarray, k: int, folds: np.ndarray, skip_folds: np.ndarray
    ) -> np.ndarray:
        """Return a squared radius containing `k` points for each vector, or infinity if unknown."""
        if self.members.shape[1] < k:
            return np.full(len(vectors), np.inf)
        sq_distances = self.distances(vectors, self.home(vectors), folds, skip_folds)
        sq_radius = np.partition(sq_distances, k - 1, axis=1)[:, k - 1]
        return np.where(np.isnan(sq_radius), np.inf, sq_radius)


def _compute_tie_break_keys(vectors: np.ndarray) -> np.ndarray:
    """Return secondary sort keys that balance a split when many points share the split value."""
    return vectors.sum(axis=-1)
