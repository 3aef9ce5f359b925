"""Suffix arrays, LCP arrays and longest previous factors for the excerpts within a single task."""

import numpy as np


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array for the suffixes at `starts`.

    Each suffix ends at its item's boundary in `offsets`. The suffix array lists indices into
    `starts` in lexicographic order. LCP entry i is the common prefix length of the suffixes at
    ranks i - 1 and i. The first and last LCP entries are 0.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    levels = _compute_prefix_ranks(data, suffix_lengths)
    sort_keys = levels[-1][starts].astype(np.int64) << 32 | np.arange(len(starts))
    order = np.sort(sort_keys) & 0xFFFFFFFF
    positions = starts[order]
    lcp = np.minimum(suffix_lengths[positions[:-1]], suffix_lengths[positions[1:]])

    unequal_pairs = np.flatnonzero(
        levels[-1][positions[:-1]] != levels[-1][positions[1:]]
    )
    left = positions[unequal_pairs]
    right = positions[unequal_pairs + 1]
    for level in reversed(range(len(levels) - 1)):
        is_equal = levels[level].take(left, mode="clip") == levels[level].take(
            right, mode="clip"
        )
        step = is_equal * (1 << level)
        left += step
        right += step
    lcp[unequal_pairs] = np.minimum(lcp[unequal_pairs], left - positions[unequal_pairs])
    return order, np.concatenate([[0], lcp, [0]])


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_len: int = 1
) -> np.ndarray:
    """Return the length of each suffix array entry's longest match at a smaller position.

    The best match is the nearest preceding or following entry in suffix order that has a smaller
    position (Crochemore and Ilie, 2008). Matches shorter than `min_len` are reported as 0.
    """
    prev_match = _match_with_previous_smaller(positions, lcp[:-1], min_len)
    next_match = _match_with_previous_smaller(positions[::-1], lcp[:0:-1], min_len)[
        ::-1
    ]
    return np.maximum(prev_match, next_match)


def _compute_prefix_ranks(
    data: np.ndarray, suffix_lengths: np.ndarray
) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling.

    Level j orders all suffixes by their first 2^j bytes, and the last level orders them fully.
    """
    levels = [data.astype(np.int32) + 1]
    prefix_len = 1
    max_len = suffix_lengths.max(initial=0)
    while prefix_len < max_len:
        rank = levels[-1]
        pair = rank * np.int64(int(rank.max()) + 1)
        pair[:-prefix_len] += rank[prefix_len:] * (
            suffix_lengths[:-prefix_len] > prefix_len
        )
        levels.append(
            pair.astype(np.int32) if pair.max() < 1 << 31 else _dense_ranks(pair)
        )
        prefix_len *= 2
    return levels


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits < 64:
        # Packing the index into the key and sorting is several times faster than argsort.
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        order = packed & (1 << index_bits) - 1
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys)
        sorted_keys = keys[order]
    ranks = np.ones(len(keys), np.int32)
    ranks[order[1:]] = (
        np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32) + 1
    )
    return ranks


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_len: int
) -> np.ndarray:
    """Find the previous smaller position by pointer jumping and return the minimum LCP up to it."""
    match_lengths = lcp.copy()
    pointers = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero(match_lengths >= min_len)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_len]
    return match_lengths * (match_lengths >= min_len)
