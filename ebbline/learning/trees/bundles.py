"""Dictionary-encode adjacent features of a columnar block that have few distinct combinations.

Any number of indicators or topic weights derived from a category are determined by that category,
so they can be stored as one column. Rows are pre-aggregated by combination, and only those sums are
added to the feature histograms. Bundling is lossless, and independent features stay plain columns.
"""

import math
from collections.abc import Sequence

import numpy as np

from ebbline.learning.trees.nodes import gather
from ebbline.operators.blocks import Block

_MAX_COMBINATIONS = 1 << 16
# Estimated number of leaves per tree that contain rows of a given combination.
_LEAVES_PER_COMBINATION = 5
# Per-row costs, in histogram additions, of a bundle, a plain feature and each bit of that feature.
_BUNDLE_COST = 1.8
_FEATURE_COST = 0.1
_BIT_COST = 0.1

# (feature range, bin codes indexed by feature and combination, combination ID of each row)
FeatureBundle = tuple[range, np.ndarray, np.ndarray]


def bundle_features(codes: np.ndarray, cuts: np.ndarray) -> Block:
    """Return the `bundles` that reduce cost and column-major `codes` for the `plain` features."""
    columns = np.ascontiguousarray(codes.T)
    bin_counts = [int(n_cuts) + 1 for n_cuts in cuts]
    bundles, plain_features, start = [], [], 0
    while start < len(bin_counts):
        if bundle := _find_best_bundle(columns, bin_counts, start):
            bundles.append(bundle)
            start = bundle[0].stop
        else:
            plain_features.append(start)
            start += 1
    return {
        "codes": columns[plain_features].T,
        "plain": plain_features,
        "bundles": bundles,
    }


def unpack_block_codes(
    block: Block, required_features: Sequence[int] | None = None
) -> np.ndarray:
    """Decode a block's bin codes. Bundled features not in `required_features` are uninitialized."""
    if not block.get("bundles"):
        return block["codes"]
    n_features = len(block["plain"]) + sum(
        len(features) for features, *_ in block["bundles"]
    )
    columns = np.empty((n_features, len(block["codes"])), np.uint8)
    columns[block["plain"]] = block["codes"].T
    required_features = (
        range(n_features) if required_features is None else set(required_features)
    )
    for features, codes_by_feature, combination_ids in block["bundles"]:
        combination_ids = combination_ids.astype(np.intp)
        for feature, codes in zip(features, codes_by_feature):
            if feature in required_features:
                codes.take(combination_ids, out=columns[feature], mode="wrap")
    return columns.T


def _find_best_bundle(
    columns: np.ndarray, bin_counts: Sequence[int], start: int
) -> FeatureBundle | None:
    """Return the bundle beginning at `start` with the largest savings, or None if none saves work."""
    n_rows = columns.shape[1]
    combination_ids = np.zeros(n_rows, np.intp)
    n_combinations = 1
    cost, best_savings, best = 0, 0, None
    for feature in range(start, len(bin_counts)):
        keys = combination_ids * bin_counts[feature] + columns[feature]
        is_present = np.zeros(n_combinations * bin_counts[feature], bool)
        is_present[keys] = True
        n_combinations = np.count_nonzero(is_present)
        if n_combinations > min(n_rows / _LEAVES_PER_COMBINATION, _MAX_COMBINATIONS):
            break
        combination_ids = gather(np.cumsum(is_present) - 1, keys)
        cost += _FEATURE_COST + _BIT_COST * math.log2(bin_counts[feature])
        savings = (
            cost * (1 - _LEAVES_PER_COMBINATION * n_combinations / n_rows)
            - _BUNDLE_COST
        )
        if savings > best_savings:
            best_savings = savings
            best = (feature + 1, n_combinations, combination_ids)
    if best is None:
        return None
    end, n_combinations, combination_ids = best
    representative_rows = np.empty(n_combinations, np.intp)
    representative_rows[combination_ids] = np.arange(n_rows)
    codes = columns[start:end].take(representative_rows, axis=1)
    return range(start, end), codes, combination_ids.astype(np.uint16)
