"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive summary of a set in 16-bit registers.

Each element generates an exponentially distributed value per register. A register stores the
minimum over the set, quantized to an integer on a negative log scale. With a base this close to 1,
the register collision probability of two sets is only slightly above their Jaccard similarity.
"""

import math

import numpy as np

from ebbline.llm.arrays import GOLDEN_RATIO_64, mix_hashes

# The paper's parameters b, a and q + 1 for two-byte registers, for cardinalities up to 10^18.
BASE = 1.001
RATE = 20.0
MAX_REGISTER = 65_535

_SIMILARITY_GRID = np.linspace(0, 1, 41)


def sketch_sets(
    hashes: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of registers per set of distinct 64-bit `hashes`, all zeros for an empty set.

    Each element generates ascending, exponentially spaced points and assigns each to a random
    register. It stops early once its points exceed every register's minimum, so most elements of a
    large set generate only one or two. Early stopping does not change the result.
    """
    sizes = np.diff(offsets)
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(hashes))
    n_drawn = 0
    while len(hashes):
        steps = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)[:, None]
        bits = mix_hashes(
            mix_hashes(mix_hashes(hashes + (steps + np.uint64(1)) * GOLDEN_RATIO_64))
        )
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
        gaps = np.log(uniform) / -(RATE * n_registers)
        gaps[0] += last_points
        points = np.cumsum(gaps, axis=0)
        register_ids = (bits & np.uint64(0xFFFFFF)).view(np.int64) * n_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_drawn += len(steps)
    quantized = np.floor(1 - np.log(minima) / math.log(BASE))
    return np.clip(quantized, 0, MAX_REGISTER).astype(np.uint16)


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def estimate_jaccard(
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    claim: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood Jaccard similarity of a non-empty set to each other set.

    Also returns the log-likelihood ratio of the estimate against a similarity of at least `claim`,
    or 0 if the estimate reaches `claim`. The likelihood is multinomial in the counts of greater,
    smaller and equal registers. With known set sizes, this is more accurate than using the fraction
    of equal registers.
    """
    n_greater = np.count_nonzero(sketch > other_sketches, axis=1)[:, None]
    n_less = np.count_nonzero(sketch < other_sketches, axis=1)[:, None]
    ratio = (size / (size + other_sizes))[:, None]
    max_jaccard = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
        :, None
    ]
    grid = np.hstack([max_jaccard * _SIMILARITY_GRID, np.minimum(max_jaccard, claim)])

    def prob_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.log1p(exclusive_fraction * (1 / BASE - 1)) / -math.log(BASE), 1e-12
        )

    p_greater = prob_greater(ratio - (1 - ratio) * grid)
    p_less = prob_greater(1 - ratio - ratio * grid)
    log_lik = (
        n_greater * np.log(p_greater)
        + n_less * np.log(p_less)
        + (len(sketch) - n_greater - n_less)
        * np.log(np.maximum(1 - p_greater - p_less, 1e-12))
    )
    estimate = grid[np.arange(len(other_sizes)), log_lik.argmax(axis=1)]
    return estimate, np.where(
        estimate >= claim, 0, log_lik.max(axis=1) - log_lik[:, -1]
    )
