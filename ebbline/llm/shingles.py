"""Build word shingle sets for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbline.llm import arrays
from ebbline.llm.words import split_words


class ShingleSets(NamedTuple):
    """Shingle sets for a batch of texts. The set for text t is `ids[offsets[t]:offsets[t + 1]]`.

    Ids uniquely identify shingles within the batch, while `hashes[id]` is consistent across tasks.
    """

    ids: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.ids[self.offsets[text_index] : self.offsets[text_index + 1]]


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Return the distinct `width`-word shingles of each text, ignoring ASCII case.

    A text with fewer than `width` words is padded to one shingle. A text with no words has none.
    """
    words = split_words(texts, fold_case=True)
    word_counts = np.diff(words.offsets)
    pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    pad_indices = np.repeat(words.offsets[1:], pad_counts)
    text_ids, starts = arrays.window_starts(
        arrays.sizes_to_offsets(word_counts + pad_counts), width
    )
    ids = arrays.factorize_windows(np.insert(words.ids, pad_indices, -1), starts, width)
    hashes = np.empty(ids.max(initial=-1) + 1, np.uint64)
    hashes[ids] = arrays.compute_rolling_hashes(
        np.insert(words.hashes(), pad_indices, 0), width
    )[starts]
    packed_pairs = arrays.distinct(text_ids << 32 | ids)
    offsets = np.searchsorted(packed_pairs, np.arange(len(word_counts) + 1) << 32)
    return ShingleSets(packed_pairs & 0xFFFFFFFF, offsets, hashes)
