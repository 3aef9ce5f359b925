"""Vectorized word tokenization. Words are delimited by ASCII whitespace (space and bytes 9-13)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from ebbline.llm.arrays import to_binary_array, to_byte_buffers, sizes_to_offsets


class TokenizedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Word i is `data[starts[i]:ends[i]]`, which equals `vocabulary[ids[i]]`. Text t starts at byte
    `byte_offsets[t]` and at word `offsets[t]`.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across tasks."""
        return hash_words(self.vocabulary)[self.ids]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each value in a binary column."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def split_words(
    texts: pa.Array | pa.ChunkedArray, fold_case: bool = False
) -> TokenizedWords:
    """Split a binary column into words, lowercasing ASCII letters if `fold_case` is set."""
    data, byte_offsets = to_byte_buffers(texts)
    if fold_case:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    ids = encoded.indices.to_numpy()
    return TokenizedWords(
        data, byte_offsets, offsets, starts, ends, ids, encoded.dictionary
    )
