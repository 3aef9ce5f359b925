"""Tokenizer file loading, the token id storage format, and a per-word token id cache."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.arrays import to_binary_array, to_byte_buffers
from ebbline.llm.words import hash_words

# Token ids are stored as binary values of this dtype, so training code can memory-map them.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Word cache capacity, about 110 MB per Python worker.
CACHED_WORDS = 1 << 21
MAX_CACHE_BYTES = 1 << 26
_SLOTS_PER_WORD = 4


def read_tokenizer_file(name: str) -> bytes:
    """Read a tokenizer file, which must be accessible to the submitting process.

    A relative `name` is resolved against the TOKENIZER_DIR environment variable.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


class WordCache:
    """Encodes texts word by word, caching token ids because a few words make up most text.

    Words and their ids are interleaved in one buffer, which is cleared when full. Each word hashes
    to a slot. On a collision the existing entry is kept, since frequent words tend to appear early.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]):
        self._encode_words = encode_words
        self._data = np.empty(MAX_CACHE_BYTES, np.uint8)
        self._offsets = np.zeros(2 * CACHED_WORDS + 1, np.int32)
        # Empty slots point to entry 0, a sentinel holding the empty word and no ids.
        self._slots = np.zeros(_SLOTS_PER_WORD * CACHED_WORDS, np.int32)
        self._entries = 1
        self.latest_words: list[bytes] = []

    def encode(
        self, vocabulary: pa.Array, words: np.ndarray, offsets: np.ndarray
    ) -> list[bytes]:
        """Return the token ids of each text.

        Text t consists of the `vocabulary` indices `words[offsets[t]:offsets[t + 1]]`. After the
        call, `latest_words` holds the cache misses.
        """
        slots = hash_words(vocabulary) % np.uint64(len(self._slots))
        entries = self._slots[slots]
        cached = to_binary_array(self._data, self._offsets[: 2 * self._entries + 1])
        is_miss = pc.not_equal(cached.take(2 * entries), vocabulary)
        self.latest_words = (
            vocabulary.filter(is_miss).to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = pa.array(self._encode_words(self.latest_words), pa.binary())
        ids = pc.replace_with_mask(cached.take(2 * entries + 1), is_miss, new_ids)

        insert_indices = np.flatnonzero(entries == 0)
        interleaved = np.column_stack(
            [insert_indices, insert_indices + len(vocabulary)]
        ).ravel()
        self._remember(
            slots[insert_indices], pa.concat_arrays([vocabulary, ids]).take(interleaved)
        )
        data, word_offsets = to_byte_buffers(ids.take(words))
        return to_binary_array(data, word_offsets[offsets]).to_pylist()

    def _remember(self, slots: np.ndarray, words_and_ids: pa.Array) -> None:
        data, offsets = to_byte_buffers(words_and_ids)
        first_entry = self._entries
        used_bytes = int(self._offsets[2 * self._entries])
        self._entries += len(slots)
        if 2 * self._entries >= len(self._offsets) or used_bytes + len(data) > len(
            self._data
        ):
            self._slots[:], self._entries = 0, 1
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[2 * first_entry : 2 * self._entries + 1] = used_bytes + offsets
        self._slots[slots] = np.arange(first_entry, self._entries)
