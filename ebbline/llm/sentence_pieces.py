"""Encode and decode text with SentencePiece BPE models.

Each word is split into characters. Adjacent pairs that form a vocabulary piece go into a priority
queue, and the highest-scoring pair is merged until none remain. Out-of-vocabulary characters use
byte fallback. The sentencepiece library loads the model, normalizes the text and provides the
reference output for validating each batch.
"""

import heapq
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import to_binary_array, to_byte_buffers
from ebbline.llm.tasks import (
    ColumnDict,
    WorkerSingleton,
    with_kernel_results,
    with_text_results,
)
from ebbline.llm.vocabularies import TOKEN_ID_DTYPE, WordCache, read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame,
    model_file: str = DEFAULT_MODEL,
    add_bos_eos: bool = True,
    round_trip: bool = False,
    check_share: float = 0.02,
) -> DataFrame:
    """Add `ids` (packed as `TOKEN_ID_DTYPE`) and `n_tokens`, plus `decoded` if `round_trip` is set.

    Null and empty texts produce only the BOS and EOS ids. Each word is validated against the
    library the first time a worker sees it, as is a `check_share` fraction of the full texts. Any
    mismatch, such as from a non-BPE model, fails the job.
    """
    codec = WorkerSingleton(
        docs.sparkSession, SentencePieceCodec, read_tokenizer_file(model_file)
    )

    def encode(batch: pa.RecordBatch) -> ColumnDict:
        encoded = codec.get().encode_checked(batch["bytes"].to_pylist(), check_share)
        if add_bos_eos:
            encoded = [codec.get().begin + ids + codec.get().end for ids in encoded]
        columns = {
            "ids": encoded,
            "n_tokens": [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded],
        }
        return columns | (
            {"decoded": list(map(codec.get().decode, encoded))} if round_trip else {}
        )

    schema = "ids binary, n_tokens bigint" + (", decoded string" if round_trip else "")
    return with_text_results(docs, encode, schema)


def decode_ids(df: DataFrame, model_file: str = DEFAULT_MODEL) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column. Null decodes to an empty string."""
    codec = WorkerSingleton(
        df.sparkSession, SentencePieceCodec, read_tokenizer_file(model_file)
    )

    def decode(batch: pa.RecordBatch) -> ColumnDict:
        return {"decoded": list(map(codec.get().decode, batch["bytes"].to_pylist()))}

    ids = F.coalesce("ids", F.lit(b"")).alias("bytes")
    return with_kernel_results(df, decode, "decoded string", ids)


class SentencePieceCodec:
    """Per-worker encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._ids, self._costs, surfaces = {}, {}, []
        self._byte_ids: dict[int, int] = {}
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                self._ids[piece], self._costs[piece] = token_id, -processor.get_score(
                    token_id
                )
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array(processor.is_control(list(range(len(processor)))))
        word_start_ids = {
            token_id for piece, token_id in self._ids.items() if piece.startswith(" ")
        }
        self._has_added_space = (
            word_start_ids if processor.normalize("a") != "a" else set()
        )
        # Words can be encoded independently unless a piece spans a word boundary.
        self._by_words = not any(" " in piece.lstrip(" ") for piece in self._ids)
        self._cache = WordCache(lambda words: list(map(self._encode_word, words)))
        self.begin, self.end = (
            struct.pack("<I", token_id) if token_id >= 0 else b""
            for token_id in (processor.bos_id(), processor.eos_id())
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text, without BOS and EOS."""
        marker = SPACE_MARKER.encode()
        normalized = [
            self._library.normalize(text).replace(marker, b" ") for text in texts
        ]
        data, offsets = to_byte_buffers(pa.array(normalized, pa.binary()))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) & self._by_words
        )
        is_word_start[offsets] = True
        bounds = np.flatnonzero(is_word_start)
        words = to_binary_array(data, bounds).dictionary_encode()
        word_ids = words.indices.to_numpy()
        return self._cache.encode(
            words.dictionary, word_ids, np.searchsorted(bounds, offsets)
        )

    def encode_checked(self, texts: list[bytes], share: float) -> list[bytes]:
        """Encode `texts`, validating all new words and a sample of the texts against the library."""
        encoded = self.encode(texts)
        sample = [text for text in texts if zlib.crc32(text) < share * 2**32]
        to_check = [b"".join(self._cache.latest_words), *sample]
        for actual, expected in zip(
            self.encode(to_check), map(self._library.encode, to_check)
        ):
            ids_match = actual == np.array(expected, TOKEN_ID_DTYPE).tobytes()
            if not ids_match or self.decode(actual) != (
                self._library.decode(expected) or ""
            ):
                raise ValueError(
                    "Results differ from sentencepiece's; is it a plain BPE model?"
                )
        return encoded

    def decode(self, packed_ids: bytes) -> str:
        """Decode token ids. Control tokens produce no text, and each invalid byte becomes U+FFFD."""
        ids = np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
        data, offsets = to_byte_buffers(self._surfaces.take(ids))
        is_control = self._is_control[ids]
        parts = np.split(data, offsets[:-1][is_control])
        text = "".join(
            part.tobytes().decode(errors="surrogateescape") for part in parts
        )
        if text and int(ids[is_control.argmin()]) in self._has_added_space:
            text = text[1:]
        return _ESCAPED_BYTE_PATTERN.sub("�", text)

    def _encode_word(self, word: bytes) -> bytes:
        ids = []
        for symbol in self._merge(word.decode()):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, word: str) -> Iterator[str]:
        """Apply BPE merges to a word and return its symbols. Score ties go to the leftmost pair.

        The symbol at i ends at `ends[i]`, and the previous symbol starts at `starts[i]`. A symbol
        merged into its left neighbor has its end set to 0, which marks its heap entries as stale.
        """
        get_cost, size = self._costs.get, len(word)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        heap = [
            (cost, left, left + 1, left + 2)
            for left in range(size - 1)
            if (cost := get_cost(word[left : left + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, middle, end = heapq.heappop(heap)
            if ends[left] != middle or ends[middle] != end:
                continue
            ends[left], ends[middle], starts[end] = end, 0, left
            if left and (cost := get_cost(word[starts[left] : end])) is not None:
                heapq.heappush(heap, (cost, starts[left], left, end))
            if end < size and (cost := get_cost(word[left : ends[end]])) is not None:
                heapq.heappush(heap, (cost, left, end, ends[end]))
        return (word[start:end] for start, end in enumerate(ends) if end)
