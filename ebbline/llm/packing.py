"""Best-fit packing of documents into training sequences, splitting only oversized documents.

Best-fit decreasing (Ding et al., 2024) treats pieces of equal length as interchangeable, so it can
run on a length histogram, whose size is bounded by the sequence length rather than the corpus size.
The plan maps the n-th piece of each length to a slot, and pieces are joined to it on that rank.
"""

import bisect
import itertools
import os
import struct
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbline.llm.corpus import text_bytes, deduplicate_by_doc_id
from ebbline.llm.shuffles import lean_steps
from ebbline.llm.tasks import WorkerSingleton, iter_bounded_slices
from ebbline.llm.vocabularies import TOKEN_ID_DTYPE, WordCache, read_tokenizer_file
from ebbline.llm.words import split_words
from ebbline.operators.ranking import add_row_numbers
from ebbline.sources.tables import create_small_df
from ebbline.workspace import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SlotRange(NamedTuple):
    """Slots for `count` pieces of one `length`, with consecutive ranks starting at `first_rank`.

    Consecutive sequences from `first_sequence` each hold `per_sequence` pieces, starting at
    `first_offset`.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    eos_token_id: int = 0,
) -> DataFrame:
    """Run `tokenize_into_pieces` and assign each piece a `sequence_id` and `offset`."""
    return place_pieces(
        tokenize_into_pieces(docs, capacity, tokenizer_file, eos_token_id), capacity
    )


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append EOS and split it into `capacity`-sized pieces plus a remainder.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, its `length` and its
    token `ids`, stored as `TOKEN_ID_DTYPE`. Null and empty texts produce one piece containing only
    `eos_token_id`. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, _DocumentEncoder, read_tokenizer_file(tokenizer_file)
    )
    eos_bytes = struct.pack("<I", eos_token_id)
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches):
            encoded = (ids + eos_bytes for ids in encoder.get().encode(batch["bytes"]))
            pieces = [
                (
                    row,
                    start,
                    ids[start * bytes_per_token : (start + capacity) * bytes_per_token],
                )
                for row, ids in enumerate(encoded)
                for start in range(0, len(ids) // bytes_per_token, capacity)
            ]
            rows, starts, ids = map(list, zip(*pieces))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pa.array(
                        [start // capacity for start in starts], pa.int32()
                    ),
                    "start": starts,
                    "length": [len(piece_ids) // bytes_per_token for piece_ids in ids],
                    "ids": ids,
                }
            )

    return (
        deduplicate_by_doc_id(docs)
        .select("doc_id", text_bytes())
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length` and a unique (`doc_id`, `piece`).

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in
    `doc_id` and `piece` order, so the result does not depend on input partitioning or row order.
    """
    with lean_steps(pieces.sparkSession):
        materialized = materialize(pieces.drop("sequence_id", "offset"))
    piece_lengths = materialized.select("doc_id", "piece", "length")
    # Map all invalid lengths to 0 so that the histogram stays bounded even for bad input.
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    plan = plan_best_fit(
        dict(piece_lengths.groupBy(length).count().collect()), capacity
    )
    ranked = add_row_numbers(piece_lengths, ["doc_id", "piece"], by=["length"])
    placements = _with_slots(
        ranked.withColumn("rank", F.col("position") - 1), plan
    ).selectExpr(
        "doc_id",
        "piece",
        "first_sequence + turn div per_sequence AS sequence_id",
        "first_offset + turn % per_sequence * length AS `offset`",
    )
    return materialized.join(placements, ["doc_id", "piece"])


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and the `doc_ids` and `offsets` of its pieces.

    Pieces are deduplicated, and those with a null `sequence_id`, `offset` or `ids` are dropped.
    Empty input produces empty output.
    """
    pieces = F.sort_array(
        F.array_distinct(F.collect_list(F.struct("offset", "doc_id", "ids")))
    )
    valid_pieces = placed_pieces.dropna(subset=["sequence_id", "offset", "ids"])
    sequences = valid_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, using runs of sequences with equal free space.

    Each length adds at most three runs, and a sequence holds fewer than sqrt(2 `capacity`) distinct
    lengths. The plan size is therefore bounded by the capacity, regardless of the counts.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    runs_by_free_space: dict[int, list[range]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_open_run(free_space: int, sequences: range) -> None:
        if free_space and sequences:
            runs_by_free_space[free_space].append(sequences)
            bisect.insort(free_spaces, free_space)

    add_open_run(capacity, range(sum(histogram.values())))
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            # The best-fit sequence remains the best fit until it has no space for this length.
            free_space = free_spaces.pop(bisect.bisect_left(free_spaces, length))
            sequences = runs_by_free_space[free_space].pop()
            per_sequence = min(free_space // length, count - rank)
            filled = sequences[: (count - rank) // per_sequence]
            plan.append(
                SlotRange(
                    length,
                    rank,
                    per_sequence * len(filled),
                    filled[0],
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += per_sequence * len(filled)
            add_open_run(free_space, sequences[len(filled) :])
            add_open_run(free_space - per_sequence * length, filled)
    return plan


def build_rank_bands(
    plan: list[SlotRange],
) -> tuple[dict[int, int], list[tuple[int, SlotRange]]]:
    """Split each length's ranks into as many equal-width bands as it has slot ranges.

    Returns the band width per length and all overlapping (band, slot range) pairs. This limits the
    fan-out of the range join: short pieces fill gaps in thousands of runs, but each piece joins to
    only about two slot ranges within its band.
    """
    piece_counts = {slots.length: slots.first_rank + slots.count for slots in plan}
    band_counts = Counter(slots.length for slots in plan)
    widths = {
        length: -(-piece_counts[length] // count)
        for length, count in band_counts.items()
    }

    def get_overlapping_bands(slots: SlotRange) -> range:
        width = widths[slots.length]
        return range(
            slots.first_rank // width, (slots.first_rank + slots.count - 1) // width + 1
        )

    return widths, [
        (band, slots) for slots in plan for band in get_overlapping_bands(slots)
    ]


def _with_slots(ranked: DataFrame, plan: list[SlotRange]) -> DataFrame:
    """Join each piece to its `SlotRange` by `length` and `rank`; `turn` is its index in the range."""
    spark = ranked.sparkSession
    widths, bands = build_rank_bands(plan)
    schema = ", ".join(f"{name} bigint" for name in ("band", *SlotRange._fields))
    width_lookup = F.broadcast(
        create_small_df(spark, widths.items(), "length bigint, width bigint")
    )
    slot_lookup = F.broadcast(
        create_small_df(spark, [(band, *slots) for band, slots in bands], schema)
    )
    banded = ranked.join(width_lookup, "length").withColumn(
        "band", F.expr("rank div width")
    )
    joined = banded.join(slot_lookup, ["length", "band"]).withColumn(
        "turn", F.expr("rank - first_rank")
    )
    return joined.filter("turn >= 0 AND turn < count")


class _DocumentEncoder:
    """Per-worker tokenizer wrapper that uses a `WordCache` if the tokenizer discards whitespace."""

    _PROBE = b" It's one,  two\nand\t3 .\r\n\x0b\x0cend "
    _MARK = b"~"
    _WORDS_PER_CALL = 24

    def __init__(self, description: bytes):
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._encode_text(self._MARK)
        encoded_by_word = b"".join(map(self._encode_text, self._PROBE.split()))
        drops_whitespace = encoded_by_word == self._encode_text(self._PROBE)
        self._cache = (
            WordCache(self._encode_words) if drops_whitespace and self._mark else None
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._cache is None:
            return [self._encode_text(text) for text in texts.to_pylist()]
        words = split_words(texts)
        return self._cache.encode(words.vocabulary, words.ids, words.offsets)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, joined by a rare delimiter, to amortize the per-call overhead."""
        encoded = []
        for batch in itertools.batched(words, self._WORDS_PER_CALL):
            parts = self._encode_text((b" %b " % self._MARK).join(batch)).split(
                self._mark
            )
            invalid_split = len(parts) != len(batch) or any(
                len(p) % TOKEN_ID_DTYPE.itemsize for p in parts
            )
            encoded += map(self._encode_text, batch) if invalid_split else parts
        return encoded

    def _encode_text(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        [encoding] = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
