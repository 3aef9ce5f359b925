"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A corpus-wide suffix array would not fit on one machine, and is not needed. Two suffixes that share
their first `min_bytes` bytes also share the minimizer (minimum-hash substring) of that prefix,
called the *anchor*. Suffixes can therefore be partitioned by anchor and sorted within each group.

1. Split texts into *segments*: runs of consecutive suffixes with the same anchor. Only offsets are
   stored. A segment with a unique anchor cannot be a duplicate, which rules out most of a corpus.
2. Fetch the bytes of the remaining segments and shuffle them by anchor into size-bounded buckets
   (the `lane` column). Identical segments are represented by their first occurrence. Each task
   builds the suffix and LCP arrays of its buckets and derives the LPF of each suffix. An LPF of at
   least `min_bytes` marks a duplicate.
3. A skewed anchor is salted across several buckets, so first occurrences in different buckets may
   still be duplicates. These get longer, more selective anchors and are matched in another round.

Hashes only determine which suffixes are compared. Every match is found by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm import arrays
from ebbline.llm.corpus import text_bytes, deduplicate_by_doc_id
from ebbline.llm.shuffles import lean_steps, with_group_aggregates
from ebbline.llm.spans import collect_spans, with_span_results
from ebbline.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from ebbline.llm.tasks import ColumnDict, iter_bounded_slices, map_buckets
from ebbline.workspace import materialize

# Long enough that common phrases rarely become anchors.
INITIAL_ANCHOR_BYTES = 64
# Each round divides the number of candidate anchor positions per suffix by this factor.
NARROWING_FACTOR = 6
# Minimum length of the substrings that are hashed to select an anchor.
SELECTOR_BYTES = 8
# Batches for hashing texts and sorting buckets are sized to fit the CPU cache.
HASH_BATCH_BYTES = 1 << 15
SORT_BATCH_BYTES = 1 << 17
BUCKET_BYTES = 1 << 15

_SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, anchor bigint, recurs boolean"
)
_EXCERPT_SCHEMA = """
    doc_id bigint, start bigint, bytes binary, lane bigint, crowded boolean, recurs boolean
"""
_RESULT_SCHEMA = (
    f"kept binary, n_bytes bigint, n_removed bigint, removed_spans {arrays.SPANS_TYPE}"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    lane_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by offset. If `keep_first` is false, the first
    occurrence is removed too. Matches may overlap, never cross documents, and are computed on the
    original input. `lane_bytes` limits how much a task sorts at once and does not affect results.

    Adds `kept`, the remaining bytes (binary, as removal may split a character), `n_bytes`,
    `n_removed` and the maximal `removed_spans`. Nothing is removed from null, empty or short texts.
    Rows with a null `doc_id` are dropped, and rows with the same `doc_id` count as one document.
    """
    docs = deduplicate_by_doc_id(docs)
    with lean_steps(docs.sparkSession):
        spans = _find_repeated_spans(docs, min_bytes, keep_first, lane_bytes)
    return with_span_results(docs, spans, _remove_byte_spans, _RESULT_SCHEMA)


def count_repeated_bytes(
    docs: DataFrame, min_bytes: int, lane_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `doc_id` and `n_removed` for each document `remove_repeated_bytes` would shorten.

    The spans are not joined back to the texts, which avoids one shuffle of the text data.
    """

    def count_covered_bytes(spans: pa.Array) -> pa.Array:
        rows, starts, ends = arrays.merge_span_lists(spans)
        return pa.array(arrays.sum_by_item(rows, ends - starts, len(spans)))

    with lean_steps(docs.sparkSession):
        spans = collect_spans(
            _find_repeated_spans(
                deduplicate_by_doc_id(docs), min_bytes, True, lane_bytes
            )
        )
    return spans.select(
        "doc_id", F.arrow_udf(count_covered_bytes, "bigint")("spans").alias("n_removed")
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, keep_first: bool, lane_bytes: int
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    texts = docs.select("doc_id", text_bytes())
    lane_bytes = max(lane_bytes, 4 * min_bytes)
    choices = min_bytes - min(INITIAL_ANCHOR_BYTES, (min_bytes + 1) // 2) + 1
    segment_fn = partial(_segment_texts, min_bytes=min_bytes, choices=choices)
    candidates = _deal_to_lanes(
        materialize(texts.mapInArrow(segment_fn, _SEGMENT_SCHEMA)), lane_bytes
    )
    spans_by_doc = materialize(collect_spans(candidates, "lane", "crowded", "recurs"))
    segments = texts.join(spans_by_doc, "doc_id").mapInArrow(
        _extract_segment_bytes, _EXCERPT_SCHEMA
    )

    spans_by_round = []
    while True:
        choices = max(choices // NARROWING_FACTOR, 1)
        match_fn = partial(
            _match_buckets, min_bytes=min_bytes, keep_first=keep_first, choices=choices
        )
        results = materialize(
            map_buckets(
                segments, match_fn, f"{_SEGMENT_SCHEMA}, bytes binary", SORT_BATCH_BYTES
            )
        )
        spans_by_round.append(
            results.filter("anchor IS NULL").select("doc_id", "start", "end")
        )
        unresolved = results.filter("anchor IS NOT NULL")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, spans_by_round)
        segments = _deal_to_lanes(unresolved, lane_bytes)


def _deal_to_lanes(segments: DataFrame, lane_bytes: int) -> DataFrame:
    """Keep segments whose anchor occurs more than once and assign each a salted bucket (`lane`)."""
    candidates = with_group_aggregates(
        segments,
        "anchor",
        having="members > 1 OR periodic",
        periodic=F.max("recurs"),
        lanes=F.ceil(F.sum(F.col("end") - F.col("start")) / lane_bytes),
    )
    bucket_id = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id", "start"), "lanes"))
    bucketed = candidates.withColumns(
        {"lane": bucket_id, "crowded": F.col("lanes") > 1}
    )
    return bucketed.drop("anchor", "members", "periodic", "lanes")


def _segment_texts(
    batches: Iterator[pa.RecordBatch], min_bytes: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split full texts into segments, processing long texts in overlapping chunks."""
    for batch in iter_bounded_slices(batches, HASH_BATCH_BYTES):
        data, offsets = arrays.to_byte_buffers(batch["bytes"])
        doc_ids = batch["doc_id"].to_numpy()
        for chunk_start in range(0, len(data) - min_bytes + 1, 2 * HASH_BATCH_BYTES):
            chunk = data[
                chunk_start : chunk_start + 2 * HASH_BATCH_BYTES + min_bytes - 1
            ]
            chunk_offsets = np.clip(offsets - chunk_start, 0, len(chunk))
            rows, starts = arrays.window_starts(chunk_offsets, min_bytes)
            rows, segments = _build_segments(chunk, rows, starts, min_bytes, choices)
            shift = chunk_start - offsets[rows]
            doc_spans = {
                "start": segments["start"] + shift,
                "end": segments["end"] + shift,
            }
            yield pa.record_batch({"doc_id": doc_ids[rows]} | segments | doc_spans)


def _build_segments(
    data: np.ndarray, rows: np.ndarray, starts: np.ndarray, min_bytes: int, choices: int
) -> tuple[np.ndarray, ColumnDict]:
    """Group the suffixes at `starts` into segments and return their row indices and columns.

    Each suffix has `choices` overlapping candidate anchors in its first `min_bytes` bytes. The
    anchor offset is the offset of the minimum-hash *selector* substring, modulo `choices`. For long
    anchors, this mod-minimizer yields about half as many segments as a standard minimizer (Groot
    Koerkamp and Pibiri, 2024). `recurs` flags segments that contain their anchor more than once and
    may therefore match themselves.
    """
    anchor_len = min_bytes - choices + 1
    selector_len = min(
        SELECTOR_BYTES + (anchor_len - SELECTOR_BYTES) % choices, anchor_len
    )
    hashes = arrays.compute_rolling_hashes(data, anchor_len)
    if selector_len == anchor_len:
        anchor_positions = arrays.rolling_argmin(hashes, choices)[starts]
    else:
        min_positions = arrays.rolling_argmin(
            arrays.compute_rolling_hashes(data, selector_len),
            min_bytes - selector_len + 1,
        )
        anchor_positions = starts + (min_positions[starts] - starts) % choices
    anchors = hashes[anchor_positions]
    first, last = arrays.runs(anchors, rows, starts - np.arange(len(starts)))
    return rows[first], {
        "start": starts[first],
        "end": starts[last] + min_bytes,
        "anchor": anchors[first].view(np.int64),
        "recurs": anchor_positions[first] != anchor_positions[last],
    }


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_slices(batches):
        data, offsets = arrays.to_byte_buffers(batch["bytes"])
        rows = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())
        spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
        starts, ends = (
            offsets[rows] + spans[name].to_numpy() for name in ("start", "end")
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": spans["start"],
                "bytes": arrays.extract_spans(data, starts, ends),
                "lane": spans["lane"],
                "crowded": spans["crowded"],
                "recurs": spans["recurs"],
            }
        )


def _match_buckets(
    lanes: pa.RecordBatch, min_bytes: int, keep_first: bool, choices: int
) -> Iterator[ColumnDict]:
    """Yield the duplicate spans in a batch of buckets, then segments that need another round."""
    lanes = lanes.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    content_ids = lanes["bytes"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    is_removed = counts[content_ids] > 1
    is_removed[first_indices] &= not keep_first
    duplicates = lanes.filter(is_removed)
    ends = pc.add(duplicates["start"], pc.binary_length(duplicates["bytes"]))
    yield {"doc_id": duplicates["doc_id"], "start": duplicates["start"], "end": ends}

    # Skip segments whose anchor is unique after deduplication, as they cannot match anything else.
    distinct = lanes.take(first_indices)
    _, bucket_idx, bucket_sizes = np.unique(
        distinct["lane"], return_inverse=True, return_counts=True
    )
    may_match = np.logical_or(distinct["crowded"], distinct["recurs"]) | (
        bucket_sizes[bucket_idx] > 1
    )
    candidates = distinct.filter(may_match)
    if len(candidates):
        yield from _match_suffixes(candidates, min_bytes, keep_first, choices)


def _match_suffixes(
    lanes: pa.RecordBatch, min_bytes: int, keep_first: bool, choices: int
) -> Iterator[ColumnDict]:
    doc_ids = lanes["doc_id"].to_numpy()
    segment_starts = lanes["start"].to_numpy()
    data, offsets = arrays.to_byte_buffers(lanes["bytes"])
    rows, starts = arrays.window_starts(offsets, min_bytes)
    local_starts = starts - offsets[rows]

    # Suffixes are numbered in corpus order, so the entries of the suffix array serve as positions.
    suffix_array, lcp = build_suffix_array(data, offsets, starts)
    match_lengths = np.empty(len(suffix_array), np.int64)
    match_lengths[suffix_array] = lpf = longest_previous_factors(
        suffix_array, lcp, min_bytes
    )
    is_unresolved = (match_lengths == 0) & lanes["crowded"].to_numpy(
        zero_copy_only=False
    )[rows]
    if not keep_first:
        match_lengths[suffix_array] = np.maximum(
            lpf, longest_previous_factors(-suffix_array, lcp, min_bytes)
        )

    matches = np.flatnonzero(match_lengths)
    row, start, end = arrays.merge_spans(
        rows[matches], local_starts[matches], (local_starts + match_lengths)[matches]
    )
    yield {
        "doc_id": doc_ids[row],
        "start": segment_starts[row] + start,
        "end": segment_starts[row] + end,
    }
    if is_unresolved.any():
        row, next_segments = _build_segments(
            data, rows[is_unresolved], starts[is_unresolved], min_bytes, choices
        )
        shift = segment_starts[row] - offsets[row]
        yield next_segments | {
            "doc_id": doc_ids[row],
            "bytes": arrays.extract_spans(
                data, next_segments["start"], next_segments["end"]
            ),
            "start": next_segments["start"] + shift,
            "end": next_segments["end"] + shift,
        }


def _remove_byte_spans(batch: pa.RecordBatch) -> ColumnDict:
    data, offsets = arrays.to_byte_buffers(batch["bytes"])
    rows, starts, ends = arrays.merge_span_lists(batch["spans"])
    return {
        "kept": arrays.remove_spans(
            data, offsets, offsets[rows] + starts, offsets[rows] + ends
        ),
        "n_bytes": np.diff(offsets),
        "n_removed": arrays.sum_by_item(rows, ends - starts, len(batch)),
        "removed_spans": arrays.to_span_lists(rows, starts, ends, len(batch)),
    }
