"""Cross-document passage deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half the minimum passage length, so every passage
contains at least one whole block of its text.

1. The blocks form an index, hash-partitioned into buckets, which is probed with the rolling window
   at every word. A *shard* of documents emits each distinct window once, as a 32-bit hash and a
   count, so a common phrase adds only one entry per shard to its bucket.
2. A window that matches a block other than itself is a *hit*, and is emitted with its context.
3. The hits of a block are shuffled to one group, called a *lane*. Each hit is extended on both
   sides to every possible passage-length window and compared word by word with the others.
   Extensions that also occur in an earlier document are merged into maximal repeated spans.
4. A skewed block with many hits is salted across several lanes. The first occurrences in each lane
   are then compared across lanes by aggregating on the passage text.

Hashes only determine which hits are compared, so collisions cost time but never change the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm import arrays
from ebbline.llm.corpus import text_bytes, deduplicate_by_doc_id
from ebbline.llm.shuffles import lean_steps, with_group_aggregates
from ebbline.llm.spans import with_span_results
from ebbline.llm.tasks import ColumnDict, map_buckets
from ebbline.llm.words import TokenizedWords, split_words
from ebbline.session import get_shuffle_partitions
from ebbline.workspace import materialize

# All text in a shard, and all probes in a bucket, must fit in memory.
SHARD_BYTES = 1 << 22
SHARDS_PER_BUCKET = 2

_PROBE_SCHEMA = "bucket bigint, shard bigint, blocks array<int>, windows array<int>, counts array<int>"
_PROBE_RESULT_SCHEMA = "shard bigint, keys array<bigint>, totals array<bigint>"
_HIT_SCHEMA = "doc_id bigint, start bigint, bytes binary, key bigint, total bigint"
_REPEAT_SCHEMA = "doc_id bigint, start bigint, end bigint, passage binary"
_RESULT_SCHEMA = f"kept_text string, n_words bigint, n_removed bigint, removed_spans {arrays.SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, lane_hits: int = 512
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Runs are matched against
    the original input, and repeats within a document are ignored. `lane_hits` bounds how many hits
    of one block a task compares at once, and does not affect results.

    Adds `kept_text`, `n_words`, `n_removed` and the maximal `removed_spans`, measured in words. Words
    are removed with their trailing whitespace; all other formatting is preserved. Nothing is removed
    from null, empty or short texts. Rows with a null `doc_id` are dropped, and the rest are
    deduplicated by `doc_id`.
    """
    if min_words < 1 or lane_hits < 1:
        raise ValueError("min_words and lane_hits must be at least 1.")
    docs = deduplicate_by_doc_id(docs)
    with lean_steps(docs.sparkSession):
        hits = _find_hits(docs.select("doc_id", text_bytes()), min_words)
        spans = _find_repeated_spans(hits, min_words, lane_hits)
    return with_span_results(docs, spans, _remove_word_spans, _RESULT_SCHEMA)


def _find_hits(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each hit with its context words, its block's `key` and that block's `total` hit count."""
    total_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / SHARD_BYTES), get_shuffle_partitions(texts.sparkSession)
    )
    n_buckets = math.ceil(n_shards / SHARDS_PER_BUCKET)
    block_words = (min_words + 1) // 2

    def build_shard_probes(shard: pa.Table) -> pa.Table:
        return _build_probes(shard, block_words, n_buckets)

    def extract_shard_contexts(shard: pa.Table, probe_results: pa.Table) -> pa.Table:
        return _extract_hit_contexts(
            shard, probe_results, block_words, min_words, n_buckets
        )

    def assign_shards() -> DataFrame:
        eligible_texts = texts.filter(F.length("bytes") >= 2 * min_words - 1)
        return eligible_texts.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
        )

    probes = (
        assign_shards().groupBy("shard").applyInArrow(build_shard_probes, _PROBE_SCHEMA)
    )
    probe_results = materialize(
        probes.groupBy("bucket").applyInArrow(_probe_bucket, _PROBE_RESULT_SCHEMA)
    )
    cogrouped = assign_shards().groupBy("shard").cogroup(probe_results.groupBy("shard"))
    return cogrouped.applyInArrow(extract_shard_contexts, _HIT_SCHEMA)


def _find_repeated_spans(hits: DataFrame, min_words: int, lane_hits: int) -> DataFrame:
    n_lanes = F.ceil(F.col("total") / lane_hits)
    salted_key = F.xxhash64("key", F.pmod(F.xxhash64("doc_id", "start"), n_lanes))
    salted_hits = hits.withColumns({"lane": salted_key, "crowded": n_lanes > 1}).drop(
        "key", "total"
    )
    spans = materialize(
        map_buckets(
            salted_hits, partial(_extend_hits, min_words=min_words), _REPEAT_SCHEMA
        )
    )
    first_occurrences = spans.filter("passage IS NOT NULL")
    shared_passages = with_group_aggregates(
        first_occurrences, "passage", "members > 1", earliest=F.min("doc_id")
    )
    cross_lane_repeats = shared_passages.filter("doc_id > earliest").select(
        *spans.columns
    )
    return (
        spans.filter("passage IS NULL").unionByName(cross_lane_repeats).drop("passage")
    )


def _compute_window_keys(
    words: TokenizedWords, block_words: int, buckets: int
) -> np.ndarray:
    """Compute a key for the window at each word: the bucket in the high bits, then 32 more hash bits."""
    hashes = arrays.compute_rolling_hashes(words.hashes(), block_words)
    return (hashes % np.uint64(buckets << 32)).view(np.int64)


def _build_probes(shard: pa.Table, block_words: int, buckets: int) -> pa.Table:
    """Build one row per bucket with the shard's distinct blocks, distinct windows and window counts."""
    words = split_words(shard["bytes"])
    rows, starts = arrays.window_starts(words.offsets, block_words)
    keys = _compute_window_keys(words, block_words, buckets)[starts]
    blocks = arrays.distinct(keys[(starts - words.offsets[rows]) % block_words == 0])
    windows, counts = np.unique(keys, return_counts=True)
    bucket_ids = arrays.distinct(windows >> 32)
    bucket_bounds = np.append(bucket_ids, buckets) << 32

    def group_by_bucket(values: np.ndarray, sorted_keys: np.ndarray) -> pa.Array:
        return arrays.to_list_array(
            values.astype(np.int32), np.searchsorted(sorted_keys, bucket_bounds)
        )

    return pa.table(
        {
            "bucket": bucket_ids,
            "shard": np.full(len(bucket_ids), shard["shard"][0].as_py()),
            "blocks": group_by_bucket(blocks, blocks),
            "windows": group_by_bucket(windows, windows),
            "counts": group_by_bucket(counts, windows),
        }
    )


def _probe_bucket(probes: pa.Table) -> pa.Table:
    """Return each shard's windows that match a block and occur more than once, with total counts."""
    block_index = pc.unique(pc.list_flatten(probes["blocks"]))
    windows = pc.list_flatten(probes["windows"])
    block_ids = pc.index_in(windows, block_index).fill_null(len(block_index)).to_numpy()
    counts = pc.list_flatten(probes["counts"]).to_numpy()
    totals = arrays.sum_by_item(block_ids, counts, len(block_index) + 1)[block_ids]
    hits = np.flatnonzero((block_ids < len(block_index)) & (totals > 1))
    keys = probes["bucket"][0].as_py() << 32 | windows.to_numpy()[hits].astype(
        np.int64
    ) % (1 << 32)
    probe_offsets = arrays.sizes_to_offsets(
        pc.list_value_length(probes["windows"]).to_numpy()
    )
    hit_offsets = np.searchsorted(hits, probe_offsets)
    probe_results = {
        "shard": probes["shard"],
        "keys": arrays.to_list_array(keys, hit_offsets),
        "totals": arrays.to_list_array(totals[hits], hit_offsets),
    }
    return pa.table(probe_results).filter(np.diff(hit_offsets) > 0)


def _extract_hit_contexts(
    shard: pa.Table,
    probe_results: pa.Table,
    block_words: int,
    min_words: int,
    buckets: int,
) -> pa.Table:
    """Return each hit in a shard with the context words it may be extended over.

    A passage with several hits is anchored to the one with the minimum hash. All its occurrences
    select the same anchor, so they are grouped together and the passage is compared only once.
    """
    words = split_words(shard["bytes"])
    keys = _compute_window_keys(words, block_words, buckets)
    result_indices = (
        pc.index_in(keys, pc.list_flatten(probe_results["keys"]))
        .fill_null(-1)
        .to_numpy()
    )
    precedence = arrays.mix_hashes(keys.view(np.uint64)) >> np.uint64(1)
    precedence[result_indices < 0] = np.iinfo(np.uint64).max
    rows, starts = arrays.window_starts(words.offsets, min_words)
    anchors = arrays.rolling_argmin(precedence, min_words - block_words + 1)[starts]
    has_hit = result_indices[anchors] >= 0
    rows = rows[has_hit]
    starts = starts[has_hit]
    anchors = anchors[has_hit]
    first, last = arrays.runs(anchors)
    byte_starts = words.starts[starts[first]]
    byte_ends = words.ends[starts[last] + min_words - 1]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows[first]),
            "start": starts[first] - words.offsets[rows[first]],
            "bytes": arrays.extract_spans(words.data, byte_starts, byte_ends),
            "key": keys[anchors[first]],
            "total": pc.list_flatten(probe_results["totals"]).take(
                result_indices[anchors[first]]
            ),
        }
    )


def _extend_hits(hits: pa.RecordBatch, min_words: int) -> Iterator[ColumnDict]:
    """Yield repeated spans in a batch of lanes, then the first `passage` occurrences in salted lanes."""
    words = split_words(hits["bytes"])
    rows, starts = arrays.window_starts(words.offsets, min_words)
    passage_ids = arrays.factorize_windows(words.ids, starts, min_words)
    doc_ids = hits["doc_id"].to_numpy()
    min_doc_ids = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_ids, doc_ids[rows])
    is_repeat = doc_ids[rows] > min_doc_ids[passage_ids]
    word_positions = hits["start"].to_numpy()[rows] + starts - words.offsets[rows]

    span_rows, span_starts, span_ends = arrays.merge_spans(
        rows[is_repeat],
        word_positions[is_repeat],
        word_positions[is_repeat] + min_words,
    )
    yield {"doc_id": doc_ids[span_rows], "start": span_starts, "end": span_ends}

    needs_cross_lane_check = (
        ~is_repeat & hits["crowded"].to_numpy(zero_copy_only=False)[rows]
    )
    word_ids = words.ids[
        starts[needs_cross_lane_check, None] + np.arange(min_words)
    ].ravel()
    passages = arrays.to_list_array(
        words.vocabulary.take(word_ids), np.arange(0, len(word_ids) + 1, min_words)
    )
    yield {
        "doc_id": doc_ids[rows[needs_cross_lane_check]],
        "start": word_positions[needs_cross_lane_check],
        "end": word_positions[needs_cross_lane_check] + min_words,
        "passage": pc.binary_join(passages, b" "),
    }


def _remove_word_spans(batch: pa.RecordBatch) -> ColumnDict:
    words = split_words(batch["bytes"])
    rows, starts, ends = arrays.merge_span_lists(batch["spans"])
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[rows] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[rows] + ends], words.byte_offsets[rows + 1]
    )
    kept_text = arrays.remove_spans(
        words.data, words.byte_offsets, byte_starts, byte_ends
    )
    return {
        "kept_text": kept_text.view(pa.string()),
        "n_words": np.diff(words.offsets),
        "n_removed": arrays.sum_by_item(rows, ends - starts, len(batch)),
        "removed_spans": arrays.to_span_lists(rows, starts, ends, len(batch)),
    }
