"""Count each document's private shingles: those that occur in no other component.

The count gives an upper bound on the document's similarity to every document outside its
component, at a cost that is linear in the number of documents.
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
from ebbline.llm.shingles import build_shingle_sets
from ebbline.llm.tasks import iter_bounded_slices

# Target number of shingles per hash partition. A task processes one partition at a time.
PART_SHINGLES = 1 << 19
# To avoid hot keys, a shingle found in more documents than this within one slice is emitted once
# and treated as shared.
MAX_DOC_FREQUENCY = 8

_POSTINGS_SCHEMA = """
    part bigint, common array<bigint>,
    held array<struct<shingle: bigint, doc_id: bigint, component_id: bigint>>
"""


def count_private_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return `doc_id` and `n_private` for each document with at least one private shingle.

    `docs` must have `doc_id`, `component_id`, `n_shingles` and `bytes`. The count is a lower bound,
    since a hash collision can only make a private shingle appear shared.
    """
    parts = max(
        math.ceil((docs.agg(F.sum("n_shingles")).first()[0] or 0) / PART_SHINGLES), 1
    )
    postings = docs.mapInArrow(
        partial(_build_postings, width=width, parts=parts), _POSTINGS_SCHEMA
    )
    counts = postings.groupBy("part").applyInArrow(
        _count, "doc_id bigint, n_private bigint"
    )
    return counts.groupBy("doc_id").agg(F.sum("n_private").alias("n_private"))


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_slices(batches):
        sets = build_shingle_sets(batch["bytes"], width)
        hashes = sets.hashes.view(np.int64)
        is_common = np.bincount(sets.ids) > MAX_DOC_FREQUENCY
        is_rare = ~is_common[sets.ids]
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(sets.offsets))[is_rare]
        common_hashes = hashes[is_common]
        rare_hashes = hashes[sets.ids[is_rare]]
        postings = batch.select(["doc_id", "component_id"]).take(doc_indices)
        postings = postings.add_column(0, "shingle", rare_hashes).to_struct_array()
        part_ids = arrays.distinct(hashes % parts)
        yield pa.record_batch(
            {
                "part": part_ids,
                "common": _group_by_partition(
                    pa.array(common_hashes), common_hashes % parts, part_ids
                ),
                "held": _group_by_partition(postings, rare_hashes % parts, part_ids),
            }
        )


def _group_by_partition(
    values: pa.Array, parts: np.ndarray, unique_parts: np.ndarray
) -> pa.Array:
    order = np.argsort(parts)
    offsets = np.append(np.searchsorted(parts[order], unique_parts), len(order))
    return arrays.to_list_array(values.take(order), offsets)


def _count(part: pa.Table) -> pa.Table:
    shingles, doc_ids, component_ids = map(
        np.asarray, pc.list_flatten(part["held"]).flatten()
    )
    _, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    cross_component = shingles[component_ids != component_ids[first_indices][inverse]]
    shared = np.append(cross_component, pc.list_flatten(part["common"]))
    unique_doc_ids, counts = np.unique(
        doc_ids[~np.isin(shingles, shared)], return_counts=True
    )
    return pa.table({"doc_id": unique_doc_ids, "n_private": counts})
