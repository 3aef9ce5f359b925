"""Neighbour list construction, merging and majority voting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.batches import matrix_to_arrow, arrow_to_matrix

NEIGHBOUR_TYPE = "struct<squared_distance: double, id: bigint, label: int>"


def build_neighbour_lists(
    n_queries: int,
    query_idx: np.ndarray,
    sq_distances: np.ndarray,
    points: pa.Table,
    k: int,
) -> pa.ListArray:
    """Return each query's `k` nearest candidates; `points[i]` is a candidate for `query_idx[i]`."""
    order = np.lexsort((points["id"].to_numpy(), sq_distances, query_idx))
    counts = np.bincount(query_idx, minlength=n_queries)
    rank = np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts)
    top_idx = order[rank < k]
    neighbours = points.take(top_idx)
    fields = [
        sq_distances[top_idx],
        *(column.combine_chunks() for column in neighbours.columns),
    ]
    entries = pa.StructArray.from_arrays(
        fields, ["squared_distance", *neighbours.column_names]
    )
    offsets = np.append(0, counts.clip(max=k).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)


def merge_neighbour_lists(
    df: DataFrame, k: int, overlapping: bool = False
) -> DataFrame:
    """Merge partial `neighbours` lists, grouping by all other columns, and keep the `k` nearest."""
    merged = F.sort_array(F.flatten(F.collect_list("neighbours")))
    if overlapping:
        merged = F.array_distinct(merged)
    group_keys = [name for name in df.columns if name != "neighbours"]
    return df.groupBy(*group_keys).agg(F.slice(merged, 1, k).alias("neighbours"))


def majority_vote(labels: Column) -> Column:
    """Return a struct of the most frequent `label` (the smallest on a tie) and its `votes`."""

    def count_votes(label: Column) -> Column:
        votes = F.size(labels) - F.size(F.array_remove(labels, label))
        return F.struct(
            (-votes).alias("order"), label.alias("label"), votes.alias("votes")
        )

    return F.array_min(F.transform(F.array_distinct(labels), count_votes)).dropFields(
        "order"
    )


def cumulative_majority_votes(labels: Column, k: int) -> Column:
    """Return the `majority_vote` label for each prefix of length 1 to `k` of a non-empty array."""

    def vote_on_prefixes(padded: pa.Array, sizes: pa.Array) -> pa.Array:
        label_matrix = arrow_to_matrix(padded)
        candidates = np.sort(label_matrix, axis=1)
        is_valid = np.arange(k) < sizes.to_numpy()[:, None]
        votes = (
            (label_matrix[:, :, None] == candidates[:, None, :]) & is_valid[:, :, None]
        ).cumsum(axis=1)
        return matrix_to_arrow(
            np.take_along_axis(candidates, votes.argmax(axis=2), axis=1)
        )

    padded = F.slice(F.concat(labels, F.array_repeat(F.get(labels, 0), k)), 1, k)
    return F.arrow_udf(vote_on_prefixes, "array<int>")(padded, F.size(labels))
