"""Exact top-k search using columnar branch and bound, based on BOND (de Vries et al., 2002).

Queries and candidates are hash-partitioned into size-bounded blocks, and each task processes one
block of each. It stores the candidates by dimension and accumulates scores a few dimensions at a
time. The contribution of the remaining dimensions is bounded by the product of the two remaining
norms. Candidates that can no longer reach the k-th best score are pruned, and the rest compacted.
"""

import itertools
import math
from collections.abc import Iterable
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import ColumnOrName
from ebbline.llm.corpus import deduplicate_by_key
from ebbline.operators.ranking import top_n_per_group
from ebbline.workspace import materialize

Metric = Literal["inner_product", "euclidean"]

# Number of dimension blocks over which scores are accumulated.
DIMENSION_BLOCKS = 8
# Number of queries searched in one vectorized batch.
QUERY_BATCH_SIZE = 32
# Compact once the unpruned fraction falls below this; until then a dense matrix product is cheaper.
COMPACTION_THRESHOLD = 1 / 32

# Widen bounds by this fraction of the maximum possible score to allow for rounding error.
_BOUND_TOLERANCE = 1e-9


def quantize_vector(vector: ColumnOrName, scale: float = 1_024) -> Column:
    """Quantize each component x to the long floor(`scale` * x), clamped to the range of a long.

    Returns null if any component is null or non-finite.
    """
    doubles = F.transform(vector, lambda x: x.cast("double"))
    all_finite = F.forall(
        doubles, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. A query never matches its own id. The score
    is the inner product or the negated squared distance, and ties go to the smaller `vec_id`. Rows
    with a null id, vector or component are ignored. Shorter vectors are zero-padded, and duplicate
    ids are resolved by keeping the greatest vector. The job fails if a top score overflows a long.
    `block_rows` limits memory per task and does not affect results.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be at least 1, and the measure 'inner_product' or 'euclidean'."
        )
    query_df, n_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    candidate_df, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_rows
    )

    def group_by_tile(df: DataFrame, other_block_col: str, n_blocks: int):
        replicated = df.withColumn(
            other_block_col, F.expr(f"explode(sequence(0L, {n_blocks - 1}L))")
        )
        return replicated.groupBy("query_block", "candidate_block")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        results = _search_tile(tile_queries, tile_candidates, k, metric)
        return pa.table(list(results), names=["query_id", "vec_id", "score"])

    cogrouped = group_by_tile(query_df, "candidate_block", n_candidate_blocks).cogroup(
        group_by_tile(candidate_df, "query_block", n_query_blocks)
    )
    local_top_k = cogrouped.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, name="rank"
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their block ids, and the number of blocks."""
    df = vectors.select("vec_id", F.col("vector").cast("array<bigint>"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.array_size("vector")
    valid_df = materialize(
        deduplicate_by_key(df, "vec_id", "vector").filter(has_no_nulls)
    )
    n_blocks = max(math.ceil(valid_df.count() / block_rows), 1)
    return (
        valid_df.withColumn(block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))),
        n_blocks,
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, metric: Metric
) -> np.ndarray:
    """Return each query's top `k` in a tile as three rows: query ids, candidate ids and scores."""
    results = [np.zeros((3, 0), np.int64)]
    if not (len(queries) and len(candidates)):
        return results[0]
    matrix = _to_padded_matrix(
        pa.chunked_array([*queries["vector"].chunks, *candidates["vector"].chunks])
    )
    query_matrix = matrix[: len(queries)]
    candidate_matrix = matrix[len(queries) :]
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    # For a fixed query q, ranking candidates c by distance equals ranking by dot(q, c) - |c|^2 / 2.
    base = np.square(candidate_matrix, dtype=float).sum(axis=1) * (
        -0.5 if metric == "euclidean" else 0
    )

    candidate_block = VerticalBlock(candidate_matrix, base)
    for start in range(0, len(query_matrix), QUERY_BATCH_SIZE):
        # Request k + 1 candidates, because one of them may be the query itself.
        query_idx, candidate_idx = candidate_block.contenders(
            query_matrix[start : start + QUERY_BATCH_SIZE], k + 1
        )
        not_self = query_ids[start + query_idx] != candidate_ids[candidate_idx]
        query_idx, candidate_idx = start + query_idx[not_self], candidate_idx[not_self]
        pairs = (
            (q[query_idx], c[candidate_idx])
            for q, c in zip(query_matrix.T, candidate_matrix.T)
        )
        matches = np.stack(
            [
                query_ids[query_idx],
                candidate_ids[candidate_idx],
                _compute_exact_scores(pairs, metric),
            ]
        )
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        results.append(
            matches[
                :,
                np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
                < k,
            ]
        )
    return np.hstack(results)


def _compute_exact_scores(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], metric: Metric
) -> np.ndarray:
    """Compute integer scores from per-dimension pairs of query and candidate components.

    Int64 sums wrap around, so they are exact as long as the total fits. A separate floating-point
    sum detects overflow.
    """

    def score_dimension(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return -np.square(a - b) if metric == "euclidean" else a * b

    exact, approx = 0, 0.0
    for a, b in pairs:
        exact = exact + score_dimension(a, b)
        approx = approx + score_dimension(a.astype(float), b)
    if np.any(np.abs(approx) >= 2.0**63):
        raise OverflowError(
            "A score does not fit a long; quantize with a smaller scale."
        )
    return exact


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


class VerticalBlock:
    """Columnar candidate vectors, largest-norm dimension first, with initial scores of `base`."""

    def __init__(self, vectors: np.ndarray, base: np.ndarray):
        self._order = np.argsort(-np.square(vectors, dtype=float).sum(axis=0))
        self._columns = np.ascontiguousarray(vectors.T[self._order], float)
        self._base = base.astype(float)
        self._cuts = np.unique(
            np.linspace(0, vectors.shape[1], DIMENSION_BLOCKS + 1).astype(int)
        )
        self._remaining = self._remaining_norms(self._columns)

    def contenders(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, candidate) indices for a superset of each query's top `k` and all ties."""
        query_columns = queries.T[self._order].astype(float)
        remaining_norms = self._remaining_norms(query_columns)
        tolerance = _BOUND_TOLERANCE * (
            remaining_norms[0] * self._remaining[0].max() + np.abs(self._base).max()
        )
        lower_bound = np.full(len(queries), -np.inf)
        blocks = enumerate(itertools.pairwise(self._cuts), 1)

        scores = np.tile(self._base, (len(queries), 1))
        for next_block, (start, end) in blocks:
            scores += query_columns[start:end].T @ self._columns[start:end]
            lower_bound = np.maximum(
                lower_bound,
                self._kth_score_of_leaders(query_columns, scores, end, k) - tolerance,
            )
            is_active = (
                scores
                + np.outer(remaining_norms[next_block], self._remaining[next_block])
                >= lower_bound[:, None]
            )
            if np.count_nonzero(is_active) < COMPACTION_THRESHOLD * is_active.size:
                break

        query_idx, candidate_idx = np.nonzero(is_active)
        partial_scores = scores[query_idx, candidate_idx]
        for next_block, (start, end) in blocks:
            terms = (
                query_columns[start:end, query_idx]
                * self._columns[start:end, candidate_idx]
            )
            partial_scores += terms.sum(axis=0)
            upper_bound = (
                partial_scores
                + remaining_norms[next_block, query_idx]
                * self._remaining[next_block, candidate_idx]
            )
            keep = upper_bound >= lower_bound[query_idx]
            query_idx = query_idx[keep]
            candidate_idx = candidate_idx[keep]
            partial_scores = partial_scores[keep]
        return query_idx, candidate_idx

    def _remaining_norms(self, columns: np.ndarray) -> np.ndarray:
        """Return a matrix whose row b holds each vector's norm from dimension block b onward."""
        squared_norms = np.add.reduceat(np.square(columns), self._cuts[:-1], axis=0)
        suffix_sums = np.cumsum(squared_norms[::-1], axis=0)[::-1]
        return np.sqrt(np.vstack([suffix_sums, np.zeros(columns.shape[1])]))

    def _kth_score_of_leaders(
        self, query_columns: np.ndarray, scores: np.ndarray, end: int, k: int
    ) -> np.ndarray:
        """Lower-bound each query's k-th best score by the lowest full score in its current top k."""
        top_k_idx = np.argpartition(scores, -min(k, scores.shape[1]), axis=1)[:, -k:]
        remaining_scores = np.einsum(
            "dq,dqk->qk", query_columns[end:], self._columns[end:, top_k_idx]
        )
        return (np.take_along_axis(scores, top_k_idx, axis=1) + remaining_scores).min(
            axis=1
        )
