"""Approximate nearest neighbours in high dimensions, where spatial partitioning prunes poorly.

Vectors are sorted by a random hyperplane hash and compared only within consecutive blocks of that
ordering (sorting LSH). Block sizes are independent of the data distribution, so clusters and
duplicates cannot cause skew. The search is repeated with larger blocks, and then more orderings,
until the results for a sample of probe vectors are within tolerance of their exact neighbours.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.draws import DEFAULT_SEED
from ebbline.functions.vectors import entries
from ebbline.operators.batches import matrix_to_arrow, arrow_to_matrix
from ebbline.operators.neighbours.lists import (
    NEIGHBOUR_TYPE,
    merge_neighbour_lists,
    build_neighbour_lists,
)
from ebbline.operators.ranking import top_n_per_group, running_aggregates
from ebbline.operators.sampling import sample_rows
from ebbline.sources.tables import create_small_df
from ebbline.workspace import materialize

NUM_PROBES = 256
NUM_HYPERPLANES = 48
# A task holds one block in memory. Each ordering shuffles all vectors, so grow the blocks first.
MIN_BLOCK, MAX_BLOCK = 128, 65_536
INITIAL_ORDERINGS = 3
# Maximum number of pairwise distances a task holds in memory at once.
MAX_PAIRS = 1 << 22

_RESULT_SCHEMA = f"id bigint, neighbours array<{NEIGHBOUR_TYPE}>"


def find_approximate_neighbours(
    points: DataFrame, k: int = 5, slack: float = 0.03, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find `k` approximate neighbours of each point, excluding itself, with exact distances.

    `slack` is the maximum relative error of the probes' total neighbour distance against an exact
    search. Raise `ArithmeticError` if it is not met after several times an exact search's work.
    """
    points = materialize(points.select("id", "vector", "label"))
    probes = sample_rows(points, NUM_PROBES, ["id"], seed).toArrow()
    if not probes.num_rows:
        return create_small_df(points.sparkSession, [], _RESULT_SCHEMA)
    is_probe = F.col("id").isin(probes["id"].to_pylist())
    max_distance_sum = (1 + slack) * _exact_distance_sum(points, probes, k)
    centre = np.median(arrow_to_matrix(probes["vector"]), axis=0)
    rng = np.random.default_rng(seed)

    best = None
    for n_orderings, block_size in generate_search_params(points.count()):
        normals = rng.standard_normal((len(centre), n_orderings * NUM_HYPERPLANES))
        block_results = _search_blocks(
            points, centre, normals, max(block_size, k + 1), k
        )
        candidates = block_results if best is None else block_results.unionByName(best)
        best = materialize(merge_neighbour_lists(candidates, k, overlapping=True))
        if (
            _sum_distances(best.filter(is_probe).select(F.inline("neighbours")))
            <= max_distance_sum
        ):
            return best
    raise ArithmeticError(
        f"The neighbours found are more than {slack:.1%} too far away."
    )


def generate_search_params(n_points: int) -> Iterator[tuple[int, int]]:
    """Yield the number of orderings and block size per attempt, doubling the work each time."""
    n_orderings = INITIAL_ORDERINGS
    block_size = min(max(8 * math.isqrt(n_points), MIN_BLOCK), MAX_BLOCK)
    while True:
        yield n_orderings, block_size
        if n_orderings * block_size >= INITIAL_ORDERINGS * n_points:
            return
        if 2 * block_size <= MAX_BLOCK:
            block_size *= 2
        else:
            n_orderings *= 2


def _search_blocks(
    points: DataFrame, centre: np.ndarray, normals: np.ndarray, block_size: int, k: int
) -> DataFrame:
    """Find each point's `k` nearest neighbours within its block, once per ordering."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        bits = ((arrow_to_matrix(vectors) - centre) @ normals > 0).reshape(
            len(vectors), -1, NUM_HYPERPLANES
        )
        return matrix_to_arrow(bits @ (1 << np.arange(NUM_HYPERPLANES)))

    # Sort only ids and hash keys; join the vectors back once all blocks are assigned.
    hashed = points.select(
        "id", F.arrow_udf(hash_vectors, "array<bigint>")("vector").alias("keys")
    )
    sort_keys = hashed.select("id", entries("keys", "ordering", "key"))
    ranked = running_aggregates(
        sort_keys, ["key", "id"], {"place": ("sum", "1L")}, ["ordering"]
    )
    # Merge the remainder into the last full block, so no block is too small to give k neighbours.
    block_sql = f"least((place - 1) DIV {block_size}, greatest(place_overall DIV {block_size} - 1, 0))"
    assignments = ranked.groupBy("id").agg(
        F.expr(f"collect_list(struct(ordering, {block_sql} AS block)) AS blocks")
    )
    members = points.join(assignments, "id").select(
        "id", "vector", "label", F.inline("blocks")
    )
    return members.groupBy("ordering", "block").applyInArrow(
        lambda block: _find_nearest_excluding_self(block, block, k), _RESULT_SCHEMA
    )


def _exact_distance_sum(points: DataFrame, probes: pa.Table, k: int) -> float:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_excluding_self(
                probes, pa.Table.from_batches([batch]), k
            ).to_batches()

    candidates = points.mapInArrow(search_batches, _RESULT_SCHEMA).selectExpr(
        "id AS probe", "inline(neighbours)"
    )
    return _sum_distances(
        top_n_per_group(candidates, ["probe"], ["squared_distance"], k)
    )


def _sum_distances(neighbours: DataFrame) -> float:
    return neighbours.agg(F.sum(F.sqrt("squared_distance"))).first()[0] or 0.0


def _find_nearest_excluding_self(
    queries: pa.Table, points: pa.Table, k: int
) -> pa.Table:
    """Select neighbours by matrix product, then recompute distances to avoid its rounding error."""
    query_vectors = arrow_to_matrix(queries["vector"])
    point_vectors = arrow_to_matrix(points["vector"])
    query_ids = queries["id"].to_numpy()
    point_ids = points["id"].to_numpy()
    centre = point_vectors.mean(axis=0)
    centred = point_vectors - centre
    sq_norms = np.square(centred).sum(axis=1)
    n_nearest = min(k, len(point_vectors))
    batch_size = max(MAX_PAIRS // len(point_vectors), 1)
    nearest = []
    for start in range(0, len(query_vectors), batch_size):
        scores = (
            sq_norms
            - 2 * (query_vectors[start : start + batch_size] - centre) @ centred.T
        )
        scores[query_ids[start : start + batch_size, None] == point_ids] = np.inf
        nearest.append(
            scores.argpartition(n_nearest - 1, axis=1)[:, :n_nearest].flatten()
        )
    query_idx = np.arange(len(query_vectors)).repeat(n_nearest)
    point_idx = np.concatenate(nearest)
    not_self = query_ids[query_idx] != point_ids[point_idx]
    query_idx = query_idx[not_self]
    point_idx = point_idx[not_self]
    sq_distances = np.square(query_vectors[query_idx] - point_vectors[point_idx]).sum(
        axis=1
    )
    candidates = points.select(["id", "label"]).take(point_idx)
    neighbour_lists = build_neighbour_lists(
        len(query_vectors), query_idx, sq_distances, candidates, k
    )
    return pa.table({"id": queries["id"], "neighbours": neighbour_lists})
