"""Exact nearest neighbour search in low dimensions, implemented as a spatial join.

A bounded sample of the training points is used to partition space into balanced cells. The sample
also gives an upper bound on each query's k-th neighbour distance, so a query is routed only to the
few cells within that radius. Each cell is searched independently and the results are merged. The
sample affects only how the work is distributed, never the result.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from ebbline.functions.draws import DEFAULT_SEED, uniform_draw
from ebbline.functions.vectors import entries
from ebbline.operators.batches import arrow_to_matrix
from ebbline.operators.neighbours.cells import KDTreePartitioner
from ebbline.operators.neighbours.lists import (
    NEIGHBOUR_TYPE,
    majority_vote,
    merge_neighbour_lists,
    build_neighbour_lists,
    cumulative_majority_votes,
)
from ebbline.operators.ranking import top_n_per_group
from ebbline.operators.sampling import assign_folds
from ebbline.sources.tables import create_small_df
from ebbline.workspace import materialize

NO_FOLD = -1

POINTS_PER_CELL = 8_192
MIN_CELLS = 8
MAX_SAMPLE_SIZE = 2_000_000
# Sample points per cell and points per search block within a cell, both as multiples of k.
SAMPLE_PER_NEIGHBOUR = 8
BLOCK_SIZE_PER_NEIGHBOUR = 3
MAX_POINTS_PER_TASK = 2_000_000
QUERIES_PER_LANE = 50_000
QUERY_BATCH_SIZE = 2_048

_RESULT_SCHEMA = f"id bigint, skip_fold int, neighbours array<{NEIGHBOUR_TYPE}>"


def find_nearest_neighbours(train: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find the `k` nearest training points for each query.

    If `train` has a `fold` column, points in a query's `skip_fold` are excluded from its search.
    """
    if "fold" not in train.columns:
        train = train.withColumn("fold", F.lit(0))
    if "skip_fold" not in queries.columns:
        queries = queries.withColumn("skip_fold", F.lit(NO_FOLD))
    # Among duplicate vectors in a fold, only the k lowest ids can be selected as neighbours.
    candidates = top_n_per_group(train, ["vector", "fold"], ["id"], k)
    points = materialize(candidates.select("id", "vector", "label", "fold"))
    n_points = points.count()
    if not n_points:
        return create_small_df(train.sparkSession, [], _RESULT_SCHEMA)

    sample = _sample_points(points, n_points, k)
    tree = KDTreePartitioner(
        arrow_to_matrix(sample["vector"]), SAMPLE_PER_NEIGHBOUR * k
    )
    routed_queries = materialize(
        _route_queries_to_cells(queries, tree, sample["fold"].to_numpy(), k)
    )
    cell_udf = F.arrow_udf(
        lambda vectors: pa.array(tree.home(arrow_to_matrix(vectors))), "bigint"
    )
    n_shards = math.ceil(n_points / len(tree.members) / MAX_POINTS_PER_TASK)
    cogrouped = cogroup_by_cell(
        routed_queries, points.withColumn("cell", cell_udf("vector")), n_shards
    )
    results = cogrouped.applyInArrow(
        lambda left, right: _search_cell(left, right, k), _RESULT_SCHEMA
    )
    return merge_neighbour_lists(results, k).where(F.size("neighbours") > 0)


def knn_classify(train: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Classify queries by k-NN vote, returning `prediction`, `votes` and `farthest_distance`."""
    predictions = find_nearest_neighbours(train, queries, k).withColumn(
        "winner", majority_vote(F.col("neighbours.label"))
    )
    return predictions.selectExpr(
        "id",
        "winner.label AS prediction",
        "winner.votes AS votes",
        "sqrt(element_at(neighbours, -1).squared_distance) AS farthest_distance",
    )


def knn_validation_curve(
    points: DataFrame, max_k: int = 20, folds: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the k-NN `train_accuracy` and `cv_accuracy` for each `k` up to `max_k`.

    A single search covers every fold and every k: each point is queried once against all points
    and once with its own fold held out, and smaller values of k use a prefix of the neighbour list.
    """
    train = materialize(assign_folds(points, ["id"], folds, seed=seed))
    queries = train.selectExpr(
        "id", "vector", f"explode(array({NO_FOLD}, fold)) AS skip_fold"
    )
    results = find_nearest_neighbours(train, queries, max_k).join(
        train.select("id", "label"), "id"
    )
    labels_by_k = cumulative_majority_votes(F.col("neighbours.label"), max_k)
    predictions = results.select(
        "skip_fold", "label", entries(labels_by_k, "index", "prediction")
    )
    accuracy = predictions.groupBy("index", "skip_fold").agg(
        F.expr("avg(int(prediction = label)) AS share")
    )
    return accuracy.groupBy(F.expr("index + 1 AS k")).agg(
        F.expr(f"avg(share) FILTER (WHERE skip_fold = {NO_FOLD}) AS train_accuracy"),
        F.expr(f"avg(share) FILTER (WHERE skip_fold != {NO_FOLD}) AS cv_accuracy"),
    )


def _sample_points(points: DataFrame, n_points: int, k: int) -> pa.Table:
    n_cells = max(math.ceil(n_points / POINTS_PER_CELL), MIN_CELLS)
    sample_size = min(2 * n_cells * SAMPLE_PER_NEIGHBOUR * k, MAX_SAMPLE_SIZE)
    sample = points.where(uniform_draw(["id"], "cells") * n_points < sample_size)
    return sample.select("vector", "fold").limit(2 * sample_size).toArrow()


def _route_queries_to_cells(
    queries: DataFrame, cells: KDTreePartitioner, sample_folds: np.ndarray, k: int
) -> DataFrame:
    """Return one row per query and `cell` that may contain one of its neighbours."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(map(_iter_query_batches, batches)):
            vectors = arrow_to_matrix(batch["vector"])
            sq_radius = cells.reach(
                vectors, k, sample_folds, batch["skip_fold"].to_numpy()
            )
            query_idx, cell_ids = cells.within(vectors, sq_radius)
            routed = batch.take(query_idx).append_column(
                "reach", pa.array(sq_radius[query_idx])
            )
            yield routed.append_column("cell", pa.array(cell_ids))

    schema = "id bigint, vector array<double>, skip_fold int, reach double, cell bigint"
    return queries.select("id", "vector", "skip_fold").mapInArrow(route_batches, schema)


def cogroup_by_cell(
    queries: DataFrame, points: DataFrame, n_shards: int
) -> PandasCogroupedOps:
    """Cogroup routed queries and training points by cell, in groups of bounded size.

    A cell's queries are salted and its points split into `n_shards`; every salt is paired with
    every shard. The salt count table has at most one row per cell, so it can be broadcast.
    """
    salt_counts = F.broadcast(
        queries.groupBy("cell").agg(
            F.ceil(F.count("*") / QUERIES_PER_LANE).alias("lanes")
        )
    )
    salted_queries = queries.join(salt_counts, "cell").selectExpr(
        *queries.columns,
        "pmod(xxhash64(id), lanes) AS lane",
        f"explode(sequence(0L, {n_shards - 1})) AS shard",
    )
    sharded_points = points.join(salt_counts, "cell", "left").selectExpr(
        *points.columns,
        "explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane",
        f"pmod(xxhash64(id), {n_shards}) AS shard",
    )
    group_keys = "cell", "lane", "shard"
    return salted_queries.groupBy(*group_keys).cogroup(
        sharded_points.groupBy(*group_keys)
    )


def _search_cell(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Find each query's nearest neighbours within one cell using a local k-d tree."""
    candidates = points.select(["id", "label"])
    empty_idx = np.zeros(0, dtype=np.int64)
    chunks = [
        build_neighbour_lists(0, empty_idx, np.zeros(0), candidates.take(empty_idx), k)
    ]
    if not points.num_rows:
        queries = queries.slice(0, 0)
    folds = points["fold"].to_numpy()
    tree = KDTreePartitioner(
        arrow_to_matrix(points["vector"]), BLOCK_SIZE_PER_NEIGHBOUR * k
    )
    for batch in _iter_query_batches(queries):
        vectors = arrow_to_matrix(batch["vector"])
        skip_folds = batch["skip_fold"].to_numpy()
        sq_radius = np.minimum(
            batch["reach"].to_numpy(), tree.reach(vectors, k, folds, skip_folds)
        )
        query_idx, leaf_ids = tree.within(vectors, sq_radius)
        sq_distances = tree.distances(
            vectors[query_idx], leaf_ids, folds, skip_folds[query_idx]
        )
        pair_idx, member_idx = np.nonzero(sq_distances <= sq_radius[query_idx, None])
        matches = candidates.take(tree.members[leaf_ids[pair_idx], member_idx])
        chunks.append(
            build_neighbour_lists(
                batch.num_rows,
                query_idx[pair_idx],
                sq_distances[pair_idx, member_idx],
                matches,
                k,
            )
        )
    return queries.select(["id", "skip_fold"]).append_column(
        "neighbours", pa.chunked_array(chunks)
    )


def _iter_query_batches(
    queries: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield query batches small enough for their distance matrices to fit in memory."""
    for start in range(0, queries.num_rows, QUERY_BATCH_SIZE):
        yield queries.slice(start, QUERY_BATCH_SIZE)
