"""Exact k-NN join for high-dimensional, clustered vectors (after Lu, Shen, Chen and Ooi, 2012).

A bounded sample of the training points serves as *pivots*, and each point is assigned to the
Voronoi *cell* of its nearest pivot. Nearby cells form a *region*, which one task searches. A query
first searches its own region to get its search radius (`reach`), an upper bound on the distance to
its k-th neighbour. More distant cells are pruned by the triangle inequality, and the query is
routed once to each other region with a remaining cell. Within a region, k-d tree bounding boxes
prune most points, especially those that differ in several indicator features. Pivots and boxes
affect only performance, never the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.batches import arrow_to_matrix
from ebbline.operators.neighbours.exact import cogroup_by_cell
from ebbline.operators.neighbours.lists import build_neighbour_lists
from ebbline.operators.ranking import top_n_per_group
from ebbline.sources.tables import create_small_df
from ebbline.workspace import materialize

POINTS_PER_CELL = 256
MAX_PIVOTS = 4_096
# Maximum number of training vector elements held by one task.
MAX_TASK_ENTRIES = 1 << 24
# Approximate region count; more are used if a region would exceed a quarter of a task's capacity.
MIN_REGIONS = 32
POINTS_PER_BOX = 128
ROUTING_BATCH_SIZE = 512

# Error bound for a squared distance from a matrix product, relative to the sum of squared norms.
_ROUNDING_TOLERANCE = 1e-12

_NEIGHBOURS_TYPE = (
    "array<struct<squared_distance: double, id: bigint, label: int, distance: double>>"
)
_RESULT_SCHEMA = f"id bigint, neighbours {_NEIGHBOURS_TYPE}, compared bigint"
_NEAREST_PIVOT_SCHEMA = "cell bigint, gap double"
_ROUTED_QUERY_SCHEMA = "id bigint, vector array<double>, reach double, cell bigint"


def find_neighbours_with_pivots(
    train: DataFrame, queries: DataFrame, k: int, decimals: int = 9
) -> DataFrame:
    """Return each query's `k` nearest training points and its comparison count (`compared`).

    Points are ranked by `squared_distance` rounded to `decimals`, so equal distances tie regardless
    of summation order. `distance` is not rounded. The result is empty if `train` is empty.
    """
    spark = train.sparkSession
    # Among duplicate vectors, only the k lowest ids can be selected as neighbours.
    candidates = top_n_per_group(train, ["vector"], ["id"], k)
    points = materialize(candidates.select("id", "vector", "label"))
    n_points = points.count()
    if not n_points:
        return create_small_df(spark, [], _RESULT_SCHEMA)
    pivots = spark.sparkContext.broadcast(_sample_pivots(points, n_points))
    nearest_pivot_udf = F.arrow_udf(
        lambda vectors: _find_nearest_pivot(vectors, pivots.value),
        _NEAREST_PIVOT_SCHEMA,
    )

    def assign_cells(df: DataFrame) -> DataFrame:
        assigned = df.withColumn("home", nearest_pivot_udf("vector"))
        return materialize(assigned.select(*df.columns, "home.*"))

    points, assigned_queries = assign_cells(points), assign_cells(
        queries.select("id", "vector")
    )
    cells, max_distances, sizes = zip(
        *points.groupBy("cell").agg(F.max("gap"), F.count("*")).collect()
    )
    radii = np.full(len(pivots.value), -np.inf)
    radii[list(cells)] = max_distances
    sizes = np.bincount(cells, sizes, len(radii))
    regions = _assign_regions(pivots.value, sizes)
    n_shards = math.ceil(
        np.bincount(regions, sizes).max() * pivots.value.shape[1] / MAX_TASK_ENTRIES
    )
    region = F.expr(f"bigint(array({', '.join(map(str, regions))})[cell])")

    def search_regions(region_queries: DataFrame) -> DataFrame:
        return cogroup_by_cell(
            region_queries, points.withColumn("cell", region), n_shards
        ).applyInArrow(
            lambda query_table, train_table: _search_region(
                query_table, train_table, k, decimals
            ),
            _RESULT_SCHEMA,
        )

    unbounded_queries = assigned_queries.withColumns(
        {"reach": F.lit(math.inf), "cell": region}
    )
    local_results = materialize(
        _merge_partial_results(search_regions(unbounded_queries), k)
    )
    kth_distance = F.expr(
        f"sqrt(get(neighbours, {k - 1}).squared_distance + 1e-{decimals})"
    )
    search_radius = F.coalesce(kth_distance, F.lit(math.inf)).alias("reach")
    bounded_queries = assigned_queries.join(
        local_results.select("id", search_radius), "id"
    )
    routed_queries = materialize(
        bounded_queries.mapInArrow(
            partial(_route_queries, pivots, radii, regions), _ROUTED_QUERY_SCHEMA
        )
    )
    return _merge_partial_results(
        local_results.unionByName(search_regions(routed_queries)), k
    )


def _sample_pivots(points: DataFrame, n_points: int) -> np.ndarray:
    n_pivots = min(math.ceil(n_points / POINTS_PER_CELL), MAX_PIVOTS)
    # Pre-filter by hash so the task that applies the limit receives few extra rows.
    hash_bucket = F.pmod(F.xxhash64("id"), n_points)
    sampled = (
        points.filter(hash_bucket < 2 * n_pivots + 64)
        .orderBy(hash_bucket, "id")
        .limit(n_pivots)
    )
    return np.unique(arrow_to_matrix(sampled.toArrow()["vector"]), axis=0)


def _assign_regions(pivots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Assign cells to regions of roughly equal size, keeping nearby pivots together."""
    target_size = min(
        sizes.sum() / MIN_REGIONS, MAX_TASK_ENTRIES / (4 * pivots.shape[1])
    )
    nearest_landmark = _squared_distances(pivots, pivots[::16], pivots[0])[0].argmin(
        axis=1
    )
    order = np.argsort(nearest_landmark, kind="stable")
    regions = np.empty(len(pivots), np.int64)
    regions[order] = (np.cumsum(sizes[order]) - sizes[order]) // target_size
    return regions


def _merge_partial_results(partial_results: DataFrame, k: int) -> DataFrame:
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k)
    return partial_results.groupBy("id").agg(
        nearest.alias("neighbours"), F.sum("compared").alias("compared")
    )


def _squared_distances(
    left: np.ndarray, right: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances via a matrix product, and an error bound per `left` row."""
    left, right = left - origin, right - origin
    left_sq_norms = np.square(left).sum(axis=1)[:, None]
    right_sq_norms = np.square(right).sum(axis=1)
    sq_distances = np.maximum(left_sq_norms + right_sq_norms - 2 * left @ right.T, 0)
    return sq_distances, _ROUNDING_TOLERANCE * (
        left_sq_norms + right_sq_norms.max(initial=0)
    )


def _find_nearest_pivot(vectors: pa.Array, pivots: np.ndarray) -> pa.StructArray:
    points = arrow_to_matrix(vectors)
    chunks = np.array_split(points, math.ceil(len(points) / ROUTING_BATCH_SIZE))
    sq_distances = (_squared_distances(chunk, pivots, pivots[0])[0] for chunk in chunks)
    cells = np.concatenate([distances.argmin(axis=1) for distances in sq_distances])
    pivot_distances = np.linalg.norm(points - pivots[cells], axis=1)
    return pa.StructArray.from_arrays([cells, pivot_distances], ["cell", "gap"])


def _route_queries(
    pivots: Broadcast,
    radii: np.ndarray,
    regions: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every other region (output as `cell`) that may hold a neighbour."""
    centres = pivots.value
    for batch in batches:
        for start in range(0, len(batch), ROUTING_BATCH_SIZE):
            chunk = batch.slice(start, ROUTING_BATCH_SIZE)
            query_cells = chunk["cell"].to_numpy()
            rows = np.arange(len(chunk))
            sq_distances, error = _squared_distances(
                arrow_to_matrix(chunk["vector"]), centres, centres[0]
            )
            pivot_sq_distances, _ = _squared_distances(
                centres[query_cells], centres, centres[0]
            )
            # Rounding error may also have assigned a point to a cell other than its nearest.
            search_radius = chunk["reach"].to_numpy()[:, None].clip(max=1e100)
            tolerance = 8 * (error + _ROUNDING_TOLERANCE * np.square(search_radius))
            intersects_ball = np.sqrt(sq_distances) - radii <= search_radius + np.sqrt(
                tolerance
            )
            sq_distance_diff = sq_distances - sq_distances[rows, query_cells][:, None]
            crosses_boundary = (
                sq_distance_diff
                <= 2 * search_radius * np.sqrt(pivot_sq_distances + tolerance)
                + tolerance
            )
            query_idx, cells = np.nonzero(intersects_ball & crosses_boundary)
            region_mask = np.zeros((len(chunk), regions.max() + 1), bool)
            region_mask[query_idx, regions[cells]] = True
            region_mask[rows, regions[query_cells]] = False
            query_idx, cells = np.nonzero(region_mask)
            for offset in range(0, len(cells), ROUTING_BATCH_SIZE):
                output_slice = slice(offset, offset + ROUTING_BATCH_SIZE)
                routed = chunk.select(["id", "vector", "reach"]).take(
                    query_idx[output_slice]
                )
                yield routed.append_column("cell", pa.array(cells[output_slice]))


def _iter_candidate_boxes(
    points: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    bounds: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each k-d tree leaf's point indices with batches of the query indices that search it.

    A query searches a leaf if its squared distance to the bounding box is within `bounds`, which
    the caller may tighten during iteration. Without bounds, it searches only the leaf it falls in.
    """
    stack = [(np.arange(len(points)), query_idx)]
    while stack:
        point_idx, query_idx = stack.pop()
        if not (len(point_idx) and len(query_idx)):
            continue
        box_points = points[point_idx]
        if bounds is not None:
            offsets = vectors[query_idx]
            offsets -= offsets.clip(box_points.min(axis=0), box_points.max(axis=0))
            query_idx = query_idx[
                np.vecdot(offsets, offsets) * (1 - _ROUNDING_TOLERANCE)
                <= bounds[query_idx]
            ]
        if len(point_idx) > POINTS_PER_BOX:
            axis = box_points[:: len(point_idx) // POINTS_PER_BOX].var(axis=0).argmax()
            split_value = box_points[:, axis].mean()
            point_is_above = box_points[:, axis] > split_value
            query_is_above = vectors[query_idx, axis] > split_value
            if point_is_above.any() and not point_is_above.all():
                for side in (False, True):
                    child_query_idx = (
                        query_idx[query_is_above == side]
                        if bounds is None
                        else query_idx
                    )
                    stack.append((point_idx[point_is_above == side], child_query_idx))
                continue
        for start in range(0, len(query_idx), ROUTING_BATCH_SIZE):
            yield point_idx, query_idx[start : start + ROUTING_BATCH_SIZE]


def _search_region(
    query_table: pa.Table, train_table: pa.Table, k: int, decimals: int
) -> pa.Table:
    """Search one region. An unbounded query gets its initial search radius from its own leaf."""
    empty_idx = np.zeros(0, np.int64)
    matches = [(empty_idx, empty_idx, np.zeros(0))]
    n_compared = np.zeros(len(query_table), np.int64)
    points = arrow_to_matrix(train_table["vector"])
    vectors = arrow_to_matrix(query_table["vector"])
    bounds = np.square(query_table["reach"].to_numpy())

    def update_bounds_and_prune(
        point_idx: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        sq_distances, error = _squared_distances(
            vectors[query_idx], points[point_idx], points[point_idx[0]]
        )
        if len(point_idx) >= k:
            kth_sq_distance = (
                np.partition(sq_distances, k - 1, axis=1)[:, k - 1] + 10.0**-decimals
            )
            bounds[query_idx] = np.minimum(
                bounds[query_idx], kth_sq_distance + error[:, 0]
            )
        return sq_distances <= bounds[query_idx, None] + error

    for point_idx, query_idx in _iter_candidate_boxes(
        points, vectors, np.flatnonzero(np.isinf(bounds))
    ):
        update_bounds_and_prune(point_idx, query_idx)
    for point_idx, query_idx in _iter_candidate_boxes(
        points, vectors, np.arange(len(query_table)), bounds
    ):
        n_compared[query_idx] += len(point_idx)
        rows, columns = np.nonzero(update_bounds_and_prune(point_idx, query_idx))
        query, point = query_idx[rows], point_idx[columns]
        matches.append(
            (query, point, np.square(vectors[query] - points[point]).sum(axis=1))
        )

    query, point, exact_sq_distances = map(np.concatenate, zip(*matches))
    candidates = (
        train_table.select(["id", "label"])
        .take(point)
        .append_column("distance", [np.sqrt(exact_sq_distances)])
    )
    neighbours = build_neighbour_lists(
        len(query_table), query, exact_sq_distances.round(decimals), candidates, k
    )
    return pa.table(
        {"id": query_table["id"], "neighbours": neighbours, "compared": n_compared}
    )
