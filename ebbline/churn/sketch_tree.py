"""Approximate distinct counts for users with many cutoffs, without duplicating their events.

Each cutoff and each window start is a boundary on the user's timeline. The events between two
consecutive boundaries share one HyperLogLog sketch. These sketches are the leaves of a segment
tree, so the range between any two boundaries is the union of a few tree nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.churn.activity import DISTINCT_COUNT_COLUMNS
from ebbline.churn.point_in_time import CUTOFF_KEYS
from ebbline.functions.dates import MICROS_PER_DAY
from ebbline.functions.sketches import hll_sketch
from ebbline.operators.joins import join_lookup
from ebbline.operators.ranking import running_aggregates
from ebbline.workspace import materialize

_SKETCH_COLUMNS = {"total_sessions": "session_id", **DISTINCT_COUNT_COLUMNS}


def sketched_variety(
    activity: DataFrame, cutoffs: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute `history.approximate_distinct_counts` at each of the deduplicated `cutoffs`."""
    # The 0-day boundary sorts after events at the cutoff; the others, before a window's first event.
    boundaries = cutoffs.withColumn("days", F.explode(F.lit([0, *windows]))).selectExpr(
        "*",
        f"unix_micros(cutoff_ts) - days * {MICROS_PER_DAY} - int(days > 0) AS moment",
    )
    events = activity.selectExpr(
        "user_id", "unix_micros(ts) AS moment", *_SKETCH_COLUMNS.values()
    )
    timeline = running_aggregates(
        events.dropna(subset="moment").unionByName(
            boundaries, allowMissingColumns=True
        ),
        ["moment", F.asc_nulls_first("days")],
        {"leaf": ("sum", "bigint(days IS NOT NULL)")},
        ["user_id"],
    )
    indexed_timeline = materialize(
        timeline.withColumn("height", F.expr("int(log2(leaf_overall)) + 1"))
    )
    covering_nodes = _get_covering_nodes(indexed_timeline.filter("days IS NOT NULL"))
    node_sketches = join_lookup(
        covering_nodes,
        _build_sketch_tree(indexed_timeline.filter("days IS NULL")),
        ["user_id", "level", "node"],
    )

    estimate_specs = {"total_sessions": ("total_sessions", 0)}
    estimate_specs |= {
        f"{name}_last_{days}d": (name, days)
        for days in windows
        for name in DISTINCT_COUNT_COLUMNS
    }
    estimates = (
        f"hll_sketch_estimate(hll_union_agg(IF(days = {days}, {sketch}, NULL))) AS {name}"
        for name, (sketch, days) in estimate_specs.items()
    )
    n_events = F.expr("sum(IF(days = 0, n_events, 0)) AS n_events")
    return node_sketches.groupBy(*CUTOFF_KEYS).agg(n_events, *map(F.expr, estimates))


def _build_sketch_tree(events: DataFrame) -> DataFrame:
    """Compute the event count and sketches for each tree `node`, which spans 2^`level` leaves."""
    leaves = events.groupBy("user_id", "height", "leaf").agg(
        F.count("*").alias("n_events"),
        *(
            hll_sketch(F.col(column)).alias(name)
            for name, column in _SKETCH_COLUMNS.items()
        ),
    )
    ancestors = leaves.withColumn("level", F.expr("explode(sequence(0, height))"))
    return ancestors.groupBy(
        "user_id", "level", F.expr("shiftright(leaf, level) AS node")
    ).agg(
        F.sum("n_events").alias("n_events"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )


def _get_covering_nodes(boundaries: DataFrame) -> DataFrame:
    """Return the disjoint nodes covering each cutoff's window, or its full history if `days` is 0."""
    by_cutoff = boundaries.groupBy(*CUTOFF_KEYS, "height").agg(
        F.max("leaf").alias("stop"),
        F.expr("collect_list(struct(days, IF(days = 0, 0, leaf) AS start)) AS spans"),
    )
    levels = by_cutoff.selectExpr("*", "inline(spans)").selectExpr(
        "*", "explode(sequence(0, height)) AS level"
    )
    # At each level, only the first and last node in a range can have a sibling outside the range.
    node_ranges = levels.selectExpr(
        "*", "-shiftright(-start, level) AS low", "shiftright(stop, level) AS high"
    )
    edge_nodes_sql = (
        "array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL))"
    )
    nodes = node_ranges.filter("low < high").withColumn(
        "node", F.expr(f"explode(array_compact({edge_nodes_sql}))")
    )
    return nodes.select(*CUTOFF_KEYS, "days", "level", "node")
