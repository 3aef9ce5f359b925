"""Point-in-time user aggregates that exclude all events after the cutoff.

A history has one row per (`user_id`, `cutoff_ts`) with at least one event up to the cutoff. It
contains the lifetime `EVENT_METRICS` and `USER_ATTRIBUTES`, `total_sessions`, the `last_session`
struct, and the columns listed by `window_column_names`. All features are row-wise expressions over
these columns.

To tolerate skew, every aggregate uses map-side partial aggregation with a fixed-size buffer, so
even a user with a third of the log is processed across all tasks that hold their events.
`history_at_few_cutoffs` collects events instead, but only for users with a bounded event count.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.churn.activity import (
    EVENT_METRICS,
    SESSION_METRICS,
    USER_ATTRIBUTES,
    DISTINCT_COUNT_COLUMNS,
    WINDOW_METRICS,
    sums,
    to_activity,
)
from ebbline.churn.point_in_time import CUTOFF_KEYS, distinct_cutoffs
from ebbline.churn.sketch_tree import sketched_variety
from ebbline.churn.timeline import timeline_history
from ebbline.churn.user_groups import grouped_history
from ebbline.functions.dates import MICROS_PER_DAY
from ebbline.functions.sketches import approx_distinct_count
from ebbline.operators.joins import LookupTable, join_column_blocks, join_lookup
from ebbline.workspace import materialize

WINDOW_DAYS = (7, 14, 30)

# The join duplicates each session and each recent event once per cutoff of its user. Above this
# many cutoffs, the timeline strategy is cheaper.
MAX_JOINED_CUTOFFS = 32
# Target number of events per user group, and the maximum that a single user may contribute.
GROUP_EVENTS = 50_000
MAX_GROUPED_EVENTS = 300_000

_FIRST_SEEN_ATTRIBUTES = {
    name: struct_sql
    for name, (combiner, struct_sql) in USER_ATTRIBUTES.items()
    if combiner == "min"
}

# Encodes an event's timestamp and position in its session as one number. Unlike a struct, a number
# can be used in a hash aggregation buffer, which avoids sorting the events.
_EVENT_SORT_KEY_SQL = (
    "CAST(unix_micros(ts) AS decimal(19)) * 1e18BD + coalesce(item_in_session, -1e17BD)"
)


def history_at(
    events: DataFrame,
    requests: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
    buckets: int | None = None,
) -> DataFrame:
    """Compute the history at each requested (`user_id`, `cutoff_ts`), for any number of cutoffs.

    If the events are bucketed by user, pass the bucket count as `buckets` to join and aggregate
    them without shuffling them.
    """
    history_by_join = partial(
        _compute_history_by_join, windows=windows, buckets=buckets
    )
    return _dispatch_by_cutoff_count(
        events, requests, history_by_join, partial(timeline_history, windows=windows)
    )


def history_at_few_cutoffs(
    events: DataFrame,
    cutoffs: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
    attributes: Sequence[str] = tuple(USER_ATTRIBUTES),
) -> DataFrame:
    """Compute `history_at` when every user is known to have only a few cutoffs.

    Events are shuffled once into user groups, with only the given `attributes`. Skewed users with
    too many events for a group are handled by a join and map-side aggregation instead.
    """
    activity, cutoffs = to_activity(events), distinct_cutoffs(cutoffs)
    event_counts = materialize(
        events.dropna(subset="user_id").groupBy("user_id").count()
    )
    total_events, max_user_events = event_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    num_groups = (total_events or 0) // GROUP_EVENTS + 1
    if (max_user_events or 0) <= MAX_GROUPED_EVENTS:
        return grouped_history(activity, cutoffs, windows, attributes, num_groups)
    skewed_users = LookupTable(
        event_counts.filter(F.col("count") > MAX_GROUPED_EVENTS).select("user_id"),
        ["user_id"],
    )
    regular_history = grouped_history(
        skewed_users.attach_to(activity, "left_anti"),
        cutoffs,
        windows,
        attributes,
        num_groups,
    )
    skewed_inputs = (
        skewed_users.attach_to(df, "left_semi") for df in (activity, cutoffs)
    )
    return regular_history.unionByName(
        _compute_history_by_join(*skewed_inputs, windows).select(
            *regular_history.columns
        )
    )


def get_last_session_events(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the events of the user's latest session as of each requested `cutoff_ts`."""
    latest_sessions = history_at(events, requests, ()).select(
        *CUTOFF_KEYS, "last_session.session_id"
    )
    return join_lookup(events, latest_sessions, ["user_id", "session_id"]).filter(
        "ts <= cutoff_ts"
    )


def history_at_last_event(
    lifetime_activity: DataFrame,
    recent_activity: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Compute each user's history as of that user's last event.

    `lifetime_activity` covers all activity and may be compacted. `recent_activity` only needs to
    cover the windows.
    """
    cutoffs = lifetime_activity.groupBy("user_id").agg(F.max("ts").alias("cutoff_ts"))
    totals = _compute_totals(
        lifetime_activity,
        _aggregate_session_segments(lifetime_activity),
        _join_activity_to_cutoffs(recent_activity, cutoffs),
        ["user_id"],
        windows,
    )
    return totals.withColumn("cutoff_ts", F.col("last_session.ts"))


def history_at_log_end(
    lifetime_activity: DataFrame,
    get_activity_since: Callable[[int], DataFrame],
    windows: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Compute each user's history as of the last event in the log.

    A shared cutoff needs no join with the events. It also gives all users the same window start,
    so `get_activity_since` only has to return activity from that time (in microseconds) onwards.
    """
    end_micros = lifetime_activity.agg(F.unix_micros(F.max("ts"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(end_micros))
    recent_activity = get_activity_since(
        end_micros - max(windows) * MICROS_PER_DAY
    ).withColumn("cutoff_ts", cutoff)
    totals = _compute_totals(
        lifetime_activity,
        _aggregate_session_segments(lifetime_activity),
        recent_activity,
        ["user_id"],
        windows,
    )
    return totals.withColumn("cutoff_ts", cutoff)


def approximate_distinct_counts(
    events: DataFrame, requests: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Return exact `n_events` with approximate `total_sessions` and windowed distinct counts.

    Sketches are shuffled instead of the distinct artists, songs and sessions themselves.
    """
    distinct_exprs = {"total_sessions": "session_id"} | {
        f"{name}_last_{days}d": f"IF({_within_window_sql(days)}, {column}, NULL)"
        for days in windows
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    }
    estimates = [
        approx_distinct_count(F.expr(expr)).alias(name)
        for name, expr in distinct_exprs.items()
    ]

    def estimate_by_join(activity: DataFrame, cutoffs: DataFrame) -> DataFrame:
        return (
            _join_activity_to_cutoffs(activity, cutoffs)
            .groupBy(*CUTOFF_KEYS)
            .agg(*sums(["n_events"]), *estimates)
        )

    return _dispatch_by_cutoff_count(
        events, requests, estimate_by_join, partial(sketched_variety, windows=windows)
    )


def _dispatch_by_cutoff_count(
    events: DataFrame,
    requests: DataFrame,
    few_cutoffs_fn: Callable[[DataFrame, DataFrame], DataFrame],
    many_cutoffs_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate activity at each cutoff, choosing the strategy by each user's number of cutoffs."""
    activity = to_activity(events)
    cutoffs = distinct_cutoffs(requests)
    cutoff_counts = requests.groupBy("user_id").count()
    skewed_users = cutoff_counts.filter(F.col("count") > MAX_JOINED_CUTOFFS).select(
        "user_id"
    )
    if skewed_users.isEmpty():
        return few_cutoffs_fn(activity, cutoffs)
    skewed_lookup = LookupTable(skewed_users, ["user_id"])
    regular_df = few_cutoffs_fn(activity, skewed_lookup.attach_to(cutoffs, "left_anti"))
    skewed_df = many_cutoffs_fn(
        skewed_lookup.attach_to(activity, "left_semi"),
        skewed_lookup.attach_to(cutoffs, "left_semi"),
    )
    return regular_df.unionByName(skewed_df.select(*regular_df.columns))


def _join_activity_to_cutoffs(activity: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return join_lookup(activity, cutoffs, ["user_id"]).filter("ts <= cutoff_ts")


def _compute_history_by_join(
    activity: DataFrame,
    cutoffs: DataFrame,
    windows: Sequence[int],
    buckets: int | None = None,
) -> DataFrame:
    """Compute the history by joining activity to each user's list of cutoffs.

    For lifetime totals, events between consecutive cutoffs are aggregated once, and only the
    partial sums are duplicated per cutoff.
    """
    user_cutoffs = cutoffs.groupBy("user_id").agg(
        F.collect_list("cutoff_ts").alias("cutoffs")
    )
    if buckets:
        copartitioned_cutoffs = user_cutoffs.repartition(buckets, "user_id").hint(
            "merge"
        )
        joined = activity.join(copartitioned_cutoffs, "user_id")
    else:
        joined = join_lookup(activity, user_cutoffs, ["user_id"])
    later_cutoffs = F.expr(
        "sort_array(filter(cutoffs, cutoff -> cutoff >= ts)) AS cutoffs"
    )

    def explode_cutoffs(df: DataFrame) -> DataFrame:
        return df.withColumn("cutoff_ts", F.explode_outer("cutoffs")).filter(
            "ts <= cutoff_ts"
        )

    segments = explode_cutoffs(_aggregate_session_segments(joined, later_cutoffs))
    return _compute_totals(
        activity, segments, explode_cutoffs(joined), CUTOFF_KEYS, windows
    )


def _aggregate_session_segments(activity: DataFrame, *extra_keys: Column) -> DataFrame:
    """Sum metrics per session and plan, keeping the last event's `ts` and sort key (`moment`)."""
    return activity.groupBy("user_id", "session_id", "level", *extra_keys).agg(
        F.expr("max(ts) AS ts"),
        F.expr(f"max({_EVENT_SORT_KEY_SQL}) AS moment"),
        *sums(EVENT_METRICS),
    )


def _compute_totals(
    activity: DataFrame,
    segments: DataFrame,
    recent_activity: DataFrame,
    keys: Sequence[str],
    windows: Sequence[int],
) -> DataFrame:
    """Combine lifetime totals, window totals and first-seen attributes.

    Both sets of totals are already partitioned by `keys`, so joining them needs no shuffle.
    """
    window_totals = (
        [_compute_window_totals(recent_activity, keys, windows)] if windows else []
    )
    totals = join_column_blocks(
        _compute_lifetime_totals(segments, keys), window_totals, keys, fill=0
    )
    return _with_first_seen_attributes(totals, activity)


def _compute_lifetime_totals(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by session and then by `keys`, which also yields session count and last session."""
    level_sql = (
        "IF(level IS NULL, NULL, struct(ts, session_id, moment, level AS value))"
    )
    sessions = segments.groupBy(*keys, "session_id").agg(
        F.expr("max(ts) AS ts"),
        F.expr(f"max({level_sql}) AS level"),
        *sums(EVENT_METRICS),
    )
    return sessions.groupBy(*keys).agg(
        F.expr("count(*) AS total_sessions"),
        F.expr(
            f"max(struct(ts, session_id, {', '.join(SESSION_METRICS)})) AS last_session"
        ),
        F.expr("max(level).value AS level"),
        *sums(EVENT_METRICS),
    )


def _with_first_seen_attributes(totals: DataFrame, activity: DataFrame) -> DataFrame:
    """Add first-seen attributes, computed once per user and null at cutoffs before they appear."""
    first_seen_exprs = (
        F.expr(f"min({struct_sql}) AS {name}")
        for name, struct_sql in _FIRST_SEEN_ATTRIBUTES.items()
    )
    first_seen = activity.dropna(subset="ts").groupBy("user_id").agg(*first_seen_exprs)
    as_of_values = {
        name: F.expr(f"IF({name}.ts <= last_session.ts, {name}.value, NULL)")
        for name in _FIRST_SEEN_ATTRIBUTES
    }
    return totals.join(first_seen, "user_id", "left").withColumns(as_of_values)


def _compute_window_totals(
    past_activity: DataFrame, keys: Sequence[str], windows: Sequence[int]
) -> DataFrame:
    """Compute the totals for all trailing windows with a single shuffle.

    The windows are nested, so each artist or song only needs the shortest window it occurs in. This
    takes one row per value, whereas separate distinct counts would take one per value and window.
    """
    when_clauses = " ".join(
        f"WHEN {_within_window_sql(days)} THEN {days}" for days in sorted(windows)
    )
    recent_activity = past_activity.filter(_within_window_sql(max(windows))).withColumn(
        "days", F.expr(f"CASE {when_clauses} END")
    )
    grouping_columns = ["days", *DISTINCT_COUNT_COLUMNS.values()]
    # Emulate grouping sets, because native ones make Spark lose track of the partitioning by user.
    grouping_exprs = (
        F.expr(f"IF(facet = {i}, {name}, NULL) AS {name}")
        for i, name in enumerate(grouping_columns)
    )
    expanded = recent_activity.withColumn(
        "facet", F.explode(F.lit(list(range(len(grouping_columns)))))
    )
    partial_totals = expanded.groupBy(*keys, *grouping_exprs).agg(
        F.expr("min(days) AS shortest"), *sums(WINDOW_METRICS)
    )
    agg_exprs = []
    for days in windows:
        for name in WINDOW_METRICS:
            agg_exprs.append(
                f"sum(IF(days <= {days}, {name}, 0)) AS {name}_last_{days}d"
            )
        for name, column in DISTINCT_COUNT_COLUMNS.items():
            agg_exprs.append(
                f"count(IF(shortest <= {days}, {column}, NULL)) AS {name}_last_{days}d"
            )
    return partial_totals.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _within_window_sql(days: int) -> str:
    """Return a SQL predicate for whether a past event is at most `days` days before its cutoff."""
    return f"unix_micros(cutoff_ts) - unix_micros(ts) <= {days * MICROS_PER_DAY}"
