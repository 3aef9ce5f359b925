"""Point-in-time history for users with many cutoffs, at a cost that scales as events + cutoffs.

Each metric is a cumulative sum of deltas over the user's timeline: an event adds its value at its
own timestamp and subtracts it when it expires from the window. Cutoffs are unioned into the same
timeline to pick up the running totals.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.churn.activity import (
    EVENT_METRICS,
    SESSION_METRICS,
    USER_ATTRIBUTES,
    DISTINCT_COUNT_COLUMNS,
    WINDOW_METRICS,
    window_column_names,
)
from ebbline.churn.point_in_time import CUTOFF_KEYS
from ebbline.functions.dates import MICROS_PER_DAY, periods_since_epoch
from ebbline.operators.ranking import Combiner, running_aggregates

# Accumulate listen times as decimals, since doubles retain rounding error from expired events.
# Outliers that overflow the decimal are summed separately and included only while the window
# contains at least one.
_LISTEN_TIME_COMPONENTS = {
    "exact_time": "coalesce(try_cast(listen_time AS decimal(28, 15)), 0)",
    "absurd_time": "IF(abs(listen_time) < 1e13, 0, listen_time)",
    "absurd_count": "IF(abs(listen_time) < 1e13, 0L, 1L)",
}
_WINDOW_METRIC_EXPRS = {
    name: name for name in WINDOW_METRICS if name != "listen_time"
} | _LISTEN_TIME_COMPONENTS


def timeline_history(
    activity: DataFrame, cutoffs: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute history as of each of the distinct `cutoffs`; see `ebbline.churn.history`."""
    events = activity.withColumn("moment", F.unix_micros("ts"))
    deltas = [
        _lifetime_deltas(events),
        _session_start_deltas(events),
        *(_window_deltas(events, days) for days in windows),
        *(
            _distinct_count_deltas(events, name, windows)
            for name in DISTINCT_COUNT_COLUMNS
            if windows
        ),
    ]
    agg_overrides = {"latest": "max"} | {
        name: agg for name, (agg, _) in USER_ATTRIBUTES.items()
    }
    totals = _accumulate_at_cutoffs(deltas, cutoffs, ["user_id"], agg_overrides).filter(
        "latest IS NOT NULL"
    )

    derived = {name: f"{name}.value" for name in USER_ATTRIBUTES} | {
        "session_id": "latest.session_id"
    }
    for d in windows:
        outlier_time = f"IF(absurd_count_last_{d}d = 0, 0, absurd_time_last_{d}d)"
        derived[f"listen_time_last_{d}d"] = (
            f"double(exact_time_last_{d}d) + {outlier_time}"
        )
    metric_cols = [*EVENT_METRICS, "total_sessions", *window_column_names(windows)]
    totals = totals.withColumns({name: F.expr(sql) for name, sql in derived.items()})
    totals = totals.select(
        *CUTOFF_KEYS, "session_id", "latest", *USER_ATTRIBUTES, *metric_cols
    )
    return _with_last_session_totals(totals.fillna(0, metric_cols), events)


def _with_last_session_totals(totals: DataFrame, events: DataFrame) -> DataFrame:
    """Add a `last_session` struct with the running totals for each cutoff's `session_id`."""
    metric_exprs = (f"{name} AS session_{name}" for name in SESSION_METRICS)
    deltas = events.selectExpr("user_id", "session_id", "moment", *metric_exprs)
    fields = ", ".join(f"session_{name} AS {name}" for name in SESSION_METRICS)
    return (
        _accumulate_at_cutoffs([deltas], totals, ["user_id", "session_id"], {})
        .selectExpr(
            *totals.columns, f"struct(latest.ts, session_id, {fields}) AS last_session"
        )
        .drop("session_id", "latest")
    )


def _lifetime_deltas(events: DataFrame) -> DataFrame:
    attribute_exprs = (f"{sql} AS {name}" for name, (_, sql) in USER_ATTRIBUTES.items())
    latest_expr = "struct(ts, session_id) AS latest"
    return events.selectExpr(
        "user_id", "moment", latest_expr, *EVENT_METRICS, *attribute_exprs
    )


def _session_start_deltas(events: DataFrame) -> DataFrame:
    session_starts = events.groupBy("user_id", "session_id").agg(
        F.min("moment").alias("moment")
    )
    return session_starts.selectExpr("user_id", "moment", "1L AS total_sessions")


def _window_deltas(events: DataFrame, days: int) -> DataFrame:
    """Emit each event's metrics when it enters the window, and their negation when it expires."""
    transitions = events.selectExpr("*", "explode(array(true, false)) AS entering")
    return transitions.selectExpr(
        "user_id",
        f"moment + IF(entering, 0, {days * MICROS_PER_DAY + 1}) AS moment",
        *(
            f"IF(entering, {sql}, -{sql}) AS {name}_last_{days}d"
            for name, sql in _WINDOW_METRIC_EXPRS.items()
        ),
    )


def _distinct_count_deltas(
    events: DataFrame, metric: str, windows: Sequence[int]
) -> DataFrame:
    """Emit +1 when a new distinct value enters a window and -1 when its last occurrence expires.

    Windows are at least one day long, so only a value's first and last occurrence per day matter.
    This limits the rows sorted per value to the number of days in the log.
    """
    value_col = DISTINCT_COUNT_COLUMNS[metric]
    daily_bounds = (
        events.dropna(subset=value_col)
        .groupBy("user_id", value_col, periods_since_epoch("ts", MICROS_PER_DAY))
        .agg(F.min("moment").alias("earliest"), F.max("moment").alias("latest"))
    )
    window_spec = Window.partitionBy("user_id", value_col).orderBy("earliest")
    gaps = daily_bounds.withColumns(
        {
            "before": F.col("earliest") - F.lag("latest").over(window_spec),
            "after": F.lead("earliest").over(window_spec) - F.col("latest"),
        }
    )
    transitions = (
        gaps.withColumn("days", F.explode(F.lit(list(windows))))
        .selectExpr(
            "*", f"days * {MICROS_PER_DAY} AS width", "explode(array(1L, -1L)) AS sign"
        )
        .filter("coalesce(IF(sign > 0, before, after) > width, true)")
    )
    return transitions.selectExpr(
        "user_id",
        "IF(sign > 0, earliest, latest + width + 1) AS moment",
        *(f"IF(days = {days}, sign, 0) AS {metric}_last_{days}d" for days in windows),
    )


def _accumulate_at_cutoffs(
    deltas: Sequence[DataFrame],
    cutoffs: DataFrame,
    group_cols: Sequence[str],
    agg_overrides: Mapping[str, Combiner],
) -> DataFrame:
    """Aggregate `deltas` per group up to and including each cutoff timestamp.

    Columns are summed unless `agg_overrides` maps them to 'min' or 'max'.
    """
    cutoff_rows = cutoffs.withColumn("moment", F.unix_micros("cutoff_ts"))
    all_deltas = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), deltas)
    value_cols = [
        name for name in all_deltas.columns if name not in (*group_cols, "moment")
    ]
    combiners = {name: agg_overrides.get(name, "sum") for name in value_cols}
    deltas_by_ts = all_deltas.groupBy(*group_cols, "moment").agg(
        *(F.expr(f"{agg}({name}) AS {name}") for name, agg in combiners.items())
    )
    running_totals = running_aggregates(
        deltas_by_ts.unionByName(cutoff_rows, allowMissingColumns=True),
        ["moment", F.asc_nulls_first("cutoff_ts")],
        {name: (agg, name) for name, agg in combiners.items()},
        group_cols,
    )
    return running_totals.filter("cutoff_ts IS NOT NULL")
