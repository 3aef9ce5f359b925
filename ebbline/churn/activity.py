"""Convert events to additive metrics that can be aggregated into user histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.churn.events import EVENT_ORDER
from ebbline.functions import events as vocabulary
from ebbline.operators.ranking import Combiner, ordered_struct_sql

# SQL expressions for a single event's contribution to each lifetime total.
EVENT_METRICS = {
    "n_events": "1L",
    "songs": f"bigint(page <=> '{vocabulary.SONG_PAGE}')",
    "thumbs_up": f"bigint(page <=> '{vocabulary.THUMBS_UP_PAGE}')",
    "thumbs_down": f"bigint(page <=> '{vocabulary.THUMBS_DOWN_PAGE}')",
    "ads": f"bigint(page <=> '{vocabulary.ADVERT_PAGE}')",
    "downgrades": f"bigint(page <=> '{vocabulary.DOWNGRADE_PAGE}')",
    "cancellations": f"bigint(page <=> '{vocabulary.CANCELLATION_PAGE}')",
    "errors": f"bigint(status <=> {vocabulary.ERROR_STATUS})",
    "redirects": f"bigint(status <=> {vocabulary.REDIRECT_STATUS})",
    "listen_time": "IF(abs(length) < double('inf'), length, 0D)",
}
WINDOW_METRICS = ("songs", "errors", "thumbs_down", "listen_time")
SESSION_METRICS = ("songs", "errors", "downgrades", "listen_time")

# The columns whose distinct values are counted in each window.
DISTINCT_COUNT_COLUMNS = {"unique_artists": "artist", "unique_songs": "song"}

# `level` (the plan) takes the latest non-null value; the other attributes take the earliest.
# Location and user agent always come from the user's first event, even if they are null there.
NULL_PRESERVING_ATTRIBUTES = ("location", "user_agent")
USER_ATTRIBUTES: dict[str, tuple[Combiner, str]] = {
    "level": ("max", ordered_struct_sql("level", EVENT_ORDER)),
    "registration": ("min", ordered_struct_sql("registration", EVENT_ORDER)),
    "gender": ("min", ordered_struct_sql("gender", EVENT_ORDER)),
    **{
        name: ("min", ordered_struct_sql(name, EVENT_ORDER, skip_null=False))
        for name in NULL_PRESERVING_ATTRIBUTES
    },
}


def to_activity(events: DataFrame) -> DataFrame:
    """Return one row per event, with `EVENT_METRICS` replacing `page`, `status` and `length`."""
    metric_exprs = (f"{expr} AS {name}" for name, expr in EVENT_METRICS.items())
    return events.selectExpr(
        "user_id",
        *EVENT_ORDER,
        *USER_ATTRIBUTES,
        *DISTINCT_COUNT_COLUMNS.values(),
        *metric_exprs,
    )


def sums(metrics: Sequence[str]) -> list[Column]:
    """Return a sum aggregate for each metric, aliased to the metric's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in metrics]


def window_column_names(windows: Sequence[int]) -> list[str]:
    """Return the aggregate column names for the given trailing window lengths in days."""
    return [
        f"{name}_last_{days}d"
        for days in windows
        for name in (*WINDOW_METRICS, *DISTINCT_COUNT_COLUMNS)
    ]


def compact_activity(activity: DataFrame) -> DataFrame:
    """Compact activity to about two rows per session, dropping the artist and song columns.

    Events with the same session and `USER_ATTRIBUTES` are reduced to the first event, with zeroed
    metrics, and the last event, with the summed metrics. Lifetime totals as of any later cutoff
    are unchanged.
    """
    segments = activity.groupBy("user_id", "session_id", *USER_ATTRIBUTES).agg(
        F.expr("min(struct(ts, item_in_session, false AS is_last)) AS first_event"),
        F.expr("max(struct(ts, item_in_session, true AS is_last)) AS last_event"),
        *sums(EVENT_METRICS),
    )
    boundary_events = segments.select(
        "*", F.expr("inline(array(first_event, last_event))")
    )
    metric_exprs = (f"IF(is_last, {name}, 0) AS {name}" for name in EVENT_METRICS)
    return boundary_events.selectExpr(
        "user_id", *EVENT_ORDER, *USER_ATTRIBUTES, *metric_exprs
    )
