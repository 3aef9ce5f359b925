"""Aggregations comparing churned and retained users, used by the exploratory charts.

An *event* is labelled `churn` if it occurs shortly before a cancellation. A *user* is a churner if
they ever cancelled. A churner usually has events with both labels.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.churn.events import (
    CHURN_WINDOW_DAYS,
    EVENT_ORDER,
    is_cancellation,
    label_churn,
)
from ebbline.churn.snapshots import compute_user_spans
from ebbline.functions.dates import MICROS_PER_DAY
from ebbline.functions.events import (
    CANCELLATION_PAGE,
    ERROR_PAGE,
    SONG_PAGE,
    os_of,
    state_of,
)
from ebbline.functions.numeric import finite_or_null
from ebbline.operators.frequencies import cross_join_categories
from ebbline.operators.joins import join_lookup
from ebbline.operators.quantiles import box_stats
from ebbline.operators.ranking import add_row_numbers, ordered_struct_sql
from ebbline.operators.reshape import wide_to_long
from ebbline.operators.selection import distinct_rows, filter_rows
from ebbline.workspace import materialize


def churn_distribution(events: DataFrame) -> DataFrame:
    """Count events per churn label."""
    return label_churn(events).groupBy("churn").agg(F.count("*").alias("n_events"))


def songs_per_session(events: DataFrame) -> DataFrame:
    """Compute each user's mean songs per session, repeated for each of the user's churn labels.

    Sessions without songs are excluded.
    """
    sessions = (
        events.filter(F.col("page") == SONG_PAGE)
        .groupBy("user_id", "session_id")
        .count()
    )
    averages = sessions.groupBy("user_id").agg(F.avg("count").alias("avg_songs"))
    return _expand_by_churn_label(
        compute_user_spans(events).join(averages, "user_id"), "avg_songs"
    )


def error_frequency(events: DataFrame) -> DataFrame:
    """Count each user's lifetime error page views, repeated for each of the user's churn labels."""
    error_count = F.count_if(F.col("page") == ERROR_PAGE).alias("error_count")
    return _expand_by_churn_label(
        compute_user_spans(events, error_count), "error_count"
    )


def churn_rate_by(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the churn rate by each user's latest non-null value of each column."""
    latest_values = (
        F.expr(f"max({ordered_struct_sql(name, EVENT_ORDER)}).value").alias(name)
        for name in columns
    )
    unpivoted = wide_to_long(
        _aggregate_by_user(events, *latest_values), ["is_churner"], columns
    )
    return _compute_churn_rates(
        unpivoted.dropna(subset="value"), "column_name", "value"
    )


def churn_by_location(events: DataFrame) -> DataFrame:
    """Compute the churn rate by the state in each user's latest event."""
    return _compute_churn_rates(
        _get_latest_value_per_user(events, "location"),
        state_of("location", "last").alias("state"),
    )


def churn_by_os(events: DataFrame) -> DataFrame:
    """Compute the churn rate by the operating system in each user's latest event."""
    return _compute_churn_rates(
        _get_latest_value_per_user(events, "user_agent"),
        os_of("user_agent").alias("os"),
    )


def numeric_by_churn(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of each column's per-user means, grouped by churner status."""
    user_means = _aggregate_by_user(
        events, *(F.avg(finite_or_null(name)).alias(name) for name in columns)
    )
    unpivoted = wide_to_long(user_means, ["is_churner"], columns)
    return box_stats(unpivoted, "value", ["column_name", "is_churner"])


def page_distribution(
    events: DataFrame, ignore_pages: Collection[str] = ()
) -> DataFrame:
    """Compute each user's `proportion` of events for every page in the log, even unvisited ones.

    Ignored pages are omitted from the output, but their events still count in the user's total.
    """
    page_counts = materialize(events.groupBy("user_id", "page").count())
    user_totals = page_counts.groupBy("user_id").agg(
        F.expr("sum(count) AS total"),
        F.expr(f"max(int(page <=> '{CANCELLATION_PAGE}')) AS is_churner"),
    )
    user_pages = cross_join_categories(
        user_totals, filter_rows(page_counts, "page", not_in=ignore_pages), "page"
    )
    return user_pages.join(page_counts, ["user_id", "page"], "left").selectExpr(
        "user_id", "page", "coalesce(count, 0) / total AS proportion", "is_churner"
    )


def user_journeys(
    events: DataFrame, users: DataFrame | Collection | None = None
) -> DataFrame:
    """Return the labelled events of the selected users, numbered chronologically by `step`.

    `users` is a DataFrame with a `user_id` column or a list of ids. It defaults to all churners.
    """
    if users is None:
        labelled = label_churn(events).filter("churn_ts IS NOT NULL")
    elif isinstance(users, DataFrame):
        selected_users = distinct_rows(users, ["user_id"])
        labelled = label_churn(
            join_lookup(events, selected_users, ["user_id"], "left_semi")
        )
    else:
        labelled = label_churn(filter_rows(events, "user_id", isin=users))
    steps = labelled.select("user_id", *EVENT_ORDER, "page", "churn")
    numbered = add_row_numbers(steps, EVENT_ORDER, ["user_id"], "step")
    return numbered.select("user_id", "step", "ts", "session_id", "page", "churn")


def _expand_by_churn_label(user_spans: DataFrame, metric: str) -> DataFrame:
    """Return one row per user and churn label.

    Labels are derived from the user's activity span, which avoids another join with the log.
    """
    micros_to_churn = "unix_micros(churn_ts) - unix_micros(first_ts)"
    all_in_churn_window = f"last_ts = churn_ts AND {micros_to_churn} <= {CHURN_WINDOW_DAYS * MICROS_PER_DAY}"
    labels = f"sequence(IF({all_in_churn_window}, 1, 0), IF(churn_ts IS NULL, 0, 1))"
    return user_spans.selectExpr("user_id", f"explode({labels}) AS churn", metric)


def _aggregate_by_user(events: DataFrame, *aggregates: Column) -> DataFrame:
    is_churner = F.max(is_cancellation().cast("int")).alias("is_churner")
    return events.groupBy("user_id").agg(is_churner, *aggregates)


def _get_latest_value_per_user(events: DataFrame, column: str) -> DataFrame:
    latest_value = F.expr(
        f"max({ordered_struct_sql(column, EVENT_ORDER, skip_null=False)}).value"
    )
    return _aggregate_by_user(events, latest_value.alias(column))


def _compute_churn_rates(users: DataFrame, *group_cols: Column | str) -> DataFrame:
    return users.groupBy(*group_cols).agg(
        F.count("*").alias("users"),
        F.sum("is_churner").alias("churners"),
        F.avg("is_churner").alias("churn_rate"),
    )
