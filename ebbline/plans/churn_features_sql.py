"""DuckDB reference queries for the `churn_features` plans."""

from ebbline.plans.event_log_sql import SCORING_SNAPSHOTS, TRAINING_SNAPSHOTS
from ebbline.plans.shared_sql import (
    EVENTS,
    ORDER_BY_EVENT,
    IS_CANCELLATION,
    SCORING_EVENTS,
    days,
    platform,
    state,
)

_WINDOW_AGGREGATES = {
    "songs": "count(*) FILTER (page = 'NextSong' AND {within})",
    "errors": "count(*) FILTER (status = 404 AND {within})",
    "thumbs_down": "count(*) FILTER (page = 'Thumbs Down' AND {within})",
    "listen_time": "coalesce(sum(length) FILTER (isfinite(length) AND {within}), 0)",
    "unique_artists": "count(DISTINCT artist) FILTER ({within})",
    "unique_songs": "count(DISTINCT song) FILTER ({within})",
}


def _window_column_names(*windows: int) -> str:
    return ", ".join(
        f"{name}_last_{d}d" for d in windows for name in _WINDOW_AGGREGATES
    )


def _point_in_time_totals_sql(events_sql: str, cutoffs_sql: str) -> str:
    """Build a query that joins each cutoff to its user's events up to then and aggregates them."""
    window_aggregates = ", ".join(
        template.format(within=f"ts >= cutoff_ts - INTERVAL {d} DAY")
        + f" AS {name}_last_{d}d"
        for d in (1, 3, 7, 14, 30)
        for name, template in _WINDOW_AGGREGATES.items()
    )
    return f"""
        WITH cutoffs AS ({cutoffs_sql}),
        past AS (
            SELECT *, session_id = first_value(session_id) OVER (
                PARTITION BY user_id, cutoff_ts ORDER BY ts DESC, session_id DESC) AS in_last
            FROM ({events_sql}) JOIN (SELECT DISTINCT user_id, cutoff_ts FROM cutoffs) USING (user_id)
            WHERE ts <= cutoff_ts),
        totals AS (
            SELECT user_id, cutoff_ts, {window_aggregates},
                   last(level {ORDER_BY_EVENT}) FILTER (level IS NOT NULL) AS level,
                   first(gender {ORDER_BY_EVENT}) FILTER (gender IS NOT NULL) AS gender,
                   first(registration {ORDER_BY_EVENT}) FILTER (registration IS NOT NULL)
                       AS registration,
                   first(user_agent {ORDER_BY_EVENT}) AS user_agent,
                   first({state("location", 2)} {ORDER_BY_EVENT}) AS state,
                   count(*) FILTER (page = 'NextSong') AS songs,
                   count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
                   count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
                   count(*) FILTER (page = 'Roll Advert') AS ads,
                   count(*) FILTER (status = 404) AS errors,
                   coalesce(sum(length) FILTER (isfinite(length)), 0) AS listen_time,
                   bool_or(page = 'Submit Downgrade')::INT AS downgrade,
                   count(DISTINCT session_id) AS total_sessions,
                   {days("cutoff_ts", "max(ts)")} AS idle_days,
                   max(session_id) FILTER (in_last) AS last_session_id,
                   count(*) FILTER (in_last AND status = 404) AS last_session_errors,
                   count(*) FILTER (in_last AND page = 'NextSong') AS last_session_songs,
                   coalesce(sum(length) FILTER (in_last AND isfinite(length)), 0)
                       AS last_session_length,
                   bool_or(in_last AND page = 'Submit Downgrade')::INT AS last_session_downgrade
            FROM past GROUP BY user_id, cutoff_ts)
        SELECT *, {days("cutoff_ts", "registration")} AS lifetime,
               count(*) OVER (PARTITION BY state) / count(*) OVER () AS state_freq
        FROM cutoffs JOIN totals USING (user_id, cutoff_ts)
    """


def _log1p_sql(expr: str) -> str:
    return f"CASE WHEN {expr} > -1 THEN ln(1 + {expr}) ELSE 0 END"


def _log_daily_rate_sql(total_column: str) -> str:
    return _log1p_sql(f"{total_column} / nullif(lifetime + 1, 0)")


_TOTALS_AT_CUTOFFS = _point_in_time_totals_sql(
    EVENTS, "SELECT DISTINCT * FROM cutoff_requests"
)

_LOG_VOLUMES = ", ".join(
    f"{_log1p_sql(f'{name}_last_{d}d')} AS log_{name}_last_{d}d"
    for d in (7, 14, 30)
    for name in ("songs", "errors", "listen_time")
)
_LIFETIME_RATES = f"""
    coalesce(lifetime, 0) AS account_lifetime,
    {_log_daily_rate_sql("songs")} AS avg_songs_per_day,
    {_log_daily_rate_sql("total_sessions")} AS sessions_per_day,
    {_log_daily_rate_sql("thumbs_up")} AS thumbs_up_per_day,
    {_log_daily_rate_sql("thumbs_down")} AS thumbs_down_per_day,
    {_log_daily_rate_sql("ads")} AS ads_per_day,
    {_log_daily_rate_sql("errors")} AS errors_per_day,
    {_log_daily_rate_sql("listen_time")} AS listen_time_per_day,
    errors_per_day * thumbs_down_per_day AS frustration_score
"""
_TREND_RATIOS = """
    thumbs_up / (thumbs_up + thumbs_down + 1) AS thumbs_ratio,
    songs_last_7d / (songs_last_30d / 4 + 0.1) AS trend_songs_7d_vs_30d,
    coalesce(listen_time_last_7d / nullif(listen_time_last_30d / 4 + 0.1, 0), 0)
        AS trend_listen_time_7d_vs_30d,
    errors_last_7d / (errors_last_30d / 4 + 0.01) AS trend_errors_7d_vs_30d,
    songs_last_7d / (songs_last_30d / 4 + 0.01) AS session_velocity,
    unique_artists_last_7d / (unique_artists_last_30d / 4 + 0.1) AS exploration_ratio,
    unique_songs_last_30d / (songs_last_30d + 1) AS diversity_ratio_30d,
    unique_songs_last_30d / (songs_last_30d + 1) AS exploration_rate,
    thumbs_down_last_7d / (songs_last_7d + 1) AS hate_ratio_7d
"""
_SESSION_STATS = """
    coalesce(lifetime, 0) / total_sessions AS avg_days_between_sessions,
    songs / total_sessions AS avg_songs_per_session,
    listen_time / total_sessions AS avg_session_duration,
    coalesce(songs / nullif(listen_time / 60 + 1, 0), 0) AS songs_per_minute,
    idle_days AS days_since_last_session,
    idle_days / (total_sessions + 1) AS recency_frequency_ratio
"""
_LAST_SESSION = "last_session_errors, last_session_songs, last_session_length, last_session_downgrade"
_FEATURES = f"""
    level, downgrade, state_freq, {_LOG_VOLUMES}, {_LIFETIME_RATES}, {_TREND_RATIOS},
    {_SESSION_STATS}, {_LAST_SESSION}
"""


def _select_at_cutoffs(columns: str) -> str:
    return f"SELECT user_id, cutoff_ts, {columns} FROM ({_TOTALS_AT_CUTOFFS})"


CUTOFF_BASE_TOTALS = _select_at_cutoffs(
    "level, registration, state, state_freq, songs, thumbs_up, thumbs_down, ads, errors,"
    " listen_time, downgrade"
)
CUTOFF_TRAILING_WINDOWS = _select_at_cutoffs(
    f"{_window_column_names(7, 14, 30)}, {_LOG_VOLUMES}"
)
CUTOFF_LIFETIME_RATES = _select_at_cutoffs(_LIFETIME_RATES)
CUTOFF_TREND_RATIOS = _select_at_cutoffs(_TREND_RATIOS)
CUTOFF_SESSION_STATS = _select_at_cutoffs(f"total_sessions, {_SESSION_STATS}")
CUTOFF_LAST_SESSION = _select_at_cutoffs(f"last_session_id, {_LAST_SESSION}")
CUTOFF_FEATURE_TABLE = _select_at_cutoffs(_FEATURES)

LEGACY_FEATURE_TABLE = _select_at_cutoffs(f"""
    {platform("user_agent")} AS platform,
    gender, songs, thumbs_up, thumbs_down, ads, errors, listen_time, total_sessions,
    {_window_column_names(1, 3, 7, 14, 30)}, level, downgrade, state_freq,
    coalesce(lifetime, 0) AS account_lifetime,
    thumbs_up / (thumbs_up + thumbs_down + 1) AS thumbs_ratio,
    songs_last_7d / (songs_last_30d / 4 + 0.1) AS trend_songs_7d_vs_30d,
    listen_time_last_7d / (listen_time_last_30d / 4 + 0.1) AS trend_listen_time_7d_vs_30d,
    unique_artists_last_7d / (unique_artists_last_30d / 4 + 0.1) AS exploration_ratio,
    thumbs_down_last_7d / (songs_last_7d + 1) AS hate_ratio_7d,
    account_lifetime / total_sessions AS avg_days_between_sessions,
    songs / total_sessions AS avg_songs_per_session,
    listen_time / total_sessions AS avg_session_duration,
    idle_days AS days_since_last_session,
    {_LAST_SESSION},
    coalesce(songs / nullif(lifetime + 1, 0), 0) AS avg_songs_per_day,
    least(errors / (songs + 1), 5) AS errors_per_song,
    songs_last_7d / 7 - songs_last_30d / 30 AS activity_trend,
    last_session_length / (avg_session_duration + 1) AS boredom_ratio
""")

CHURN_TRAINING_SET = f"""
    SELECT user_id, kind, n, cutoff_ts, target, {_FEATURES}
    FROM ({_point_in_time_totals_sql(EVENTS, TRAINING_SNAPSHOTS)})
"""

CHURN_SCORING_FEATURES = f"""
    SELECT user_id, cutoff_ts, {_FEATURES} FROM ({_point_in_time_totals_sql(SCORING_EVENTS, SCORING_SNAPSHOTS)})
"""

_LAST_EVENTS = f"""
    SELECT user_id, max(ts) AS cutoff_ts, bool_or({IS_CANCELLATION})::INT AS target
    FROM ({EVENTS}) GROUP BY user_id
"""

USER_PROFILE_FEATURES = f"""
    SELECT user_id, cutoff_ts AS last_active, target, {_FEATURES}
    FROM ({_point_in_time_totals_sql(EVENTS, _LAST_EVENTS)})
"""

FEATURE_DRIFT_REPORT = f"""
    WITH both_sides AS (
        SELECT 'train' AS side, * EXCLUDE (kind, n, target) FROM ({CHURN_TRAINING_SET})
        UNION ALL SELECT 'test', * FROM ({CHURN_SCORING_FEATURES})),
    cells AS (
        UNPIVOT both_sides ON COLUMNS(* EXCLUDE (side, user_id, cutoff_ts, level))
        INTO NAME feature VALUE value),
    moments AS (
        SELECT feature,
               avg(value) FILTER (side = 'train') AS mean_train,
               stddev_samp(value) FILTER (side = 'train') AS std_train,
               avg(value) FILTER (side = 'test') AS mean_test,
               stddev_samp(value) FILTER (side = 'test') AS std_test,
               (mean_train - mean_test) / (mean_train + 1e-9) AS mean_diff_pct,
               abs(mean_diff_pct) AS abs_diff_pct
        FROM cells GROUP BY feature)
    SELECT *, row_number() OVER (ORDER BY round(abs_diff_pct, 10) DESC, feature)::INT AS drift_rank
    FROM moments
"""

# Bucketing changes only the storage layout, so the expected features are the same.
BUCKETED_FEATURE_TABLE = CUTOFF_FEATURE_TABLE
BUCKETED_TRAINING_SET = CHURN_TRAINING_SET
