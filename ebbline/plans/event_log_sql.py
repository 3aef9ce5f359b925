"""DuckDB reference queries for the `event_log` plans."""

from ebbline.plans.shared_sql import (
    EVENTS,
    ORDER_BY_EVENT,
    IS_CANCELLATION,
    LABELLED_EVENTS,
    SCORING_EVENTS,
    days,
    draw,
    platform,
    state,
)
from ebbline.sources import schemas

CLEAN_LISTEN_LOG = f"""
    SELECT * EXCLUDE (auth, time, first_name, last_name)
             REPLACE (user_id::VARCHAR AS user_id, IF(isnan(length), NULL, length) AS length)
    FROM ({EVENTS})
"""

EVENT_ATTRIBUTES = f"""
    SELECT user_id, session_id, item_in_session, ts,
           hour(ts)::INT AS hour,
           (isodow(ts) - 1)::INT AS dayofweek,
           (isodow(ts) > 5)::INT AS is_weekend,
           {days("ts", "registration")} AS account_age_days,
           {platform("user_agent")} AS platform,
           {state("location", 2)} AS state,
           (page = 'NextSong')::INT AS is_song,
           (page = 'Thumbs Up')::INT AS thumbs_up,
           (page = 'Thumbs Down')::INT AS thumbs_down,
           (page = 'Roll Advert')::INT AS roll_advert,
           (page = 'Submit Downgrade')::INT AS downgrade,
           coalesce(status = 404, false)::INT AS is_error,
           coalesce(status = 307, false)::INT AS is_redirect
    FROM ({EVENTS})
"""

CHURN_EVENT_LABELS = f"""
    SELECT user_id, session_id, item_in_session, ts, page, churn_ts, churn FROM ({LABELLED_EVENTS})
"""

TIMESTAMP_AGREEMENT = f"""
    SELECT count(*) AS n_rows,
           count(time) AS compared,
           count(*) FILTER (ts != time) AS differing,
           coalesce(sum(abs(epoch_us(ts) - epoch_us(time))), 0) / 1e6 AS total_abs_seconds,
           differing = 0 AS identical
    FROM ({EVENTS})
"""

POINT_IN_TIME_EVENTS = f"""
    SELECT user_id, cutoff_ts, session_id, item_in_session, ts, page,
           {days("cutoff_ts", "ts")} AS days_from_end
    FROM ({EVENTS}) JOIN (SELECT DISTINCT * FROM cutoff_requests) USING (user_id)
    WHERE ts <= cutoff_ts
"""

LAST_SESSION_EVENTS = f"""
    SELECT * EXCLUDE (days_from_end) FROM ({POINT_IN_TIME_EVENTS})
    QUALIFY session_id = first_value(session_id)
        OVER (PARTITION BY user_id, cutoff_ts ORDER BY ts DESC, session_id DESC)
"""

EVENTS_BEFORE_LAST_ACTIVE = f"""
    SELECT user_id, session_id, item_in_session, ts,
           max(ts) OVER (PARTITION BY user_id) AS last_active,
           {days("last_active", "ts")} AS days_from_end
    FROM ({EVENTS})
"""

USER_FIRST_AND_LAST_SEEN = f"""
    SELECT user_id,
           first(level {ORDER_BY_EVENT}) FILTER (level IS NOT NULL) AS first_level,
           last(level {ORDER_BY_EVENT}) FILTER (level IS NOT NULL) AS last_level,
           first(location {ORDER_BY_EVENT}) FILTER (location IS NOT NULL) AS first_location,
           last(location {ORDER_BY_EVENT}) FILTER (location IS NOT NULL) AS last_location
    FROM listen_log GROUP BY user_id
"""

_USER_ACTIVITY_SPANS = f"""
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts,
           min(ts) FILTER ({IS_CANCELLATION}) AS churn_ts,
           (epoch_ms(last_ts) - epoch_ms(first_ts)) / 1000 AS span_seconds
    FROM ({EVENTS}) GROUP BY user_id
"""

_CHURNER_SNAPSHOTS = f"""
    SELECT user_id, days_before, churn_ts, churn_ts - to_days(days_before) AS cutoff_ts,
           (days_before <= 7)::INT AS target
    FROM (SELECT *, unnest([1, 3, 7, 30, 60]) AS days_before FROM ({_USER_ACTIVITY_SPANS}))
    WHERE cutoff_ts > first_ts
"""

CHURNER_SNAPSHOTS_BEFORE_DATE = (
    f"{_CHURNER_SNAPSHOTS} AND cutoff_ts < TIMESTAMP '2018-11-01'"
)

TRAINING_SNAPSHOTS = f"""
    WITH stayers AS (SELECT *, unnest([1, 2, 3]) AS n FROM ({_USER_ACTIVITY_SPANS}) WHERE churn_ts IS NULL)
    SELECT user_id, 'churn' AS kind, days_before AS n, cutoff_ts, target FROM ({_CHURNER_SNAPSHOTS})
    UNION ALL
    SELECT user_id, 'active', n,
           first_ts + to_seconds(floor({draw("active", "user_id", "n")} * floor(span_seconds))), 0
    FROM stayers WHERE span_seconds > 3600 AND n <= 2
    UNION ALL
    SELECT user_id, 'active', n, last_ts, 0 FROM stayers WHERE span_seconds <= 3600 AND n = 1
    UNION ALL
    SELECT user_id, 'dormant', n,
           last_ts + to_days(1 + floor({draw("dormant", "user_id", "n")} * 44)::INT), 0
    FROM stayers
"""

SCORING_SNAPSHOTS = (
    f"SELECT DISTINCT user_id, max(ts) OVER () AS cutoff_ts FROM ({SCORING_EVENTS})"
)

USER_HOLDOUT_SPLIT = f"""
    WITH snapshots AS ({TRAINING_SNAPSHOTS}),
    sides AS (
        SELECT user_id,
               IF(row_number() OVER (ORDER BY {draw("split", "user_id")})
                  <= (count(*) OVER () + 4) // 5, 'test', 'train') AS side
        FROM (SELECT DISTINCT user_id FROM snapshots))
    SELECT user_id, kind, n, target, side, avg(target) OVER (PARTITION BY side) AS side_target_rate
    FROM snapshots JOIN sides USING (user_id)
"""


def _column_profile_sql(name: str, data_type: str) -> str:
    value_expr = f"IF(isnan({name}), NULL, {name})" if data_type == "double" else name
    mode_expr = "first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL)"
    return f"""
        SELECT '{name}' AS column_name, '{data_type}' AS data_type, sum(n)::BIGINT AS n_rows,
               coalesce(max(n) FILTER (value IS NULL), 0) AS n_missing,
               count(value) AS n_distinct,
               coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
               ({mode_expr if data_type in ("string", "bigint") else "NULL"})::VARCHAR AS top_value
        FROM (SELECT {value_expr} AS value, count(*) AS n FROM listen_log GROUP BY 1)
    """


LOG_PROFILE = "UNION ALL".join(
    _column_profile_sql(*column.split())
    for column in schemas.EVENT_LOG_SCHEMA.split(",")
)

TRACK_LENGTH_DENSITY = """
    WITH lengths AS (
        SELECT 'train' AS side, length FROM listen_log WHERE isfinite(length)
        UNION ALL SELECT 'test', length FROM scoring_log WHERE isfinite(length)),
    kept AS (
        SELECT *, quantile_cont(length, 0.99) FILTER (side = 'train') OVER () AS upper_limit
        FROM lengths QUALIFY length <= upper_limit),
    shapes AS (
        SELECT side, count(*) AS n, stddev_samp(length) * pow(n, -0.2) AS bandwidth,
               min(length) - 3 * bandwidth AS low, max(length) + 3 * bandwidth AS high
        FROM kept GROUP BY side HAVING count(DISTINCT length) > 1),
    grid AS (
        SELECT *, low + (high - low) * point / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point FROM shapes))
    SELECT side, point, x,
           avg(exp(-pow((x - length) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density,
           n, bandwidth, upper_limit
    FROM grid JOIN kept USING (side) GROUP BY ALL
"""
