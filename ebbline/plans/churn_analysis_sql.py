"""DuckDB reference queries for the `churn_analysis` plans."""

from ebbline.plans.shared_sql import (
    ORDER_BY_EVENT,
    IS_CANCELLATION,
    LABELLED_EVENTS,
    box_stats_sql,
    state,
)

_IS_CHURNER = f"bool_or({IS_CANCELLATION})::INT AS is_churner"
_CHURN_RATE_AGGREGATES = "count(*) AS users, sum(is_churner)::BIGINT AS churners, avg(is_churner) AS churn_rate"
_USER_LABELS = f"SELECT DISTINCT user_id, churn FROM ({LABELLED_EVENTS})"

CHURN_LABEL_DISTRIBUTION = (
    f"SELECT churn, count(*) AS n_events FROM ({LABELLED_EVENTS}) GROUP BY 1"
)

SONGS_PER_SESSION_BY_CHURN = f"""
    SELECT * FROM ({_USER_LABELS}) JOIN (
        SELECT user_id, count(*) / count(DISTINCT session_id) AS avg_songs
        FROM listen_log WHERE page = 'NextSong' GROUP BY user_id) USING (user_id)
"""

ERROR_FREQUENCY_BY_CHURN = f"""
    SELECT * FROM ({_USER_LABELS}) JOIN (
        SELECT user_id, count(*) FILTER (page = 'Error') AS error_count
        FROM listen_log GROUP BY user_id) USING (user_id)
"""

CHURN_RATE_BY_CATEGORY = "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, value, {_CHURN_RATE_AGGREGATES}
    FROM (SELECT last({column} {ORDER_BY_EVENT}) FILTER ({column} IS NOT NULL) AS value,
                 {_IS_CHURNER}
          FROM listen_log GROUP BY user_id)
    WHERE value IS NOT NULL GROUP BY value
    """ for column in ("gender", "level"))

CHURN_RATE_BY_STATE = f"""
    SELECT {state("place", -1)} AS state, {_CHURN_RATE_AGGREGATES}
    FROM (SELECT last(location {ORDER_BY_EVENT}) AS place, {_IS_CHURNER}
          FROM listen_log GROUP BY user_id)
    GROUP BY 1
"""

CHURN_RATE_BY_OS = f"""
    SELECT CASE WHEN agent = '' THEN 'Unknown'
                WHEN agent LIKE '%Windows%' THEN 'Windows'
                WHEN agent LIKE '%Macintosh%' THEN 'Mac'
                WHEN agent LIKE '%iPhone%' THEN 'iPhone'
                WHEN agent LIKE '%iPad%' THEN 'iPad'
                WHEN agent LIKE '%Android%' THEN 'Android'
                WHEN agent LIKE '%Linux%' THEN 'Linux'
                ELSE 'Other' END AS os,
           {_CHURN_RATE_AGGREGATES}
    FROM (SELECT last(user_agent {ORDER_BY_EVENT}) AS agent, {_IS_CHURNER}
          FROM listen_log GROUP BY user_id)
    GROUP BY 1
"""

NUMERIC_SPREAD_BY_CHURN = box_stats_sql(
    "UNION ALL".join(f"""
        SELECT '{column}' AS column_name, {_IS_CHURNER},
               avg({column}) FILTER (isfinite({column})) AS value
        FROM listen_log GROUP BY user_id
        """ for column in ("length", "item_in_session")),
    "column_name, is_churner",
)

PAGE_MIX_BY_USER = f"""
    WITH users AS (SELECT user_id, count(*) AS total, {_IS_CHURNER} FROM listen_log GROUP BY 1),
    cells AS (SELECT *, unnest((SELECT list(DISTINCT page) FROM listen_log)) AS page FROM users)
    SELECT user_id, page, count(ts) / total AS proportion, is_churner
    FROM cells LEFT JOIN listen_log USING (user_id, page) GROUP BY user_id, page, total, is_churner
"""

USER_JOURNEYS = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id {ORDER_BY_EVENT}) AS step,
           ts, session_id, page, churn
    FROM ({LABELLED_EVENTS}) WHERE churn_ts IS NOT NULL
"""

_DISLIKE_SCORES = f"""
    SELECT count(*) FILTER (page = 'Thumbs Down') AS down,
           count(*) FILTER (page IN ('Thumbs Up', 'Thumbs Down')) + 1 AS divisor,
           down / divisor AS score,
           bool_or({IS_CANCELLATION})::INT AS label
    FROM listen_log GROUP BY user_id
"""

THRESHOLD_SWEEP = f"""
    WITH counts AS (
        SELECT step, step / 100 AS threshold,
               count(*) FILTER (label = 1 AND 100 * down >= step * divisor) AS tp,
               count(*) FILTER (label = 0 AND 100 * down >= step * divisor) AS fp,
               count(*) FILTER (label = 1) - tp AS fn,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
        FROM (SELECT *, unnest(range(100))::INT AS step FROM ({_DISLIKE_SCORES})) GROUP BY step)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, step) = 1 AS is_best FROM counts
"""

CLASSIFICATION_REPORT = f"""
    WITH decided AS (
        SELECT label, (score >= 0.5)::INT AS guess, unnest([0, 1]) AS class
        FROM ({_DISLIKE_SCORES})),
    classes AS (
        SELECT class::VARCHAR AS scope,
               count(*) FILTER (label = class) AS support,
               count(*) FILTER (label = class AND guess = 0) AS predicted_0,
               count(*) FILTER (label = class AND guess = 1) AS predicted_1,
               coalesce(avg((label = class)::INT) FILTER (guess = class), 0) AS "precision",
               coalesce(avg((guess = class)::INT) FILTER (label = class), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
               avg((guess = label)::INT) AS accuracy
        FROM decided GROUP BY class)
    SELECT * FROM classes
    UNION ALL
    SELECT average, sum(support)::BIGINT, sum(predicted_0)::BIGINT, sum(predicted_1)::BIGINT,
           weighted_avg("precision", weight), weighted_avg(recall, weight),
           weighted_avg(f1, weight), max(accuracy)
    FROM (SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, support]) AS weight
          FROM classes)
    GROUP BY average
"""

ROC_AUC = f"""
    WITH ranked AS (
        SELECT label,
               rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
        FROM ({_DISLIKE_SCORES}))
    SELECT count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           (sum(place * label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM ranked
"""
