"""SQL fragments shared by the DuckDB reference queries."""

EVENTS = "SELECT * REPLACE (epoch_ms(ts) AS ts) FROM listen_log"
SCORING_EVENTS = "SELECT * REPLACE (epoch_ms(ts) AS ts) FROM scoring_log"

IS_CANCELLATION = "page = 'Cancellation Confirmation'"
ORDER_BY_EVENT = "ORDER BY ts, session_id, item_in_session"

LABELLED_EVENTS = f"""
    SELECT *,
           min(ts) FILTER ({IS_CANCELLATION}) OVER (PARTITION BY user_id) AS churn_ts,
           coalesce(ts BETWEEN churn_ts - INTERVAL 240 HOUR AND churn_ts, false)::INT AS churn
    FROM ({EVENTS})
"""


def draw(salt: str, *keys: str) -> str:
    """Build SQL that reproduces the uniform draw in `ebbline.functions.draws` (default seed)."""
    digest = f"md5(concat_ws('|', 42, '{salt}', {', '.join(keys)}))"
    return f"(('0x' || substr({digest}, 1, 13))::BIGINT / pow(16, 13))"


def days(end: str, start: str) -> str:
    """Build SQL for the difference between two timestamps in fractional days."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def platform(user_agent: str) -> str:
    """Build SQL that maps a user agent to its operating system family."""
    return f"""
        CASE WHEN {user_agent} IS NULL THEN 'Unknown'
             WHEN regexp_matches({user_agent}, 'macintosh|mac os', 'i') THEN 'Mac'
             WHEN {user_agent} ILIKE '%windows%' THEN 'Windows'
             WHEN {user_agent} ILIKE '%linux%' THEN 'Linux'
             WHEN regexp_matches({user_agent}, 'iphone|ipad', 'i') THEN 'iOS'
             WHEN {user_agent} ILIKE '%android%' THEN 'Android'
             ELSE 'Other' END
    """


def state(location: str, field_index: int) -> str:
    """Build SQL that extracts and trims one field of a comma-separated location."""
    trimmed = rf"regexp_replace(string_split({location}, ',')[{field_index}], '^[\s\v]+|[\s\v]+$', '', 'g')"
    return f"CASE WHEN contains({location}, ',') THEN {trimmed} ELSE 'Unknown' END"


def number(text: str) -> str:
    """Build SQL that parses a string as a finite double, returning null if it is invalid."""
    is_decimal = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def box_stats_sql(query: str, by: str) -> str:
    """Build SQL for box plot statistics of the `value` column of `query`, grouped by `by`."""
    within_fences = "value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return f"""
        WITH known AS (SELECT * FROM ({query}) WHERE value IS NOT NULL),
        boxes AS (
            SELECT {by}, count(*) AS n, quantile_cont(value, 0.25) AS q1,
                   quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
            FROM known GROUP BY {by})
        SELECT {by}, n, q1, median, q3,
               least(q1, min(value) FILTER ({within_fences})) AS whisker_low,
               greatest(q3, max(value) FILTER ({within_fences})) AS whisker_high,
               count(*) FILTER (NOT {within_fences}) AS outliers
        FROM known JOIN boxes USING ({by}) GROUP BY {by}, n, q1, median, q3
    """


def equal_width_bin_sql(column: str) -> str:
    """Build SQL that buckets an integer column into ten equal-width bins over its full range."""
    low = f"min({column}::HUGEINT) OVER ()"
    high = f"max({column}) OVER ()"
    bin_index = f"10 * ({column} - {low}) // greatest({high} - {low}, 1)"
    return f"CASE WHEN {column} IS NOT NULL THEN least({bin_index}, 9)::INT END"
