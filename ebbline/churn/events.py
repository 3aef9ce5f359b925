"""Event-level cleaning, enrichment and labelling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ebbline.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    as_timestamp,
    seasonality_features,
)
from ebbline.functions.events import (
    CANCELLATION_PAGE,
    account_age_days,
    page_flags,
    platform_of,
    state_of,
    status_flags,
)
from ebbline.operators.joins import join_lookup
from ebbline.operators.missing import nan_to_null
from ebbline.operators.selection import require_columns
from ebbline.sources.event_log import REQUIRED_COLUMNS, read_event_log
from ebbline.sources.tables import write_table

# Events can share a timestamp and arrive out of order, so the sort key includes tie-breakers.
EVENT_ORDER = ("ts", "session_id", "item_in_session")

CHURN_WINDOW_DAYS = 10

# `auth` leaks the churn label, `time` duplicates `ts`, and names are PII.
COLUMNS_TO_DROP = ("auth", "time", "first_name", "last_name")


def cast_event_timestamps(log: DataFrame) -> DataFrame:
    """Cast `ts` and `registration` to timestamps, as all other churn code expects."""
    require_columns(log, REQUIRED_COLUMNS, "The event log")
    return log.withColumns(
        {
            name: as_timestamp(name, log.schema[name].dataType)
            for name in ("ts", "registration")
        }
    )


def filter_events_since(log: DataFrame, start_micros: int) -> DataFrame:
    """Return the events at or after `start_micros`, with timestamps cast.

    `ts` is filtered in its stored type to allow predicate pushdown.
    """
    start = F.timestamp_micros(F.lit(start_micros))
    if isinstance(log.schema["ts"].dataType, IntegralType):
        log = log.filter(F.col("ts") >= F.unix_millis(start))
    return cast_event_timestamps(log).filter(F.col("ts") >= start)


def filter_events_before(log: DataFrame, end_micros: int) -> DataFrame:
    """Return the events strictly before `end_micros`; see `filter_events_since`."""
    end = F.timestamp_micros(F.lit(end_micros))
    if isinstance(log.schema["ts"].dataType, IntegralType):
        log = log.filter(F.col("ts") <= F.unix_millis(end))
    return cast_event_timestamps(log).filter(F.col("ts") < end)


def load_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet event log and cast its timestamp columns."""
    return cast_event_timestamps(read_event_log(spark, path))


def cast_types(log: DataFrame) -> DataFrame:
    """Cast the timestamp columns, and cast `user_id` to string because it is an identifier."""
    return cast_event_timestamps(log).withColumn(
        "user_id", F.col("user_id").cast("string")
    )


def clean_log(log: DataFrame) -> DataFrame:
    """Cast types, drop `COLUMNS_TO_DROP` and replace NaN with null. This is idempotent."""
    return nan_to_null(cast_types(log).drop(*COLUMNS_TO_DROP))


def write_clean_log(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Clean a Parquet event log and overwrite the table at `output_path` with the result."""
    return write_table(clean_log(read_event_log(spark, log_path)), output_path)


def enrich_events(events: DataFrame) -> DataFrame:
    """Add seasonality features, account age, platform, state and behaviour flags to every event."""
    return events.withColumns(
        {
            **seasonality_features("ts"),
            "account_age_days": account_age_days("ts", "registration"),
            "platform": platform_of("user_agent"),
            "state": state_of("location"),
            **page_flags("page"),
            **status_flags("status"),
        }
    )


def is_cancellation() -> Column:
    """Return a boolean column that is true for cancellation confirmation events."""
    return F.col("page").eqNullSafe(CANCELLATION_PAGE)


def get_churn_timestamps(events: DataFrame) -> DataFrame:
    """Return the first cancellation time, `churn_ts`, for each user who cancelled."""
    return (
        events.filter(is_cancellation())
        .groupBy("user_id")
        .agg(F.min("ts").alias("churn_ts"))
    )


def label_churn(events: DataFrame, window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Add `churn_ts` and a `churn` label: 1 within `window_days` before `churn_ts`, inclusive."""
    micros_to_churn = "unix_micros(churn_ts) - unix_micros(ts)"
    churn = F.expr(
        f"IF({micros_to_churn} BETWEEN 0 AND {window_days * MICROS_PER_DAY}, 1, 0)"
    )
    return join_lookup(
        events, get_churn_timestamps(events), ["user_id"], "left"
    ).withColumn("churn", churn)


def compare_timestamp_columns(
    log: DataFrame, left_col: str = "ts", right_col: str = "time"
) -> DataFrame:
    """Summarize in one row how often two timestamp columns differ, and by how many total seconds."""
    require_columns(log, [left_col, right_col], "The event log")
    left_micros, right_micros = (
        F.unix_micros(as_timestamp(name, log.schema[name].dataType))
        for name in (left_col, right_col)
    )
    return log.select(F.abs(left_micros - right_micros).alias("gap")).selectExpr(
        "count(*) AS n_rows",
        "count(gap) AS compared",
        "count_if(gap > 0) AS differing",
        f"coalesce(sum(double(gap)), 0) / {MICROS_PER_SECOND} AS total_abs_seconds",
        "count_if(gap > 0) = 0 AS identical",
    )
