"""Churn model features, defined as column expressions over a user history.

Features use rates, ratios and log transforms rather than raw counts. Training snapshots cover
shorter histories than those seen at scoring time, so raw counts would cause training-serving skew.
A feature that is undefined for a user defaults to 0.
"""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ebbline.churn.activity import USER_ATTRIBUTES, to_activity, window_column_names
from ebbline.churn.events import filter_events_since, load_events, cast_event_timestamps
from ebbline.churn.history import (
    WINDOW_DAYS,
    history_at,
    history_at_log_end,
    history_at_few_cutoffs,
    history_at_last_event,
)
from ebbline.churn.point_in_time import CUTOFF_KEYS
from ebbline.churn.snapshots import SnapshotPolicy, training_snapshots
from ebbline.functions.dates import MICROS_PER_DAY
from ebbline.functions.events import platform_of, state_of
from ebbline.functions.numeric import smoothed_ratio
from ebbline.operators.frequencies import frequency_encode
from ebbline.operators.selection import align_schema
from ebbline.sources.tables import write_table

logger = logging.getLogger(__name__)

Features = dict[str, Column]

SNAPSHOT_KEYS = ("user_id", "kind", "n")
SNAPSHOT_COLUMNS = (*SNAPSHOT_KEYS, "cutoff_ts", "target")
PROFILE_COLUMNS = ("user_id", "last_active", "target")

_ACCOUNT_AGE_DAYS_SQL = (
    f"(unix_micros(cutoff_ts) - unix_micros(registration)) / {MICROS_PER_DAY}"
)
_IDLE_DAYS_SQL = (
    f"(unix_micros(cutoff_ts) - unix_micros(last_session.ts)) / {MICROS_PER_DAY}"
)


def plan_features() -> Features:
    """Return the current subscription plan and whether the user ever requested a downgrade."""
    return {"level": F.expr("level"), "downgrade": F.expr("int(downgrades > 0)")}


def log_volume_features(windows: Sequence[int] = WINDOW_DAYS) -> Features:
    """Return log-transformed activity totals for each trailing window."""
    return {
        f"log_{name}_last_{days}d": F.expr(f"coalesce(log1p({name}_last_{days}d), 0D)")
        for days in windows
        for name in ("songs", "errors", "listen_time")
    }


def lifetime_rate_features() -> Features:
    """Return account age in days and log-transformed daily rates over the account's lifetime."""
    numerators = {
        "avg_songs_per_day": "songs",
        "sessions_per_day": "total_sessions",
        "thumbs_up_per_day": "thumbs_up",
        "thumbs_down_per_day": "thumbs_down",
        "ads_per_day": "ads",
        "errors_per_day": "errors",
        "listen_time_per_day": "listen_time",
    }
    rates = {
        name: smoothed_ratio(total, _ACCOUNT_AGE_DAYS_SQL, 1, log=True)
        for name, total in numerators.items()
    }
    return {
        "account_lifetime": F.expr(f"coalesce({_ACCOUNT_AGE_DAYS_SQL}, 0D)"),
        **rates,
        "frustration_score": rates["errors_per_day"] * rates["thumbs_down_per_day"],
    }


def trend_ratio_features() -> Features:
    """Return trend ratios (7-day total over 30-day total / 4), and rating and diversity ratios."""

    def trend_ratio(metric: str, eps: float) -> Column:
        return smoothed_ratio(f"{metric}_last_7d", f"{metric}_last_30d / 4", eps)

    diversity_ratio = smoothed_ratio("unique_songs_last_30d", "songs_last_30d", 1)
    return {
        "thumbs_ratio": smoothed_ratio("thumbs_up", "thumbs_up + thumbs_down", 1),
        "trend_songs_7d_vs_30d": trend_ratio("songs", 0.1),
        "trend_listen_time_7d_vs_30d": trend_ratio("listen_time", 0.1),
        "trend_errors_7d_vs_30d": trend_ratio("errors", 0.01),
        "session_velocity": trend_ratio("songs", 0.01),
        "exploration_ratio": trend_ratio("unique_artists", 0.1),
        "diversity_ratio_30d": diversity_ratio,
        "exploration_rate": diversity_ratio,
        "hate_ratio_7d": smoothed_ratio("thumbs_down_last_7d", "songs_last_7d", 1),
    }


def session_features() -> Features:
    """Return session frequency, duration and recency features."""
    return {
        "avg_days_between_sessions": smoothed_ratio(
            _ACCOUNT_AGE_DAYS_SQL, "total_sessions"
        ),
        "avg_songs_per_session": smoothed_ratio("songs", "total_sessions"),
        "avg_session_duration": smoothed_ratio("listen_time", "total_sessions"),
        "songs_per_minute": smoothed_ratio("songs", "listen_time / 60", 1),
        "days_since_last_session": F.expr(_IDLE_DAYS_SQL),
        "recency_frequency_ratio": smoothed_ratio(_IDLE_DAYS_SQL, "total_sessions", 1),
    }


def last_session_features() -> Features:
    """Return metrics for the latest session as of the cutoff."""
    return {
        "last_session_errors": F.expr("last_session.errors"),
        "last_session_songs": F.expr("last_session.songs"),
        "last_session_length": F.expr("last_session.listen_time"),
        "last_session_downgrade": F.expr("int(last_session.downgrades > 0)"),
    }


def _current_features() -> Features:
    return {
        **plan_features(),
        "state": state_of("location"),
        **log_volume_features(),
        **lifetime_rate_features(),
        **trend_ratio_features(),
        **session_features(),
        **last_session_features(),
    }


def _legacy_features() -> Features:
    current = _current_features()
    total_columns = (
        "songs",
        "thumbs_up",
        "thumbs_down",
        "ads",
        "errors",
        "listen_time",
        "total_sessions",
    )
    raw_columns = (
        "gender",
        *total_columns,
        *window_column_names(LEGACY_FEATURE_SET.windows),
    )
    shared_names = (
        *plan_features(),
        "state",
        "account_lifetime",
        "thumbs_ratio",
        "trend_songs_7d_vs_30d",
        "trend_listen_time_7d_vs_30d",
        "exploration_ratio",
        "hate_ratio_7d",
        "avg_days_between_sessions",
        "avg_songs_per_session",
        "avg_session_duration",
        "days_since_last_session",
        *last_session_features(),
    )
    avg_session_duration = "listen_time / total_sessions"
    return {
        "platform": platform_of("user_agent"),
        **{name: F.expr(name) for name in raw_columns},
        **{name: current[name] for name in shared_names},
        "avg_songs_per_day": smoothed_ratio("songs", _ACCOUNT_AGE_DAYS_SQL, 1),
        "errors_per_song": smoothed_ratio("errors", "songs", 1, cap=5),
        "activity_trend": F.expr("songs_last_7d / 7 - songs_last_30d / 30"),
        "boredom_ratio": smoothed_ratio(
            "last_session.listen_time", avg_session_duration, 1
        ),
    }


@dataclass(frozen=True)
class FeatureSet:
    """Feature definitions for one model version, with the windows and user attributes they need."""

    formulas: Callable[[], Features]
    windows: tuple[int, ...]
    traits: tuple[str, ...] = tuple(USER_ATTRIBUTES)

    def unencoded(self, history: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return `keep_columns` and the features, without encoding `state` as `state_freq`."""
        feature_exprs = self.formulas()
        return history.withColumns(feature_exprs).selectExpr(
            *keep_columns, *feature_exprs
        )

    def of(
        self, history: DataFrame, keep_columns: Sequence[str] = CUTOFF_KEYS
    ) -> DataFrame:
        """Return `keep_columns` and the features, with `state` frequency-encoded."""
        return encode_state(self.unencoded(history, keep_columns))


CURRENT_FEATURE_SET = FeatureSet(
    _current_features, WINDOW_DAYS, ("level", "registration", "location")
)
# First model version: 60 features, including raw counts, gender and platform, over five windows.
LEGACY_FEATURE_SET = FeatureSet(_legacy_features, (1, 3, 7, 14, 30))


def encode_state(
    features: DataFrame, frequencies: DataFrame | None = None
) -> DataFrame:
    """Frequency-encode `state` as `state_freq`, using `frequencies` or else the input rows."""
    names = ["state_freq" if name == "state" else name for name in features.columns]
    return frequency_encode(features, "state", frequencies).selectExpr(*names)


def features_at(
    events: DataFrame, requests: DataFrame, features: FeatureSet = CURRENT_FEATURE_SET
) -> DataFrame:
    """Compute features for each requested (`user_id`, `cutoff_ts`) with events up to the cutoff."""
    return features.of(history_at(events, requests, features.windows))


def history_to_profiles(
    history: DataFrame, features: FeatureSet = CURRENT_FEATURE_SET
) -> DataFrame:
    """Return unencoded features at each user's last event; `target` is 1 if they ever cancelled."""
    labelled = history.selectExpr(
        "*", "cutoff_ts AS last_active", "int(cancellations > 0) AS target"
    )
    return features.unencoded(labelled, PROFILE_COLUMNS)


def build_user_profiles(
    events: DataFrame, features: FeatureSet = CURRENT_FEATURE_SET
) -> DataFrame:
    """Build one profile row per user from their full history; see `history_to_profiles`."""
    activity = to_activity(events)
    history = history_at_last_event(activity, activity, features.windows)
    return encode_state(history_to_profiles(history, features))


def build_scoring_features(
    log: DataFrame,
    features: FeatureSet = CURRENT_FEATURE_SET,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Build user features as of the end of a raw or typed log, aligned to `names` if given."""

    def get_activity_since(start_micros: int) -> DataFrame:
        return to_activity(filter_events_since(log, start_micros))

    table = features.of(
        history_at_log_end(
            to_activity(cast_event_timestamps(log)),
            get_activity_since,
            features.windows,
        )
    )
    return table if names is None else align_features(table, [*CUTOFF_KEYS, *names])


def align_features(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select exactly the columns in `names`, in order, filling missing columns with 0."""
    fields_by_name = {field.name: field for field in table.schema}
    fields = [
        fields_by_name.get(name, StructField(name, DoubleType())) for name in names
    ]
    return align_schema(table, StructType(fields))


def training_set(
    events: DataFrame,
    features: FeatureSet = CURRENT_FEATURE_SET,
    policy: SnapshotPolicy = SnapshotPolicy(),
    end_date: dt.date | None = None,
) -> DataFrame:
    """Return the `training_snapshots` with their point-in-time features."""
    snapshots = training_snapshots(events, policy, end_date)
    history = history_at_few_cutoffs(
        events, snapshots, features.windows, features.traits
    )
    return features.of(history.join(snapshots, list(CUTOFF_KEYS)), SNAPSHOT_COLUMNS)


def write_training_set(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Build the `training_set` from a Parquet log and overwrite the table at `output_path`."""
    training_df = write_table(
        training_set(load_events(spark, log_path), end_date=end_date), output_path
    )
    count, positive_rate = training_df.agg(F.count("*"), F.avg("target")).first()
    logger.info(
        "Stored %d snapshots, %.2f%% of them positive.",
        count,
        100 * (positive_rate or 0),
    )
    return training_df
