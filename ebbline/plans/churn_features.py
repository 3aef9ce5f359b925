"""Plans that build full churn feature tables and individual feature groups from the event logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.churn import features
from ebbline.churn.activity import window_column_names
from ebbline.churn.drift import DriftCheck
from ebbline.churn.history import WINDOW_DAYS, approximate_distinct_counts, history_at
from ebbline.churn.point_in_time import CUTOFF_KEYS
from ebbline.churn.user_log import UserLog
from ebbline.functions.events import state_of
from ebbline.operators.frequencies import frequency_encode
from ebbline.plans.event_log import read_events
from ebbline.sources.event_log import read_event_log
from ebbline.sources.tables import read_table, get_table_path
from ebbline.workspace import new_scratch_path


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set of labelled snapshots with 40 features each."""
    log_path = get_table_path(data_dir, "listen_log")
    return features.write_training_set(
        spark, log_path, new_scratch_path(spark, "training-set")
    )


def churn_scoring_features(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Compute features for every user in the scoring log, as of the end of that log."""
    events_df = read_event_log(spark, get_table_path(data_dir, "scoring_log"))
    return features.build_scoring_features(events_df, names=names)


def user_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features as of each user's last event, labelled by whether they ever cancelled."""
    return features.build_user_profiles(read_events(spark, data_dir))


def cutoff_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 40 features at each requested cutoff."""
    return features.features_at(*_read_events_and_requests(spark, data_dir))


def bucketed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the log bucketed by user and build `cutoff_feature_table` from it."""
    return _write_user_log(spark, data_dir).features_at(
        read_table(spark, data_dir, "cutoff_requests")
    )


def bucketed_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the log bucketed by user and build `churn_training_set` from it."""
    return _write_user_log(spark, data_dir).training_set()


def legacy_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 60 legacy features at each requested cutoff."""
    return features.features_at(
        *_read_events_and_requests(spark, data_dir), features.LEGACY_FEATURE_SET
    )


def cutoff_base_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription plan, home state and lifetime totals at each requested cutoff."""
    total_columns = "songs", "thumbs_up", "thumbs_down", "ads", "errors", "listen_time"
    feature_exprs = features.plan_features() | {"state": state_of("location")}
    features_df = _block(
        spark, data_dir, ["registration", *total_columns], feature_exprs
    )
    return frequency_encode(features_df, "state").select(
        *CUTOFF_KEYS,
        "level",
        "registration",
        "state",
        "state_freq",
        *total_columns,
        "downgrade",
    )


def cutoff_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and diversity over trailing 7, 14 and 30-day windows at each cutoff."""
    return _block(
        spark,
        data_dir,
        window_column_names(WINDOW_DAYS),
        features.log_volume_features(),
        WINDOW_DAYS,
    )


def cutoff_lifetime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account age and log-transformed daily rates at each requested cutoff."""
    return _block(spark, data_dir, [], features.lifetime_rate_features())


def cutoff_trend_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios of 7-day to 30-day activity at each requested cutoff."""
    return _block(spark, data_dir, [], features.trend_ratio_features(), (7, 30))


def cutoff_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session count, interval, duration and recency at each requested cutoff."""
    return _block(spark, data_dir, ["total_sessions"], features.session_features())


def cutoff_last_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features of the latest session started at or before each requested cutoff."""
    session_id_expr = "last_session.session_id AS last_session_id"
    return _block(spark, data_dir, [session_id_expr], features.last_session_features())


def approx_window_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct artist, song and session counts at each requested cutoff."""
    return approximate_distinct_counts(
        *_read_events_and_requests(spark, data_dir), (7, 30)
    ).selectExpr(
        *CUTOFF_KEYS,
        "n_events",
        "unique_artists_last_7d AS artists_7d",
        "unique_artists_last_30d AS artists_30d",
        "unique_songs_last_30d AS songs_30d",
        "total_sessions AS sessions",
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the relative difference between their training and scoring means."""
    return _build_drift_check(spark, data_dir).report()


def feature_drift_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and scoring density curves for the five features with the most drift."""
    return _build_drift_check(spark, data_dir).curves()


def _read_events_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_events(spark, data_dir), read_table(spark, data_dir, "cutoff_requests")


def _write_user_log(spark: SparkSession, data_dir: str) -> UserLog:
    return UserLog.write(
        read_events(spark, data_dir), new_scratch_path(spark, "log-by-user")
    )


def _block(
    spark: SparkSession,
    data_dir: str,
    aggregate_columns: Sequence[str],
    feature_exprs: features.Features,
    windows: Sequence[int] = (),
) -> DataFrame:
    """Select the given aggregates and features at each cutoff; the optimizer prunes the rest."""
    history_df = history_at(*_read_events_and_requests(spark, data_dir), windows)
    return history_df.withColumns(feature_exprs).selectExpr(
        *CUTOFF_KEYS, *aggregate_columns, *feature_exprs
    )


def _build_drift_check(spark: SparkSession, data_dir: str) -> DriftCheck:
    log_paths = (
        get_table_path(data_dir, name) for name in ("listen_log", "scoring_log")
    )
    return DriftCheck.of_logs(spark, *log_paths)
