"""Plans that clean, validate, label and sample the event logs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.churn import events, history, point_in_time, snapshots
from ebbline.functions.events import PAGE_FLAGS, STATUS_FLAGS
from ebbline.operators import profiling
from ebbline.operators.drift import drift_curves
from ebbline.operators.joins import join_column_blocks, join_lookup
from ebbline.operators.ranking import first_last_per_group
from ebbline.operators.sampling import group_split, sample_users
from ebbline.sources.tables import read_table, get_table_path, write_table
from ebbline.workspace import materialize, new_scratch_path

VALIDATION_END_DATE = dt.date(2018, 11, 1)

_EVENT_KEY_COLUMNS = ("user_id", "session_id", "item_in_session", "ts")


def read_events(
    spark: SparkSession, data_dir: str, table_name: str = "listen_log"
) -> DataFrame:
    """Read the training log (default) or 'scoring_log' and cast its timestamp columns."""
    return events.cast_event_timestamps(read_table(spark, data_dir, table_name))


def clean_listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with types cast and target-leaking, redundant and PII columns dropped."""
    log_path = get_table_path(data_dir, "listen_log")
    return events.write_clean_log(spark, log_path, new_scratch_path(spark, "clean-log"))


def event_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's time of week, account age, platform, state and behaviour flags."""
    attribute_columns = (
        "hour",
        "dayofweek",
        "is_weekend",
        "account_age_days",
        "platform",
        "state",
    )
    enriched_df = events.enrich_events(read_events(spark, data_dir))
    return enriched_df.select(
        *_EVENT_KEY_COLUMNS, *attribute_columns, *PAGE_FLAGS, *STATUS_FLAGS
    )


def churn_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event by whether it falls in the ten days up to its user's first cancellation."""
    labelled_df = events.label_churn(read_events(spark, data_dir))
    return labelled_df.select(*_EVENT_KEY_COLUMNS, "page", "churn_ts", "churn")


def timestamp_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether `time` duplicates `ts` and can therefore be dropped."""
    return events.compare_timestamp_columns(read_table(spark, data_dir, "listen_log"))


def point_in_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested cutoff to its user's events at or before that cutoff."""
    cutoffs_df = read_table(spark, data_dir, "cutoff_requests")
    joined_df = point_in_time.point_in_time_join(
        read_events(spark, data_dir), cutoffs_df
    )
    return joined_df.select(
        "user_id", "cutoff_ts", *_EVENT_KEY_COLUMNS[1:], "page", "days_from_end"
    )


def last_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of the user's latest session as of each cutoff, excluding later events."""
    cutoffs_df = read_table(spark, data_dir, "cutoff_requests")
    last_session_df = history.get_last_session_events(
        read_events(spark, data_dir), cutoffs_df
    )
    return last_session_df.select(
        "user_id", "cutoff_ts", *_EVENT_KEY_COLUMNS[1:], "page"
    )


def events_before_last_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the number of days until its user's last event."""
    events_df = point_in_time.attach_last_active(read_events(spark, data_dir))
    return events_df.select(*_EVENT_KEY_COLUMNS, "last_active", "days_from_end")


def user_first_and_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last non-null plan and location, to detect changes."""
    events_df = read_events(spark, data_dir)
    return first_last_per_group(
        events_df, ["user_id"], ["level", "location"], events.EVENT_ORDER
    )


def training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled snapshots used for training."""
    return snapshots.training_snapshots(read_events(spark, data_dir))


def scoring_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring cutoff for each user in the scoring log."""
    return snapshots.scoring_snapshots(read_events(spark, data_dir, "scoring_log"))


def churner_snapshots_before_date(
    spark: SparkSession, data_dir: str, end_date: dt.date = VALIDATION_END_DATE
) -> DataFrame:
    """Return the labelled pre-cancellation snapshots with a cutoff before `end_date`."""
    snapshots_df = snapshots.churner_snapshots(
        snapshots.compute_user_spans(read_events(spark, data_dir))
    )
    return snapshots.filter_before_date(snapshots_df, end_date).selectExpr(
        "user_id", "n AS days_before", "churn_ts", "cutoff_ts", "target"
    )


def user_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training snapshots, holding out 20% of users, and add each split's target rate."""
    split_df = materialize(group_split(training_snapshots(spark, data_dir), "user_id"))
    target_rates_df = split_df.groupBy("side").agg(
        F.avg("target").alias("side_target_rate")
    )
    return join_lookup(split_df, target_rates_df, ["side"]).select(
        "user_id", "kind", "n", "target", "side", "side_target_rate"
    )


def user_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for 10% of a large log's users; return total and sampled counts per user."""
    events_df = read_table(spark, data_dir, "listen_log", as_stored=True)
    sample_df = write_table(
        sample_users(events_df), new_scratch_path(spark, "user-sample")
    )
    total_counts_df, sampled_counts_df = (
        df.groupBy("user_id").agg(F.count("*").alias(name))
        for df, name in ((events_df, "n_rows"), (sample_df, "kept_rows"))
    )
    return join_column_blocks(
        total_counts_df, [sampled_counts_df], ["user_id"], fill=0
    ).selectExpr("user_id", "n_rows", "kept_rows > 0 AS sampled", "kept_rows")


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's type, missing count, distinct count and most frequent value."""
    return profiling.profile_table(read_table(spark, data_dir, "listen_log"))


def approx_log_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the ID and text columns."""
    columns = (
        "user_id",
        "session_id",
        "page",
        "location",
        "user_agent",
        "song",
        "artist",
    )
    return profiling.approximate_cardinality(
        read_table(spark, data_dir, "listen_log"), columns
    )


def approx_log_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and 99th percentiles for the numeric columns of both logs."""
    train_df, test_df = (
        profiling.approximate_quantiles(
            read_table(spark, data_dir, table_name),
            ["length", "item_in_session"],
            [25, 50, 75, 99],
        ).select(F.lit(split).alias("side"), "*")
        for split, table_name in (("train", "listen_log"), ("test", "scoring_log"))
    )
    return train_df.unionByName(test_df)


def track_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of track length in both logs, excluding the longest 1%."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("listen_log", "scoring_log")
    )
    return drift_curves(train_df, test_df, ["length"]).drop("feature")
