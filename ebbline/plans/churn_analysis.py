"""Churn breakdowns of the training event log, and evaluation of a heuristic baseline."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ebbline.churn import analysis
from ebbline.churn.activity import sums, to_activity
from ebbline.learning import metrics
from ebbline.plans.event_log import read_events


def churn_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events inside and outside the churn window before a cancellation."""
    return analysis.churn_distribution(read_events(spark, data_dir))


def songs_per_session_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean songs per session, repeated for each of the user's churn labels."""
    return analysis.songs_per_session(read_events(spark, data_dir))


def error_frequency_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's error page events, repeated for each of the user's churn labels."""
    return analysis.error_frequency(read_events(spark, data_dir))


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by users' latest gender and subscription level."""
    return analysis.churn_rate_by(read_events(spark, data_dir), ["gender", "level"])


def churn_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by the state of users' latest location."""
    return analysis.churn_by_location(read_events(spark, data_dir))


def churn_rate_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by users' most recently used operating system."""
    return analysis.churn_by_os(read_events(spark, data_dir))


def numeric_spread_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot stats of per-user mean track length and session position by churn status."""
    return analysis.numeric_by_churn(
        read_events(spark, data_dir), ["length", "item_in_session"]
    )


def page_mix_by_user(
    spark: SparkSession, data_dir: str, ignore_pages: Collection[str] = ()
) -> DataFrame:
    """Compute the proportion of each user's events on each page."""
    return analysis.page_distribution(read_events(spark, data_dir), ignore_pages)


def user_journeys(
    spark: SparkSession, data_dir: str, users: Collection | None = None
) -> DataFrame:
    """Return the chronological page visits of `users`, defaulting to all churned users."""
    return analysis.user_journeys(read_events(spark, data_dir), users)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 score of the dislike baseline at each threshold."""
    return metrics.threshold_sweep(_compute_dislike_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dislike baseline's confusion matrix and per-class metrics at threshold 0.5."""
    return metrics.classification_report(_compute_dislike_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the dislike baseline."""
    return metrics.roc_auc(_compute_dislike_scores(spark, data_dir))


def _compute_dislike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by their smoothed thumbs-down ratio, as a baseline for churn models."""
    activity = to_activity(read_events(spark, data_dir))
    user_totals = activity.groupBy("user_id").agg(
        *sums(["thumbs_up", "thumbs_down", "cancellations"])
    )
    return user_totals.selectExpr(
        "thumbs_down / (thumbs_up + thumbs_down + 1) AS score",
        "int(cancellations > 0) AS label",
    )
