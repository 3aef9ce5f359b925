"""Streaming aggregations with constant state or storage per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.churn.activity import USER_ATTRIBUTES, sums, to_activity
from ebbline.functions.dates import MICROS_PER_DAY, periods_since_epoch, utc_date

USER_TOTAL_KEYS = ("user_id",)
TRAILING_ACTIVITY_KEYS = ("user_id", "cutoff_ts")
DAILY_POWER_KEYS = ("meter_id", "day")


def aggregate_user_totals(events: DataFrame) -> DataFrame:
    """Return each user's time span, first cancellation, totals, and latest level by event time."""
    agg_func, level_expr = USER_ATTRIBUTES["level"]
    return (
        to_activity(events)
        .groupBy(*USER_TOTAL_KEYS)
        .agg(
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("min(IF(cancellations > 0, ts, NULL)) AS churn_ts"),
            F.expr(f"{agg_func}({level_expr}).value AS level"),
            *sums(
                [
                    "songs",
                    "thumbs_up",
                    "thumbs_down",
                    "ads",
                    "errors",
                    "redirects",
                    "listen_time",
                ]
            ),
            F.expr("int(max(downgrades)) AS downgrade"),
        )
    )


def aggregate_trailing_activity(events: DataFrame, days: int = 7) -> DataFrame:
    """Sum each user's activity over trailing windows of `days` days ending at UTC midnight.

    Empty windows are omitted. Both bounds are inclusive, so an event exactly at midnight falls in
    one extra window. Results are additive across batches of a log, as `keep_summed` requires.
    """
    measures = sums(["n_events", "songs", "thumbs_down", "errors", "listen_time"])
    activity = to_activity(events).withColumn(
        "day", periods_since_epoch("ts", MICROS_PER_DAY)
    )
    first_midnight = F.expr(
        f"day + int(unix_micros(ts) > day * {MICROS_PER_DAY}) AS first"
    )
    return (
        activity.groupBy("user_id", "day", first_midnight)
        .agg(*measures)
        .withColumn("midnight", F.expr(f"explode(sequence(first, day + {days}))"))
        .withColumn(
            "cutoff_ts", F.expr(f"timestamp_micros(midnight * {MICROS_PER_DAY})")
        )
        .groupBy(*TRAILING_ACTIVITY_KEYS)
        .agg(*measures)
    )


def aggregate_daily_power(readings: DataFrame) -> DataFrame:
    """Return the reading count and mean power per meter for each UTC day with readings."""
    return (
        readings.withColumn("day", utc_date("reading_ts"))
        .groupBy(*DAILY_POWER_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.avg("global_active_power").alias("mean_power"),
        )
    )
