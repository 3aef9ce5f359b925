"""Point-in-time joins of events to cutoffs, useful for prototyping new features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.dates import days_between
from ebbline.operators.joins import join_lookup
from ebbline.operators.selection import distinct_rows

CUTOFF_KEYS = ("user_id", "cutoff_ts")


def distinct_cutoffs(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null cutoff keys, so duplicate requests are not double-counted."""
    return distinct_rows(requests.dropna(subset=list(CUTOFF_KEYS)), CUTOFF_KEYS)


def point_in_time_join(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each requested `cutoff_ts` to the user's events up to it, and add `days_from_end`."""
    joined = join_lookup(events, distinct_cutoffs(requests), ["user_id"]).filter(
        "ts <= cutoff_ts"
    )
    return joined.withColumn("days_from_end", days_between("cutoff_ts", "ts"))


def attach_last_active(events: DataFrame) -> DataFrame:
    """Add the user's latest event timestamp as `last_active`, and each event's `days_from_end`."""
    last_active = events.groupBy("user_id").agg(F.max("ts").alias("last_active"))
    joined = join_lookup(events, last_active, ["user_id"])
    return joined.withColumn("days_from_end", days_between("last_active", "ts"))
