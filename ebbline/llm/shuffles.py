"""Helpers for limiting skew and shuffle disk usage in multi-step jobs."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.session import get_shuffle_partitions
from ebbline.workspace import materialize

HOT_GROUPS_PER_PARTITION = 4
MIN_HOT_GROUP_ROWS = 200

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextlib.contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply low-footprint session settings for steps that materialize their results.

    Spark deletes each step's shuffle files as soon as it finishes, so peak disk usage is that of
    the largest step rather than the sum of all steps. Arrow batches are kept small because the JVM
    and the Python worker each hold off-heap copies of a batch.
    """
    with contextlib.ExitStack() as stack:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to the narrow side of a join with document texts.

    That side grows with the corpus, so it is never broadcast. A hash join avoids sorting the texts.
    """
    return narrow_df.hint("shuffle_hash")


def with_group_aggregates(
    df: DataFrame, key: str, having: str = "true", **agg_exprs: Column
) -> DataFrame:
    """Add the group size (`members`) and `agg_exprs` to each row, keeping groups matching `having`.

    This is a skew-safe equivalent of a window partitioned by `key`, which must not be null. A group
    is hot if it exceeds a fixed fraction of all rows, so the shuffle partition count bounds the
    number of hot groups. Their aggregates are broadcast, and only the remaining rows are shuffled.
    `df` is read more than once and should be materialized.
    """
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    grouped = df.groupBy(key).agg(F.count("*").alias("members"), *aggregates)
    groups = materialize(grouped.filter(having))
    total_rows, max_group_size = groups.agg(F.sum("members"), F.max("members")).first()
    max_hot_groups = HOT_GROUPS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    skew_threshold = max((total_rows or 0) // max_hot_groups, MIN_HOT_GROUP_ROWS)
    if (max_group_size or 0) <= skew_threshold:
        return df.join(groups, key)
    hot_groups = groups.filter(F.col("members") > skew_threshold)
    hot_keys = [value for (value,) in hot_groups.select(key).collect()]
    non_skewed = df.filter(~F.col(key).isin(hot_keys)).join(groups, key)
    return non_skewed.unionByName(df.join(F.broadcast(hot_groups), key))
