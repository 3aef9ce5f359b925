"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.columns import quoted
from ebbline.session import get_shuffle_partitions
from ebbline.workspace import materialize

SALTS_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 1_000


class LookupTable:
    """A table with a few rows per key, for joining to DataFrames whose keys may be skewed.

    The table is broadcast if it is within the session's broadcast threshold; otherwise the join is
    salted. Unless its estimated size is already within the threshold, it is materialized first to
    get an accurate size and avoid recomputing it for each join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table if fits_broadcast(table) else materialize(table)
        self._keys = list(keys)

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the table; `how` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        if fits_broadcast(self.table):
            return df.join(F.broadcast(self.table), self._keys, how)
        return salted_join(df, self.table, self._keys, how)


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `table` with a few rows per key; see `LookupTable`."""
    return LookupTable(table, keys).attach_to(df, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is the file size for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join, salting the hot keys of `df` and replicating their `table` rows per salt.

    A key is hot if its rows exceed one salt bucket. A bucket holds a fixed fraction of all rows, so
    the shuffle partition count bounds the number of hot keys regardless of data size.
    """
    keys = list(keys)
    key_counts = materialize(df.groupBy(*keys).agg(F.count("*").alias("_rows")))
    total_rows, max_key_rows = key_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    n_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_size = max(
        (total_rows or 0) // (SALTS_PER_PARTITION * n_partitions), MIN_ROWS_PER_SALT
    )
    if (max_key_rows or 0) <= bucket_size:
        return df.join(table, keys, how)

    hot_keys = key_counts.filter(F.col("_rows") > bucket_size)
    salt_counts = F.broadcast(
        hot_keys.select(*keys, F.ceil(F.col("_rows") / bucket_size).alias("_lanes"))
    )
    # Salt by input partition ID: it is stable under retries and spreads out duplicate rows.
    # Null keys never match, so they can take any salt.
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    salt_sql = f"IF({has_null_key}, spark_partition_id(), spark_partition_id() % coalesce(_lanes, 1))"
    salted = df.join(salt_counts, keys, "left").withColumn("_lane", F.expr(salt_sql))
    replicated = table.join(salt_counts, keys, "left").withColumn(
        "_lane", F.expr("explode(sequence(0L, coalesce(_lanes, 1) - 1))")
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def join_group_values(
    df: DataFrame, group_values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join `df` to `group_values`, which has one row per group, using null-safe equality on `by`.

    Unmatched rows are dropped. If `by` is empty, all rows form a single group.
    """
    if not by:
        # A scalar subquery makes the single row available to every task without a join.
        scalar_row = group_values.select(F.struct("*")).scalar()
        matched = df.withColumn("_values", scalar_row).filter("_values IS NOT NULL")
        return matched.select(*map(quoted, df.columns), "_values.*")
    join_key = F.struct(*map(quoted, by))
    lookup = group_values.withColumn("_group", join_key).drop(*by)
    return join_lookup(df.withColumn("_group", join_key), lookup, ["_group"]).drop(
        "_group"
    )


def join_column_blocks(
    base: DataFrame,
    blocks: Sequence[DataFrame],
    keys: Sequence[str],
    fill: float | None = None,
) -> DataFrame:
    """Left join `base` to each DataFrame in `blocks`, which must be unique on `keys`.

    If given, `fill` replaces nulls in the added numeric columns, such as those of unmatched keys.
    """
    joined = base
    for block in blocks:
        joined = joined.join(block, list(keys), "left")
    added_columns = [
        name for block in blocks for name in block.columns if name not in keys
    ]
    return (
        joined
        if fill is None or not added_columns
        else joined.fillna(fill, added_columns)
    )
