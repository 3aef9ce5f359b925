"""An event log bucketed by user, for building features without shuffling or sorting events.

Useful when many feature tables are built from one log, as in backtesting or feature selection:
events are shuffled once, on write. Each bucket is read by a single task, so the few hot users that
would skew a bucket are stored separately and use the standard plan, which spreads them across all
tasks.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.churn.events import EVENT_ORDER
from ebbline.churn.features import CURRENT_FEATURE_SET, SNAPSHOT_COLUMNS, FeatureSet
from ebbline.churn.history import WINDOW_DAYS, history_at
from ebbline.churn.point_in_time import CUTOFF_KEYS
from ebbline.churn.snapshots import SnapshotPolicy, training_snapshots
from ebbline.session import run_concurrently, get_shuffle_partitions
from ebbline.sources import files
from ebbline.workspace import materialize

# Hot users exceed this fraction of the average bucket size, so there are at most 4 * buckets.
HOT_USER_FRACTION = 0.25
MIN_HOT_EVENTS = 1_000


@dataclass(frozen=True)
class UserLog:
    """Typed events, split into a bucketed table of `ordinary` users and unbucketed `hot` users."""

    ordinary: DataFrame
    hot: DataFrame
    buckets: int

    @classmethod
    def write(
        cls, events: DataFrame, path: str, buckets: int | None = None
    ) -> "UserLog":
        """Write typed events to a new directory. Defaults to one bucket per shuffle partition."""
        spark = events.sparkSession
        if files.list_directory(spark, path):
            raise FileExistsError(f"{path} is not empty.")
        buckets = buckets or get_shuffle_partitions(spark)
        event_counts = materialize(
            events.groupBy(F.col("user_id").alias("hot_id")).count()
        )
        total_events = event_counts.agg(F.sum("count")).first()[0] or 0
        hot_threshold = max(HOT_USER_FRACTION * total_events / buckets, MIN_HOT_EVENTS)
        hot_users = F.broadcast(event_counts.filter(F.col("count") > hot_threshold))
        ordinary_events, hot_events = (
            events.join(hot_users, F.expr("user_id <=> hot_id"), join_type)
            for join_type in ("left_anti", "left_semi")
        )
        # Spark only treats a bucket as sorted if it consists of a single file.
        writer = ordinary_events.repartition(buckets, "user_id").write.bucketBy(
            buckets, "user_id"
        )
        run_concurrently(
            spark,
            lambda: writer.sortBy("user_id", *EVENT_ORDER).saveAsTable(
                _table_name(spark, path),
                "parquet",
                path=_qualified_bucket_path(spark, path),
            ),
            lambda: hot_events.write.parquet(f"{path}/hot"),
        )
        layout = {"buckets": buckets, "columns": events.schema.toNullable().toDDL()}
        files.write_text_atomically(spark, f"{path}/layout.json", json.dumps(layout))
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "UserLog":
        """Load a fully written log, registering its bucketed table in the catalog if needed."""
        if not files.exists(spark, f"{path}/layout.json"):
            raise FileNotFoundError(f"The folder {path} holds no complete log by user.")
        layout = json.loads(files.read_text(spark, f"{path}/layout.json"))
        table_name = _table_name(spark, path)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({layout["columns"]}) USING parquet
            CLUSTERED BY (user_id) SORTED BY (user_id, {", ".join(EVENT_ORDER)})
            INTO {layout["buckets"]} BUCKETS LOCATION {_qualified_bucket_path(spark, path)!r}"""
        )
        hot_events = spark.read.schema(layout["columns"]).parquet(f"{path}/hot")
        return cls(spark.table(table_name), hot_events, layout["buckets"])

    @property
    def events(self) -> DataFrame:
        """All events. Filters on `user_id` benefit from bucket pruning."""
        return self.ordinary.unionByName(self.hot)

    def history_at(
        self, requests: DataFrame, windows: Sequence[int] = WINDOW_DAYS
    ) -> DataFrame:
        """Compute `history.history_at`, shuffling the requests instead of the bucketed events."""
        id_type = self.ordinary.schema["user_id"].dataType
        requests = requests.withColumn("user_id", F.col("user_id").try_cast(id_type))
        bucketed_history = history_at(self.ordinary, requests, windows, self.buckets)
        if self.hot.isEmpty():
            return bucketed_history
        hot_users = F.broadcast(self.hot.select("user_id").distinct())
        hot_requests = materialize(requests.join(hot_users, "user_id", "left_semi"))
        return bucketed_history.unionByName(history_at(self.hot, hot_requests, windows))

    def features_at(
        self, requests: DataFrame, features: FeatureSet = CURRENT_FEATURE_SET
    ) -> DataFrame:
        """Compute point-in-time features from this log; see `features.features_at`."""
        return features.of(self.history_at(requests, features.windows))

    def training_set(
        self,
        features: FeatureSet = CURRENT_FEATURE_SET,
        policy: SnapshotPolicy = SnapshotPolicy(),
    ) -> DataFrame:
        """Build a labelled training set from this log; see `features.training_set`."""
        snapshots = training_snapshots(self.events, policy)
        history = self.history_at(snapshots, features.windows)
        return features.of(history.join(snapshots, list(CUTOFF_KEYS)), SNAPSHOT_COLUMNS)


def _qualified_bucket_path(spark: SparkSession, path: str) -> str:
    """Fully qualify the bucket path; the catalog resolves relative paths against its warehouse."""
    file_system, location = files.resolve_hadoop_path(spark, f"{path}/buckets")
    return file_system.makeQualified(location).toString()


def _table_name(spark: SparkSession, path: str) -> str:
    return f"user_log_{hashlib.sha256(_qualified_bucket_path(spark, path).encode()).hexdigest()[:16]}"
