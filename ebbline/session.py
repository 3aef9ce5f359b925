"""Spark sessions and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Results never depend on these settings; the library also supports externally created sessions.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Keep an iterative fit's short jobs from queuing behind those of other fits.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Avoid re-sorting buckets that were written sorted.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM and the Python worker each hold off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds and batches repeat the same plans, whose generated code overflows the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("ebbline")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool and return the results in input order.

    Fitting a model runs a long sequence of short Spark jobs. Running several fits concurrently
    keeps the executors busy between the jobs of any one fit.
    """

    def submit(item: Item) -> Future[Result]:
        # The thread inherits the caller's job group and scratch scope.
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(job), item
        )

    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [submit(item) for item in items]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
