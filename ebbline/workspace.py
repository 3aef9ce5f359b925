"""Manage intermediate tables on shared storage so that they survive executor loss."""

import atexit
import contextlib
import gc
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if (
            current_dir is None
            or urlsplit(configured_dir or "").path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch scope, or else in the shared directory."""
    return f"{_scope_dir.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context in a new directory that is deleted on exit.

    Use this for work that writes its own output, such as a streaming micro-batch: DataFrames built
    inside the context cannot be evaluated after it exits.
    """
    scratch_dir = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, giving the optimizer accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning and the row order within partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so Spark removes unreferenced shuffle files."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="ebbline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
