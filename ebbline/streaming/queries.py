"""Entry points for the streaming queries.

Without a trigger `interval`, such as '5 minutes', a query processes the available data and stops.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbline.churn.events import clean_log
from ebbline.churn.history import history_at_log_end
from ebbline.functions.dates import utc_date
from ebbline.sources import schemas
from ebbline.sources.tables import read_parquet, create_small_df
from ebbline.workspace import scratch_scope


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in `source_dir`."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def ingest_log(
    log: DataFrame, table_path: str, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Clean a raw event stream and append it to a Parquet table partitioned by `event_date`."""
    writer = (
        _clean_and_add_event_date(log)
        .writeStream.format("parquet")
        .partitionBy("event_date")
    )
    return _start_query(writer.option("path", table_path), checkpoint_path, interval)


def read_ingested_events(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the events from all batches committed by `ingest_log`, if any."""
    schema = _clean_and_add_event_date(
        create_small_df(spark, [], schemas.EVENT_LOG_SCHEMA)
    ).schema
    return read_parquet(spark, table_path, schema)


def _clean_and_add_event_date(log: DataFrame) -> DataFrame:
    return clean_log(log).withColumn("event_date", utc_date("ts"))


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
