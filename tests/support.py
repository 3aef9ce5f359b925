"""Test helpers for comparing tables and building small event logs."""

import contextlib
import datetime as dt
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ebbline.churn.events import cast_event_timestamps
from ebbline.sources import schemas
from ebbline.sources.tables import create_small_df

LOG_COLUMNS = [column.split()[0] for column in schemas.EVENT_LOG_SCHEMA.split(",")]


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(
                    actual_table[name].to_pylist(), expected_table[name].to_pylist()
                )
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    tz_naive_fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    sort_fields = sorted(
        (field for field in tz_naive_fields if not pa.types.is_nested(field.type)),
        key=lambda field: pa.types.is_floating(field.type),
    )
    return table.cast(pa.schema(tz_naive_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def utc(text: str) -> dt.datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_event(
    user: int, timestamp: str | dt.datetime, page: str = "NextSong", **columns: object
) -> dict:
    """Build a raw event log row. Omitted columns become null in the DataFrame."""
    event_time = utc(timestamp) if isinstance(timestamp, str) else timestamp
    ts = round(event_time.timestamp() * 1000)
    return {
        "user_id": user,
        "ts": ts,
        "page": page,
        "session_id": 1,
        "item_in_session": 0,
        **columns,
    }


def create_raw_log_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a raw event log DataFrame from `make_event` rows."""
    return create_small_df(
        spark,
        [[row.get(name) for name in LOG_COLUMNS] for row in rows],
        schemas.EVENT_LOG_SCHEMA,
    )


def create_events_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create an events DataFrame with typed timestamps from `make_event` rows."""
    return cast_event_timestamps(create_raw_log_df(spark, rows))
