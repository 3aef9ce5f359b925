import pytest

from ebbline.churn.events import clean_log, cast_event_timestamps
from ebbline.sources import schemas
from ebbline.streaming import aggregates
from ebbline.streaming.queries import (
    read_parquet_stream,
    ingest_log,
    read_ingested_events,
)
from tests.support import (
    assert_same_rows,
    make_event,
    create_events_df,
    create_raw_log_df,
    collect_sorted_rows,
)


@pytest.fixture
def replay(spark, tmp_path):
    """Return a helper that restarts a query for each micro-batch, replaying the previous one."""
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "progress"

    def run_batches(batches, schema, start_query):
        for batch_id, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
            start_query(
                read_parquet_stream(spark, str(input_dir), schema), str(checkpoint_dir)
            ).awaitTermination()
            # Delete the commit log entry so Spark treats this batch as interrupted and replays it.
            for commit_file in (str(batch_id), f".{batch_id}.crc"):
                (checkpoint_dir / "commits" / commit_file).unlink()

    return run_batches


def test_ingest_is_idempotent_and_preserves_source_duplicates(spark, tmp_path, replay):
    rows = [
        make_event(1, "2018-11-02 23:59"),
        make_event(1, "2018-11-02 23:59"),
        make_event(2, "2001-01-01"),
    ]
    table_path = tmp_path / "table"
    batches = [create_raw_log_df(spark, rows[:1]), create_raw_log_df(spark, rows[1:])]
    replay(
        batches,
        schemas.EVENT_LOG_SCHEMA,
        lambda log_df, checkpoint_dir: ingest_log(
            log_df, str(table_path), checkpoint_dir
        ),
    )
    assert_same_rows(
        read_ingested_events(spark, str(table_path)).drop("event_date"),
        clean_log(create_raw_log_df(spark, rows)),
    )
    assert {path.name for path in table_path.glob("event_date=*")} == {
        "event_date=2018-11-02",
        "event_date=2001-01-01",
    }


def test_midnight_event_falls_in_eight_windows(spark):
    events_df = create_events_df(
        spark, [make_event(1, "2018-11-01"), make_event(2, "2018-11-01 00:00:00.001")]
    )
    assert collect_sorted_rows(
        aggregates.aggregate_trailing_activity(events_df).groupBy("user_id").count()
    ) == [(1, 8), (2, 7)]
