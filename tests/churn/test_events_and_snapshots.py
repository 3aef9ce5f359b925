import datetime as dt

import pytest
from pyspark.sql import functions as F

from ebbline.churn import analysis, events, snapshots
from ebbline.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    make_event,
    create_events_df,
    create_raw_log_df,
    collect_sorted_rows,
    utc,
)

CANCEL_PAGE = "Cancellation Confirmation"


@pytest.fixture
def log(spark):
    return create_events_df(
        spark,
        [
            make_event(1, "2018-10-12"),
            make_event(1, "2018-10-31 23:59:59.999", "Home", item_in_session=1),
            make_event(1, "2018-11-01", item_in_session=2),
            make_event(1, "2018-11-11", CANCEL_PAGE, item_in_session=3),
            make_event(1, "2018-11-12", CANCEL_PAGE, item_in_session=4),
            make_event(2, "2018-10-05 00:00"),
            make_event(2, "2018-10-05 01:00", "Home", item_in_session=1),
        ],
    )


def test_cleaning_normalizes_raw_schema_and_is_idempotent(spark, tmp_path):
    raw = create_small_df(
        spark,
        [(7, 1_500, "1970-01-02 00:00:00", "Cancelled", float("nan"))],
        "userId bigint, ts bigint, registration string, auth string, length double",
    )
    raw.write.parquet(str(tmp_path / "raw"))
    cleaned = events.write_clean_log(
        spark, str(tmp_path / "raw"), str(tmp_path / "clean")
    )
    assert cleaned.toArrow().to_pylist() == [
        {
            "user_id": "7",
            "ts": utc("1970-01-01 00:00:01.5"),
            "registration": utc("1970-01-02"),
            "length": None,
        }
    ]
    assert_same_rows(
        events.write_clean_log(spark, str(tmp_path / "clean"), str(tmp_path / "again")),
        cleaned,
    )


def test_load_events_raises_on_missing_required_column(spark, tmp_path):
    create_raw_log_df(spark, [make_event(1, "2018-10-12")]).drop(
        "registration"
    ).write.parquet(str(tmp_path / "raw"))
    with pytest.raises(ValueError, match="lacks.*registration"):
        events.load_events(spark, str(tmp_path / "raw"))


def test_churn_window_is_inclusive_and_ends_at_first_cancellation(log):
    labelled = collect_sorted_rows(
        events.label_churn(log), "user_id", "item_in_session", "churn"
    )
    assert [churn for *_, churn in labelled] == [0, 0, 1, 1, 0, 0, 0]


def test_training_snapshots_handle_boundary_cutoffs(log):
    snapshot_rows = snapshots.training_snapshots(log).toArrow().to_pylist()
    cutoffs = {
        (row["user_id"], row["kind"], row["n"]): row["cutoff_ts"]
        for row in snapshot_rows
    }
    # User 1's 30-day cutoff falls exactly on their first event; user 2's events span only one hour.
    assert sorted(cutoffs) == [
        *((1, "churn", n) for n in (1, 3, 7)),
        (2, "active", 1),
        *((2, "dormant", n) for n in (1, 2, 3)),
    ]
    assert cutoffs[1, "churn", 7] == utc("2018-11-04")
    assert cutoffs[2, "active", 1] == utc("2018-10-05 01:00")
    gaps = {cutoffs[2, "dormant", n] - utc("2018-10-05 01:00") for n in (1, 2, 3)}
    assert gaps <= {dt.timedelta(days=days) for days in range(1, 45)}


def test_end_date_is_exclusive(log):
    early_snapshots = snapshots.training_snapshots(log, end_date=dt.date(2018, 11, 8))
    assert collect_sorted_rows(early_snapshots.filter("user_id = 1"), "n") == [(7,)]


def test_ignored_pages_stay_in_the_denominator(log):
    distribution = analysis.page_distribution(log, ["NextSong", "Home"])
    assert collect_sorted_rows(distribution) == [
        (1, CANCEL_PAGE, 0.4, 1),
        (2, CANCEL_PAGE, 0.0, 0),
    ]


def test_user_journeys_filters_by_user_list_or_dataframe(spark, log):
    expected = [(2, 1, "NextSong"), (2, 2, "Home")]
    for users in ([2], spark.range(2).select(F.lit(2).alias("user_id"))):
        assert (
            collect_sorted_rows(
                analysis.user_journeys(log, users), "user_id", "step", "page"
            )
            == expected
        )
