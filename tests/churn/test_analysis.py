"""Tests for the exploratory analysis tables, using a log small enough to verify by hand."""

import pytest

from ebbline.churn import analysis
from ebbline.churn.events import compare_timestamp_columns
from ebbline.churn.history import get_last_session_events
from ebbline.churn.point_in_time import attach_last_active
from ebbline.sources.schemas import CUTOFF_REQUESTS_SCHEMA
from ebbline.sources.tables import create_small_df
from tests.support import (
    make_event,
    create_events_df,
    create_raw_log_df,
    collect_sorted_rows,
    utc,
)


@pytest.fixture(scope="module")
def log(spark):
    """User 1 cancels after a month, user 2 cancels on the first day, and user 3 never cancels."""
    cancel_page = "Cancellation Confirmation"
    return create_events_df(
        spark,
        [
            make_event(1, "2018-10-01", level="free", length=100.0, location="Old, AA"),
            make_event(1, "2018-10-25", session_id=2, length=200.0),
            make_event(1, "2018-10-26", session_id=2, level="paid", length=600.0),
            make_event(1, "2018-10-27", "Error", session_id=2),
            make_event(
                1,
                "2018-10-31",
                cancel_page,
                session_id=3,
                location="New, BB",
                user_agent="Windows",
            ),
            make_event(
                2,
                "2018-10-05",
                cancel_page,
                level="free",
                user_agent="iPhone like Mac OS X",
            ),
            make_event(
                3,
                "2018-10-09",
                level="paid",
                length=50.0,
                location="A, B, BB",
                user_agent="",
            ),
        ],
    )


def test_churn_distribution_counts_events_per_label(log):
    assert collect_sorted_rows(analysis.churn_distribution(log)) == [(0, 2), (1, 5)]


def test_metrics_are_grouped_by_user_and_churn_label(log):
    assert collect_sorted_rows(analysis.songs_per_session(log)) == [
        (1, 0, 1.5),
        (1, 1, 1.5),
        (3, 0, 1),
    ]
    assert collect_sorted_rows(analysis.error_frequency(log)) == [
        (1, 0, 1),
        (1, 1, 1),
        (2, 1, 0),
        (3, 0, 0),
    ]


def test_churn_rates_use_latest_user_attributes(log):
    assert collect_sorted_rows(analysis.churn_rate_by(log, ["level"])) == [
        ("level", "free", 1, 1, 1),
        ("level", "paid", 2, 1, 0.5),
    ]
    assert collect_sorted_rows(analysis.churn_by_location(log)) == [
        ("BB", 2, 1, 0.5),
        ("Unknown", 1, 1, 1),
    ]
    assert collect_sorted_rows(analysis.churn_by_os(log), "os", "churn_rate") == [
        ("Unknown", 0),
        ("Windows", 1),
        ("iPhone", 1),
    ]


def test_numeric_columns_are_averaged_per_user_first(log):
    stats = analysis.numeric_by_churn(log, ["length"])
    assert collect_sorted_rows(stats, "is_churner", "median") == [(0, 50), (1, 300)]


def test_attach_last_active_adds_days_before_last_event(log):
    days = collect_sorted_rows(
        attach_last_active(log).filter("user_id = 1"), "days_from_end"
    )
    assert days == [(0,), (4,), (5,), (6,), (30,)]


@pytest.mark.parametrize("repeats", [1, 40])
def test_last_session_excludes_events_after_cutoff(spark, log, repeats):
    requests = create_small_df(
        spark, [(1, utc("2018-10-26"))] * repeats, CUTOFF_REQUESTS_SCHEMA
    )
    session_events = get_last_session_events(log, requests)
    assert collect_sorted_rows(session_events, "session_id", "length") == [
        (2, 200),
        (2, 600),
    ]


def test_timestamp_comparison_skips_nulls(spark):
    times = [
        utc("2018-10-01"),
        utc("2018-10-01 00:00:02"),
        utc("2018-09-30 23:59:59"),
        None,
    ]
    log = create_raw_log_df(
        spark, [make_event(1, "2018-10-01", time=time) for time in times]
    )
    assert collect_sorted_rows(compare_timestamp_columns(log)) == [(4, 3, 2, 3, False)]
