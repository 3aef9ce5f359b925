import datetime as dt

import pytest
from pyspark.sql import functions as F

from ebbline.churn import history
from ebbline.sources.tables import create_small_df
from tests.churn.logs import START, make_skewed_log
from tests.support import (
    assert_same_rows,
    make_event,
    create_events_df,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def log(spark):
    """Return a synthetic log with null keys, extreme lengths, and conflicting tied events."""
    outliers = [
        make_event(1, START, length=length, item_in_session=1)
        for length in (1e12, 1e200)
    ]
    null_injection_exprs = {
        "user_id": "IF(item_in_session % 53 = 2, NULL, user_id)",
        "ts": "IF(item_in_session % 47 = 2, NULL, ts)",
        "session_id": "IF(item_in_session % 7 = 2, NULL, session_id)",
        "item_in_session": "nullif(item_in_session % 2, 0)",
    }
    events = create_events_df(spark, make_skewed_log() + outliers)
    events = events.withColumns(
        {name: F.expr(expr) for name, expr in null_injection_exprs.items()}
    )
    conflicting_attrs = {
        "level": F.lit("free"),
        "gender": F.lit("M"),
        "location": F.lit("Town, AB"),
    }
    return events.unionByName(
        events.filter("user_id < 3").withColumns(conflicting_attrs)
    )


@pytest.fixture(scope="module")
def cutoffs(spark):
    timestamps = [
        START + dt.timedelta(days=6 * n, microseconds=n % 3 - 1) for n in range(-1, 22)
    ]
    user_cutoffs = [
        (user_id, ts)
        for user_id in (0, 1, 2, 3, 4, 77, None)
        for ts in [*timestamps, START, None]
    ]
    return create_small_df(
        spark, user_cutoffs + user_cutoffs[:5], "user_id bigint, cutoff_ts timestamp"
    )


def flat(df):
    session_exprs = (
        f"last_session.{name} AS last_{name}" for name in ("ts", "session_id")
    )
    metric_exprs = (
        f"last_session.{name} AS last_{name}" for name in history.SESSION_METRICS
    )
    return df.selectExpr(
        *sorted({*df.columns} - {"last_session"}), *session_exprs, *metric_exprs
    )


@pytest.mark.parametrize("most_events", [10_000, 500])
def test_grouped_history_matches_joined_history(log, cutoffs, monkeypatch, most_events):
    monkeypatch.setattr(history, "GROUP_EVENTS", 500)
    monkeypatch.setattr(history, "MAX_GROUPED_EVENTS", most_events)
    grouped = history.history_at_few_cutoffs(log, cutoffs)
    assert ("explode(cutoffs" in get_physical_plan(grouped)) == (most_events == 500)
    assert_same_rows(flat(grouped), flat(history.history_at(log, cutoffs)))


def test_events_are_scanned_once_without_exploding_cutoffs(
    spark, log, cutoffs, tmp_path
):
    log.write.parquet(path := str(tmp_path / "log"))
    plan = get_physical_plan(
        history.history_at_few_cutoffs(spark.read.parquet(path), cutoffs)
    )
    assert plan.count("FileScan") == 1 and "explode(cutoffs" not in plan


def test_history_is_empty_without_events_or_matching_cutoffs(log, cutoffs):
    assert history.history_at_few_cutoffs(log.limit(0), cutoffs).isEmpty()
    assert history.history_at_few_cutoffs(log, cutoffs.filter("user_id = 77")).isEmpty()
