import datetime as dt
import math

import pytest

from ebbline.churn import features, history
from ebbline.churn.snapshots import scoring_snapshots
from ebbline.plans import churn_features
from ebbline.sources.schemas import CUTOFF_REQUESTS_SCHEMA
from ebbline.sources.tables import create_small_df
from ebbline.workspace import materialize
from tests.churn.logs import START, make_skewed_log
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    make_event,
    create_events_df,
    get_physical_plan,
    session_setting,
    utc,
)


@pytest.fixture(scope="module")
def log(spark):
    return materialize(create_events_df(spark, make_skewed_log()))


def create_cutoff_requests_df(spark, user_cutoffs):
    return create_small_df(spark, user_cutoffs, CUTOFF_REQUESTS_SCHEMA)


def test_features_match_hand_computed_values(spark):
    def make_user_event(month_day, session_id, page="NextSong", **columns):
        return make_event(
            1,
            f"2018-{month_day}",
            page,
            session_id=session_id,
            registration=utc("2018-10-01"),
            **columns,
        )

    log = [
        make_user_event("10-11", 1, level="free", length=200.0, artist="a1", song="x"),
        make_user_event("11-01", 2, level="free", length=100.0, artist="a2", song="y"),
        make_user_event("11-03", 3, level="paid", length=300.0, artist="a1", song="x"),
        make_user_event("11-08", 4, "Thumbs Down"),
        make_user_event("11-09", 4, "Error", status=404, item_in_session=1),
        make_user_event("11-11", 5, "Cancellation Confirmation", level="free"),
    ]
    cutoff = (1, utc("2018-11-10"))
    requests = create_cutoff_requests_df(
        spark, [cutoff, cutoff, (1, None), (1, utc("2018-10-10")), (9, cutoff[1])]
    )
    [row] = features.features_at(create_events_df(spark, log), requests).collect()
    expected = {
        "account_lifetime": 40,
        "log_songs_last_7d": math.log(2),
        "log_listen_time_last_30d": math.log(601),
        "avg_songs_per_day": math.log(1 + 3 / 41),
        "avg_days_between_sessions": 10,
        "avg_session_duration": 150,
        "songs_per_minute": 3 / 11,
        "recency_frequency_ratio": 0.2,
        "trend_songs_7d_vs_30d": 1 / 0.85,
        "trend_errors_7d_vs_30d": 1 / 0.26,
        "exploration_ratio": 1 / 0.6,
        "diversity_ratio_30d": 0.5,
        "hate_ratio_7d": 0.5,
        "last_session_errors": 1,
        "last_session_songs": 0,
        "state_freq": 1,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert row.level == "paid"
    assert len(row) == 2 + 40

    [legacy] = features.features_at(
        create_events_df(spark, log), requests, features.LEGACY_FEATURE_SET
    ).collect()
    assert (legacy.errors_per_song, legacy.activity_trend) == pytest.approx(
        (1 / 4, 1 / 7 - 3 / 30)
    )
    earlier_requests = create_cutoff_requests_df(spark, [(1, utc("2018-11-04"))])
    [legacy] = features.features_at(
        create_events_df(spark, log), earlier_requests, features.LEGACY_FEATURE_SET
    ).collect()
    assert legacy.boredom_ratio == pytest.approx(300 / 201)


def test_legacy_feature_set_has_sixty_features(spark):
    assert len(features.LEGACY_FEATURE_SET.formulas()) == 60


def test_events_after_cutoff_do_not_leak_into_features(spark, log):
    cutoff = START + dt.timedelta(days=40)
    requests = create_cutoff_requests_df(
        spark, [(user_id, cutoff) for user_id in range(6)]
    )
    past_events = log.filter(log.ts <= cutoff).repartition(3)
    assert_same_rows(
        features.features_at(log, requests), features.features_at(past_events, requests)
    )


def test_timeline_strategy_matches_join_strategy(spark, log, monkeypatch):
    timestamps = [
        START + dt.timedelta(hours=30 * step, microseconds=step % 3 - 1)
        for step in range(-2, 100)
    ]
    user_cutoffs = [(user_id, ts) for user_id in (0, 1, 77) for ts in timestamps] + [
        (2, timestamps[50]),
        (0, timestamps[9]),
    ]
    requests = create_cutoff_requests_df(spark, user_cutoffs)
    # Extreme lengths must not affect later windows that no longer contain them.
    outliers = [
        make_event(0, START, length=x, item_in_session=-i)
        for i, x in enumerate([1e12, 1e200], 1)
    ]
    log = log.unionByName(create_events_df(spark, outliers))
    hybrid_features = features.features_at(log, requests, features.LEGACY_FEATURE_SET)
    monkeypatch.setattr(history, "MAX_JOINED_CUTOFFS", 1_000)
    assert_same_rows(
        hybrid_features,
        features.features_at(log, requests, features.LEGACY_FEATURE_SET),
    )


def test_hll_counts_match_join_strategy_for_users_with_many_cutoffs(
    spark, log, monkeypatch
):
    timestamps = [
        START + dt.timedelta(hours=30 * n, microseconds=n % 3 - 1)
        for n in range(-2, 100)
    ]
    requests = create_cutoff_requests_df(
        spark, [(user_id, ts) for user_id in (0, 1, 77) for ts in timestamps]
    )
    distinct_counts = history.approximate_distinct_counts(log, requests, (7, 30))
    assert "hll_union_agg" in get_physical_plan(distinct_counts)
    monkeypatch.setattr(history, "MAX_JOINED_CUTOFFS", 1_000)
    assert_same_rows(
        distinct_counts, history.approximate_distinct_counts(log, requests, (7, 30))
    )


def test_events_are_aggregated_before_exploding_cutoffs(spark):
    plan = get_physical_plan(
        churn_features.cutoff_last_session(spark, get_sample_data_dir("sf0.001"))
    )
    _, explode_input_plan = plan.split("Generate explode(cutoffs")
    assert "HashAggregate" in explode_input_plan and "Sort" not in explode_input_plan


def test_scoring_window_start_filter_is_pushed_down(spark, monkeypatch):
    monkeypatch.setattr(features, "encode_state", lambda df: df)
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_physical_plan(
            churn_features.churn_scoring_features(spark, get_sample_data_dir("sf0.001"))
        )
    assert "GreaterThanOrEqual(ts," in plan


def test_salted_and_broadcast_joins_produce_same_training_set(log, request):
    broadcast_result = features.training_set(log).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(features.training_set(log), broadcast_result)


def test_scoring_features_match_features_at_log_end(log):
    assert_same_rows(
        features.build_scoring_features(log),
        features.features_at(log, scoring_snapshots(log)),
    )


def test_scoring_features_align_with_training_columns(log):
    aligned = features.build_scoring_features(log, names=["retired", "level"])
    assert aligned.columns == ["user_id", "cutoff_ts", "retired", "level"]
    assert aligned.first().retired == 0


def test_feature_block_prunes_columns_and_avoids_python_udfs_and_windows(spark):
    plan = get_physical_plan(
        churn_features.cutoff_last_session(spark, get_sample_data_dir("sf0.001"))
    )
    assert not any(
        token in plan for token in ("user_agent", "artist", "Python", "Window")
    )
