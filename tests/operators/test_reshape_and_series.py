import datetime as dt
import math

import pytest

from ebbline.operators import reshape, series
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows, utc


@pytest.fixture
def panel(spark):
    rows = [("a", 0.1, 1.0), ("b", 0.1, math.nan), ("c", 0.1, 5.0)]
    return create_small_df(spark, rows, "name string, y_1990 double, y_2000 double")


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        (range(2, 4), ("b", "c")),
        (range(-1, -3, -1), ("c", "b")),
        (["c", "z"], ("c", None)),
    ],
)
def test_transposes_members_selected_by_position_or_name(panel, members, expected):
    long_df = reshape.unpivot_periods(
        reshape.select_panel_members(panel, "name", members), "y_", "year", "v"
    )
    wide_df = reshape.transpose_panel(long_df, ["year"], {"name": "name"}, 2)
    assert collect_sorted_rows(wide_df) == [(1990, *expected), (2000, *expected)]


def test_equal_and_missing_values_do_not_count_as_above_mean(panel):
    result_df = reshape.add_above_mean_share(panel, ["y_1990", "y_2000"])
    assert collect_sorted_rows(result_df, "name", "share") == [
        ("a", 0.0),
        ("b", 0.0),
        ("c", 0.5),
    ]


def test_resampling_includes_empty_periods(spark):
    readings = [("00:10", 1.0), ("00:50", 3.0), ("01:20", math.nan), ("03:00", 7.0)]
    readings_df = create_small_df(
        spark,
        [(utc(f"2007-03-11 {time}"), x) for time, x in readings],
        "at timestamp, x double",
    )
    hourly_df = series.resample_mean(
        readings_df, "at", "x", every=dt.timedelta(hours=1)
    )
    assert [row[1:] for row in collect_sorted_rows(hourly_df)] == [
        (2, 2.0),
        (0, None),
        (0, None),
        (1, 7.0),
    ]


def test_full_alignment_keeps_periods_from_both_series(spark):
    power_df = create_small_df(spark, [(1, 10), (2, 20)], "day int, power int")
    heat_df = create_small_df(spark, [(2, 5), (3, 6)], "day int, heat int")
    assert collect_sorted_rows(series.align_series(power_df, heat_df, "day")) == [
        (1, 10, None),
        (2, 20, 5),
        (3, None, 6),
    ]
