import datetime as dt
import hashlib
import itertools
import math
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from ebbline.functions import dates, events, numeric, text, vectors
from ebbline.functions.draws import uniform_draw
from ebbline.sources.tables import create_small_df
from tests.support import utc


@pytest.fixture
def check(spark):
    """Return a helper that checks a function of column `x` against (input, expected) pairs."""

    def assert_cases(function, cases, data_type="string"):
        inputs, expected = zip(*cases)
        df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
        assert df.select(function(F.col("x"))).toArrow().column(0).to_pylist() == list(
            expected
        )

    return assert_cases


# Synthetic test cases: (user agent, expected platform, expected operating system).
USER_AGENT_CASES = [
    ("(Windows NT 6.1)", "Windows", "Windows"),
    ("(Macintosh; Intel Mac OS X)", "Mac", "Mac"),
    ("(iPhone; CPU iPhone OS 7 like Mac OS X)", "Mac", "iPhone"),
    ("(iPad)", "iOS", "iPad"),
    ("(Linux; Android 9)", "Linux", "Android"),
    ("ANDROID", "Android", "Other"),
    ("", "Other", "Unknown"),
    (None, "Unknown", "Other"),
]


def test_parses_platform_and_os_from_user_agent(check):
    check(
        events.platform_of,
        [(user_agent, platform) for user_agent, platform, _ in USER_AGENT_CASES],
    )
    check(
        events.os_of,
        [(user_agent, os_name) for user_agent, _, os_name in USER_AGENT_CASES],
    )


def test_extracts_state_from_second_or_last_field(check):
    common_cases = [
        ("Tampa,\tFL \n", "FL"),
        ("Tampa, ", ""),
        ("Nowhere", "Unknown"),
        (None, "Unknown"),
    ]
    check(events.state_of, [*common_cases, ("Soho, New York, NY", "New York")])
    check(
        lambda x: events.state_of(x, "last"),
        [*common_cases, ("Soho, New York, NY", "NY")],
    )


def test_flags_are_never_null(check):
    check(
        lambda x: events.status_flags(x)["is_error"],
        [(404, 1), (200, 0), (None, 0)],
        "bigint",
    )
    check(
        lambda x: events.page_flags(x)["is_song"],
        [("NextSong", 1), ("nextsong", 0), (None, 0)],
    )


def test_text_cleaning(check):
    check(
        text.normalize_text,
        [("  Sr. Café-Clerk,  II ", "sr caf clerk ii"), ("?!", ""), (None, None)],
    )
    check(
        lambda x: text.recode_values(x, {"6-12": "06-12", "?": None}),
        [(" 6-12 ", "06-12"), ("16-12", "16-12"), (" ?", None)],
    )
    check(
        lambda x: text.binary_label(x, ">"), [(" >50K.", 1), ("<=50K", 0), (None, None)]
    )


def test_parse_number_accepts_only_finite_decimals(check):
    valid_cases = [("8.", 8.0), (" -.5e1 ", -5.0), ("+3", 3.0)]
    invalid_inputs = ["NaN", "Infinity", "1e999", "1d", "0x1p3", "", "?", "1\n", None]
    check(
        numeric.parse_number,
        [*valid_cases, *((value, None) for value in invalid_inputs)],
    )


def test_finite_or_null_handles_min_int_and_non_finite_values(check):
    check(numeric.finite_or_null, [(-(2**31), -(2**31))], "int")
    check(
        numeric.finite_or_null,
        [(1.5, 1.5), (math.nan, None), (-math.inf, None)],
        "double",
    )


def test_smoothed_ratio_is_zero_where_undefined(check):
    check(
        lambda _: numeric.smoothed_ratio("6", "x", 1),
        [(2, 2.0), (-1, 0.0), (None, 0.0)],
        "int",
    )
    check(
        lambda _: numeric.smoothed_ratio("6", "x", 1, log=True),
        [(-2, 0.0), (-7, 0.0)],
        "int",
    )
    check(
        lambda _: numeric.smoothed_ratio("6", "x", 1, cap=5),
        [(0, 5.0), (1, 3.0)],
        "int",
    )


def test_bins_have_exact_edges(check):
    large_bound = 9 * 10**18
    check(
        lambda _: numeric.equal_width_bin(
            "x", Fraction(-large_bound), Fraction(large_bound), 10, True
        ),
        [(-large_bound, 0), (-1, 4), (0, 5), (large_bound, 9), (None, None)],
        "bigint",
    )
    # In double precision, 0.3 is slightly below 3/10 and 0.1 is slightly above 1/10.
    check(
        lambda _: numeric.equal_width_bin("x", Fraction(0), Fraction(1), 10, False),
        [(0.3, 2), (0.1, 1), (1.0, 9)],
        "double",
    )


def test_as_timestamp_converts_supported_source_types(check):
    expected = utc("2018-11-04 12:00:00.250")
    epoch_millis = 1541332800250
    timestamp_strings = [
        str(epoch_millis),
        "2018-11-04 12:00:00.25",
        "2018-11-04T14:00:00.25+02:00",
    ]
    check(
        lambda x: dates.as_timestamp(x, StringType()),
        [
            *((value, expected) for value in timestamp_strings),
            ("2018-03-11", utc("2018-03-11")),
            ("soon", None),
        ],
    )
    check(
        lambda x: dates.as_timestamp(x, LongType()),
        [(epoch_millis, expected)],
        "bigint",
    )
    check(
        lambda x: dates.as_timestamp(x, DoubleType()),
        [(float(epoch_millis), expected), (math.nan, None)],
        "double",
    )
    check(
        lambda x: dates.as_timestamp(x, TimestampNTZType()),
        [(expected.replace(tzinfo=None), expected)],
        "timestamp_ntz",
    )


def test_date_and_timestamp_parsing_is_strict(check):
    invalid_inputs = [
        "31/2/2007 1:00:00",
        "1/1/07 1:00:00",
        "1/1/2007 24:00:00",
        "1/1/2007 1:5:00",
        "001/1/2007 1:00:00",
        None,
    ]
    check(
        lambda x: dates.parse_timestamp([x], "d/M/yyyy H:mm:ss"),
        [
            ("11/3/2007 2:30:00", utc("2007-03-11 02:30")),
            *((value, None) for value in invalid_inputs),
        ],
    )
    check(
        lambda x: dates.parse_date(x, "yyyyMMdd"),
        [
            (20040229, dt.date(2004, 2, 29)),
            (19691231, dt.date(1969, 12, 31)),
            (20030229, None),
        ],
        "int",
    )


def test_seasonality_features_encode_monday_as_zero(check):
    check(
        lambda x: F.array(*dates.seasonality_features(x).values()),
        [(utc("2018-11-05 00:00"), [0, 0, 0]), (utc("1969-12-28 23:59"), [23, 6, 1])],
        "timestamp",
    )


def test_calendar_features_use_calendar_year_not_iso_year(check):
    new_years_eve = dt.date(2018, 12, 31)
    check(
        lambda x: F.array(*dates.calendar_features(x, [new_years_eve]).values()),
        [
            (new_years_eve, [31, 1, 1, 12, 2018, 0, 1]),
            (dt.date(2019, 1, 6), [6, 7, 1, 1, 2019, 1, 0]),
            (None, [None] * 7),
        ],
        "date",
    )


def test_uniform_draw_is_deterministic_across_key_types(check):
    expected = int(hashlib.md5(b"42|split|7").hexdigest()[:13], 16) / 16**13
    check(lambda x: uniform_draw([x], "split"), [(7, expected)], "bigint")
    check(lambda x: uniform_draw([x], "split"), [("7", expected)])


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (lambda x: vectors.strided(x, 1, 2), [-2.0, 4.0]),
        (lambda x: vectors.add_vector(x, [1.0] * 5), [2.0, -1.0, 4.0, 5.0, 10.0]),
        (vectors.subtract_next_from_even, [5.0, -2.0, -5.0, 4.0, 9.0]),
        (vectors.clip_negatives, [1.0, 0.0, 3.0, 4.0, 9.0]),
        (vectors.centred, [-2.0, -5.0, 0.0, 1.0, 6.0]),
        (lambda x: vectors.dot(x, x), 111.0),
    ],
)
def test_vector_arithmetic(check, function, expected):
    check(function, [([1.0, -2.0, 3.0, 4.0, 9.0], expected)], "array<double>")


def test_strided_matches_python_slicing(spark):
    bounds = [None, -9, -2, 0, 1, 4, 9]
    slices = list(itertools.product(bounds, bounds, [2, -1, -3]))
    slice_exprs = [
        vectors.strided(F.col("x"), start, step, stop) for start, stop, step in slices
    ]
    row = (
        create_small_df(spark, [([0, 1, 2, 3, 4],)], "x array<int>")
        .select(F.array(*slice_exprs))
        .first()
    )
    assert row[0] == [list(range(5))[slice(*slice_args)] for slice_args in slices]


def test_add_vector_raises_on_length_mismatch(spark):
    df = create_small_df(spark, [(None,), ([1.0, 2.0, 3.0],)], "x array<double>")
    sum_expr = vectors.add_vector(F.col("x"), [1.0, 1.0])
    assert df.filter("x IS NULL").select(sum_expr).first()[0] is None
    with pytest.raises(PySparkException, match="length 2 to one of length 3"):
        df.select(sum_expr).collect()


def test_is_finite_vector_rejects_empty_null_and_non_finite_inputs(check):
    invalid_vectors = [[], [1.0, None], [math.nan], [1.0, math.inf], [-math.inf], None]
    check(
        lambda x: vectors.is_finite_vector(x).eqNullSafe(True),
        [([0.0, -1.0], True), *((value, False) for value in invalid_vectors)],
        "array<double>",
    )
