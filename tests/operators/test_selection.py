import datetime as dt
import math

import pytest
from pyspark.sql.types import NumericType

from ebbline.operators import missing, selection
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows, utc


@pytest.fixture
def table(spark):
    rows = [
        (1, "a", 1.5, "NA"),
        (2, "b", math.nan, " 25 "),
        (3, None, 3.5, "x"),
        (4, "d", None, "-9999"),
    ]
    return create_small_df(spark, rows, "id int, name string, size double, raw string")


def test_select_columns_by_range_stride_and_type(table):
    assert selection.select_columns(table, between=("name", "raw"), step=2).columns == [
        "name",
        "raw",
    ]
    assert selection.select_columns(
        table, dtypes=NumericType, exclude=["id"]
    ).columns == ["size"]
    with pytest.raises(ValueError, match="colour"):
        selection.select_columns(table, ["id", "colour"])


def test_rename_columns(table):
    padded_df = table.toDF(" id", "y_1952 ", "y_1957", "raw")
    assert selection.rename_columns(padded_df, {"raw": "text"}, "y_").columns == [
        "id",
        "1952",
        "1957",
        "text",
    ]


def test_align_schema_adds_drops_and_reorders_columns(table):
    aligned_df = selection.align_schema(table, "extra double, id bigint")
    assert aligned_df.dtypes == [("extra", "double"), ("id", "bigint")]
    assert collect_sorted_rows(aligned_df)[0] == (0.0, 1)


@pytest.mark.parametrize(
    ("test", "ids"),
    [
        ({"equals": "b"}, [2]),
        ({"between": ("a", "b")}, [1, 2]),
        ({"strictly_between": ("a", "d")}, [2]),
        ({"isin": ["a", "d"]}, [1, 4]),
        ({"not_in": ["a", "d"]}, [2, 3]),
    ],
)
def test_filter_rows(table, test, ids):
    assert collect_sorted_rows(selection.filter_rows(table, "name", **test), "id") == [
        (i,) for i in ids
    ]


def test_date_range_includes_entire_end_date(spark):
    timestamps = [
        "2006-12-31 23:59:59",
        "2007-01-01",
        "2007-01-02 23:59:59.999999",
        "2007-01-03",
    ]
    df = create_small_df(spark, enumerate(map(utc, timestamps)), "id int, at timestamp")
    first_day = dt.date(2007, 1, 1)
    second_day = dt.date(2007, 1, 2)
    assert collect_sorted_rows(
        selection.filter_date_range(df, "at", first_day, second_day), "id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        selection.filter_date_range(df, "at", second_day), "id"
    ) == [(2,)]


def test_distinct_pairs_deduplicates_reversed_pairs(spark):
    pairs_df = create_small_df(
        spark, [("b", "a"), ("a", "b"), ("c", None)], "x string, y string"
    )
    assert collect_sorted_rows(selection.distinct_pairs(pairs_df, "x", "y")) == [
        (None, "c"),
        ("a", "b"),
    ]


def test_sentinel_and_unparseable_values_become_null(table):
    coerced_df = missing.coerce_missing(table, ["raw"], ["NA", "-9999"], divisor=10)
    assert collect_sorted_rows(coerced_df, "id", "raw") == [
        (1, None),
        (2, 2.5),
        (3, None),
        (4, None),
    ]


def test_masking_preserves_all_rows(table):
    masked_df = missing.mask_cells(
        missing.nan_to_null(table), ["size"], lambda column: column > 2
    )
    assert collect_sorted_rows(masked_df, "id", "size") == [
        (1, None),
        (2, None),
        (3, 3.5),
        (4, None),
    ]


def test_rows_with_null_or_nan_are_dropped(table):
    assert collect_sorted_rows(missing.drop_incomplete(table), "id") == [(1,)]
    assert collect_sorted_rows(missing.drop_incomplete(table, ["size"]), "id") == [
        (1,),
        (3,),
    ]
