import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbline.operators import ranking
from ebbline.sources.tables import create_small_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def rows(spark):
    group_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 7) END AS g"
    )
    return spark.range(600, numPartitions=3).selectExpr(
        "id", group_expr, "nullif(hash(id) % 50, 7) AS x"
    )


@pytest.mark.parametrize("block", [None, "id DIV 40"])
def test_running_aggregates_match_window_functions(as_if_large, rows, block):
    result_df = ranking.running_aggregates(
        rows,
        ["id"],
        {"total": ("sum", "x"), "peak": ("max", "x")},
        ["g"],
        block and F.expr(block),
    )
    window = Window.partitionBy("g")
    expected_df = rows.withColumns(
        {
            "total": F.sum("x").over(window.orderBy("id")),
            "peak": F.max("x").over(window.orderBy("id")),
            "total_overall": F.sum("x").over(window),
            "peak_overall": F.max("x").over(window),
        }
    )
    assert_same_rows(result_df, expected_df)


def test_duplicate_rows_get_consecutive_row_numbers(as_if_large, spark):
    duplicates_df = spark.range(100, numPartitions=4).selectExpr("id DIV 90 AS x")
    assert collect_sorted_rows(ranking.add_row_numbers(duplicates_df, ["x"])) == [
        (i // 90, i + 1) for i in range(100)
    ]


@pytest.mark.parametrize(("start", "stop"), [(0, 3), (-4, None), (590, -5)])
def test_slice_rows_matches_python_slicing(rows, start, stop):
    sliced_df = ranking.slice_rows(rows, ["id"], start, stop)
    assert collect_sorted_rows(sliced_df, "id", "position") == [
        (i, i + 1) for i in range(600)[start:stop]
    ]


def test_bottom_k_assigns_positions_without_global_sort(spark):
    df = create_small_df(
        spark, [(1, "b"), (None, "c"), (1, "a"), (3, "d")], "x int, y string"
    )
    tail_df = ranking.bottom_k(df, ["x", "y"], 2, descending={"x"})
    assert collect_sorted_rows(tail_df, "position", "y") == [(3, "b"), (4, "c")]
    assert "rangepartitioning" not in get_physical_plan(tail_df)


def test_top_k_orders_by_expression(spark):
    df = create_small_df(spark, [(1,), (None,), (-5,), (3,)], "x int")
    assert collect_sorted_rows(
        ranking.top_k(df, [F.abs("x").desc()], 2), "position", "x"
    ) == [
        (1, -5),
        (2, 3),
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in get_physical_plan(
        ranking.top_n_per_group(rows, ["g"], ["id"], 2)
    )


def test_first_and_last_skip_nulls(spark):
    df = create_small_df(
        spark,
        [(1, 3, None), (1, 2, "b"), (1, 1, "z"), (2, 1, None)],
        "k int, t int, v string",
    )
    assert collect_sorted_rows(
        ranking.first_last_per_group(df, ["k"], ["v"], ["t"])
    ) == [
        (1, "z", "b"),
        (2, None, None),
    ]
