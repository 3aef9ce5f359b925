import pytest
from pyspark.sql import functions as F

from ebbline.operators import joins
from ebbline.sources.tables import create_small_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame whose join key is 0 in 50% of rows and null in 10%."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 997 END AS key"
    return spark.range(40_000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture
def table(spark):
    return spark.range(1_000, numPartitions=2).selectExpr(
        "id % 500 AS key", "id AS payload"
    )


def test_broadcasts_small_lookup_table(rows, table):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(rows, table, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, rows, table, how):
    assert_same_rows(
        joins.join_lookup(rows, table, ["key"], how), rows.join(table, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(as_if_large, rows, table):
    joined_df = joins.join_lookup(rows, table, ["key"], "left")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_join_group_values_supports_null_keys_and_global_aggregates(spark):
    df = create_small_df(spark, [("a", 1), (None, 2), (None, 4)], "g string, x int")
    group_totals_df = joins.join_group_values(
        df, df.groupBy("g").agg(F.sum("x").alias("s")), ["g"]
    )
    assert collect_sorted_rows(group_totals_df) == [
        (None, 2, 6),
        (None, 4, 6),
        ("a", 1, 1),
    ]
    global_total_df = joins.join_group_values(df, df.agg(F.sum("x").alias("s")), [])
    assert collect_sorted_rows(global_total_df, "x", "s") == [(1, 7), (2, 7), (4, 7)]


def test_fills_nulls_only_in_joined_numeric_columns(spark):
    base_df = create_small_df(spark, [(1, None), (2, None)], "k int, own double")
    block_df = create_small_df(spark, [(1, 5, "x")], "k int, n int, word string")
    assert collect_sorted_rows(
        joins.join_column_blocks(base_df, [block_df], ["k"], fill=0)
    ) == [
        (1, None, 5, "x"),
        (2, None, 0, None),
    ]
