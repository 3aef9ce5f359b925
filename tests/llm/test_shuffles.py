import pytest
from pyspark.sql import functions as F

from ebbline.llm.shuffles import with_group_aggregates
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("key", ["number", "binary(string(number))"])
def test_aggregates_skewed_and_regular_groups_for_numeric_and_binary_keys(spark, key):
    numbers_df = spark.range(1_005).withColumn(
        "number", F.expr("IF(id < 1000, 0, id DIV 2)")
    )
    input_df = numbers_df.selectExpr("id", f"{key} AS key")
    result_df = with_group_aggregates(input_df, "key", "members > 1", least=F.min("id"))
    expected = [(i, 1_000, 0) if i < 1_000 else (i, 2, i - i % 2) for i in range(1_004)]
    assert collect_sorted_rows(result_df, "id", "members", "least") == expected
