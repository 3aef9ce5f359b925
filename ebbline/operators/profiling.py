"""Data profiling: per-column summary statistics for exploring a table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from ebbline.functions.numeric import finite_or_null
from ebbline.functions.sketches import approx_distinct_count
from ebbline.operators.quantiles import group_stats
from ebbline.operators.reshape import unpivot_with_weights
from ebbline.operators.selection import select_columns

# A string column's cardinality is too high for one-hot encoding if it exceeds both thresholds.
HIGH_CARDINALITY_COUNT = 50
HIGH_CARDINALITY_PERCENT = 1.0


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    return group_stats(
        unpivot_with_weights(df, columns), "value", ["column_name"]
    ).drop("total")


def profile_table(df: DataFrame) -> DataFrame:
    """Return the data type, missing count, exact distinct count and mode of every column.

    `top_value` is reported only for string and integer columns. Ties go to the smallest value.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for field in df.schema:
        columns_by_type.setdefault(field.dataType, []).append(field.name)
    profiles = (
        _profile(df, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def cardinality_report(df: DataFrame) -> DataFrame:
    """Report each string column's cardinality and whether it is too high for one-hot encoding."""
    percent_sql = "try_divide(CAST(100 * n_distinct AS decimal(20, 0)), CAST(n_rows AS decimal(17, 0)))"
    counts = profile_table(select_columns(df, dtypes=StringType)).selectExpr(
        "column_name",
        "n_distinct AS n_unique",
        f"double(bround({percent_sql}, 2)) AS pct_unique",
    )
    is_high_cardinality = f"n_unique > {HIGH_CARDINALITY_COUNT} AND pct_unique > {HIGH_CARDINALITY_PERCENT}"
    return counts.withColumn("high_cardinality_risk", F.expr(is_high_cardinality))


def approximate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact non-null and approximate distinct counts in one scan, shuffling no raw data."""
    summaries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(df[name]).alias("n_values"),
            approx_distinct_count(df[name]).alias("approx_distinct"),
        )
        for name in columns
    )
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0002,
) -> DataFrame:
    """Estimate quantiles of the `n` finite values, with rank error at most `relative_error * n`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    values = unpivot_with_weights(df, columns).withColumn(
        "value", finite_or_null("value").cast("double")
    )
    estimates = values.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", probabilities, round(1 / relative_error)).alias(
            "values"
        ),
    )
    exploded = estimates.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("i", "percent")
    )
    return exploded.selectExpr("column_name", "percent", "n", "`values`[i] AS value")


def _profile(df: DataFrame, columns: Sequence[str], data_type: DataType) -> DataFrame:
    long_df = unpivot_with_weights(df, columns)
    counts = long_df.groupBy("column_name", "value").agg(F.expr("sum(weight) AS n"))
    top_value = "NULL"
    if isinstance(data_type, StringType | IntegralType):
        top_value = "(min(struct(-n, value)) FILTER (WHERE value IS NOT NULL)).value"
    return counts.groupBy("column_name").agg(
        F.lit(data_type.simpleString()).alias("data_type"),
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
        F.expr("count(value) AS n_distinct"),
        F.expr("max(IF(value IS NULL, 0, n)) AS top_count"),
        F.expr(f"string({top_value}) AS top_value"),
    )
