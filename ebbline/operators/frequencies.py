"""Value counts, frequency encoding and cross-tabulation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbline.functions.columns import as_column
from ebbline.operators.joins import join_lookup
from ebbline.operators.ranking import running_aggregates, top_k
from ebbline.operators.reshape import wide_to_long
from ebbline.workspace import materialize

CATEGORIES_PER_CHUNK = 1_000


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count `n`, `share` and rank `position` of each column's non-null values."""
    long_df = wide_to_long(df, [], columns).dropna(subset="value")
    counts = long_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    aggs = {"position": ("sum", "1L"), "seen": ("sum", "n")}
    ranked = running_aggregates(counts, [F.desc("n"), "value"], aggs, ["column_name"])
    return ranked.selectExpr(
        "column_name", "value", "n", "n / seen_overall AS share", "position"
    )


def most_frequent(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top `k` non-null values by count `n`, with `position`; ties sort by value."""
    counts = df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("n"))
    return top_k(counts, [F.desc("n"), column], k)


def compute_category_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return each value's relative frequency among the non-null rows as `<column>_freq`."""
    counts = df.dropna(subset=column).groupBy(column).count()
    return with_share_of_total(counts, "count", f"{column}_freq").drop("count")


def frequency_encode(
    df: DataFrame, column: str, frequencies: DataFrame | None = None
) -> DataFrame:
    """Add each value's relative frequency as `<column>_freq`, with 0 for null and unseen values.

    To encode new data with training frequencies, pass the result of
    `compute_category_frequencies` on the training set.
    """
    if frequencies is None:
        df = materialize(df)
        frequencies = compute_category_frequencies(df, column)
    return join_lookup(df, frequencies, [column], "left").fillna(0.0, f"{column}_freq")


def with_share_of_total(
    df: DataFrame, value: str, name: str, scale: float = 1.0
) -> DataFrame:
    """Add column `name` as `scale * value / sum(value)`, or null if the sum is 0."""
    total = df.agg(F.sum(as_column(value))).scalar()
    return df.withColumn(name, F.try_divide(as_column(value) * scale, total))


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return the count `n` of every combination of `row` and `column` values, including zeros.

    Rows with a null in either column are excluded.
    """
    grouped = df.dropna(subset=[row, column]).groupBy(row, column)
    counts = materialize(grouped.agg(F.count("*").alias("n")))
    combinations = cross_join_categories(counts.select(row).distinct(), counts, column)
    return combinations.join(counts, [row, column], "left").fillna(0, "n")


def cross_join_categories(rows: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Cross join `rows` with the distinct values of `column` in `source`, for zero-filled reports.

    Low-cardinality values are inlined in the plan as a literal. Otherwise they are chunked into
    arrays of bounded size, so no task has to hold all of them in memory.
    """
    categories = source.select(column).distinct()
    collected = [
        value for (value,) in categories.limit(CATEGORIES_PER_CHUNK + 1).collect()
    ]
    if len(collected) <= CATEGORIES_PER_CHUNK:
        values = F.lit(collected).cast(ArrayType(categories.schema[0].dataType))
        return rows.withColumn(column, F.explode(values))

    n_chunks = categories.count() // CATEGORIES_PER_CHUNK + 1
    chunk_id = F.pmod(F.hash(column), F.lit(n_chunks)).alias("_chunk")
    chunks = categories.groupBy(chunk_id).agg(
        F.collect_list(F.struct(column)).alias("_values")
    )
    replicated = rows.withColumn(
        "_chunk", F.expr(f"explode(sequence(0, {n_chunks - 1}))")
    )
    return join_lookup(replicated, chunks, ["_chunk"]).select(
        *rows.columns, F.inline("_values")
    )
