"""Dictionary encoding of columns, with codes stored in a DataFrame to support any cardinality."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.columns import as_column, quoted
from ebbline.operators.joins import get_broadcast_threshold, salted_join
from ebbline.operators.ranking import add_row_numbers
from ebbline.operators.reshape import wide_to_long
from ebbline.workspace import materialize

UNKNOWN_CODE = -1

# Columns with up to this many distinct values are ranked in one task; larger ones are split by range.
VALUES_PER_TASK = 100_000
# Broadcast overhead per entry, excluding the value itself.
_ENTRY_BYTES = 64


class CategoryDictionary(NamedTuple):
    """Dictionary `entries` (`column_name`, `value`, `code`) with per-column counts and byte sizes."""

    entries: DataFrame
    sizes: dict[str, int]
    n_bytes: dict[str, int]


def unpivot_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of any type into `column_name` and a string `value`, dropping nulls."""
    string_df = df.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, columns))
    )
    return wide_to_long(string_df, [], columns).dropna()


def fit_dictionary(df: DataFrame, columns: Sequence[str]) -> CategoryDictionary:
    """Assign zero-based codes to each column's distinct values, sorted as strings by code point."""
    distinct_df = materialize(unpivot_as_text(df, columns).distinct())
    estimated_bytes = F.sum(F.octet_length("value") + _ENTRY_BYTES)
    sizes = dict.fromkeys(columns, 0)
    n_bytes = dict.fromkeys(columns, 0)
    for name, count, total in (
        distinct_df.groupBy("column_name").agg(F.count("*"), estimated_bytes).collect()
    ):
        sizes[name], n_bytes[name] = count, total
    if max(sizes.values()) > VALUES_PER_TASK:
        ranked_df = add_row_numbers(distinct_df, ["value"], ["column_name"])
    else:
        window = Window.partitionBy("column_name").orderBy("value")
        ranked_df = distinct_df.withColumn("position", F.row_number().over(window))
    entries_df = ranked_df.selectExpr(
        "column_name", "value", "int(position - 1) AS code"
    )
    return CategoryDictionary(materialize(entries_df), sizes, n_bytes)


def dictionary_encode(df: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Replace the dictionary's columns with their codes. Null and unseen values get `UNKNOWN_CODE`.

    The smallest columns share one broadcast, up to the session's broadcast threshold. The rest use
    a salted join to handle skew, since a single value may dominate a column.
    """
    broadcast_columns = []
    remaining_bytes = get_broadcast_threshold(df.sparkSession)
    for name in sorted(dictionary.sizes, key=dictionary.n_bytes.get):
        remaining_bytes -= dictionary.n_bytes[name]
        if remaining_bytes >= 0:
            broadcast_columns.append(name)

    def build_lookup(columns: list[str]) -> DataFrame:
        entries_df = dictionary.entries.filter(F.col("column_name").isin(columns))
        return entries_df.selectExpr(
            "struct(column_name, value) AS _cell", "code AS _code"
        )

    broadcast_df = F.broadcast(build_lookup(broadcast_columns))
    for name in sorted(dictionary.sizes, key=lambda name: name in broadcast_columns):
        value = as_column(name).cast("string").alias("value")
        keyed_df = df.withColumn(
            "_cell", F.struct(F.lit(name).alias("column_name"), value)
        )
        if name in broadcast_columns:
            joined_df = keyed_df.join(broadcast_df, "_cell", "left")
        else:
            joined_df = salted_join(keyed_df, build_lookup([name]), ["_cell"], "left")
        df = joined_df.withColumn(
            name, F.expr(f"coalesce(_code, {UNKNOWN_CODE})")
        ).drop("_cell", "_code")
    return df
