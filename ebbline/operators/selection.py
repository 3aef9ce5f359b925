"""Column selection, column renaming and row filtering."""

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ebbline.functions.columns import as_column, quoted
from ebbline.functions.dates import MICROS_PER_DAY, midnight_micros


def require_columns(
    df: DataFrame, names: Sequence[str], table_label: str = "The table"
) -> None:
    """Raise a `ValueError` listing any required columns missing from `df`."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"{table_label} lacks the column(s) {', '.join(missing)}.")


def select_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    between: tuple[str, str] | None = None,
    step: int = 1,
    dtypes: type[DataType] | tuple[type[DataType], ...] = DataType,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Select the columns that match all given filters.

    Filters apply in this order: a list of names, an inclusive range of names in table order, every
    `step`-th column, a data type class, and names to exclude.
    """
    candidates = df.columns if names is None else list(names)
    require_columns(df, [*candidates, *(between or ())])
    if between is not None:
        candidates = candidates[
            candidates.index(between[0]) : candidates.index(between[1]) + 1
        ]
    selected = [
        name
        for name in candidates[::step]
        if isinstance(df.schema[name].dataType, dtypes) and name not in exclude
    ]
    return df.select(*map(quoted, selected))


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None, strip_prefix: str = ""
) -> DataFrame:
    """Trim every column name, remove `strip_prefix`, then rename according to `mapping`."""
    trimmed = [name.strip().removeprefix(strip_prefix) for name in df.columns]
    return df.toDF(*((mapping or {}).get(name, name) for name in trimmed))


def align_schema(
    df: DataFrame, schema: StructType | str, fill: float | None = 0
) -> DataFrame:
    """Select and cast columns to match `schema`, adding missing ones with the value `fill`."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_columns = {name: quoted(name) for name in df.columns}
    default = "NULL" if fill is None else repr(fill)
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(field.name, default)} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in fields
        )
    )


def rewrite_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order.

    For dozens of columns this makes far fewer JVM calls than `withColumns`.
    """
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new `columns`, blocking predicate pushdown so that later filters do not recompute them.

    The optimizer inlines projections into downstream filters, but never inlines a generator.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(record)))


def filter_rows(
    df: DataFrame,
    column: str,
    equals: object = None,
    between: tuple[object, object] | None = None,
    strictly_between: tuple[object, object] | None = None,
    isin: Collection | None = None,
    not_in: Collection | None = None,
) -> DataFrame:
    """Keep the rows whose `column` satisfies all given predicates. Only `not_in` keeps nulls."""
    value = as_column(column)
    if equals is not None:
        df = df.filter(value == equals)
    if between is not None:
        df = df.filter(value.between(*between))
    if strictly_between is not None:
        df = df.filter((value > strictly_between[0]) & (value < strictly_between[1]))
    if isin is not None:
        df = df.filter(value.isin(list(isin)))
    if not_in is not None:
        df = df.filter(value.isNull() | ~value.isin(list(not_in)))
    return df


def filter_date_range(
    df: DataFrame, column: str, start: dt.date, end: dt.date | None = None
) -> DataFrame:
    """Keep rows with a UTC date from `start` to `end` inclusive. `end` defaults to `start`."""
    start_ts = F.timestamp_micros(F.lit(midnight_micros(start)))
    end_ts_exclusive = F.timestamp_micros(
        F.lit(midnight_micros(end or start) + MICROS_PER_DAY)
    )
    timestamp = as_column(column)
    return df.filter((timestamp >= start_ts) & (timestamp < end_ts_exclusive))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`."""
    return df.select(*map(quoted, columns)).distinct()


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Deduplicate rows, treating (a, b) as unordered; `a` gets the smaller value, nulls first."""
    pair = F.sort_array(F.array(as_column(a), as_column(b)))
    return df.withColumns({a: pair[0], b: pair[1]}).distinct()
