"""Order-dependent operators that never sort a whole table or group in one task."""

from collections.abc import Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.columns import ColumnOrName, quoted
from ebbline.workspace import materialize

Combiner = Literal["sum", "min", "max"]


def running_aggregates(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, tuple[Combiner, str]],
    by: Sequence[str] = (),
    block_id: Column | None = None,
) -> DataFrame:
    """Aggregate each group's rows up to and including the current one, in `order`.

    Each entry `name: (combiner, SQL expression)` adds the running aggregate as `name` and the
    aggregate over the whole group as `name_overall`.

    A plain window would process each group in one task. Instead, rows are split into consecutive
    blocks, each seeded with an offset row that aggregates all preceding blocks, and only the offset
    rows are sorted per group. Blocks default to range partitions; the caller can instead supply an
    evenly distributed `block_id` that is non-decreasing in `order`.
    """
    if block_id is None:
        partitioned = df.repartitionByRange(*by, *order)
        # Range bounds are sampled, so materialize to give both consumers below the same partitions.
        rows = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    else:
        rows = df.withColumn("_block", block_id)
    rows = rows.withColumns(
        {name: F.expr(expr) for name, (_, expr) in aggregates.items()}
    )
    agg_exprs = {
        name: F.expr(f"{agg_func}({quoted(name)})")
        for name, (agg_func, _) in aggregates.items()
    }

    group_window = Window.partitionBy(*by).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggregates = rows.groupBy(*by, "_block").agg(
        *(c.alias(name) for name, c in agg_exprs.items())
    )
    offset_rows = block_aggregates.withColumns(
        {"_opening": F.lit(True)}
        | {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        | {
            f"{name}_overall": expr.over(full_window)
            for name, expr in agg_exprs.items()
        }
    )

    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(F.desc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = rows.unionByName(offset_rows, allowMissingColumns=True).withColumns(
        {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        | {
            f"{name}_overall": F.first(f"{name}_overall").over(running_window)
            for name in agg_exprs
        }
    )
    return running.filter("_opening IS NULL").drop("_opening", "_block")


def add_row_numbers(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1 in `order`. Tied rows get consecutive numbers."""
    # Breaking ties by input partition lets a skewed sort key span several blocks.
    rows = df.withColumn("_origin", F.spark_partition_id())
    numbered = running_aggregates(rows, [*order, "_origin"], {name: ("sum", "1L")}, by)
    return numbered.drop("_origin", f"{name}_overall")


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first `k` rows in `order`, with their 1-based `position`."""
    first_rows = df.orderBy(*order).limit(k)
    return first_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order))
    )


def bottom_k(
    df: DataFrame, order: Sequence[str], k: int, descending: Collection[str] = ()
) -> DataFrame:
    """Return the last `k` rows in `order`, with their `position` in the whole table.

    Uses a top-k in reverse order and a row count to avoid a full sort.
    """
    reverse_order = [
        F.asc(quoted(name)) if name in descending else F.desc(quoted(name))
        for name in order
    ]
    n_rows = df.agg(F.count("*")).scalar()
    return top_k(df, reverse_order, k).withColumn(
        "position", n_rows + 1 - F.col("position")
    )


def slice_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Return rows `[start:stop]` in `order`; negative bounds count from the end, as in Python.

    `position` is the 1-based row number in the whole table.
    """

    def resolve_offset(bound: int) -> Column:
        return F.lit(bound) if bound >= 0 else F.col("position_overall") + bound

    numbered = running_aggregates(df, order, {"position": ("sum", "1L")})
    sliced = numbered.filter(F.col("position") > resolve_offset(start))
    if stop is not None:
        sliced = sliced.filter(F.col("position") <= resolve_offset(stop))
    return sliced.drop("position_overall")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    distinct_on: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the column `name`.

    `distinct_on` deduplicates each group before ranking, keeping the first row per value. For small
    `n`, Spark applies the limit per input partition before the shuffle, so hot keys cause no skew.
    """
    if distinct_on:
        df = top_n_per_group(df, [*by, *distinct_on], order, 1, name=name)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, position).filter(F.col(name) <= n)


def ordered_struct_sql(
    column: str, order: Sequence[str], skip_null: bool = True
) -> str:
    """Build the SQL for a struct that sorts by `order` and holds `column` in its `value` field.

    Its `min` and `max` give a group's first and last value. Unlike a window, they support partial
    aggregation before the shuffle.
    """
    struct_sql = f"struct({', '.join(map(quoted, order))}, {quoted(column)} AS value)"
    return (
        f"IF({quoted(column)} IS NULL, NULL, {struct_sql})" if skip_null else struct_sql
    )


def first_last_per_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's first and last non-null value as `first_<column>` and `last_<column>`."""
    return df.groupBy(*by).agg(
        *(
            F.expr(
                f"{agg_func}({ordered_struct_sql(column, order)}).value AS {quoted(f'{prefix}_{column}')}"
            )
            for column in columns
            for prefix, agg_func in (("first", "min"), ("last", "max"))
        )
    )
