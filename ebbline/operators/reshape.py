"""Reshape tables between wide format (one column per measure or period) and long format."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import as_column, quoted
from ebbline.operators.joins import join_group_values
from ebbline.operators.missing import nan_to_null
from ebbline.operators.ranking import top_n_per_group


def wide_to_long(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot `columns` into rows, replacing NaN with null. The columns need a common type."""
    long_df = df.unpivot(
        [*map(quoted, id_columns)], [*map(quoted, columns)], name, value
    )
    return nan_to_null(long_df, [value])


def unpivot_with_weights(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot with `weight` 1; zero-weight null rows keep every column present on empty input."""
    long_df = wide_to_long(df, [], columns).withColumn("weight", F.lit(1))
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("weight")
    )
    return long_df.unionByName(placeholders, allowMissingColumns=True)


def unpivot_periods(df: DataFrame, prefix: str, period: str, value: str) -> DataFrame:
    """Unpivot the columns named `<prefix><number>`, extracting the number into `period`."""
    columns = [name for name in df.columns if name.startswith(prefix)]
    if not columns:
        raise ValueError(f"No column name begins with {prefix!r}.")
    id_columns = [name for name in df.columns if name not in columns]
    long_df = wide_to_long(df, id_columns, columns, period, value)
    return long_df.withColumn(
        period, F.substr(as_column(period), F.lit(len(prefix) + 1)).cast("int")
    )


def select_panel_members(
    panel: DataFrame, key: str, members: range | Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Filter each group to `members` and add `slot`, the row's 1-based index in `members`.

    `members` is a list of keys or a range of positions in key order, counted from 1 at the start
    or from -1 at the end.
    """
    requested = list(members)
    selector = as_column(key)
    if isinstance(members, range):
        if not requested or min(requested) * max(requested) <= 0:
            raise ValueError("Positions must all be positive or all be negative.")
        order = selector.asc() if requested[0] > 0 else selector.desc()
        requested = [abs(position) for position in requested]
        panel = top_n_per_group(panel, by, [order], max(requested), name="slot")
        selector = F.col("slot")
    selected = panel.filter(selector.isin(requested))
    return selected.withColumn("slot", F.array_position(F.lit(requested), selector))


def transpose_panel(
    long_df: DataFrame,
    row_keys: Sequence[str],
    value_columns: Mapping[str, str],
    n_slots: int,
) -> DataFrame:
    """Pivot on the `slot` from `select_panel_members`, with one row per value of `row_keys`.

    Each entry `prefix: column` of `value_columns` produces `<prefix>_1` to `<prefix>_<n_slots>`.
    """
    return long_df.groupBy(*row_keys).agg(
        *(
            F.expr(
                f"max(IF(slot = {slot}, {quoted(column)}, NULL)) AS {quoted(f'{prefix}_{slot}')}"
            )
            for prefix, column in value_columns.items()
            for slot in range(1, n_slots + 1)
        )
    )


def add_above_mean_share(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the count (`n_above`) and fraction (`share`) of `columns` above their group mean.

    Missing values never count as above the mean and are excluded when computing it.
    """
    quoted_columns = [quoted(name) for name in columns]
    cleaned = nan_to_null(df, columns)
    # Clamp to the minimum: rounding could put the mean of identical values just below them.
    means_sql = ", ".join(
        f"greatest(avg({column}), min({column}))" for column in quoted_columns
    )
    with_means = join_group_values(
        cleaned, cleaned.groupBy(*by).agg(F.expr(f"array({means_sql}) AS _means")), by
    )
    n_above_sql = " + ".join(
        f"IF({column} > _means[{i}], 1, 0)" for i, column in enumerate(quoted_columns)
    )
    with_counts = with_means.withColumn("n_above", F.expr(n_above_sql)).drop("_means")
    return with_counts.withColumn("share", F.col("n_above") / len(columns))


def transform_vector(
    df: DataFrame, column: str, steps: Sequence[Callable[[Column], Column]], name: str
) -> DataFrame:
    """Apply `steps` in order to the array `column` and store the result in the column `name`.

    Each step is a separate projection, so an input referenced twice is evaluated only once.
    """
    df = df.withColumn(name, as_column(column))
    for step in steps:
        df = df.withColumn(name, step(as_column(name)))
    return df
