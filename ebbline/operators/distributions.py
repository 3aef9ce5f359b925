"""Aggregations for histograms, pair plots and kernel density estimates."""

import itertools
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ebbline.functions.columns import as_column, quoted
from ebbline.functions.numeric import equal_width_bin, finite_or_null
from ebbline.operators.joins import join_group_values
from ebbline.operators.quantiles import count_values
from ebbline.workspace import materialize

# The KDE grid extends this many bandwidths beyond the minimum and maximum values.
KDE_MARGIN = 3


def bin_columns(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Replace numeric values with their equal-width bin index. Non-finite values become null."""
    if not columns:
        return df
    finite_df = df.withColumns({name: finite_or_null(name) for name in columns})
    return finite_df.withColumns(
        {
            name: equal_width_bin(name, low, high, bins, _is_integral(df, name))
            for name, (low, high) in zip(columns, _compute_ranges(finite_df, columns))
        }
    )


def histogram(
    df: DataFrame, value: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count `n` and `density` per bin of each group's finite values.

    All groups share the same bin edges, and empty bins are included. A constant value is centered
    in a range of width 1.
    """
    values_df = df.select(*by, finite_or_null(value).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    [(low, high)] = _compute_ranges(values_df, ["_value"])
    if low == high:
        low, high = low - Fraction(1, 2), high + Fraction(1, 2)
    width = (high - low) / bins
    edges = F.lit([float(low + width * i) for i in range(bins + 1)])

    bin_index = equal_width_bin("_value", low, high, bins, _is_integral(df, value))
    counts_df = values_df.groupBy(*by, bin_index.alias("bin")).count()
    groups_df = counts_df.groupBy(*by).agg(
        F.expr("map_from_entries(collect_list(struct(bin, count))) AS _counts"),
        F.expr("sum(count) AS _total"),
    )
    all_bins_df = groups_df.filter("_total > 0").withColumn(
        "bin", F.expr(f"explode(sequence(0, {bins - 1}))")
    )
    n = F.expr("coalesce(_counts[bin], 0)")
    return all_bins_df.select(
        *by,
        "bin",
        F.get(edges, "bin").alias("bin_low"),
        F.get(edges, F.col("bin") + 1).alias("bin_high"),
        n.alias("n"),
        (n / F.col("_total") / float(width)).alias("density"),
    )


def explode_column_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Explode each row by column pair, with names `column_a`, `column_b` and values `a`, `b`."""
    pair_structs = (
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            as_column(a).alias("a"),
            as_column(b).alias("b"),
        )
        for a, b in pairs
    )
    return df.select(*by, F.inline(F.array(*pair_structs)))


def pair_density(
    df: DataFrame, columns: Sequence[str], bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a 2D histogram for each column pair, with the count `n` of each non-empty grid cell.

    Rows with a null or non-finite value in any of `columns` are dropped.
    """
    complete_df = df.withColumns(
        {name: finite_or_null(name) for name in columns}
    ).dropna(subset=[*map(quoted, columns)])
    pairs = list(itertools.combinations(columns, 2))
    pairs_df = explode_column_pairs(bin_columns(complete_df, columns, bins), pairs, by)
    counts_df = pairs_df.groupBy("column_a", "column_b", *by, "a", "b").count()
    return counts_df.toDF("column_x", "column_y", *by, "bin_x", "bin_y", "n")


def gaussian_kde(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    points: int = 200,
    weight: str | None = None,
) -> DataFrame:
    """Estimate the Gaussian kernel density of each group's finite values at evenly spaced points `x`.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted.
    Values are pre-aggregated into counts, weighted by `weight` if given, so the kernel is evaluated
    once per distinct value and point.
    """
    finite_df = df.filter(finite_or_null(value).isNotNull())
    counts_df = materialize(count_values(finite_df, value, by, weight))
    means_df = counts_df.groupBy(*by).agg(
        F.expr("sum(double(_value) * _count) / sum(_count) AS _mean")
    )
    variance = "try_divide(sum(_count * pow(_value - _mean, 2)), sum(_count) - 1)"
    stats_df = (
        join_group_values(counts_df, means_df, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(_count) AS n"),
            F.expr(f"sqrt({variance}) * pow(sum(_count), -0.2D) AS bandwidth"),
            F.expr("double(min(_value)) AS _least"),
            F.expr("double(max(_value)) AS _greatest"),
        )
    )
    margin = f"{KDE_MARGIN} * bandwidth"
    x = f"_least - {margin} + point * (_greatest - _least + 2 * {margin}) / {points - 1}"
    kernel_terms_df = (
        join_group_values(counts_df, stats_df.filter("_least < _greatest"), by)
        .withColumn("point", F.expr(f"explode(sequence(0, {points - 1}))"))
        .withColumn("x", F.expr(x))
        .withColumn("z", F.expr("(x - _value) / bandwidth"))
    )
    return kernel_terms_df.groupBy(*by, "point").agg(
        F.expr("first(x) AS x"),
        F.expr(
            "sum(_count * exp(-z * z / 2)) / first(n * bandwidth * sqrt(2 * pi())) AS density"
        ),
        F.expr("first(n) AS n"),
        F.expr("first(bandwidth) AS bandwidth"),
    )


def _compute_ranges(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[Fraction, Fraction]]:
    """Return the (min, max) of each column, or (0, 0) for a column with no non-null values."""
    ranges_df = df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in map(quoted, columns))
    )
    return [
        (Fraction(low or 0), Fraction(high or 0)) for low, high in ranges_df.first()
    ]


def _is_integral(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, IntegralType)
