"""Exact order statistics.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. This module
computes value counts first, then derives ranks from a running total over range partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import as_column, quoted
from ebbline.operators.joins import join_group_values
from ebbline.operators.missing import nan_to_null
from ebbline.operators.ranking import running_aggregates
from ebbline.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Distance from the quartiles to a box plot's outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def group_stats(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str | None = None,
) -> DataFrame:
    """Compute `n`, `total`, `mean`, sample `std`, `min`, `max` and the named quantiles per group.

    Null and NaN are skipped. Quantile p is interpolated linearly at position p(n - 1). For
    pre-aggregated input, `weight` names the column of frequency weights.
    """
    return _compute_stats_from_counts(
        count_values(df, value, by, weight), by, quantiles
    )


def count_values(
    df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return value counts per group as `_value` and `_count`; missing values get a count of 0."""
    values = nan_to_null(df, [value]).withColumn("_value", as_column(value))
    weight_sql = "1" if weight is None else quoted(weight)
    return values.groupBy(*by, "_value").agg(
        F.expr(f"sum(IF(_value IS NULL, 0, {weight_sql})) AS _count")
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute box plot statistics for each group with non-missing values.

    Whiskers end at the furthest values within the fences, but never inside the box; `outliers`
    counts the values beyond the fences.
    """
    counts = materialize(count_values(df, value, by).filter("_count > 0"))
    quartiles = _compute_stats_from_counts(counts, by, QUARTILES).select(
        *by, "n", *QUARTILES
    )
    fence_offset = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    within_fences = f"_value BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"
    return (
        join_group_values(counts, quartiles, by)
        .groupBy(*quartiles.columns)
        .agg(
            F.expr(
                f"least(q1, min(_value) FILTER (WHERE {within_fences})) AS whisker_low"
            ),
            F.expr(
                f"greatest(q3, max(_value) FILTER (WHERE {within_fences})) AS whisker_high"
            ),
            F.expr(f"sum(IF({within_fences}, 0, _count)) AS outliers"),
        )
    )


def trim_to_quantile(
    df: DataFrame,
    baseline: DataFrame,
    value: str,
    probability: float = 0.99,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Keep the rows at or below their group's quantile in `baseline`, added as `upper_limit`."""
    limits = group_stats(baseline, value, by, {"upper_limit": probability}, weight)
    with_limits = join_group_values(
        df, materialize(limits.select(*by, "upper_limit")), by
    )
    return with_limits.filter(as_column(value) <= F.col("upper_limit"))


def _compute_stats_from_counts(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    running_sums = {
        "_seen": ("sum", "_count"),
        "_mass": ("sum", "double(_value) * _count"),
    }
    ranked = running_aggregates(counts, ["_value"], running_sums, by)
    sum_of_squares = (
        "sum(_count * pow(_value - try_divide(_mass_overall, _seen_overall), 2))"
    )
    statistics = {
        "n": "sum(_count)",
        "total": "coalesce(sum(_value * _count), 0)",
        "mean": "try_divide(max(_mass_overall), sum(_count))",
        "std": f"sqrt(try_divide({sum_of_squares}, sum(_count) - 1))",
        "min": "double(min(_value))",
        **{name: _quantile_sql(probability) for name, probability in quantiles.items()},
        "max": "double(max(_value))",
    }
    return ranked.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {alias}") for alias, sql in statistics.items())
    )


def _quantile_sql(probability: float) -> str:
    """Build the SQL for a quantile, using decimal arithmetic to keep integer positions exact."""
    position = f"{probability!r}BD * (_seen_overall - 1)"
    low, high = (
        f"double(min(_value) FILTER (WHERE _seen > {round_func}({position})))"
        for round_func in ("floor", "ceil")
    )
    return f"IF({low} = {high}, {low}, {low} + double(max({position}) % 1) * ({high} - {low}))"
