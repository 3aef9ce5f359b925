"""Pairwise correlation and association measures between columns."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ebbline.functions.columns import quoted
from ebbline.operators.distributions import bin_columns, explode_column_pairs
from ebbline.operators.joins import join_group_values
from ebbline.operators.missing import nan_to_null
from ebbline.operators.selection import select_columns
from ebbline.workspace import materialize

_PAIR_COLUMNS = ("column_a", "column_b")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for every ordered column pair, over the `n` rows with both values.

    `r` is null if either column is constant on those rows.
    """
    numeric_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in map(quoted, columns))
    )
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    pairs_df = explode_column_pairs(nan_to_null(numeric_df), pairs)
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    has_variance = "min(a) < max(a) AND min(b) < max(b)"
    upper_triangle_df = (
        pairs_df.selectExpr(
            *_PAIR_COLUMNS, "IF(b IS NULL, NULL, a) AS a", "IF(a IS NULL, NULL, b) AS b"
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.expr("count(a) AS n"),
            F.expr(
                f"IF({has_variance}, IF(column_a = column_b, 1D, {pearson}), NULL) AS r"
            ),
        )
    )
    both_orders = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    symmetric_df = upper_triangle_df.selectExpr(
        f"explode({both_orders}) AS names", "n", "r"
    )
    return symmetric_df.selectExpr(
        "names[0] AS column_a", "names[1] AS column_b", "n", "r"
    )


def column_associations(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute `chi_square` and `cramers_v` for every pair of columns, regardless of type.

    Numeric columns are binned, strings are trimmed, and null is treated as its own category.
    """
    numeric_columns = select_columns(df, columns, dtypes=NumericType).columns
    categorical_df = bin_columns(df, numeric_columns, bins).selectExpr(
        *(f"trim(string({name})) AS {name}" for name in map(quoted, columns))
    )
    pairs_df = explode_column_pairs(
        categorical_df, list(itertools.combinations(columns, 2))
    )
    observed_df = materialize(
        pairs_df.groupBy(*_PAIR_COLUMNS, "a", "b").agg(F.expr("count(*) AS observed"))
    )

    contingency_df = observed_df
    for keys, name in ((["a"], "total_a"), (["b"], "total_b"), ([], "n")):
        totals_df = observed_df.groupBy(*_PAIR_COLUMNS, *keys).agg(
            F.sum("observed").alias(name)
        )
        contingency_df = join_group_values(
            contingency_df, totals_df, [*_PAIR_COLUMNS, *keys]
        )

    # Each unobserved combination contributes its expected count. These sum to n minus the expected
    # counts of the observed ones, so they need not be enumerated. Decimals keep the difference exact.
    marginal_product = (
        "CAST(total_a AS decimal(18, 0)) * CAST(total_b AS decimal(18, 0))"
    )
    unobserved_term = (
        f"double(CAST(n AS decimal(18, 0)) * n - sum({marginal_product})) / n"
    )
    scores_df = (
        contingency_df.withColumn("expected", F.expr("double(total_a) * total_b / n"))
        .groupBy(*_PAIR_COLUMNS, "n")
        .agg(
            F.expr(
                f"sum(pow(observed - expected, 2) / expected) + {unobserved_term} AS chi_square"
            ),
            # Cell proportions sum to 1 within each category, so these sums count the categories.
            F.expr(
                "round(least(sum(observed / total_a), sum(observed / total_b))) AS k"
            ),
        )
    )
    cramers_v = "IF(k > 1, sqrt(chi_square / (n * (k - 1))), 0D) AS cramers_v"
    return scores_df.selectExpr(*_PAIR_COLUMNS, "chi_square", cramers_v)
