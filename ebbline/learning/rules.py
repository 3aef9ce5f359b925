"""Interpretable rules from a small decision tree, grown best-first with exact thresholds.

MLlib's trees are limited by depth rather than leaf count, and only consider binned thresholds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import as_column
from ebbline.learning.steps import FittedStep, Step
from ebbline.operators.ranking import running_aggregates
from ebbline.operators.reshape import wide_to_long
from ebbline.workspace import materialize

# (leaf to split, column, threshold). Values less than or equal to the threshold go left.
Rule = tuple[int, str, float]


@dataclass(eq=False)
class RuleTreeModel(FittedStep):
    """Adds `leaf` (1-based, left to right) and that leaf's positive rate as `probability`."""

    splits: list[Rule]
    shares: list[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = F.get(F.lit(self.shares).cast("array<double>"), F.col("leaf") - 1)
        return _assign_leaves(dataset, self.splits).withColumn(
            "probability", probability
        )


@dataclass(eq=False)
class RuleTree(Step):
    """Grows a tree until it has `leaves` leaves or no split reduces the total label entropy."""

    columns: Sequence[str]
    leaves: int = 3

    def _fit(self, dataset: DataFrame) -> RuleTreeModel:
        aggregates = F.expr("count(*) AS n"), F.expr("sum(label) AS ones")
        label_counts = materialize(dataset.groupBy(*self.columns).agg(*aggregates))
        splits: list[Rule] = []
        for _ in range(self.leaves - 1):
            split = self._best_split(_assign_leaves(label_counts, splits))
            if split is None:
                break
            splits.append(split)
        leaf_rates = (
            _assign_leaves(label_counts, splits)
            .groupBy("leaf")
            .agg(F.expr("sum(ones) / sum(n)"))
        )
        return RuleTreeModel(splits, [rate for _, rate in sorted(leaf_rates.collect())])

    def _best_split(self, label_counts: DataFrame) -> Rule | None:
        """Return the split with the highest information gain, or None if no split has any.

        Ties are broken by leftmost leaf, then column order, then lowest value.
        """
        value_counts = (
            wide_to_long(label_counts, ["leaf", "n", "ones"], self.columns)
            .groupBy("leaf", "column_name", "value")
            .agg(F.expr("sum(n) AS n"), F.expr("sum(ones) AS ones"))
        )
        cumulative_counts = running_aggregates(
            value_counts,
            ["value"],
            {"n": ("sum", "n"), "ones": ("sum", "ones")},
            ["leaf", "column_name"],
        )
        child_entropy = f"{_weighted_entropy_sql('ones', 'n')} + {_weighted_entropy_sql('ones_overall - ones', 'n_overall - n')}"
        gain = F.expr(
            f"{_weighted_entropy_sql('ones_overall', 'n_overall')} - ({child_entropy})"
        )
        # Gain is positive iff the split changes the positive rate. Integers avoid rounding error.
        candidates = cumulative_counts.filter(
            "CAST(ones AS decimal(18, 0)) * n_overall != CAST(ones_overall AS decimal(18, 0)) * n"
        )
        column_order = F.array_position(F.lit(list(self.columns)), F.col("column_name"))
        best = candidates.orderBy(gain.desc(), "leaf", column_order, "value").first()
        return None if best is None else (best.leaf, best.column_name, best.value)


def _weighted_entropy_sql(n_positive: str, n: str) -> str:
    """Build a SQL expression for the label entropy multiplied by the row count."""
    total, positive, negative = (
        f"IF({count} > 0, ({count}) * ln({count}), 0)"
        for count in (n, n_positive, f"{n} - ({n_positive})")
    )
    return f"({total} - ({positive} + {negative}))"


def _assign_leaves(df: DataFrame, splits: Sequence[Rule]) -> DataFrame:
    df = df.withColumn("leaf", F.lit(1))
    leaf = F.col("leaf")
    for split_leaf, column, threshold in splits:
        shifts_right = (leaf > split_leaf) | (
            (leaf == split_leaf) & (as_column(column) > threshold)
        )
        df = df.withColumn("leaf", leaf + shifts_right.cast("int"))
    return df
