"""Least squares regression on named columns, with support for collinear features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import as_column, quoted
from ebbline.learning.encoding import Standardizer, StandardizerModel
from ebbline.learning.steps import FittedStep, Step
from ebbline.operators.linalg import solve_min_norm


@dataclass(eq=False)
class LeastSquaresModel(FittedStep):
    """Adds a `prediction` column. Coefficients are standardized, so they are comparable."""

    scaler: StandardizerModel
    intercept: float
    coefficients: dict[str, float]
    rank: int

    def by_size(self) -> list[str]:
        """Return columns by descending absolute coefficient (rounded), breaking ties by name."""
        return sorted(
            self.coefficients,
            key=lambda name: (-round(abs(self.coefficients[name]), 9), name),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.scaler.means
        scales = self.scaler.scales
        terms = (
            f" + {weight / scales[name]!r}D * ({quoted(name)} - {means[name]!r}D)"
            for name, weight in self.coefficients.items()
            if scales[name]
        )
        return dataset.withColumn(
            "prediction", F.expr(f"{self.intercept!r}D{''.join(terms)}")
        )


@dataclass(eq=False)
class LeastSquares(Step):
    """Regresses `label` on standardized `columns` and an intercept. Missing values are not allowed.

    Uses the minimum-norm solution if features are collinear, as with a full one-hot encoding.
    """

    columns: Sequence[str]
    label: str

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        scaler = Standardizer(self.columns).fit(dataset)
        design = F.array(F.lit(1.0), *map(quoted, self.columns))
        solution, rank = solve_min_norm(
            scaler.transform(dataset),
            design,
            as_column(self.label),
            len(self.columns) + 1,
        )
        intercept, *weights = solution.tolist()
        return LeastSquaresModel(
            scaler, intercept, dict(zip(self.columns, weights)), rank
        )
