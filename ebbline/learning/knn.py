"""k-nearest-neighbours classification as an estimator, for use in validation and tuning."""

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.learning.steps import Step
from ebbline.operators.neighbours.exact import knn_classify


@dataclass(eq=False)
class KNNClassifier(Step):
    """Predicts the most frequent integer label among the `k` nearest training rows."""

    k: int = 5

    def _fit(self, dataset: DataFrame) -> "NearestNeighboursModel":
        return NearestNeighboursModel(
            _as_points(dataset, F.expr("int(label) AS label")), self.k
        )


class NearestNeighboursModel(Model):
    """Adds a `prediction` column. The training data is kept as a distributed DataFrame."""

    def __init__(self, train: DataFrame, k: int):
        super().__init__()
        self._train = train
        self._k = k

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictions_df = knn_classify(self._train, _as_points(dataset), self._k)
        return dataset.join(
            predictions_df.selectExpr("id AS row_id", "prediction"), "row_id", "left"
        )


def _as_points(dataset: DataFrame, *extra_columns: Column) -> DataFrame:
    vector = vector_to_array("features").alias("vector")
    return dataset.select(F.col("row_id").alias("id"), vector, *extra_columns)
