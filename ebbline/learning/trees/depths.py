"""Derive MLlib decision trees of several depths by fitting the deepest one and truncating it."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.learning.steps import FittedStep
from ebbline.learning.trees.binning import iter_block_slices
from ebbline.learning.vectors import to_dense_matrix
from ebbline.workspace import new_scratch_path, scratch_scope


@dataclass(eq=False)
class TruncatedTreeModel(FittedStep):
    """Adds an `output` column with the `score` of the node a row reaches within `depth` splits."""

    nodes: np.ndarray
    depth: int
    width: int
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes = self.nodes
        depth = self.depth
        width = self.width

        def score_matrix(matrix: np.ndarray) -> np.ndarray:
            rows = np.arange(len(matrix))
            current_nodes = nodes.take(np.zeros(len(matrix), int))
            for _ in range(depth):
                goes_left = (
                    matrix[rows, current_nodes["feature"]] <= current_nodes["threshold"]
                )
                current_nodes = nodes.take(
                    np.where(goes_left, current_nodes["left"], current_nodes["right"])
                )
            return current_nodes["score"]

        def score(vectors: pa.Array) -> pa.Array:
            chunk_scores = [
                score_matrix(to_dense_matrix(chunk))
                for chunk in iter_block_slices(vectors, width)
            ]
            return pa.array(np.concatenate(chunk_scores))

        score_col = F.arrow_udf(score, "double")(F.unwrap_udt("features"))
        return dataset.withColumn(self.output, score_col)


def depth_family_key(estimator: Estimator) -> tuple | None:
    """Return a key shared by decision trees differing only in depth; None for other estimators."""
    if not isinstance(estimator, DecisionTreeClassifier | DecisionTreeRegressor):
        return None
    params = {
        param.name: repr(value) for param, value in estimator.extractParamMap().items()
    }
    del params["maxDepth"]
    return type(estimator), *sorted(params.items())


def fit_depth_family(
    estimators: Sequence[Estimator], train_df: DataFrame
) -> list[Model]:
    """Return one model per estimator that scores as if it had been fitted separately.

    `estimators` must hold a single estimator or several with the same `depth_family_key`.
    """
    if len(estimators) == 1:
        return [estimators[0].fit(train_df)]
    depths = [estimator.getMaxDepth() for estimator in estimators]
    deepest = estimators[np.argmax(depths)]
    tree = deepest.fit(train_df)
    is_classifier = isinstance(deepest, DecisionTreeClassifier)
    nodes = _nodes(train_df.sparkSession, tree, is_classifier)
    if nodes["by_category"].any():
        return [
            tree if estimator is deepest else estimator.fit(train_df)
            for estimator in estimators
        ]
    output_col = "probability" if is_classifier else "prediction"
    return [
        TruncatedTreeModel(
            _truncate_tree(nodes, depth), depth, tree.numFeatures, output_col
        )
        for depth in depths
    ]


def _nodes(spark: SparkSession, tree: Model, is_classifier: bool) -> np.ndarray:
    """Return the tree's nodes ordered by ID, with each leaf pointing to itself as its children.

    The model is saved and read back, because MLlib exposes its nodes no other way.
    """
    probability_expr = "coalesce(get(impurityStats, 1), 0) / aggregate(impurityStats, 0D, (a, b) -> a + b)"
    fields = {
        "left": "IF(leftChild < 0, id, leftChild)",
        "right": "IF(leftChild < 0, id, rightChild)",
        "feature": "greatest(split.featureIndex, 0)",
        "threshold": "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "by_category": "split.numCategories > 0",
        "prediction": "prediction",
        "score": probability_expr if is_classifier else "prediction",
    }
    with scratch_scope(spark):
        tree.save(path := new_scratch_path(spark, "tree"))
        columns = (F.expr(expr).alias(name) for name, expr in fields.items())
        table = (
            spark.read.parquet(f"{path}/data")
            .select("id", *columns)
            .toArrow()
            .sort_by("id")
        )
    return np.asarray(
        np.rec.fromarrays([table[name] for name in fields], names=list(fields))
    )


def _truncate_tree(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Truncate the tree at `depth`, merging sibling leaves with equal predictions as MLlib does."""
    nodes, levels = nodes.copy(), [np.zeros(1, int)]
    left = nodes["left"]
    right = nodes["right"]
    prediction = nodes["prediction"]
    for _ in range(depth):
        internal_ids = levels[-1][left[levels[-1]] != levels[-1]]
        levels.append(np.append(left[internal_ids], right[internal_ids]))
    left[levels[-1]] = right[levels[-1]] = levels[-1]
    for level in reversed(levels[:-1]):
        left_ids, right_ids = left[level], right[level]
        can_merge = (
            (left[left_ids] == left_ids)
            & (left[right_ids] == right_ids)
            & (prediction[left_ids] == prediction[right_ids])
        )
        left[level[can_merge]] = right[level[can_merge]] = level[can_merge]
    retained_ids = np.sort(np.concatenate(levels))
    truncated = nodes[retained_ids]
    truncated["left"], truncated["right"] = np.searchsorted(
        retained_ids, [truncated["left"], truncated["right"]]
    )
    return truncated
