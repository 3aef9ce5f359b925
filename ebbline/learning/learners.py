"""Estimators with consistent hyperparameter names and a common scoring interface."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbline.functions.draws import DEFAULT_SEED
from ebbline.learning.steps import Step
from ebbline.learning.trees.binning import SharedBins
from ebbline.learning.trees.boosting import Booster
from ebbline.learning.trees.class_forest import fit_forest_classifier
from ebbline.learning.vectors import get_vector_size
from ebbline.workspace import new_scratch_path

# MLlib's maximum tree depth, also used when `depth` is 0 (unlimited).
MAX_DEPTH = 30
# Minimum row count at which a binary forest classifier is trained on blocks of binned rows.
MANY_FOREST_ROWS = 5_000

_FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "log2": math.log2}
_MODEL_OUTPUT_COLUMNS = ("rawPrediction", "probability", "prediction")


@dataclass(eq=False)
class Logistic(Step):
    """L2-regularized logistic regression, minimizing the summed log loss plus ||w||^2 / (2 * c)."""

    c: float = 1.0
    max_iter: int = 1_000
    tolerance: float = 1e-6

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        # MLlib regularizes the mean loss and, by default, penalizes standardized coefficients.
        reg_param = 1 / (self.c * dataset.count())
        learner = LogisticRegression(
            regParam=reg_param,
            standardization=False,
            maxIter=self.max_iter,
            tol=self.tolerance,
        )
        return learner.fit(dataset)


@dataclass(eq=False)
class ForestClassifier(Step):
    """Random forest that averages class probabilities from Gini trees on bootstrap samples.

    MLlib tracks a sample count and node ID per row and tree, which is slow at scale, so large
    binary problems use `fit_forest_classifier` instead. Both models add the same columns.
    """

    trees: int
    depth: int
    min_leaf: int
    split_features: str
    seed: int

    def in_mllib(self) -> RandomForestClassifier:
        """Return the MLlib estimator with the same hyperparameters."""
        return RandomForestClassifier(**_forest_params(*astuple(self)))

    def fit_binned(self, dataset: DataFrame, shared: SharedBins | None) -> Model:
        """Like `fit`, but reuse the dataset's `shared` bins if provided."""
        if self.trees < 1 or self.depth < 0 or self.min_leaf < 1:
            raise ValueError(
                "A forest needs a tree, a depth of 0 or more and a row in each leaf."
            )
        counts_df = dataset.selectExpr("count(*)", "count_if(label IN (0, 1))")
        n_rows, n_binary_rows = counts_df.first()
        subset_size_fn = _FEATURE_SUBSET_STRATEGIES.get(self.split_features)
        if (
            n_rows < MANY_FOREST_ROWS
            or n_binary_rows < n_rows
            or subset_size_fn is None
        ):
            return self.in_mllib().fit(dataset)
        depth = min(self.depth or MAX_DEPTH, MAX_DEPTH)
        n_split_features = max(math.ceil(subset_size_fn(get_vector_size(dataset))), 1)
        params = self.trees, depth, self.min_leaf, n_split_features, self.seed
        return fit_forest_classifier(dataset, *params, shared)

    def _fit(self, dataset: DataFrame) -> Model:
        return self.fit_binned(dataset, None)


def linear_regression() -> Estimator:
    """Create a single-pass, unregularized least squares estimator with an intercept."""
    return LinearRegression(solver="normal", tol=1e-12, maxIter=1_000)


def tree_classifier(
    depth: int = 0, criterion: str = "gini", seed: int = DEFAULT_SEED
) -> Estimator:
    """Create a 'gini' or 'entropy' decision tree. Call `setLeafCol` on its model for leaf IDs."""
    return DecisionTreeClassifier(impurity=criterion, **_tree_params(depth, 1, seed))


def tree_regressor(depth: int = 0, seed: int = DEFAULT_SEED) -> Estimator:
    """Create a decision tree regressor that minimizes squared error."""
    return DecisionTreeRegressor(**_tree_params(depth, 1, seed))


def forest_classifier(
    trees: int = 100,
    depth: int = 10,
    min_leaf: int = 1,
    split_features: str = "sqrt",
    seed: int = DEFAULT_SEED,
) -> Estimator:
    """Create a random forest classifier with 'sqrt' or 'log2' feature subsampling per split."""
    return ForestClassifier(trees, depth, min_leaf, split_features, seed)


def forest_regressor(
    trees: int = 100,
    depth: int = 0,
    min_leaf: int = 1,
    split_features: str = "all",
    seed: int = DEFAULT_SEED,
) -> Estimator:
    """Create a random forest regressor, by default with full depth and all features per split."""
    return RandomForestRegressor(
        **_forest_params(trees, depth, min_leaf, split_features, seed)
    )


def boosted_classifier(**params: float) -> Booster:
    """Create a gradient-boosted tree classifier with logistic loss."""
    return Booster("logistic", **params)


def boosted_regressor(**params: float) -> Booster:
    """Create a gradient-boosted tree regressor with squared error loss."""
    return Booster("squared", **params)


def describe_learner(learner: Estimator) -> str:
    """Return a deterministic description of the learner's class and parameters."""
    if isinstance(learner, Step):
        return repr(learner)
    param_map = learner.extractParamMap()
    params = sorted(f"{param.name}={value!r}" for param, value in param_map.items())
    return f"{type(learner).__name__}({', '.join(params)})"


def estimate_fit_cost(learner: Estimator) -> int:
    """Estimate training cost as tree count times depth, to schedule the slowest fits first."""
    if isinstance(learner, ForestClassifier):
        learner = learner.in_mllib()
    cost_params = (name for name in ("numTrees", "maxDepth") if learner.hasParam(name))
    return math.prod(map(learner.getOrDefault, cost_params))


def with_scores(
    rows: DataFrame, models: Sequence[Model], name: str = "scores"
) -> DataFrame:
    """Add an array of each model's class 1 probability, or else its prediction, in one pass.

    Array-valued predictions are flattened into the result.
    """
    input_columns = rows.columns
    score_columns = [f"_{name}_{i}" for i in range(len(models))]
    for score_column, model in zip(score_columns, models):
        rows = _drop_training_summary(model, rows.sparkSession).transform(rows)
        output_column = "probability" if "probability" in rows.columns else "prediction"
        score = F.expr(output_column)
        data_type = rows.schema[output_column].dataType
        if isinstance(data_type, VectorUDT):
            # A model trained without label 1 has no probability entry for it.
            score = F.coalesce(F.get(vector_to_array(score), 1), F.lit(0.0))
        if not isinstance(data_type, ArrayType):
            score = F.array(score)
        rows = rows.withColumn(score_column, score).drop(*_MODEL_OUTPUT_COLUMNS)
    return rows.select(*input_columns, F.concat(*score_columns).alias(name))


def _drop_training_summary(model: Model, spark: SparkSession) -> Model:
    """Strip the training summary by copying the model, falling back to a save and reload.

    The summary references the session and would be serialized with the model for every task.
    This fails in Spark 4.1 once any code in the session has used an `Observation`.
    """
    if not (isinstance(model, HasTrainingSummary) and model.hasSummary):
        return model
    if not (copy := model.copy()).hasSummary:
        return copy
    path = new_scratch_path(spark, "model")
    model.save(path)
    return type(model).load(path)


def _forest_params(
    trees: int, depth: int, min_leaf: int, split_features: str, seed: int
) -> dict[str, object]:
    return {
        "numTrees": trees,
        "featureSubsetStrategy": split_features,
        # Avoid sending the partial trees to executors and re-traversing them on every pass.
        "cacheNodeIds": True,
        **_tree_params(depth, min_leaf, seed),
    }


def _tree_params(depth: int, min_leaf: int, seed: int) -> dict[str, object]:
    return {
        "maxDepth": min(depth or MAX_DEPTH, MAX_DEPTH),
        "minInstancesPerNode": min_leaf,
        "seed": seed,
    }
