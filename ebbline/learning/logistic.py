"""Fit multiple logistic regression models in shared passes over the data.

Bagging and cross-validation fit dozens of models that differ only in sample weights, features and
regularization. Fitting them separately would take thousands of passes. Here one pass aggregates
all gradients and Hessians, and Newton's method converges in fewer than ten passes. Hessian size is
quadratic in the feature count, so wide models use `penalty_path` to reach the same optimum.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.draws import DEFAULT_SEED
from ebbline.learning.penalty_path import (
    SATURATION_LOG_ODDS,
    SampleWeightFn,
    fit_regularization_paths,
)
from ebbline.learning.steps import FittedStep, Step
from ebbline.learning.vectors import (
    are_uniform_dense_vectors,
    to_dense_matrix,
    sigmoid,
    stored_entries,
    get_vector_size,
)
from ebbline.operators.batches import (
    serialize_batches,
    sum_over_batches,
    deserialize_batches,
)
from ebbline.operators.sampling import assign_folds
from ebbline.workspace import checkpoint

MAX_ITERATIONS = 100
MAX_NEWTON_INPUTS = 256
# A model has converged once a step's predicted relative loss reduction is below this value.
TOLERANCE = 1e-9
# Maximum number of values collected per pass; models are fitted in chunks to stay within it.
MAX_SUMS = 2**24
# Approximate number of values per row slice, chosen so intermediate products fit in CPU cache.
MAX_SLICE_ENTRIES = 2**16


@dataclass(eq=False)
class LogisticModel(FittedStep):
    """Adds `probability`, averaged over models (one per row of `coefficients`, intercept last)."""

    coefficients: list[list[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients = np.array(self.coefficients)

        def predict_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(sigmoid(_log_odds(vectors, coefficients)).mean(axis=1))

        probability = F.arrow_udf(predict_probability, "double")(
            F.unwrap_udt("features")
        )
        return dataset.withColumn("probability", probability)


@dataclass(eq=False)
class ConvergedLogistic(Step):
    """Fits the `Logistic` objective to full precision, in fewer passes on low-dimensional data."""

    c: float = 1.0

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        columns = np.arange(get_vector_size(dataset))[None, :]
        coefficients = fit_logistic_models(
            dataset, F.lit(1), lambda ones: ones[:, None], [self.c], columns
        )
        return LogisticModel(coefficients.tolist())


@dataclass(eq=False)
class BaggedLogistic(Step):
    """Fits `bags` models, each on a bootstrap sample of rows and a random subset of features.

    Bootstrap counts are Poisson sample weights derived from `row_id`, so rows are never copied.
    """

    c: float = 0.1
    bags: int = 50
    row_share: float = 0.7
    column_share: float = 0.8
    seed: int = DEFAULT_SEED

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        n_features = get_vector_size(dataset)
        rng = np.random.default_rng(self.seed)
        n_sampled = max(int(round(self.column_share * n_features, 9)), 1)
        columns = np.sort(
            [rng.choice(n_features, n_sampled, replace=False) for _ in range(self.bags)]
        )
        multipliers = rng.integers(2**63, size=self.bags, dtype=np.uint64) * 2 + 1
        poisson_terms = [
            self.row_share**count / math.factorial(count) for count in range(32)
        ]
        poisson_cdf = np.cumsum(poisson_terms) / np.sum(poisson_terms)

        def draw_bootstrap_counts(row_ids: np.ndarray) -> np.ndarray:
            # Multiplying the hash by a random odd number modulo 2^64 gives a uniform draw per bag.
            draws = row_ids.astype(np.uint64)[:, None] * multipliers / 2.0**64
            return np.searchsorted(poisson_cdf, draws)

        coefficients = fit_logistic_models(
            dataset,
            F.col("row_id"),
            draw_bootstrap_counts,
            [self.c] * self.bags,
            columns,
        )
        return LogisticModel(coefficients.tolist())


@dataclass(eq=False)
class LogisticCVModel(LogisticModel):
    """Model for the best `c`, with each candidate's mean validation accuracy and coefficients."""

    c: float
    accuracies: list[float]
    path: np.ndarray


@dataclass(eq=False)
class LogisticCV(Step):
    """Selects from `cs` by stratified cross-validation accuracy (first on ties) and refits."""

    cs: Sequence[float] = (0.1, 1.0, 10.0)
    folds: int = 5
    seed: int = DEFAULT_SEED

    def _fit(self, dataset: DataFrame) -> LogisticCVModel:
        folds_df = checkpoint(
            assign_folds(dataset, ["row_id"], self.folds, ["label"], self.seed)
        )
        # For each c, fit one model per fold plus a final model on the full dataset.
        holdout_folds = np.tile(np.arange(self.folds + 1), len(self.cs))
        coefficients = fit_logistic_models(
            folds_df,
            F.col("fold"),
            lambda fold: fold[:, None] != holdout_folds,
            np.repeat(self.cs, self.folds + 1),
            np.tile(np.arange(get_vector_size(dataset)), (len(holdout_folds), 1)),
            [
                np.flatnonzero(holdout_folds == fold).tolist()
                for fold in range(self.folds + 1)
            ],
        )

        def count_correct_and_total(batch: pa.RecordBatch) -> np.ndarray:
            is_holdout = batch["tag"].to_numpy()[:, None] == holdout_folds
            is_correct = (_log_odds(batch["x"], coefficients) >= 0) == batch[
                "y"
            ].to_numpy()[:, None]
            return np.stack(
                [(is_correct & is_holdout).sum(axis=0), is_holdout.sum(axis=0)]
            )

        counts = sum_over_batches(
            _select_tagged_rows(folds_df, F.col("fold")),
            count_correct_and_total,
            (2, len(holdout_folds)),
        )
        n_correct, n_rows = counts.reshape(2, len(self.cs), -1)
        is_nonempty = n_rows[0] > 0
        accuracies = (n_correct[:, is_nonempty] / n_rows[:, is_nonempty]).mean(axis=1)
        best = int(accuracies.argmax())
        path = coefficients[holdout_folds == self.folds]
        return LogisticCVModel(
            path[[best]].tolist(), self.cs[best], accuracies.tolist(), path
        )


def fit_logistic_models(
    dataset: DataFrame,
    tag: Column,
    weight_fn: SampleWeightFn,
    cs: Sequence[float],
    columns: np.ndarray,
    paths: Sequence[Sequence[int]] | None = None,
) -> np.ndarray:
    """Fit a model for each value in `cs` and return one coefficient row each, intercept last.

    Model m uses feature indices `columns[m]` and sample weights `weight_fn(tag)[:, m]`, where
    `tag` is an integer column. `paths` groups models that differ only in regularization strength.
    """
    n_features = get_vector_size(dataset)
    coef_indices = np.column_stack([columns, np.full(len(cs), n_features)])
    coefficients = np.zeros((len(cs), n_features + 1))
    if n_features > MAX_NEWTON_INPUTS:
        coef_mask = np.zeros(coefficients.shape, bool)
        np.put_along_axis(coef_mask, coef_indices, True, axis=1)
        singleton_paths = [[model] for model in range(len(cs))]
        return fit_regularization_paths(
            _select_tagged_rows(dataset, tag),
            weight_fn,
            cs,
            coef_mask,
            paths or singleton_paths,
        )[0]

    chunk_size = max(MAX_SUMS // (n_features + 2) ** 2, 1)
    batches_df = serialize_batches(_select_tagged_rows(dataset, tag)).persist()
    try:
        for start in range(0, len(cs), chunk_size):
            models = np.arange(start, min(start + chunk_size, len(cs)))
            solutions = _fit_newton(
                batches_df,
                weight_fn,
                models,
                coef_indices[models],
                np.asarray(cs)[models],
            )
            coefficients[models[:, None], coef_indices[models]] = solutions
    finally:
        batches_df.unpersist()
    return coefficients


def _fit_newton(
    rows: DataFrame,
    weight_fn: SampleWeightFn,
    models: np.ndarray,
    coef_indices: np.ndarray,
    cs: np.ndarray,
) -> np.ndarray:
    """Fit each model with Newton's method, halving any step that increases its loss."""
    n_coefs = coef_indices.shape[1]
    penalties = np.append(np.ones(n_coefs - 1), 0) / cs[:, None]
    coefs = np.zeros(coef_indices.shape)
    accepted_coefs = np.zeros(coef_indices.shape)
    losses = np.full(len(models), np.inf)
    active = list(range(len(models)))
    for _ in range(MAX_ITERATIONS):
        if not active:
            return coefs
        derivatives = _compute_loss_derivatives(
            rows, weight_fn, models[active], coef_indices[active], coefs[active]
        )
        for m, block in zip(list(active), derivatives):
            hessian = block[:n_coefs, :n_coefs] + np.diag(penalties[m])
            gradient = block[:n_coefs, n_coefs] + penalties[m] * coefs[m]
            loss = block[n_coefs, n_coefs] + penalties[m] @ np.square(coefs[m]) / 2
            if np.isinf(losses[m]) and abs(gradient[-1]) >= 2 * hessian[-1, -1]:
                coefs[m, -1] = -np.sign(gradient[-1]) * SATURATION_LOG_ODDS
                active.remove(m)
            elif loss > losses[m]:
                coefs[m] = (coefs[m] + accepted_coefs[m]) / 2
            else:
                step = np.linalg.solve(hessian, gradient)
                accepted_coefs[m], losses[m] = coefs[m], loss
                coefs[m] -= step
                if gradient @ step <= TOLERANCE * loss:
                    active.remove(m)
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_ITERATIONS} passes."
    )


def _compute_loss_derivatives(
    rows: DataFrame,
    weight_fn: SampleWeightFn,
    models: np.ndarray,
    coef_indices: np.ndarray,
    coefs: np.ndarray,
) -> np.ndarray:
    """Return the block matrix [[Hessian, gradient], [0, loss]] for each model's summed loss."""
    n_coefs = coef_indices.shape[1]
    shape = (len(models), n_coefs + 1, n_coefs + 1)

    def compute_batch_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        model_indices = np.arange(len(models))[:, None]
        width = _to_design_matrix(batch["x"][:1]).shape[1]
        full_coefs, gradients = np.zeros((2, len(models), width))
        full_coefs[model_indices, coef_indices] = coefs
        sums = np.zeros(shape)
        hessians = np.zeros((len(models), width, width))
        slice_size = max(MAX_SLICE_ENTRIES // max(width, len(models)), width)
        for batch_slice in (
            batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
        ):
            design = _to_design_matrix(batch_slice["x"])
            labels = batch_slice["y"].to_numpy()[:, None]
            weights = (
                weight_fn(batch_slice["tag"].to_numpy())
                .take(models, axis=1)
                .astype(float)
            )
            log_odds = design @ full_coefs.T
            softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
            probabilities = np.exp(log_odds - softplus)
            hessians += _weighted_grams(
                design, weights * probabilities * (1 - probabilities)
            )
            gradients += (weights * (probabilities - labels)).T @ design
            sums[:, n_coefs, n_coefs] += (weights * (softplus - labels * log_odds)).sum(
                axis=0
            )
        sums[:, :n_coefs, :n_coefs] = hessians[
            model_indices[:, None], coef_indices[:, :, None], coef_indices[:, None]
        ]
        sums[:, :n_coefs, n_coefs] = gradients[model_indices, coef_indices]
        return sums

    return sum_over_batches(
        rows,
        lambda serialized: sum(
            map(compute_batch_derivatives, deserialize_batches(serialized))
        ),
        shape,
    )


def _weighted_grams(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix X'WX for each column of `weights`, reusing feature products.

    Each feature is multiplied by the denser ones, skipping its zero rows, so rare indicators are
    very cheap. With a single model there is nothing to reuse, so one matrix product is used.
    """
    if weights.shape[1] == 1:
        scaled = design * np.sqrt(weights)
        return (scaled.T @ scaled)[None]
    n_nonzero = np.count_nonzero(design, axis=0)
    order = np.argsort(-n_nonzero, kind="stable")
    sorted_features = design.T[order]
    grams = np.empty((len(order), len(order), weights.shape[1]))
    for i, column in enumerate(order):
        rows = (
            np.flatnonzero(sorted_features[i])
            if 2 * n_nonzero[column] < len(design)
            else slice(None)
        )
        block = sorted_features[: i + 1, rows]
        paired_columns = order[: i + 1]
        grams[column, paired_columns] = grams[paired_columns, column] = (
            block * block[i]
        ) @ weights[rows]
    return grams.transpose(2, 0, 1)


def _select_tagged_rows(dataset: DataFrame, tag: Column) -> DataFrame:
    x = F.unwrap_udt("features").alias("x")
    y = F.expr("double(label) AS y")
    return dataset.select(x, y, tag.alias("tag"))


def _to_design_matrix(vectors: pa.StructArray) -> np.ndarray:
    """Convert low-dimensional vectors to a dense matrix with a trailing intercept column."""
    return np.column_stack([to_dense_matrix(vectors), np.ones(len(vectors))])


def _log_odds(vectors: pa.StructArray, models: np.ndarray) -> np.ndarray:
    """Compute one column of log odds per model, in time linear in the stored vector entries."""
    if are_uniform_dense_vectors(vectors):
        # Unlike a matrix product, this rounds identically regardless of a row's batch position.
        sums = np.zeros((len(models), len(vectors)))
        columns = np.ascontiguousarray(to_dense_matrix(vectors).T)
        for model_sums, model in zip(sums, models):
            for position, column in enumerate(columns):
                model_sums += column * model[position]
        return sums.T + models[:, -1]
    rows, positions, values = stored_entries(vectors)
    sums = [
        np.bincount(rows, values * model[positions], len(vectors)) for model in models
    ]
    return np.transpose(sums) + models[:, -1]
