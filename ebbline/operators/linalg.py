"""Spectral analysis and least squares for tall-and-skinny matrices, stored as one array per row.

The Gram matrix is computed in a single pass, and its size depends only on the number of columns.
All other results are derived from it, so iterative methods never rescan the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.vectors import dot, is_finite_vector
from ebbline.operators.batches import arrow_to_matrix, sum_over_batches

# Singular values below this fraction of the largest count as zero. Square it for eigenvalues.
RANK_TOLERANCE = 1e-5

# A Gram matrix cannot distinguish norms below this fraction of the norm of X from zero.
_ZERO_NORM_TOLERANCE = 1e-7


@dataclass(frozen=True)
class GramMatrix:
    """The Gram matrix X'X and the row count of X."""

    matrix: np.ndarray
    n_rows: int


@dataclass(frozen=True)
class GramSummary:
    """Norms and sanity checks of a Gram matrix."""

    spectral_norm: float
    frobenius_norm: float
    rank: int
    is_symmetric: bool
    is_semidefinite: bool
    column_std: list[float]


@dataclass(frozen=True)
class SingularTriplet:
    """An estimated singular value and its vectors. The left singular vector is `X @ u_weights`."""

    sigma: float
    v: np.ndarray
    u_weights: np.ndarray

    def u(self, vector: Column) -> Column:
        """Return the left singular vector's element for a row of X."""
        return dot(vector, F.lit(self.u_weights.tolist()))


def filter_finite_vectors(
    df: DataFrame, column: str, width: int | None = None
) -> DataFrame:
    """Keep rows with an all-finite array, of length `width` if given, and cast it to doubles."""
    valid_df = df.filter(is_finite_vector(F.col(column)))
    if width is not None:
        valid_df = valid_df.filter(F.size(column) == width)
    return valid_df.withColumn(column, F.col(column).cast("array<double>"))


def compute_gram_matrix(df: DataFrame, vector: Column | str, width: int) -> GramMatrix:
    """Compute the Gram matrix X'X of vectors that have passed `filter_finite_vectors`."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        matrix = arrow_to_matrix(batch["vector"])
        return np.append(matrix.T @ matrix, len(matrix))

    sums = sum_over_batches(
        df.select(vector).toDF("vector"), compute_batch_gram, (width * width + 1,)
    )
    return GramMatrix(sums[:-1].reshape(width, width), int(sums[-1]))


def summarize_gram_matrix(gram: GramMatrix) -> GramSummary:
    """Report a Gram matrix's symmetry, definiteness, rank, norms and column standard deviations."""
    eigenvalues = np.linalg.eigvalsh(gram.matrix)
    tolerance = RANK_TOLERANCE**2 * eigenvalues[-1]
    return GramSummary(
        spectral_norm=float(eigenvalues[-1]),
        frobenius_norm=float(np.linalg.norm(gram.matrix)),
        rank=int((eigenvalues > tolerance).sum()),
        is_symmetric=bool(np.abs(gram.matrix - gram.matrix.T).max() <= tolerance),
        is_semidefinite=bool(eigenvalues[0] >= -tolerance),
        column_std=gram.matrix.std(axis=0).tolist(),
    )


def compute_singular_values(gram: GramMatrix) -> np.ndarray:
    """Return the singular values of the uncentred matrix X in descending order."""
    values = np.sqrt(np.linalg.eigvalsh(gram.matrix).clip(min=0))[::-1]
    return np.where(values < RANK_TOLERANCE * values[0], 0.0, values)


def power_iteration(
    gram: GramMatrix,
    n_iterations: int,
    start: Sequence[float] | None = None,
    right_factor: np.ndarray | None = None,
) -> list[SingularTriplet]:
    """Run the power method and return the estimated leading singular triplet at each iteration.

    The matrix is X, or `X @ right_factor`; the initial vector `start` defaults to all ones. Return
    an empty list if any iteration produces a vector whose norm is numerically zero.
    """
    factor = np.eye(len(gram.matrix)) if right_factor is None else right_factor
    factored_gram = factor.T @ gram.matrix @ factor
    tolerance = _ZERO_NORM_TOLERANCE**2 * np.trace(gram.matrix)
    v = np.ones(len(factored_gram)) if start is None else np.asarray(start, dtype=float)
    history = []
    for _ in range(n_iterations):
        gram_v = factored_gram @ v
        if v @ gram_v <= tolerance * (v @ v):
            return []
        u_weights = factor @ v / np.sqrt(v @ gram_v)
        v = gram_v / np.linalg.norm(gram_v)
        history.append(
            SingularTriplet(float(np.sqrt(v @ factored_gram @ v)), v, u_weights)
        )
    return history


def compute_deflated_components(
    gram: GramMatrix,
    iterations: Sequence[int] = (100, 100),
    start: Sequence[float] | None = None,
) -> list[SingularTriplet]:
    """Compute leading singular triplets by deflation, at most one per entry of `iterations`.

    Because u is X times a vector, subtracting sigma u v' right-multiplies X by a small matrix.
    """
    deflation = np.eye(len(gram.matrix))
    components = []
    for n_iterations in iterations:
        history = power_iteration(gram, n_iterations, start, deflation)
        if not history:
            break
        components.append(history[-1])
        deflation = deflation - history[-1].sigma * np.outer(
            history[-1].u_weights, history[-1].v
        )
    return components


def fit_ridge(
    df: DataFrame, vector: Column, label: Column, width: int, penalty: float = 1e-5
) -> np.ndarray:
    """Return the coefficients minimizing squared error plus `penalty` times their squared norm."""
    xtx, xty = _build_normal_equations(df, vector, label, width)
    return np.linalg.solve(xtx + penalty * np.eye(width), xty)


def solve_min_norm(
    df: DataFrame, vector: Column, label: Column, width: int
) -> tuple[np.ndarray, int]:
    """Return the minimum-norm least-squares coefficients and the rank of X."""
    xtx, xty = _build_normal_equations(df, vector, label, width)
    coefficients, _, rank, _ = np.linalg.lstsq(xtx, xty, rcond=RANK_TOLERANCE**2)
    return coefficients, int(rank)


def _build_normal_equations(
    df: DataFrame, vector: Column, label: Column, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X'X and X'y over the labelled rows from the Gram matrix of X augmented with y."""
    augmented = F.array_append(vector, label.cast("double"))
    gram = compute_gram_matrix(
        df.filter(label.isNotNull()), augmented, width + 1
    ).matrix
    return gram[:width, :width], gram[:width, width]
