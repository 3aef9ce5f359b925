"""Warm-started logistic regression on high-dimensional sparse features.

Models that differ only in their penalty form a regularization *path*, from strongest to weakest.
They share a loss function, so each model reuses the previous one's optimum, L-BFGS history and
final gradient. All paths (for example, one per fold) share the same passes over the data.

Frequent collinear features, such as a department and its divisions, create directions whose only
curvature comes from the penalty. The more rows, the more iterations L-BFGS needs to find them, so
large tables are preconditioned with the exact Hessian of the most frequent features, the *core*.
"""

from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.learning.vectors import sigmoid, stored_entries
from ebbline.operators.blocks import Block, Blocks

MAX_ITERATIONS = 5_000
# A model has converged once a step's predicted relative decrease in the objective is below this.
TOLERANCE = 1e-10
# Intercept magnitude for a model trained on a single class, which has no finite optimum.
SATURATION_LOG_ODDS = 30.0
# Allowed L-BFGS history sizes, and the budget for stored history values across all paths.
HISTORY_SIZE_RANGE = range(5, 51)
MAX_HISTORY_ENTRIES = 1 << 27
# Preconditioning with the full Hessian diagonal would overshoot along collinear features
# (Hsia, Chiang and Lin, 2018).
DIAGONAL_FRACTION = 0.01
# Number of core features, and the minimum total sample weight that justifies the core Hessian.
CORE_INPUTS = 1_024
MIN_ROWS_FOR_CORE = 5_000

_EMPTY_CORE = np.zeros(0, int)

# Maps a batch of row tags to sample weights, with one column per model.
SampleWeightFn = Callable[[np.ndarray], np.ndarray]
# Multiplies a vector by an initial approximation of the inverse Hessian.
Preconditioner = Callable[[np.ndarray], np.ndarray]


class _Loss(NamedTuple):
    """Total loss at a point, with its gradient, Hessian diagonal and core Hessian."""

    value: float
    gradient: np.ndarray
    diagonal: np.ndarray
    core: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, size: int) -> "_Loss":
        """Unpack a flat array of sums for a model with `size` coefficients."""
        return cls(sums[0], *np.split(sums[1:], [size, 2 * size]))


class _LossRequest(NamedTuple):
    """A point at which to evaluate the loss, and the features to include in the core Hessian."""

    point: np.ndarray
    core: np.ndarray = _EMPTY_CORE


def fit_regularization_paths(
    rows: DataFrame,
    weight_fn: SampleWeightFn,
    cs: Sequence[float],
    coef_masks: np.ndarray,
    paths: Sequence[Sequence[int]],
) -> tuple[np.ndarray, int]:
    """Fit all models and return their coefficients (intercept last) and the number of data passes.

    `rows` has an unwrapped vector `x`, a label `y` and an integer `tag`. Model m uses inverse
    regularization strength `cs[m]`, sample weights `weight_fn(tag)[:, m]`, and the coefficients
    selected by `coef_masks[m]`.
    """
    blocks = Blocks.of([rows], _to_block)
    history_budget = MAX_HISTORY_ENTRIES // (2 * len(paths) * coef_masks.shape[1])
    history_size = min(
        max(history_budget, HISTORY_SIZE_RANGE[0]), HISTORY_SIZE_RANGE[-1]
    )
    sorted_paths = [sorted(path, key=lambda model: cs[model]) for path in paths]
    solvers = {
        path[0]: (
            path,
            _solve_path([cs[m] for m in path], coef_masks[path[0]], history_size),
        )
        for path in sorted_paths
    }
    requests = {path_id: next(solver) for path_id, (_, solver) in solvers.items()}

    coefficients = np.zeros(coef_masks.shape)
    n_passes = 0
    while requests:
        loss_sums = blocks.aggregate((requests, weight_fn), _sum_losses)
        n_passes = n_passes + 1
        for path_id in list(requests):
            path, solver = solvers[path_id]
            try:
                requests[path_id] = solver.send(
                    _Loss.of(loss_sums[path_id], coef_masks.shape[1])
                )
            except StopIteration as stop:
                coefficients[path] = stop.value
                del requests[path_id]
    blocks.release()
    return coefficients, n_passes


def _solve_path(
    cs: Sequence[float], coef_mask: np.ndarray, history_size: int
) -> Generator[_LossRequest, _Loss, list[np.ndarray]]:
    """Yield loss evaluation requests, and return the optimum for each penalty."""
    point = np.zeros(len(coef_mask))
    loss = yield _LossRequest(point)
    if abs(loss.gradient[-1]) >= 2 * loss.diagonal[-1]:
        point[-1] = -np.sign(loss.gradient[-1]) * SATURATION_LOG_ODDS
        return [point] * len(cs)

    optima, history = [], deque(maxlen=history_size)
    # At the origin, each row contributes a quarter of its weight to the intercept's Hessian entry.
    use_core = 4 * loss.diagonal[-1] >= MIN_ROWS_FOR_CORE
    by_frequency = np.argsort(-loss.diagonal[:-1], kind="stable")
    core = np.append(
        by_frequency[coef_mask[by_frequency]][: CORE_INPUTS - 1], len(coef_mask) - 1
    )
    for c in cs:
        penalty = np.append(np.full(len(coef_mask) - 1, 1 / c), 0)
        if use_core:
            loss = yield _LossRequest(point, core)
            precondition = _core_preconditioner(loss, core, penalty)
        for _ in range(MAX_ITERATIONS):
            objective = loss.value + penalty @ np.square(point) / 2
            gradient = coef_mask * loss.gradient + penalty * point
            if not use_core:
                precondition = _diagonal_preconditioner(
                    loss, penalty, 1 if history else DIAGONAL_FRACTION
                )
            step = _lbfgs_direction(gradient, history, penalty, precondition)
            while (predicted_decrease := gradient @ step) > TOLERANCE * objective:
                trial_point = point - step
                trial_loss = yield _LossRequest(trial_point)
                if (
                    trial_loss.value + penalty @ np.square(trial_point) / 2
                    <= objective - 1e-4 * predicted_decrease
                ):
                    break
                step = step / 2
            else:
                break
            history.append((-step, coef_mask * (trial_loss.gradient - loss.gradient)))
            point, loss = trial_point, trial_loss
        else:
            raise ArithmeticError(
                f"Logistic regression did not converge in {MAX_ITERATIONS} steps."
            )
        optima.append(point)
    return optima


def _diagonal_preconditioner(
    loss: _Loss, penalty: np.ndarray, length: float
) -> Preconditioner:
    scale = DIAGONAL_FRACTION * loss.diagonal + penalty
    return lambda vector: vector / scale * length


def _core_preconditioner(
    loss: _Loss, core: np.ndarray, penalty: np.ndarray
) -> Preconditioner:
    scale = loss.diagonal + penalty
    inverse_hessian = np.linalg.inv(
        loss.core.reshape(len(core), -1) + np.diag(penalty[core])
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        scaled = vector / scale
        scaled[core] = inverse_hessian @ vector[core]
        return scaled

    return precondition


def _lbfgs_direction(
    gradient: np.ndarray,
    history: Sequence[tuple],
    penalty: np.ndarray,
    precondition: Preconditioner,
) -> np.ndarray:
    """Apply the L-BFGS inverse Hessian to the gradient by two-loop recursion (Nocedal, 1980)."""
    pairs = [(step, grad_diff + penalty * step) for step, grad_diff in history]
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(pairs):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction = precondition(direction)
    if not pairs:
        return direction
    step, grad_diff = pairs[-1]
    direction *= step @ grad_diff / (grad_diff @ precondition(grad_diff))
    for (step, grad_diff), alpha in zip(pairs, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _to_block(table: int, batch: pa.RecordBatch) -> Iterator[Block]:
    labels = batch["y"].to_numpy()
    tags = batch["tag"].to_numpy()
    yield {"entries": stored_entries(batch["x"]), "labels": labels, "tags": tags}


def _sum_losses(
    state: tuple[dict[int, _LossRequest], SampleWeightFn], blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    requests, weight_fn = state
    sums = {
        m: np.zeros(1 + 2 * len(point) + len(core) ** 2)
        for m, (point, core) in requests.items()
    }
    for block in blocks:
        rows, columns, values = block["entries"]
        labels = block["labels"]
        all_weights = weight_fn(block["tags"])
        powers = (values, values**2)
        for model, (point, core) in requests.items():
            log_odds = (
                np.bincount(rows, values * point[columns], len(labels)) + point[-1]
            )
            probs = sigmoid(log_odds)
            weights = all_weights[:, model]
            sums[model][0] += (
                weights * (np.logaddexp(0, log_odds) - labels * log_odds)
            ).sum()
            derivatives = weights * (probs - labels), weights * probs * (1 - probs)
            loss = _Loss.of(sums[model], len(point))
            for total, derivative, x in zip(
                (loss.gradient, loss.diagonal), derivatives, powers
            ):
                np.add.at(total, columns, x * derivative[rows])
                total[-1] += derivative.sum()
            if len(core):
                loss.core[:] += _core_hessian(
                    block["entries"], derivatives[1], core
                ).ravel()
    yield from sums.items()


def _core_hessian(entries: tuple, weights: np.ndarray, core: np.ndarray) -> np.ndarray:
    """Compute X'WX for the `core` features, the last of which is the intercept."""
    size = len(core)
    core_index = np.full(core[-1], -1)
    core_index[core[:-1]] = np.arange(size - 1)
    rows, columns, values = (array[core_index[entries[1]] >= 0] for array in entries)
    core_columns = core_index[columns]
    weighted = values * weights[rows]
    if 16 * len(rows) > size * len(weights):
        dense = np.zeros((len(weights), size))
        dense[rows, core_columns], dense[:, -1] = values, 1
        dense *= np.sqrt(weights)[:, None]
        return dense.T @ dense

    cross_terms = np.zeros((size, size))
    cross_terms[-1] = np.bincount(core_columns, weighted, size)
    for offset in range(1, np.bincount(rows).max(initial=0)):
        pair_starts = np.flatnonzero(rows[:-offset] == rows[offset:])
        flat_indices = (
            core_columns[pair_starts] * size + core_columns[pair_starts + offset]
        )
        np.add.at(
            cross_terms.ravel(),
            flat_indices,
            weighted[pair_starts] * values[pair_starts + offset],
        )
    diagonal = np.append(
        np.bincount(core_columns, weighted * values, size - 1), weights.sum()
    )
    return cross_terms + cross_terms.T + np.diag(diagonal)
