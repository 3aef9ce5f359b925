"""Truncated SVD of a sparse matrix with too many columns to build its Gram matrix.

Each power iteration needs only X'Xv, which is a single aggregation: the sum of the rows, each
scaled by its dot product with v. Deflation right-multiplies X by a matrix, which is applied to v
instead. This keeps X sparse, and u is computed only once, at the end.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import finite_or_null
from ebbline.operators.blocks import Block, Blocks
from ebbline.operators.joins import join_lookup
from ebbline.operators.ranking import add_row_numbers
from ebbline.workspace import materialize

# Up to this many columns, v is broadcast (at most 32 MB). Above it, v is joined as a DataFrame.
MAX_BROADCAST_COLUMNS = 1 << 22
# Target entries per block, exceeded by at most one row. Bounded because a worker holds several
# copies of a block in memory.
BLOCK_ENTRIES = 1 << 15

# With X'X, norms below this fraction of the matrix norm are indistinguishable from zero.
_ZERO_NORM_TOLERANCE = 1e-7
# Once v changes by less than this, further iterations only produce rounding noise.
_CONVERGENCE_TOLERANCE = 1e-14


class SparseTriplet(NamedTuple):
    """A singular value and its singular vectors: `u` (`row`, `value`), `v` (`column`, `value`)."""

    sigma: float
    u: DataFrame
    v: DataFrame


def compute_sparse_svd(
    entries: DataFrame,
    steps: Sequence[int] = (100, 100),
    start: DataFrame | None = None,
) -> list[SparseTriplet]:
    """Compute the leading singular triplets by power iteration with deflation.

    `entries` has `row`, `column` and `value` columns. Duplicate coordinates are summed, and entries
    with a null or a non-finite value are dropped. `steps` holds one iteration limit per triplet.
    `start` is a possibly sparse initial vector (`column`, `value`) and defaults to all ones. Fewer
    triplets are returned if an iteration encounters a zero-norm vector.
    """
    if min(steps, default=1) < 1:
        raise ValueError("A component takes at least one step.")
    cleaned = entries.select(
        "row", "column", finite_or_null("value").cast("double").alias("x")
    )
    matrix = materialize(
        cleaned.dropna().groupBy("row", "column").agg(F.sum("x").alias("x"))
    )
    columns = materialize(matrix.select("column").distinct())
    width = columns.count()
    squared_norm = matrix.selectExpr("sum(x * x)").first()[0]
    if not width:
        return []
    can_broadcast = width <= MAX_BROADCAST_COLUMNS
    backend = (
        _ArrayBackend(matrix, columns, width)
        if can_broadcast
        else _DataFrameBackend(matrix)
    )
    initial_v = backend.vector(
        columns.withColumn("value", F.lit(1.0)) if start is None else start
    )

    components: list[_Component] = []
    for max_iter in steps:
        component = _run_power_iteration(
            backend,
            initial_v,
            max_iter,
            components,
            _ZERO_NORM_TOLERANCE**2 * squared_norm,
        )
        if component is None:
            break
        components.append(component)
    left_vectors = (
        _multiply_matrix_vector(matrix, backend.table(c.u_weights), "column", "row")
        for c in components
    )
    return [
        SparseTriplet(c.sigma, u, backend.table(c.v))
        for c, u in zip(components, left_vectors)
    ]


@dataclass(frozen=True)
class _TableVector:
    """A vector stored as (`column`, `value`) rows, with NumPy-style arithmetic operators."""

    entries: DataFrame

    def __mul__(self, factor: float) -> "_TableVector":
        return _TableVector(self.entries.withColumn("value", F.col("value") * factor))

    def __sub__(self, other: "_TableVector") -> "_TableVector":
        return _TableVector(
            _sum_by_column(self.entries.unionByName((other * -1.0).entries))
        )

    def __matmul__(self, other: "_TableVector") -> float:
        joined = self.entries.join(
            other.entries.withColumnRenamed("value", "other"), "column"
        )
        return joined.selectExpr("coalesce(sum(value * other), 0D)").first()[0]


Vector = np.ndarray | _TableVector


class _Component(NamedTuple):
    """An SVD component whose left singular vector is X times `u_weights`."""

    sigma: float
    v: Vector
    u_weights: Vector


class _ArrayBackend:
    """Stores vectors as NumPy arrays. The width limit also bounds the size of the densest row."""

    def __init__(self, matrix: DataFrame, columns: DataFrame, width: int):
        column_index = add_row_numbers(columns, ["column"]).withColumn(
            "position", F.col("position") - 1
        )
        self._columns = materialize(column_index)
        self._width = width
        indexed = join_lookup(matrix, self._columns, ["column"])
        rows = indexed.groupBy("row").agg(
            F.collect_list(F.struct("position", "x")).alias("entries")
        )
        self._blocks = Blocks.of([rows.select("entries")], _to_block)

    def vector(self, entries: DataFrame) -> np.ndarray:
        indexed = (
            _sum_by_column(entries)
            .join(self._columns, "column")
            .drop("column")
            .toArrow()
        )
        return np.bincount(
            indexed["position"].to_numpy(), indexed["value"].to_numpy(), self._width
        )

    def table(self, vector: np.ndarray) -> DataFrame:
        arrow_table = pa.table({"position": np.arange(self._width), "value": vector})
        values = self._columns.sparkSession.createDataFrame(arrow_table)
        return self._columns.join(values, "position").drop("position")

    def gram_times(self, vector: np.ndarray) -> np.ndarray:
        return self._blocks.aggregate(vector, _sum_rows)[0]


class _DataFrameBackend:
    """Stores vectors as DataFrames, supporting any number of columns."""

    def __init__(self, matrix: DataFrame):
        self._matrix = matrix

    def vector(self, entries: DataFrame) -> _TableVector:
        return _TableVector(materialize(_sum_by_column(entries)))

    def table(self, vector: _TableVector) -> DataFrame:
        return vector.entries

    def gram_times(self, vector: _TableVector) -> _TableVector:
        row_products = _multiply_matrix_vector(
            self._matrix, vector.entries, "column", "row"
        )
        return _TableVector(
            materialize(
                _multiply_matrix_vector(self._matrix, row_products, "row", "column")
            )
        )


def _run_power_iteration(
    backend: _ArrayBackend | _DataFrameBackend,
    v: Vector,
    max_iter: int,
    previous_components: Sequence[_Component],
    noise_floor: float,
) -> _Component | None:
    def deflate(vector: Vector) -> Vector:
        """Return weights w such that Xw equals the deflated matrix times `vector`."""
        weights = vector
        for component in previous_components:
            weights = weights - component.u_weights * (
                component.sigma * (component.v @ vector)
            )
        return weights

    weights = deflate(v)
    gram_product = backend.gram_times(weights)
    for _ in range(max_iter):
        squared_norm = weights @ gram_product
        if squared_norm <= noise_floor * (v @ v):
            return None
        u_weights = weights * squared_norm**-0.5
        next_v = gram_product
        for component in previous_components:
            next_v = next_v - component.v * (
                component.sigma * (component.u_weights @ gram_product)
            )
        previous_v = v
        v = next_v * (next_v @ next_v) ** -0.5
        weights = deflate(v)
        gram_product = backend.gram_times(weights)
        if (v - previous_v) @ (v - previous_v) <= _CONVERGENCE_TOLERANCE**2:
            break
    return _Component(float(weights @ gram_product) ** 0.5, v, u_weights)


def _sum_by_column(entries: DataFrame) -> DataFrame:
    return entries.groupBy("column").agg(
        F.expr("coalesce(sum(double(value)), 0D) AS value")
    )


def _multiply_matrix_vector(
    matrix: DataFrame, vector: DataFrame, shared: str, group_key: str
) -> DataFrame:
    joined = join_lookup(matrix, vector, [shared], "left")
    return joined.groupBy(group_key).agg(
        F.expr("coalesce(sum(x * value), 0D) AS value")
    )


def _to_block(table: int, batch: pa.RecordBatch) -> Iterator[Block]:
    lengths = batch["entries"].value_lengths().to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // BLOCK_ENTRIES, prepend=-1)
    )
    for start, end in itertools.pairwise([*starts, len(batch)]):
        positions, values = batch["entries"][start:end].flatten().flatten()
        yield {
            "rows": np.repeat(
                np.arange(end - start, dtype=np.int32), lengths[start:end]
            ),
            "positions": positions.to_numpy().astype(np.int32),
            "values": values.to_numpy(),
        }


def _sum_rows(
    vector: np.ndarray, blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    total = np.zeros(len(vector))
    for block in blocks:
        rows = block["rows"]
        positions = block["positions"]
        values = block["values"]
        np.add.at(
            total,
            positions,
            values * np.bincount(rows, values * vector[positions])[rows],
        )
    yield 0, total
