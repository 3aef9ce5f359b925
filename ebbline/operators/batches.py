"""NumPy helpers for Arrow batches, used for matrix products that are hard to express in SQL."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrow_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def serialize_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch of `df` to a single binary value.

    Once materialized, the batches can be read back without per-row conversion.
    """

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"batch": [pickle.dumps(batch)]})
            for batch in filter(len, batches)
        )

    return df.mapInArrow(serialize, "batch binary")


def deserialize_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Deserialize rows produced by `serialize_batches` back into Arrow batches."""
    return (pickle.loads(payload.as_buffer()) for payload in batch["batch"])


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `batch_fn(batch)` over all non-empty batches of `df`.

    Each task sums its own batches and Spark aggregates the partial sums element-wise, so only one
    array of the given `shape` is collected, regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += batch_fn(batch)
        indices = np.flatnonzero(total)
        yield pa.record_batch(
            [indices, total.ravel()[indices]], names=["entry", "value"]
        )

    partial_sums_df = df.mapInArrow(sum_partition, "entry bigint, value double")
    sums = partial_sums_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return total
