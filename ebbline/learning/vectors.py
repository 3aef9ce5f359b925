"""Convert sparse or dense MLlib vectors to NumPy arrays. Tasks receive them via `unwrap_udt`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.operators.batches import arrow_to_matrix


def get_vector_size(dataset: DataFrame) -> int:
    """Return the length of the vectors in `features`."""
    num_attrs = dataset.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    return num_attrs or len(dataset.select("features").first()[0])


def stored_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stored entries in COO format: row indices, column indices and values."""
    values = vectors.field("values")
    indices = vectors.field("indices")
    counts = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), counts)
    cols = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    cols[np.asarray(indices.is_valid())[rows]] = indices.flatten()
    return rows, cols, values.flatten().to_numpy()


def are_uniform_dense_vectors(vectors: pa.StructArray) -> bool:
    """Return whether the array is non-empty and all its vectors are dense and of equal length."""
    has_sparse = vectors.field("indices").null_count < len(vectors)
    return not has_sparse and len(vectors.field("values").value_lengths().unique()) == 1


def to_dense_matrix(vectors: pa.StructArray) -> np.ndarray:
    """Convert a non-empty array of vectors to a dense matrix."""
    if are_uniform_dense_vectors(vectors):
        return arrow_to_matrix(vectors.field("values")).copy()
    rows, cols, values = stored_entries(vectors)
    matrix = np.zeros(
        (len(vectors), vectors[0]["size"].as_py() or len(vectors[0]["values"]))
    )
    matrix[rows, cols] = values
    return matrix


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
