"""Vector arithmetic on array columns. Indices are zero-based."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinite elements."""
    # `array_contains` returns null instead of false if the array contains a null.
    return (
        ~F.array_contains(vector, math.nan)
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )


def entries(vector: Column | str, index_col: str, value_col: str) -> Column:
    """Explode a non-empty array that is expensive to compute into (index, value) rows.

    A non-outer explode makes Spark add an empty-array filter, which evaluates the array again.
    """
    return F.posexplode_outer(vector).alias(index_col, value_col)


def strided(
    vector: Column, start: int | None = None, step: int = 1, stop: int | None = None
) -> Column:
    """Return `vector[start:stop:step]`. As in Python, negative indices count from the end."""
    if not step:
        raise ValueError("The step of a slice cannot be 0.")
    if step < 0:
        start, stop = (None if bound is None else ~bound for bound in (start, stop))
        return strided(F.reverse(vector), start, -step, stop)

    def resolve_index(bound: int) -> Column:
        return (
            F.lit(bound) if bound >= 0 else F.greatest(F.size(vector) + bound, F.lit(0))
        )

    start_idx = resolve_index(start or 0)
    stop_idx = F.size(vector) if stop is None else resolve_index(stop)
    sliced = F.slice(vector, start_idx + 1, F.greatest(stop_idx - start_idx, F.lit(0)))
    return F.filter(sliced, lambda _, i: i % step == 0)


def add_vector(vector: Column, offsets: Sequence[float]) -> Column:
    """Add `offsets` element-wise. A length mismatch fails the job; null input returns null."""
    message = f"Cannot add a vector of length {len(offsets)} to one of length %d."
    error = F.raise_error(F.format_string(message, F.size(vector)))
    result = F.zip_with(vector, F.lit(list(offsets)), lambda x, offset: x + offset)
    return F.when(F.array_size(vector) != len(offsets), error).otherwise(result)


def subtract_next_from_even(vector: Column, factor: float = 2.0) -> Column:
    """Subtract `factor` times the next element, if any, from each element at an even index."""
    return F.transform(
        vector,
        lambda x, i: F.when(
            (i % 2 == 0) & (i + 1 < F.size(vector)), x - factor * F.get(vector, i + 1)
        ).otherwise(x),
    )


def clip_negatives(vector: Column) -> Column:
    """Replace negative elements with 0."""
    return F.transform(vector, lambda x: F.when(x < 0, 0.0).otherwise(x))


def vector_mean(vector: Column) -> Column:
    """Return the mean of the elements, or null for an empty vector."""
    return F.try_divide(_total(vector), F.size(vector))


def centred(vector: Column) -> Column:
    """Subtract the vector's mean from each element."""
    means = F.array_repeat(vector_mean(vector), F.size(vector))
    return F.zip_with(vector, means, lambda x, mean: x - mean)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length vectors."""
    return _total(F.zip_with(left, right, lambda a, b: a * b))


def _total(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)
