"""Sketch-based approximate aggregates with bounded memory use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a 0.8% standard error. Small sets use far less memory and are nearly exact.
_REGISTER_BITS = 14


def hll_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch."""
    # Hash first to support all data types and to count empty strings, which the sketch ignores.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def approx_distinct_count(value: Column) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return F.hll_sketch_estimate(hll_sketch(value))
