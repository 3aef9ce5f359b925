"""Helpers for running NumPy and Arrow kernels over texts in size-bounded slices."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.llm.corpus import text_bytes, get_unused_column_name

SLICE_BYTES = 1 << 20

# Added to each row's text size so that the byte limit also caps the number of rows per slice.
_ROW_OVERHEAD_BYTES = 256

ColumnDict = dict[str, Any]


class WorkerSingleton:
    """An object built lazily from broadcast data, once per Python worker, and reused by tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], source: Any):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(state["source"])
        return state["built"]


def iter_bounded_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices whose `bytes` column exceeds `max_bytes` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["bytes"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so no group is split. Batches must be non-empty and sorted by the integer `key`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_buckets(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[ColumnDict]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Repartition by the bucket column `lane` and apply `kernel` to batches of complete buckets.

    Most buckets have two or three rows, so one call per group would be dominated by overhead.
    Columns of `schema` that the kernel omits are filled with nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_group(
            iter_bounded_slices(batches, max_bytes), "lane"
        ):
            for columns in kernel(buckets):
                n_rows = len(next(iter(columns.values())))
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
                }
                yield pa.record_batch(null_columns | columns).cast(arrow_schema)

    return (
        df.repartition("lane")
        .sortWithinPartitions("lane")
        .mapInArrow(process_partition, schema)
    )


def with_text_results(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], ColumnDict],
    schema: str,
    *inputs: Column
) -> DataFrame:
    """Call `with_kernel_results`, passing each row's text to the kernel as the `bytes` column."""
    return with_kernel_results(docs, kernel, schema, text_bytes(), *inputs)


def with_kernel_results(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], ColumnDict],
    schema: str,
    *inputs: Column
) -> DataFrame:
    """Add the columns of `schema` by applying `kernel` to size-bounded slices of `inputs`.

    The other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    names = result_type.names

    def text_kernel(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_bounded_slices(
            map(pa.RecordBatch.from_struct_array, structs)
        ):
            yield pa.record_batch(kernel(batch)).select(names).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    kernel_udf = F.arrow_udf(text_kernel, result_type).asNondeterministic()
    result_col = get_unused_column_name(df, "result")
    result_df = df.withColumn(result_col, kernel_udf(F.struct(*inputs)))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in names}
    ).drop(result_col)
