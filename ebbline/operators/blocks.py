"""Tables cached as blocks of arrays, for iterative algorithms that make hundreds of passes.

Row conversion would dominate each pass, so rows are converted once up front. As in MLlib, the
blocks are stored in an RDD: a pass gains nothing from the optimizer, and query planning doubles its
fixed overhead. A pass depends only on the checkpointed blocks, so lost tasks can be retried.
"""

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ebbline.sources import files
from ebbline.workspace import get_shared_dir

# Maximum number of partial sums merged at each node of the aggregation tree.
FAN_IN = 64
# Maximum number of partitions coalesced into one task when partitions far outnumber cores.
PARTITIONS_PER_TASK = 8

_RETAINED_HEAP_BYTES = 16 << 20

# Arrays keyed by name, plus the index of the source table under `table`.
Block = dict[str, Any]
PartialSumsFn = Callable[[Any, Iterator[Block]], Iterable[tuple[int, np.ndarray]]]
FinalizeFn = Callable[[Any, int, np.ndarray], Any]


@dataclass(frozen=True)
class Blocks:
    """The persisted blocks of one or more tables, with the largest per-table partition count."""

    spark: SparkSession
    stored: RDD
    partitions: int
    superseded: RDD | None = None

    @classmethod
    def of(
        cls,
        tables: Sequence[DataFrame],
        convert: Callable[[int, pa.RecordBatch], Iterable[Block]],
        regroup: Callable[[int, Iterator[Block]], Iterable[Block]] | None = None,
    ) -> "Blocks":
        """Convert each batch to blocks with `convert(table_index, batch)` and persist them.

        If given, `regroup` first receives all blocks of a partition and may merge them.
        """

        def serialize_blocks(
            table_index: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                block
                for batch in filter(len, batches)
                for block in convert(table_index, batch)
            )
            for block in regroup(table_index, blocks) if regroup else blocks:
                yield pa.record_batch(
                    {"block": [pickle.dumps(block | {"table": table_index})]}
                )

        get_shared_dir(tables[0].sparkSession)
        parts = [
            df.mapInArrow(partial(serialize_blocks, i), "block binary").rdd
            for i, df in enumerate(tables)
        ]
        blocks = reduce(RDD.union, parts).map(lambda row: pickle.loads(row.block))
        return cls._dealt(tables[0].sparkSession, blocks, parts)

    @classmethod
    def together(cls, tables: Sequence["Blocks"]) -> "Blocks":
        """Union single-table `Blocks` into a new copy, indexing the tables in input order."""

        def set_table_index(table_index: int, block: Block) -> Block:
            return block | {"table": table_index}

        parts = [
            table.stored.map(partial(set_table_index, i))
            for i, table in enumerate(tables)
        ]
        return cls._dealt(tables[0].spark, reduce(RDD.union, parts), parts)

    @classmethod
    def _dealt(cls, spark: SparkSession, blocks: RDD, parts: Sequence[RDD]) -> "Blocks":
        """Coalesce `blocks`, the union of `parts`, to the task count of a pass and persist it."""
        max_partitions = max(part.getNumPartitions() for part in parts)
        cores = blocks.context.defaultParallelism
        # For tiny tables, an extra wave of tasks would be mostly startup overhead.
        waves = math.ceil(len(parts) / cores)
        if max_partitions == 1 and waves > 1:
            blocks = blocks.coalesce(math.ceil(len(parts) / waves))
        elif blocks.getNumPartitions() > 2 * cores:
            # Every task shuffles its partial sums on every pass, however few rows it has.
            waves = max(
                math.ceil(blocks.getNumPartitions() / (cores * PARTITIONS_PER_TASK)), 2
            )
            blocks = blocks.coalesce(waves * cores)
        return cls(spark, _stored(blocks), max_partitions)

    def rewritten(
        self, state: object, update: Callable[[Any, Block], Iterable[Block]]
    ) -> "Blocks":
        """Lazily apply `update(state, block)` to each block.

        The next pass materializes the new blocks and releases the old ones.
        """
        code = _serialize_cached(update)
        updated_blocks = self.stored.flatMap(lambda block: code[0](state, block))
        return Blocks(
            self.spark, _stored(updated_blocks), self.partitions, superseded=self.stored
        )

    def release(self) -> None:
        """Unpersist the blocks and delete their checkpoints. No further passes are possible."""
        self._discard(self.stored)
        self._discard(self.superseded)

    def aggregate(
        self,
        state: object,
        partial_sums_fn: PartialSumsFn,
        finalize_fn: FinalizeFn | None = None,
    ) -> dict[int, Any]:
        """Run one pass and return each key's array sum, or `finalize_fn(state, key, sum)` if given.

        `partial_sums_fn(state, blocks)` receives one task's blocks, and each key must come from a
        single table. Partial sums are tree-aggregated and finalized on the executors to avoid
        collecting large arrays. Both functions must be defined at module level.
        """
        code = _serialize_cached(partial_sums_fn, finalize_fn)
        n_salts = self.partitions
        sums = self.stored.mapPartitionsWithIndex(
            partial(_compute_partial_sums, code, state)
        )
        while n_salts > 1:
            n_salts = math.ceil(n_salts / FAN_IN)
            n_tasks = min(
                self.stored.getNumPartitions(), self.stored.context.defaultParallelism
            )
            sums = sums.map(partial(_fold_salt, n_salts)).reduceByKey(
                operator.add, n_tasks
            )
        finalized = sums.mapPartitions(partial(_finalize_totals, code, state))
        results = dict(finalized.collect())
        # Otherwise shuffle files from hundreds of passes would accumulate until garbage collection.
        if self.partitions > 1:
            finalized.cleanShuffleDependencies()
        self._discard(self.superseded)
        return results

    def _discard(self, blocks: RDD | None) -> None:
        """Unpersist `blocks` and delete the checkpoint directory created by `_stored`."""
        if blocks is None or not blocks.is_cached:
            return
        blocks.unpersist()
        if checkpoint_dir := blocks.getCheckpointFile():
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, checkpoint_dir
            )
            file_system.delete(hadoop_path, True)


class _SerializedFunctions:
    """Functions pickled once for reuse, since pickling takes about a third of the time of a pass."""

    def __init__(self, *functions: Callable | None):
        self._serialized = cloudpickle.dumps(functions)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._serialized,)


_serialize_cached = cache(_SerializedFunctions)


def _stored(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return blocks


def _tune_worker() -> None:
    """Avoid two sources of per-task overhead in a Python worker that runs many short tasks.

    The worker runs garbage collection after each task, which is slow unless loaded modules are
    frozen. Also, the C allocator returns freed memory to the OS immediately until a large array
    has been allocated and freed.
    """
    gc.freeze()
    np.empty(_RETAINED_HEAP_BYTES, np.uint8)


def _compute_partial_sums(
    code: tuple[PartialSumsFn, FinalizeFn],
    state: object,
    lane: int,
    blocks: Iterator[Block],
) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
    if not gc.get_freeze_count():
        _tune_worker()
    totals = {}
    for key, values in code[0](state, blocks):
        totals[key, lane] = (
            totals[key, lane] + values if (key, lane) in totals else values
        )
    return totals.items()


def _fold_salt(lanes: int, entry: tuple) -> tuple:
    (key, salt), total = entry
    return (key, salt % lanes), total


def _finalize_totals(
    code: tuple[PartialSumsFn, FinalizeFn], state: object, totals: Iterable[tuple]
) -> Iterator:
    for (key, _), total in totals:
        yield key, code[1](state, key, total) if code[1] else total
