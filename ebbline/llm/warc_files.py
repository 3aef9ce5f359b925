"""Read WARC files of any size, splitting large files across multiple tasks.

A task can start at any record, but cannot reliably detect a record boundary mid-file because a
payload may contain a nested archive. Splits are therefore first scanned speculatively in parallel,
each from its first apparent record. Chaining the end offsets from the start of the file validates
those boundaries, and the rare misaligned split is rescanned. The output matches a sequential read.
"""

import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.warc import Walk, parse_warc, scan_records
from ebbline.sources.tables import create_small_df

SPLIT_BYTES = 1 << 27

_BUFFER_BYTES = 1 << 22


class _FileSplit(NamedTuple):
    """A file split covering the records that begin in the byte range [start, stop)."""

    path: str
    start: int
    stop: int
    in_damage: bool


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the WARC files at `path`, returning the same records as `parse_warc`.

    Files larger than `split_bytes` are streamed by byte range. Spark has no reader for this, so
    they must be accessible to PyArrow, e.g. on HDFS, in object storage or on a shared mount.
    """
    files_df = spark.read.format("binaryFile").load(path)
    small_file_records_df = parse_warc(files_df.filter(F.col("length") <= split_bytes))
    large_files_df = files_df.filter(F.col("length") > split_bytes).select(
        "_metadata.file_path", "length"
    )
    # Safe to collect: there is one row per file, and Spark has just built the same listing.
    splits = _plan_splits(spark, large_files_df.collect(), split_bytes)
    if not splits:
        return small_file_records_df
    return small_file_records_df.union(
        scan_records(_partition_by_split(spark, splits), _open_scanners)
    )


def _plan_splits(
    spark: SparkSession, files: Sequence[tuple[str, int]], split_bytes: int
) -> list[_FileSplit]:
    end_states = {}
    pending_splits = [
        _FileSplit(path, start, start + split_bytes, in_damage=True)
        for path, length in files
        for start in range(0, length - split_bytes, split_bytes)
    ]
    splits = []
    while pending_splits:
        schema = "path string, start bigint, stop bigint, end bigint, in_damage boolean"
        scan_results = (
            _partition_by_split(spark, pending_splits)
            .mapInArrow(_find_end_offsets, schema)
            .collect()
        )
        end_states |= {row[:3]: row[3:] for row in scan_results}
        splits, pending_splits = [], []
        for path, length in files:
            start, in_damage = 0, False
            while start < length:
                split = _FileSplit(
                    path, start, (start // split_bytes + 1) * split_bytes, in_damage
                )
                splits.append(split)
                if split.stop < length and split[:3] not in end_states:
                    pending_splits.append(split)
                start, in_damage = end_states.get(split[:3], (length, False))
    return splits


def _partition_by_split(spark: SparkSession, splits: Sequence[_FileSplit]) -> DataFrame:
    schema = "path string, start bigint, stop bigint, in_damage boolean, task int"
    splits_df = create_small_df(
        spark, [(*split, task) for task, split in enumerate(splits)], schema
    )
    return splits_df.repartitionById(len(splits), "task").drop("task")


def _open_scanners(batch: pa.RecordBatch) -> Iterator[Walk]:
    for row in batch.to_pylist():
        file_system, file_path = FileSystem.from_uri(row.pop("path"))
        with file_system.open_input_file(file_path) as file:
            yield Walk(io.BufferedReader(file, _BUFFER_BYTES), **row)


def _find_end_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's end offset, which also applies to a scan starting at its first record."""
    for batch in batches:
        for path, scanner in zip(batch["path"].to_pylist(), _open_scanners(batch)):
            start_offsets, records = [scanner.start], iter(scanner)
            if next(records, None):
                start_offsets.append(scanner.start)
            for _ in records:
                pass
            end_state = {
                "stop": scanner.stop,
                "end": scanner.start,
                "in_damage": scanner.in_damage,
            }
            rows = [
                {"path": path, "start": start} | end_state for start in start_offsets
            ]
            yield pa.RecordBatch.from_pylist(rows)
