"""RFC 4180 CSV I/O, with splittable reads of files that contain multiline quoted fields.

A line break ends a record if and only if an even number of quotes precede it in its file. A first
pass computes the quote parity of each file split, and a prefix sum over the splits tells each task
whether it starts inside a quoted field. Tasks assemble lines into records locally. Only fragments
of records that cross a split boundary are shuffled.
"""

import csv
import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.columns import as_column
from ebbline.operators.selection import with_columns_no_pushdown

# Without these limits, an unclosed quote would turn the rest of the file into a single record.
MAX_RECORD_BYTES = 1 << 26
MAX_HEADER_LINES = 1_000

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FRAGMENT_SCHEMA = (
    "file bigint, split bigint, seam bigint, number bigint, record string"
)
_MAX_PREVIEW_CHARS = 200

Split = tuple[int, int]


def read_quoted_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read CSV files as string columns named by the header; unnamed ones become `_c<position>`.

    Records end in LF or CRLF, and blank records are skipped. Empty fields, quoted or not, become
    null; all other values are preserved. The read fails on a misplaced quote, an incorrect field
    count, or a header mismatch between files.
    """
    field_re = f'(?:{_QUOTED_FIELD_PATTERN}|[^{re.escape(sep)}"]*+)'
    sep_re = re.escape(sep)
    terminated_record = F.concat("record", F.lit(sep))
    fields = F.regexp_extract_all(
        terminated_record, F.lit(rf"\G({field_re}){sep_re}"), 1
    )
    lines = _read_split_lines(spark, path)
    header = _read_header(lines)
    if not header:
        raise ValueError(f"The files at {path} do not begin with a header.")
    [names] = csv.reader([header], delimiter=sep)
    names = [name or f"_c{position}" for position, name in enumerate(names)]

    is_valid = F.when(F.col("is_header"), F.col("record") == header).otherwise(
        F.col("record").rlike(
            rf"\A{field_re}(?:{sep_re}{field_re}){{{len(names) - 1}}}+\z"
        )
    )
    preview = F.left("record", F.lit(_MAX_PREVIEW_CHARS))
    error = F.raise_error(F.concat(F.lit(f"Malformed record at {path}: "), preview))
    rows = _read_records(lines).filter(
        F.when(is_valid, ~F.col("is_header")).otherwise(error)
    )
    values = (_unquote(F.get("fields", position)) for position in range(len(names)))
    return (
        with_columns_no_pushdown(rows, {"fields": fields}).select(*values).toDF(*names)
    )


def write_quoted_csv(
    df: DataFrame, path: str, header: Sequence[str] | None = None, sep: str = ","
) -> None:
    """Write CSV files to a new directory, each with a header row. Nulls become empty fields."""

    def format_row(values: Iterator[Column]) -> Column:
        return F.concat_ws(sep, *(_quote_if_needed(value, sep) for value in values))

    header_row = format_row(map(F.lit, header or df.columns))
    if df.isEmpty():
        df.sparkSession.range(1, numPartitions=1).select(header_row).write.text(path)
        return
    # The lower 33 bits of the ID are the row index within a partition, which becomes one file.
    is_first = F.monotonically_increasing_id() % (1 << 33) == 0
    lines = F.concat_ws(
        "\n", F.when(is_first, header_row), format_row(map(as_column, df.columns))
    )
    df.select(lines).write.option("maxRecordsPerFile", 0).text(path)


def _quote_if_needed(value: Column, sep: str) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(f'[{re.escape(sep)}"\r\n]'), quoted).otherwise(text)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its `file`, `split` and quote parity (`flips`, 1 for an odd count)."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
        "value AS line",
    )


def _read_header(lines: DataFrame) -> str | None:
    """Return the first record of one of the input files, or None if none is found."""
    first_lines = (row.line for row in lines.filter("split = 0").take(MAX_HEADER_LINES))
    prefixes = itertools.accumulate(first_lines, "{}\n{}".format)
    return next(
        (text.removesuffix("\r") for text in prefixes if text.count('"') % 2 == 0), None
    )


def _read_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into non-blank records, returned as `record` with an `is_header` flag."""
    # Safe to collect: one row per split, and the driver already lists the splits to plan this scan.
    splits = sorted(lines.groupBy("file", "split").sum("flips").collect())
    flip_prefix_sums = {}
    for file, file_splits in itertools.groupby(splits, itemgetter(0)):
        running_total = 0
        for _, split, flips in file_splits:
            flip_prefix_sums[file, split], running_total = (
                running_total,
                running_total + flips,
            )

    fragments = lines.mapInArrow(
        partial(_assemble_records, flip_prefix_sums), _FRAGMENT_SCHEMA
    )
    fragments = fragments.withColumn("is_header", F.expr("split = 0 AND number = 0"))
    records = fragments.filter("seam IS NULL").select("record", "is_header")
    # The rest of a file after an unclosed quote is also a fragment, which later fails validation.
    if any(flips % 2 for _, _, flips in splits):
        ordered = F.sort_array(F.collect_list(F.struct("split", "record")))["record"]
        grouped = fragments.filter("seam IS NOT NULL").groupBy("file", "seam")
        records = records.union(
            grouped.agg(F.array_join(ordered, "\n"), F.max("is_header")).drop(
                "file", "seam"
            )
        )
    without_cr = F.expr(
        "IF(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    return records.filter("record NOT IN ('', '\r')").withColumn("record", without_cr)


def _assemble_records(
    flip_prefix_sums: Mapping[Split, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (file, split), parts in itertools.groupby(
        _group_batches_by_split(batches), itemgetter(0)
    ):
        if (file, split) not in flip_prefix_sums:
            raise RuntimeError(
                "The files or their splits have changed; read them again."
            )
        offset = 0
        for merge_key, records in _iter_record_fragments(
            flip_prefix_sums[file, split], map(itemgetter(1), parts)
        ):
            metadata = pa.array([file, split, merge_key], pa.int64())
            columns = [pa.repeat(value, len(records)) for value in metadata]
            indices = np.arange(offset, offset + len(records))
            offset = offset + len(records)
            names = "file", "split", "seam", "number", "record"
            yield pa.record_batch([*columns, indices, records], names)


def _iter_record_fragments(
    flips: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, pa.Array]]:
    """Yield a split's records in order as `(merge_key, records)` pairs.

    The merge key (the `seam` column) is None for complete records. For fragments of a record that
    crosses a split boundary, it is the number of quote parity flips before that boundary.
    """
    merge_key = flips if flips % 2 else None
    pending = pa.array([], pa.string())
    for batch in parts:
        cumulative_flips = flips + np.cumsum(batch["flips"].to_numpy())
        offsets = np.append(
            0, len(pending) + np.flatnonzero(cumulative_flips % 2 == 0) + 1
        )
        lines = pa.concat_arrays([pending, batch["line"].cast(pa.string())])
        records = _joined(lines, offsets)
        pending = lines[offsets[-1] :]
        flips = int(cumulative_flips[-1])
        if merge_key is not None and len(records):
            yield merge_key, records[:1]
            merge_key, records = None, records[1:]
        yield None, records
        if pending.nbytes > MAX_RECORD_BYTES:
            preview = pending[0].as_py()[:_MAX_PREVIEW_CHARS]
            raise ValueError(f"Malformed record, whose quote is not closed: {preview}")
    if len(pending):
        yield flips, _joined(pending, np.array([0, len(pending)]))


def _joined(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), lines), "\n"
    )


def _group_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, pa.RecordBatch]]:
    """Slice batches at split boundaries, since a task may read several splits into one batch."""
    for batch in filter(len, batches):
        files = batch["file"].to_numpy()
        splits = batch["split"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1])) + 1
        )
        for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
            yield (int(files[start]), int(splits[start])), batch.slice(
                start, end - start
            )
