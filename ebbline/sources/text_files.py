"""Readers for delimited and free-form text. Compression is inferred from the file extension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.functions.columns import quoted
from ebbline.functions.numeric import parse_or_fail
from ebbline.operators.missing import coerce_missing
from ebbline.operators.ranking import add_row_numbers
from ebbline.operators.selection import require_columns, with_columns_no_pushdown
from ebbline.sources.quoted_csv import read_quoted_csv


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    sep: str = ",",
    null_markers: Sequence[str] = (),
    comment: str | None = None,
    index: str | None = None,
    limit: int | None = None,
    multi_line: bool = False,
    ragged: bool = False,
    strict_types: bool = False,
) -> DataFrame:
    """Read delimited files with a header row.

    Column names are trimmed and lowercased, with spaces and hyphens replaced by '_'. `index` names
    the first column, which exports often leave unnamed. `schema` selects columns by name and sets
    their types; without it, all columns are strings. Null markers become null. Values that cannot
    be cast also become null, or fail the read if `strict_types` is set. `limit` caps the row count,
    which is useful for previewing a large file.

    Line breaks in quoted fields require `multi_line`; see `quoted_csv`. Without it, they produce
    records with the wrong field count. Any record with too few or too many fields fails the read
    unless `ragged` is set, in which case it is padded with nulls or truncated.
    """
    if multi_line and (comment or ragged):
        raise ValueError(
            "With comments or ragged records, quotes cannot tell where a record ends."
        )
    if multi_line:
        df = read_quoted_csv(spark, path, sep)
    else:
        # Disable column pruning: Spark validates the field count only when it parses every field.
        validation_options = (
            {} if ragged else {"mode": "FAILFAST", "columnPruning": "false"}
        )
        reader = spark.read.options(**validation_options)
        df = reader.csv(path, sep=sep, header=True, comment=comment, escape='"')
    names = ["_".join(name.replace("-", " ").lower().split()) for name in df.columns]
    df = df.toDF(index or names[0], *names[1:])
    fields = df.schema if schema is None else StructType.fromDDL(schema)
    require_columns(df, fields.names, f"The file at {path}")
    df = df.select(*map(quoted, fields.names))
    for dtype in {field.dataType.simpleString() for field in fields}:
        columns = [
            field.name for field in fields if field.dataType.simpleString() == dtype
        ]
        df = coerce_missing(
            df, columns, null_markers, "string" if strict_types else dtype
        )
        if strict_types:
            df = df.withColumns({name: parse_or_fail(name, dtype) for name in columns})
    return df if limit is None else df.limit(limit)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id`, `file_name` and `line`, numbered from 1 in file order."""
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("order_in_block"),
        F.col("value").alias("line"),
    )
    sort_keys = ["file_path", "file_block_start", "order_in_block"]
    return add_row_numbers(lines, sort_keys, name="line_id").select(
        "line_id", "file_name", "line"
    )


def split_on_whitespace(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace `line` with string columns by splitting it on runs of spaces and tabs.

    Lines with too few fields are dropped. The last field holds all remaining tokens, joined by
    single spaces and with double quotes removed.
    """
    words = F.split(F.btrim("line", F.lit(" \t")), "[ \t]+", len(names))
    tokenized = with_columns_no_pushdown(lines, {"words": words}).filter(
        (F.size("words") == len(names)) & (F.get("words", 0) != "")
    )
    fields = {name: F.get("words", position) for position, name in enumerate(names)}
    fields[names[-1]] = F.replace(
        F.regexp_replace(fields[names[-1]], "[ \t]+", " "), F.lit('"')
    )
    return tokenized.withColumns(fields).drop("line", "words")


def read_whitespace_table(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Read headerless files as `line_id` plus the columns parsed by `split_on_whitespace`."""
    return split_on_whitespace(read_lines(spark, path).drop("file_name"), names)
