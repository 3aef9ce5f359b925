"""Helpers for reading and deduplicating documents, and column expressions over their text."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.llm.shuffles import hint_shuffle_hash
from ebbline.operators.joins import estimate_size_bytes, fits_broadcast
from ebbline.sources.tables import read_table
from ebbline.workspace import checkpoint, materialize

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`.

    Text processing is CPU-intensive, so a table too small for one split per core is repartitioned.
    """
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * _MIN_SPLIT_BYTES
        else docs
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the UTF-8 encoded text as a column named `bytes`."""
    return text_or_empty().cast("binary").alias("bytes")


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum `text` per `doc_id` (cast to long), dropping null ids."""
    return deduplicate_by_key(docs, "doc_id", "text")


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the maximum `order_col` for each non-null integer `key`.

    Ties are broken by a hash of the whole row, so the result does not depend on input order.

    Keys are nearly always unique already, and checking that only reads the key column. If the
    duplicate keys are small enough to broadcast, only their rows are shuffled.
    """
    rows = df.withColumn(key, F.col(key).cast("long")).filter(F.col(key).isNotNull())
    key_alias = get_unused_column_name(rows, "repeated_key")
    duplicate_keys = (
        rows.groupBy(key)
        .count()
        .filter("count > 1")
        .select(F.col(key).alias(key_alias))
    )
    if duplicate_keys.isEmpty():
        return rows
    duplicate_keys = materialize(duplicate_keys)
    if not fits_broadcast(duplicate_keys):
        return _select_top_row_per_key(rows, key, order_col)
    unique_rows, duplicate_rows = (
        rows.join(F.broadcast(duplicate_keys), F.col(key) == F.col(key_alias), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(
        checkpoint(_select_top_row_per_key(duplicate_rows, key, order_col))
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`, preserving column order."""
    id_alias = get_unused_column_name(docs, "dropped_id")
    excluded_ids = excluded_docs.select(F.col("doc_id").alias(id_alias))
    return docs.join(
        hint_shuffle_hash(excluded_ids), F.col("doc_id") == F.col(id_alias), "left_anti"
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _select_top_row_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the top row per key. Spark also applies the limit map-side, avoiding hot-key skew."""
    rank_col = get_unused_column_name(df, "place")
    hashed = df.withColumn(rank_col, F.xxhash64(F.struct("*").cast("string")))
    window = Window.partitionBy(key).orderBy(F.desc_nulls_last(order_col), rank_col)
    return (
        hashed.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
