"""Convert rows of `features` and `label` into blocks of one-byte bin codes for tree training."""

import contextlib
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.vectors import entries
from ebbline.learning.trees.bundles import bundle_features
from ebbline.learning.trees.nodes import Histograms
from ebbline.learning.vectors import to_dense_matrix
from ebbline.operators.blocks import Block, Blocks
from ebbline.session import map_concurrently

# As in MLlib: maximum bins per feature, and the approximate sample size for computing bin edges.
MAX_BINS = 32
THRESHOLD_SAMPLE_ROWS = 10_000
# Rows per block, and a cap on bin codes per block for wide rows.
BLOCK_ROWS = 4_096
MAX_BLOCK_CODES = 1 << 22
# Allowed row counts and maximum bin codes for a columnar block. Fewer rows would not amortize the
# per-column call overhead, and many are needed to outweigh the histograms of a deep tree.
COLUMN_ROWS = range(10_000, 200_001)
MAX_COLUMNAR_BLOCK_CODES = 1 << 25
# Labels and gradients are quantized to this many bits of the label range. This makes their sums
# exact, so a model does not depend on row order or partitioning.
PRECISION_BITS = 24

Thresholds = list[list[float]]


class TableProfile(NamedTuple):
    """A table's row count, mean label, quantization step and per-feature bin edges."""

    n_rows: int
    mean: float
    unit: float
    thresholds: Thresholds

    @property
    def cuts(self) -> np.ndarray:
        """Number of candidate splits per feature."""
        return np.array([len(edges) for edges in self.thresholds], np.uint8)


class SharedBins(NamedTuple):
    """A table's profile and columnar blocks, shared by estimators that must not release them."""

    profile: TableProfile
    blocks: Blocks


@contextlib.contextmanager
def shared_bins(tables: Mapping[int, DataFrame]) -> Iterator[dict[int, SharedBins]]:
    """Bin each table once for all its tree estimators, since binning costs as much as many passes."""
    profiles = profile_tables(list(tables.values())) if tables else []
    persisted = [
        persist_binned_blocks([rows], [profile], True)
        for rows, profile in zip(tables.values(), profiles)
    ]
    try:
        if persisted:
            map_concurrently(
                persisted[0].spark, lambda blocks: blocks.stored.count(), persisted
            )
        yield dict(zip(tables, map(SharedBins, profiles, persisted)))
    finally:
        for blocks in persisted:
            blocks.release()


def bin_tables(
    tables: Sequence[DataFrame], by_column: bool = False
) -> tuple[list[TableProfile], Blocks]:
    """Profile and bin the tables, returning their profiles and persisted blocks."""
    profiles = profile_tables(tables)
    return profiles, persist_binned_blocks(tables, profiles, by_column)


def persist_binned_blocks(
    tables: Sequence[DataFrame],
    profiles: Sequence[TableProfile],
    by_column: bool = False,
) -> Blocks:
    """Persist the binned blocks of all tables along with their histogram `cells`.

    `by_column` concatenates them into large columnar blocks, which use `bundle_features` and do not
    need `cells`.
    """

    def to_blocks(table_id: int, batch: pa.RecordBatch) -> Iterator[Block]:
        return to_binned_blocks(batch, profiles[table_id])

    def finalize_blocks(table_id: int, blocks: Iterator[Block]) -> Iterator[Block]:
        split_counts = profiles[table_id].cuts
        for block in _joined(blocks) if by_column else blocks:
            if by_column and len(block["codes"]) in COLUMN_ROWS:
                yield block | bundle_features(block["codes"], split_counts)
            else:
                yield block | {"cells": Histograms(split_counts).cells(block["codes"])}

    if by_column:
        tables = [
            rows.coalesce(count_columnar_partitions(rows, profile))
            for rows, profile in zip(tables, profiles)
        ]
    return Blocks.of(
        [select_tree_inputs(rows) for rows in tables], to_blocks, finalize_blocks
    )


def count_columnar_partitions(rows: DataFrame, profile: TableProfile) -> int:
    """Return the partition count after coalescing partitions that fit into one columnar block.

    Every partition builds and sends histograms for all open nodes, regardless of its row count.
    """
    n_partitions = rows.rdd.getNumPartitions()
    if profile.n_rows < COLUMN_ROWS[0]:
        return n_partitions
    partitions_per_block = (
        _max_columnar_block_rows(len(profile.thresholds))
        * n_partitions
        // profile.n_rows
    )
    return math.ceil(n_partitions / max(partitions_per_block, 1))


def select_tree_inputs(rows: DataFrame) -> DataFrame:
    """Select the input columns for `to_binned_blocks`.

    Row sampling is keyed on `row_id` if present, otherwise on the features and label.
    """
    return rows.select(
        F.unwrap_udt("features").alias("features"), *_label_and_id_columns(rows)
    )


def to_binned_blocks(batch: pa.RecordBatch, profile: TableProfile) -> Iterator[Block]:
    """Convert a batch from `select_tree_inputs` into blocks of `codes`, `labels` and `ids`."""
    for rows in iter_block_slices(batch, len(profile.thresholds)):
        yield {
            "codes": to_bin_codes(rows["features"], profile.thresholds),
            "labels": rows["label"].to_numpy(),
            "ids": rows["id"].to_numpy().view(np.uint64),
        }


def iter_block_slices(
    rows: pa.RecordBatch | pa.Array, width: int
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield slices whose size stays bounded even after their vectors are densified."""
    slice_size = max(min(BLOCK_ROWS, MAX_BLOCK_CODES // width), 1)
    return (rows.slice(start, slice_size) for start in range(0, len(rows), slice_size))


def to_bin_codes(vectors: pa.StructArray, thresholds: Thresholds) -> np.ndarray:
    """Map each feature value to the number of thresholds it exceeds. NaN goes to the last bin."""
    matrix = to_dense_matrix(vectors)
    codes = np.empty(matrix.shape, np.uint8)
    for feature, edges in enumerate(thresholds):
        codes[:, feature] = np.searchsorted(edges, matrix[:, feature])
    return codes


def quantize(values: np.ndarray | float, unit: float) -> np.ndarray:
    """Round values to the nearest multiple of `unit`."""
    return np.rint(values / unit) * unit


def tree_multipliers(seed: int, trees: int) -> np.ndarray:
    """Generate one random odd multiplier per tree. Adding trees preserves earlier multipliers."""
    return (
        np.random.default_rng(seed).integers(2**63, size=trees, dtype=np.uint64) * 2 + 1
    )


def row_uniform_draws(ids: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a value in [0, 1) per tree and row, from the top bits of row hash * multiplier."""
    return (multipliers[:, None] * ids >> np.uint64(40)).view(np.int64) / 2.0**24


def is_sampled(ids: np.ndarray, multiplier: np.uint64, share: float) -> np.ndarray:
    """Check which of one tree's `row_uniform_draws` are below `share`, using integer arithmetic."""
    return ids * multiplier < math.ceil(share * 2**24) << 40


def _max_columnar_block_rows(width: int) -> int:
    return min(COLUMN_ROWS[-1], MAX_COLUMNAR_BLOCK_CODES // width)


def _joined(blocks: Iterator[Block]) -> Iterator[Block]:
    for first in blocks:
        max_rows = _max_columnar_block_rows(first["codes"].shape[1])
        chunks, n_rows = [first], len(first["codes"])
        while n_rows + BLOCK_ROWS <= max_rows and (block := next(blocks, None)):
            chunks.append(block)
            n_rows += len(block["codes"])
        yield {
            name: np.concatenate([chunk[name] for chunk in chunks]) for name in first
        }


def _label_and_id_columns(rows: DataFrame) -> tuple[Column, Column]:
    key_columns = ["row_id"] if "row_id" in rows.columns else ["features", "label"]
    return F.expr("double(label) AS label"), F.xxhash64(*key_columns).alias("id")


def profile_tables(tables: Sequence[DataFrame]) -> list[TableProfile]:
    """Compute the profile of every table, using two Spark jobs in total."""
    tagged_tables = (
        rows.select(
            F.lit(table_id).alias("table"), "features", *_label_and_id_columns(rows)
        )
        for table_id, rows in enumerate(tables)
    )
    rows = reduce(DataFrame.union, tagged_tables)
    label_range = F.max("label") - F.min("label")
    stats = sorted(
        rows.groupBy("table").agg(F.count("*"), F.avg("label"), label_range).collect()
    )
    if len(stats) < len(tables):
        raise ValueError("A tree cannot be grown on a table without rows.")

    table_size = F.get(F.lit([n_rows for _, n_rows, *_ in stats]), "table")
    sample = rows.filter(F.pmod("id", table_size) < THRESHOLD_SAMPLE_ROWS)
    values = sample.select(
        "table", entries(vector_to_array("features"), "feature", "value")
    )
    values_by_feature = values.groupBy("table", "feature").agg(
        F.collect_list("value").alias("values")
    )
    edges = F.arrow_udf(_compute_bin_edges_batch, "array<double>")("values")
    thresholds = [[] for _ in tables]
    for table_id, _, feature_edges in sorted(
        values_by_feature.select("table", "feature", edges).collect()
    ):
        thresholds[table_id].append(feature_edges)

    profiles = []
    for table_id, n_rows, mean, label_range in stats:
        unit = 2.0 ** (
            math.ceil(math.log2(label_range or abs(mean) or 1)) - PRECISION_BITS
        )
        profiles.append(
            TableProfile(
                n_rows, float(quantize(mean, unit)), unit, thresholds[table_id]
            )
        )
    return profiles


def _compute_bin_edges_batch(samples: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_bin_edges(sample.values.to_numpy()) for sample in samples],
        pa.list_(pa.float64()),
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute equal-frequency bin edges at midpoints. A very frequent value takes only one bin."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    bin_size = counts.sum() / MAX_BINS
    for _ in range(MAX_BINS):
        bin_size = np.minimum(counts, bin_size).sum() / MAX_BINS
    cumulative_bins = np.cumsum(np.minimum(counts, bin_size))[:-1] / bin_size
    edge_indices = np.searchsorted(cumulative_bins, np.arange(1, MAX_BINS) - 1e-9).clip(
        max=len(cumulative_bins) - 1
    )
    return midpoints[np.unique(edge_indices)]
