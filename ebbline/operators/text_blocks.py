"""Blocking for edit-distance joins: any two texts within the threshold share a block.

If a text is split into e + 1 segments, any text within e edits contains one of them unchanged and
near its original position (the partition filter of Li, Deng, Wang and Feng, "Pass-Join", 2011).
Each segment defines a block: the *queries* that produced it, and the candidate texts that contain
it near that position. If a common phrase makes a block too large, the phrase is removed and the
remaining text is segmented again.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup
from ebbline.workspace import materialize

# Shuffling a row costs about as much as this many comparisons.
COMPARISONS_PER_ROW = 100
# Below this many comparisons, further optimization costs more than it can save.
CHEAP_COMPARISONS = 20_000_000
# Buckets per doubling of text length, so that long queries of similar length share a segmentation.
NUM_LENGTH_BUCKETS = 16


@dataclass(frozen=True)
class Blocks:
    """Block membership rows, with the total row count and number of comparisons required.

    Each row has a `block` key, a `text`, a `seeking` flag that marks queries, and the block's
    edit-distance threshold `edits`. `comparisons` and `members` give the block size. `rest` is the
    text with the block's shared segments removed; for a query, its length is between
    `sought_length` and `sought_length + slack`.
    """

    rows: DataFrame
    n_rows: int
    n_comparisons: int

    @property
    def is_cheap(self) -> bool:
        return self.n_comparisons <= max(
            CHEAP_COMPARISONS, COMPARISONS_PER_ROW * self.n_rows
        )


def build_blocks(queries: DataFrame, texts: DataFrame) -> Blocks:
    """Build blocks that pair each query's `text` with all ASCII `texts` within its `edits`."""
    bucket_width = (
        f"shiftleft(1, int(log2(greatest(length(text) / {NUM_LENGTH_BUCKETS}, 1))))"
    )
    bucketed = queries.selectExpr(
        "text",
        "edits",
        f"int(length(text) DIV {bucket_width} * {bucket_width}) AS sought_length",
    )
    buckets = bucketed.groupBy("sought_length").agg(
        F.expr("max(edits) AS edits"),
        F.expr("max(length(text) - sought_length) AS slack"),
    )
    lengths = F.expr(
        "explode(sequence(sought_length - edits, sought_length + slack + edits))"
    )
    query_rows = join_lookup(bucketed.drop("edits"), buckets, ["sought_length"])
    candidate_rows = join_lookup(
        texts.withColumn("length", F.length("text")),
        buckets.withColumn("length", lengths),
        ["length"],
    )
    combined = query_rows.withColumn("seeking", F.lit(True)).unionByName(
        candidate_rows.drop("length").withColumn("seeking", F.lit(False))
    )
    # Unlike strings, binary values can be sliced without scanning from the start.
    initial_blocks = combined.selectExpr(
        "*", "bigint(sought_length) AS block", "binary(text) AS rest"
    )
    return _materialize_blocks(_split_blocks(initial_blocks))


def split_oversized_blocks(blocks: Blocks) -> Blocks:
    """Split oversized blocks while splitting costs less than the comparisons it could save."""
    is_oversized = F.expr(
        f"sought_length > edits AND comparisons > {COMPARISONS_PER_ROW} * members * (edits + 1)"
    )
    best = current = blocks
    split_cost = 0
    while not best.is_cheap and split_cost < best.n_comparisons:
        to_split = current.rows.filter(is_oversized)
        if to_split.isEmpty():
            break
        current = _materialize_blocks(
            current.rows.filter(~is_oversized).unionByName(_split_blocks(to_split))
        )
        split_cost += COMPARISONS_PER_ROW * current.n_rows
        best = min(best, current, key=lambda candidate: candidate.n_comparisons)
    return best


def _materialize_blocks(rows: DataFrame) -> Blocks:
    materialized = materialize(rows)
    n_rows, n_comparisons = materialized.selectExpr(
        "count(*)", "sum(comparisons / members)"
    ).first()
    return Blocks(materialized, n_rows, round(n_comparisons or 0))


def _split_blocks(rows: DataFrame) -> DataFrame:
    """Split blocks on one more shared segment, dropping those with no candidate pairs."""
    segments = _explode_segments(rows)
    block_sizes = segments.groupBy("block").agg(
        F.expr("count_if(seeking) * count_if(NOT seeking) AS comparisons"),
        F.expr("count(*) AS members"),
    )
    # A query always matches itself, so a block with one comparison holds only a self-match.
    active_blocks = materialize(block_sizes.filter("comparisons > 1"))
    remainder = F.expr("concat(substr(rest, 1, cut), substr(rest, cut + width + 1))")
    return (
        join_lookup(segments, active_blocks, ["block"])
        .withColumn("rest", remainder)
        .drop("cut", "width")
    )


def _explode_segments(rows: DataFrame) -> DataFrame:
    """Explode queries into segments, and candidates into every substring that could match one.

    For some unchanged segment i, there are at most i edits before it and `edits` - i after it. The
    former bound its shift from the start of the text, and the latter its shift from the end.
    """
    edits_after = "(edits - piece)"
    shifts = f"""sequence(
        greatest(-piece, surplus - slack - {edits_after}), least(piece, surplus + {edits_after}))"""
    return (
        rows.selectExpr("*", "explode(sequence(0, edits)) AS piece")
        .selectExpr(
            "*",
            "piece * bigint(sought_length) DIV (edits + 1) AS start",
            "(piece + 1) * bigint(sought_length) DIV (edits + 1) - start AS width",
            "length(rest) - sought_length AS surplus",
        )
        .selectExpr("*", f"explode(IF(seeking, array(0), {shifts})) AS shift")
        .withColumn("cut", F.expr("start + shift"))
        .filter("cut >= 0 AND cut + width <= length(rest)")
        .selectExpr(
            "xxhash64(block, piece, substr(rest, cut + 1, width)) AS block",
            "text",
            "seeking",
            "edits",
            "int(sought_length - width) AS sought_length",
            "slack",
            "rest",
            "cut",
            "width",
        )
    )
