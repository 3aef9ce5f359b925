"""Exact near-duplicate detection by edit distance, without an all-pairs comparison.

Candidates come from blocking (`text_blocks`) for short texts and prefix filtering (`text_prefixes`)
for long ones. Neither filter is selective when many texts are truly similar. In that case, texts
whose best matches are within one or two edits are resolved first and not queried again.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.text import normalize_text
from ebbline.operators.selection import (
    distinct_pairs,
    require_columns,
    with_columns_no_pushdown,
)
from ebbline.operators.text_blocks import Blocks, build_blocks, split_oversized_blocks
from ebbline.operators.text_prefixes import PrefixIndex, build_prefix_index
from ebbline.session import run_concurrently, get_shuffle_partitions
from ebbline.workspace import materialize

# Texts that allow more edits than this use prefix filtering instead of blocking.
MAX_BLOCKED_EDITS = 9
INITIAL_EDIT_LIMITS = (1, 2)
# Below this many prefix index probes, a pass with a low edit limit costs more than it can save.
MAX_CHEAP_PROBES = 100_000_000
# A comparison takes about (edits + 1)^2 steps. Blocks above this limit are split by salting.
STEPS_PER_BUCKET = 10_000_000

# One bit per character, set if it occurs an odd number of times. An edit flips at most two bits,
# so most unrelated pairs in a block are pruned without computing their edit distance.
_CHAR_PARITY_MASK_SQL = (
    "aggregate(split(text, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c) % 38))"
)


def find_near_duplicates(
    df: DataFrame, column: str, cutoff: float = 0.9, picks: int = 4
) -> DataFrame:
    """Find similar pairs `a`, `b` of distinct normalized values, with `distance` and `similarity`.

    Similarity is 1 - edit distance / longer length. Each value keeps its top `picks` matches with
    similarity of at least `cutoff`, breaking ties by text. A pair is returned once if either value
    is among the other's top matches.
    """
    require_columns(df, [column])
    if not 0.6 <= cutoff <= 1:
        raise ValueError("The similarity cutoff must be from 0.6 to 1.")
    normalized = (
        df.select(column).distinct().select(normalize_text(column).alias("text"))
    )
    texts = materialize(normalized.distinct())
    # The edit limit is determined by the longest text that could still match.
    max_edits_sql = f"int(length(text) * (1 - {cutoff!r}BD) DIV {cutoff!r}BD)"
    pending = texts.selectExpr("text", f"{max_edits_sql} AS edits").filter("edits > 0")

    match_dfs = []
    blocks, prefix_index = _plan_candidate_search(pending, texts)
    for edit_limit in INITIAL_EDIT_LIMITS:
        if blocks.is_cheap and (
            prefix_index is None or prefix_index.n_probes <= MAX_CHEAP_PROBES
        ):
            break
        capped = pending.withColumn("edits", F.least("edits", F.lit(edit_limit)))
        matches = _select_top_matches(
            _generate_candidate_pairs(build_blocks(capped, texts)), cutoff, picks
        )
        match_dfs.append(materialize(_filter_final_matches(matches, edit_limit, picks)))
        pending = materialize(pending.join(match_dfs[-1], "text", "left_anti"))
        blocks, prefix_index = _plan_candidate_search(pending, texts)
    match_dfs.append(
        _select_top_matches(_generate_candidate_pairs(blocks), cutoff, picks)
    )
    if prefix_index is not None:
        match_dfs.append(_select_top_matches(prefix_index.candidates(), cutoff, picks))

    all_matches = reduce(DataFrame.unionByName, match_dfs)
    pairs = all_matches.selectExpr("text AS a", "other AS b", "distance", "similarity")
    return distinct_pairs(pairs, "a", "b")


def _plan_candidate_search(
    queries: DataFrame, texts: DataFrame
) -> list[Blocks | PrefixIndex | None]:
    """Build blocks for short queries and a prefix index for long ones, concurrently."""
    is_short = F.col("edits") <= MAX_BLOCKED_EDITS
    return run_concurrently(
        texts.sparkSession,
        lambda: build_blocks(queries.filter(is_short), texts),
        lambda: build_prefix_index(queries.filter(~is_short), texts),
    )


def _filter_final_matches(matches: DataFrame, edit_limit: int, picks: int) -> DataFrame:
    """Keep a text's matches only if all `picks` outscore any possible match beyond `edit_limit`."""
    above_bound = matches.filter(
        f"similarity > 1 - {edit_limit + 1} / (length(text) + {edit_limit + 1})"
    )
    counted = above_bound.withColumn(
        "picked", F.count("*").over(Window.partitionBy("text"))
    )
    return counted.filter(F.col("picked") == picks).drop("picked")


def _select_top_matches(candidates: DataFrame, cutoff: float, picks: int) -> DataFrame:
    """Score pairs and keep the top `picks` per `text`. Tasks shuffle only their top matches."""
    metrics = {
        "distance": F.expr("levenshtein(text, other, edits)"),
        "longer": F.expr("greatest(length(text), length(other))"),
    }
    matches = (
        with_columns_no_pushdown(candidates, metrics)
        .filter(f"distance BETWEEN 1 AND int(longer * (1 - {cutoff!r}BD))")
        .selectExpr("text", "other", "distance", "1 - distance / longer AS similarity")
    )
    # A pair can appear in several blocks; dense_rank gives its duplicates the same rank.
    window = Window.partitionBy("text").orderBy(F.desc("similarity"), "other")
    ranked = matches.withColumn("choice", F.dense_rank().over(window))
    return ranked.filter(F.col("choice") <= picks).drop("choice").distinct()


def _generate_candidate_pairs(blocks: Blocks) -> DataFrame:
    """Pair each query `text` with every `other` in its blocks that passes the parity filter."""
    n_salts_sql = f"ceil(comparisons * pow(edits + 1, 2) / {STEPS_PER_BUCKET})"
    block_rows = split_oversized_blocks(blocks).rows.withColumn(
        "parities", F.expr(_CHAR_PARITY_MASK_SQL)
    )
    queries = block_rows.filter("seeking").selectExpr(
        "block",
        f"pmod(xxhash64(text), {n_salts_sql}) AS lane",
        "text",
        "parities",
        "edits",
    )
    candidates = block_rows.filter("NOT seeking").selectExpr(
        "block",
        f"explode(sequence(0L, {n_salts_sql} - 1)) AS lane",
        "text AS other",
        "parities AS other_parities",
    )
    # Repartition explicitly: Spark sizes tasks by bytes, but this small input is compute-heavy.
    repartitioned = queries.repartition(
        get_shuffle_partitions(block_rows.sparkSession), "block", "lane"
    )
    is_candidate = "bit_count(parities ^ other_parities) <= 2 * edits AND text != other"
    return repartitioned.join(candidates, ["block", "lane"]).filter(is_candidate)
