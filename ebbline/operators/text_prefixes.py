"""N-gram prefix filtering for edit-distance joins on long texts with large thresholds.

Long texts made of boilerplate share segments with almost every other text, so `text_blocks` would
compare all pairs repeatedly. Here each query is split into non-overlapping n-grams, so e edits
change at most e of them. Out of any e + m n-grams, a match therefore contains m unchanged and near
their original positions.

A query's *prefix* is its e + m rarest n-grams (Qin et al., 2011), and only texts that match m of
them become candidates. m is the smallest value that filters out chance matches (Wang, Li and Feng,
2012): a query with enough distinctive n-grams never looks up boilerplate, while one with none
requires most of its n-grams to match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup
from ebbline.session import get_shuffle_partitions
from ebbline.workspace import materialize

# Position buckets per text. All occurrences of an n-gram within a bucket share one posting.
NUM_POSITION_BUCKETS = 32
# A prefix requires this many standard deviations more hits than expected by chance. Hits occur in
# runs, so their variance is higher than if they were independent.
NUM_STD_DEVS = 7


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index: `texts` with IDs, query prefix n-grams (`chosen`), and all `postings`.

    A *probe* compares a prefix n-gram with one of its postings.
    """

    texts: DataFrame
    chosen: DataFrame
    postings: DataFrame
    n_probes: int

    def candidates(self) -> DataFrame:
        """Return one row per candidate pair: the query `text`, the `other` text, and `edits`."""
        # Repartition explicitly: Spark sizes tasks by input bytes, which are few here, but the
        # cost scales with the number of probes.
        repartitioned = self.chosen.repartition(
            get_shuffle_partitions(self.texts.sparkSession), "id"
        )
        # Shifting an n-gram by d takes d edits before it, leaving a length difference of
        # surplus - d for the edits after it.
        hits = (
            join_lookup(repartitioned, self.postings, ["gram"])
            .selectExpr("*", "other_length - length AS surplus")
            .selectExpr("*", "start + (surplus - edits) / 2 AS earliest")
            .filter("id != other_id AND abs(surplus) <= edits")
            .filter(
                "before < earliest AND last >= earliest AND first <= earliest + edits"
            )
        )
        pairs = (
            hits.groupBy("id", "other_id", "needed").count().filter("count >= needed")
        )
        other_texts = self.texts.selectExpr("id AS other_id", "text AS other")
        pairs_with_text = join_lookup(materialize(pairs), self.texts, ["id"])
        return join_lookup(pairs_with_text, other_texts, ["other_id"]).select(
            "text", "other", "edits"
        )


def build_prefix_index(queries: DataFrame, texts: DataFrame) -> PrefixIndex | None:
    """Build an index to find all ASCII `texts` within `edits` of each query's `text`.

    Return None if there are no queries.
    """
    # Use the longest n-grams for which the allowed edits change at most half of them.
    limits = (
        "min(length(text) - edits)",
        "greatest(min(length(text) DIV (2 * edits + 2)), 1)",
    )
    min_length, width = queries.selectExpr(*limits).first()
    if min_length is None:
        return None
    eligible = texts.filter(F.length("text") >= max(min_length, width)).join(
        queries, "text", "left"
    )
    texts_with_id = materialize(
        eligible.withColumn("id", F.monotonically_increasing_id())
    )
    postings = materialize(_build_postings(texts_with_id, width))
    prefixes = materialize(_select_rarest_ngrams(texts_with_id, postings, width))
    return PrefixIndex(
        texts_with_id, prefixes, postings, prefixes.agg(F.sum("uses")).first()[0] or 0
    )


def _build_postings(texts: DataFrame, width: int) -> DataFrame:
    """Build one posting per text, n-gram and position bucket.

    `first` and `last` are positions within the bucket; `before` is the last occurrence before it.
    """
    buckets = (
        _explode_ngrams(texts, width, step=1)
        .groupBy(
            "id",
            "length",
            "gram",
            F.expr(f"bigint(start) * {NUM_POSITION_BUCKETS} DIV length"),
        )
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    previous_position = F.lag("last").over(
        Window.partitionBy("id", "gram").orderBy("first")
    )
    return buckets.withColumn(
        "before", F.coalesce(previous_position, F.lit(-(2**31)))
    ).selectExpr(
        "id AS other_id", "length AS other_length", "gram", "before", "first", "last"
    )


def _select_rarest_ngrams(
    texts: DataFrame, postings: DataFrame, width: int
) -> DataFrame:
    """Return each query's prefix n-grams, with posting counts (`uses`) and the hits `needed`."""
    posting_counts = postings.groupBy("gram").agg(F.count("*").alias("uses"))
    query_ngrams = join_lookup(
        _explode_ngrams(texts.dropna(), width, step=width), posting_counts, ["gram"]
    )
    query_window = Window.partitionBy("id")
    rarest_first = query_window.orderBy("uses", "start")
    hit_probability = F.expr(f"least((uses - 1) / {texts.count()} * edits / length, 1)")
    ranked = query_ngrams.withColumns(
        {
            "spare": F.row_number().over(rarest_first) - F.col("edits"),
            "expected": F.sum(hit_probability).over(rarest_first),
        }
    )
    significant_hits = F.expr(
        f"IF(spare > expected + {NUM_STD_DEVS} * sqrt(expected), spare, NULL)"
    )
    required_hits = F.coalesce(
        F.min(significant_hits).over(query_window), F.max("spare").over(query_window)
    )
    prefixes = ranked.withColumn("needed", required_hits).filter(
        "spare <= needed AND uses > 1"
    )
    return prefixes.drop("spare", "expected")


def _explode_ngrams(texts: DataFrame, width: int, step: int) -> DataFrame:
    # Unlike strings, binary values can be sliced without scanning from the start.
    return (
        texts.selectExpr(
            "id", "edits", "length(text) AS length", "binary(text) AS bytes"
        )
        .withColumn("start", F.expr(f"explode(sequence(0, length - {width}, {step}))"))
        .withColumn("gram", F.expr(f"xxhash64(substr(bytes, start + 1, {width}))"))
        .drop("bytes")
    )
