"""Finding personal data by rules, and more of it by the contexts in which the rules found some.

The method is the bootstrapping of Brin (1998) and of Agichtein and Gravano (2000). What the rules
of `mentions` recognise are the *seeds*. The words beside a mention are its *patterns*, and patterns
and distinct values form a bipartite graph. A pattern is as trustworthy as the values that it has,
and a value as its best pattern. Both scores are joins and aggregates over the edges, repeated until
they settle. So "tel: _" learns from international numbers to find local ones too.

Only built-in functions are used. Texts are read twice and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.corpus import text_or_empty, get_unused_column_name
from ebbline.llm.mentions import (
    IDENTIFIER_KINDS,
    evaluate_once,
    extract_mentions,
    find_rule_matches,
    extract_words,
)
from ebbline.operators.joins import fits_broadcast, join_lookup
from ebbline.workspace import materialize

# The words of each kind of pattern, around the value. `before` lists the nearest first.
_CONTEXT_TEMPLATES = (
    "get(before, 0), '_'",
    "get(before, 1), get(before, 0), '_'",
    "get(before, 0), '_', get(after, 0)",
    "'_', get(after, 0), get(after, 1)",
)

# Scores never fall, and have settled once a round adds less than this to their sum.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted for a kind.

    It needs `min_support` distinct values of the kind, and a confidence of `min_confidence`: the
    sum of their scores over one more than the number of all its values. It also needs a *cue*, a
    word that stands beside a mention in `min_cue_share` of its uses; else "the _" would pass in any
    corpus where one kind prevails. `rounds` bounds how far trust may drift from the seeds.
    """

    rounds: int = 4
    min_support: int = 3
    min_confidence: float = 0.6
    min_cue_share: float = 0.05


@dataclass(frozen=True)
class PersonalDataFindings:
    """The personal data of a corpus, and the patterns that were trusted.

    `documents` has the `doc_id`, `text_hash` and `spans` of every input row. A span has `start` and
    `end` in code points, `kind`, `score` and `by_rule`; they ascend by start, then as `KINDS` do.
    `patterns` has `pattern`, `kind`, `support` and `confidence`.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataFindings:
    """Find e-mail and IP addresses, card and phone numbers, and what stands in like contexts.

    `seeds` may list further known identifiers as `kind` and `value`, such as some customer numbers,
    from which the others of their kind are then found. A value that is found is marked everywhere.

    Every row gets a result, also a repeated one or one without an id; copies add no support, since
    values count once. Null and empty texts have no spans, and long ones are searched whole. Other
    columns are ignored; no rows give no rows.
    """
    if settings.rounds < 1:
        raise ValueError("Bootstrapping takes at least one round.")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scanned = materialize(
        texts.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            # Stored with the matches, so it is the same for all who read them.
            F.monotonically_increasing_id().alias("row"),
            find_rule_matches(F.col("text")).alias("matches"),
        )
    )
    mentions = materialize(extract_mentions(scanned))
    recognised = mentions.filter("kind IS NOT NULL")
    known = recognised.select("value", "kind")
    if seeds is not None:
        known = known.union(seeds.selectExpr("string(value)", "string(kind)").dropna())
    edges = materialize(_build_pattern_graph(mentions, texts, settings))
    values, patterns = _propagate_labels(edges, known, settings)

    candidates = mentions.filter("kind IS NULL").drop("kind")
    marked = recognised.selectExpr("*", "1D AS score", "true AS by_rule").unionByName(
        join_lookup(candidates, values, ["value"]).withColumn("by_rule", F.lit(False))
    )
    return PersonalDataFindings(_collect_spans_by_row(scanned, marked), patterns)


def redact(docs: DataFrame, findings: PersonalDataFindings) -> DataFrame:
    """The rows that `findings` come from, with `[kind]` in place of each span of their `text`.

    Spans that overlap become one mark. Texts without spans, null ones too, and all other columns
    stay as they are. The work is linear in the length of a text, however many spans it has.
    """
    key = get_unused_column_name(docs, "key")
    spans = get_unused_column_name(docs, "spans")
    affected = findings.documents.filter("size(spans) > 0")
    lookup = (
        affected.select(F.struct("doc_id", "text_hash"), "spans")
        .toDF(key, spans)
        .distinct()
    )
    keyed = docs.withColumn(
        key, F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
    )
    joined = join_lookup(keyed, lookup, [key], "left")
    text = F.when(F.isnull(spans), F.col("text")).otherwise(
        _redacted_text(F.col(spans))
    )
    return joined.withColumn("text", text).drop(key, spans)


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """The edges from `pattern` to `value`, with `n_values`, of patterns that might be trusted."""
    offered = ", ".join(f"array({words})" for words in _CONTEXT_TEMPLATES)
    edges = materialize(
        mentions.selectExpr("value", f"explode(array({offered})) AS words")
        .filter("forall(words, word -> word IS NOT NULL)")
        .selectExpr("array_join(words, ' ') AS pattern", "value")
        .distinct()
    )
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n_values"))
    frequent = sizes.filter(F.col("n_values") >= settings.min_support)
    worded = materialize(
        frequent.withColumn("word", F.explode(extract_words(F.col("pattern"))))
    )
    if worded.isEmpty():
        return edges.join(worded.drop("word"), "pattern")
    cues = _find_cue_words(
        worded.select("word"), mentions, texts, settings.min_cue_share
    )
    cued = join_lookup(worded, cues, ["word"], "left_semi").drop("word").distinct()
    return join_lookup(edges, cued, ["pattern"])


def _find_cue_words(
    words: DataFrame, mentions: DataFrame, texts: DataFrame, min_share: float
) -> DataFrame:
    """Those of the `words` that stand beside a mention in at least `min_share` of their uses."""
    beside = mentions.selectExpr(
        "explode(before || after) AS word", "true AS is_beside"
    )
    anywhere = texts.select(F.explode_outer(extract_words(F.col("text"))), F.lit(False))
    uses = beside.union(anywhere)
    if fits_broadcast(words):
        uses = uses.join(F.broadcast(words), "word", "left_semi")
    counted = uses.groupBy("word").agg(
        F.expr("count_if(is_beside) AS beside"),
        F.expr("count_if(NOT is_beside) AS anywhere"),
    )
    return counted.filter(f"beside > 0 AND beside >= {min_share!r}D * anywhere").select(
        "word"
    )


def _propagate_labels(
    edges: DataFrame, known: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """The `kind` and `score` of every known or found `value`, and the trusted patterns."""
    one_kind = known.groupBy("value").agg(F.min("kind").alias("kind"))
    values = seeds = materialize(one_kind.withColumn("score", F.lit(1.0)))
    total = values.count()
    for _ in range(settings.rounds):
        # Rounded, because the last digits of a distributed sum depend on the order of its terms.
        scored = (
            join_lookup(edges, values, ["value"])
            .groupBy("pattern", "kind")
            .agg(
                F.expr("count(*) AS support"),
                F.expr("round(sum(score) / (max(n_values) + 1), 9) AS confidence"),
            )
        )
        patterns = materialize(
            scored.filter(F.col("support") >= settings.min_support).filter(
                F.col("confidence") >= settings.min_confidence
            )
        )
        offers = join_lookup(edges, patterns, ["pattern"]).select(
            "value", "kind", "confidence"
        )
        best = (
            seeds.union(offers)
            .groupBy("value")
            .agg(F.expr("max(struct(score, kind)) AS best"))
        )
        values = materialize(best.select("value", "best.kind", "best.score"))
        before = total
        total = values.agg(F.sum("score")).first()[0] or 0
        if total - before < _CONVERGENCE_TOLERANCE:
            break
    return values, patterns


def _collect_spans_by_row(scanned: DataFrame, marked: DataFrame) -> DataFrame:
    order = F.array_position(F.lit(list(IDENTIFIER_KINDS)), F.col("kind")).alias(
        "order"
    )
    span = F.struct("start", order, "end", "kind", "score", "by_rule")
    gathered = marked.groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    spans = F.transform(
        F.coalesce("spans", F.array()), lambda one: one.dropFields("order")
    )
    # Both sides grow with the corpus.
    joined = scanned.join(gathered.hint("merge"), "row", "left")
    return joined.select("doc_id", "text_hash", spans.alias("spans"))


def _redacted_text(spans: Column) -> Column:
    """Span n overlaps no earlier one exactly if n spans have ended by its start."""

    def joined(known: Column) -> Column:
        characters = known["characters"]
        ends = known["ends"]

        def plain(start: Column, end: Column) -> Column:
            run = F.slice(
                characters, (start + 1).cast("int"), (end - start).cast("int")
            )
            return F.array_join(run, "")

        def piece(span: Column, n: Column) -> Column:
            mark = F.concat(
                plain(ends[n], span["start"]), F.lit("["), span["kind"], F.lit("]")
            )
            return F.when(span["start"] >= ends[n], mark)

        rest = plain(F.array_max(ends), F.size(characters))
        return F.concat_ws("", F.transform(spans, piece), rest)

    # Unlike text, an array can be sliced without scanning it from the start.
    characters = F.split("text", "").alias("characters")
    ends = F.sort_array(F.array_prepend(spans["end"], 0)).alias("ends")
    return evaluate_once(F.struct(characters, ends), joined)
