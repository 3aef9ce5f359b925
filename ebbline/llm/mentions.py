"""Extract identifiers and candidate identifiers from text, with their offsets and context words.

Only built-in functions are used. They return matches but not offsets, so offsets are computed as
the cumulative length of the matches and the gaps between them.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 48


class DetectionRule(NamedTuple):
    """A regex for one identifier kind, and a SQL predicate on each match's `value` and `digits`."""

    kind: str | None
    pattern: str
    test: str = "true"


_LUHN_CHECK_SQL = """aggregate(
    transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0L, (total, term) -> total + term % 10 + term DIV 10) % 10 = 0"""
_OCTET_CHECK_SQL = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)

_GROUPED_DIGITS_PATTERN = r"[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){5,}+"
_MIXED_TOKEN_PATTERN = (
    r"(?=[\p{L}.%+-]*+[0-9@_])(?=[0-9._%+@-]*+\p{L})"
    r"[\p{L}\p{N}]++(?:[._%+@-]++[\p{L}\p{N}]++)*+"
)

# Quantifiers are possessive and matches are anchored to the start of a token, so a token of a
# million digits or letters is scanned in linear time without overflowing the stack.
DETECTION_RULES = (
    DetectionRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    DetectionRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _OCTET_CHECK_SQL),
    DetectionRule(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        f"length(digits) <= 19 AND {_LUHN_CHECK_SQL}",
    ),
    DetectionRule(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 10 AND 15"
    ),
    # Candidates of unknown kind: long numbers, or letters mixed with digits, '@' or '_'.
    DetectionRule(
        None,
        rf"(?<![\p{{L}}\p{{N}}._%+@-])(?:{_MIXED_TOKEN_PATTERN}|{_GROUPED_DIGITS_PATTERN})",
        "length(value) >= 6",
    ),
)
IDENTIFIER_KINDS = tuple(rule.kind for rule in DETECTION_RULES if rule.kind)

# Every rule requires one of these characters, and most texts contain none of them.
_PREFILTER_PATTERN = "[0-9@_]"


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), function)[0]


def find_rule_matches(text: Column) -> Column:
    """Return each rule's leftmost non-overlapping matches for `extract_mentions`. May be null."""
    rule_matches = (
        _find_pattern_matches(text, rule_index, rule.pattern)
        for rule_index, rule in enumerate(DETECTION_RULES)
    )
    return F.when(text.rlike(_PREFILTER_PATTERN), F.concat(*rule_matches))


def extract_mentions(scanned_docs: DataFrame) -> DataFrame:
    """Explode the `matches` of each unique `row`, keeping those that pass their rule's predicate.

    Each mention has `kind`, `value`, `start` and `end` offsets in code points, and the context
    words `before` and `after`. Candidates that overlap an identifier of a known kind are dropped.
    """
    matches = scanned_docs.select("row", F.inline("matches")).repartition("row")
    offset_window = _cumulative_window(
        Window.partitionBy("row", "rule").orderBy("number")
    )
    when_clauses = " ".join(
        f"WHEN {rule_index} THEN {rule.test}"
        for rule_index, rule in enumerate(DETECTION_RULES)
    )
    valid_matches = (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(offset_window)
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("digits", F.regexp_replace("value", "[^0-9]+", ""))
        .filter(f"CASE rule {when_clauses} END")
        .withColumn("kind", F.get(F.lit(list(IDENTIFIER_KINDS)), "rule"))
    )
    is_known = F.col("kind").isNotNull()
    forward_window = _cumulative_window(
        Window.partitionBy("row").orderBy("start", "rule")
    )
    backward_window = _cumulative_window(
        Window.partitionBy("row").orderBy(F.desc("start"), "rule")
    )
    overlaps_known = (
        F.max(F.when(is_known, F.col("end"))).over(forward_window) > F.col("start")
    ) | (F.min(F.when(is_known, F.col("start"))).over(backward_window) < F.col("end"))
    mentions = valid_matches.withColumn("covered", overlaps_known).filter(
        "kind IS NOT NULL OR covered IS NOT TRUE"
    )
    return mentions.select("row", "kind", "value", "start", "end", "before", "after")


def _find_pattern_matches(text: Column, rule_index: int, pattern: str) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        def build_match_struct(value: Column, match_index: Column) -> Column:
            words_before = extract_words(
                F.right(gaps[match_index], F.lit(CONTEXT_CHARACTERS))
            )
            words_after = extract_words(
                F.left(gaps[match_index + 1], F.lit(CONTEXT_CHARACTERS))
            )
            return F.struct(
                F.lit(rule_index).alias("rule"),
                match_index.alias("number"),
                value.alias("value"),
                F.length(gaps[match_index]).alias("gap"),
                F.slice(F.reverse(words_before), 1, 2).alias("before"),
                F.slice(words_after, 1, 2).alias("after"),
            )

        return F.transform(values, build_match_struct)

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return evaluate_once(
            gaps, lambda evaluated_gaps: build_match_structs(values, evaluated_gaps)
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_context)


def _cumulative_window(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
