"""Resolve "not modified" captures in a web crawl to their original content.

When a server returns 304, the crawler stores no payload. The content comes from the latest earlier
full response for the same URL, provided that their cache validators match (RFC 9111, 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.shuffles import lean_steps
from ebbline.operators.joins import salted_join
from ebbline.operators.ranking import running_aggregates
from ebbline.workspace import materialize

# Headers a 304 response may update (RFC 9110, 15.4.5). Excludes those describing the payload bytes.
PERMITTED_HEADERS = (
    "Cache-Control",
    "Content-Location",
    "Date",
    "ETag",
    "Expires",
    "Last-Modified",
    "Vary",
)

# Query parameters that identify the traffic source rather than the resource.
TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"

_IS_FULL_RESPONSE_SQL = "warc_type = 'response' AND status = 200 AND truncated IS NULL"
_IS_NOT_MODIFIED_SQL = """
    warc_type = 'revisit' AND endswith(profile, '/server-not-modified')
    OR warc_type IN ('revisit', 'response') AND status = 304
"""
_ORIGINAL_KEYS = ["canonical_url", "original_date", "original_id"]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it cannot be parsed.

    Lowercases the scheme and host and replaces an empty path with '/'. Removes credentials, default
    ports, the fragment and tracking parameters, and sorts the remaining parameters.
    Percent-encoding and the path segments '.' and '..' are normalized per RFC 3986, 6.2.2.
    """

    def extract_group(index: int) -> Column:
        pattern = r"^\s*<?(\w+://)(?:[^/?#]*@)?([^/?#>\s]+)([^?#>\s]*)\??([^#>\s]*)"
        return F.regexp_extract(url, pattern, index)

    origin = F.lower(F.concat(extract_group(1), extract_group(2)))
    origin = F.regexp_replace(origin, "^(?:(http://.*):80|(https://.*):443)$", "$1$2")
    params = F.split(_normalize_percent_encoding(extract_group(4)), "&")
    filtered_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    path = _remove_dot_segments(_normalize_percent_encoding(extract_group(3)))
    return F.concat(F.nullif(origin, F.lit("")), F.concat_ws("?", path, query))


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified capture, with the `outcome` of resolving it.

    `records` must follow `warc.RECORD_SCHEMA`. A capture's original is the latest complete 200
    response for its `canonical_url` with a strictly earlier date. Ties are broken by the greatest
    `record_id`. The possible outcomes are:

    - 'validated': the ETags match or, if either is missing, the Last-Modified values match.
    - 'unvalidated': the two records have no validator in common, so the crawler is trusted.
    - 'mismatch': the validators differ. The content changed in a capture missing from the input.
    - 'no_original': no original was found. This includes captures without a URL or a date.

    Rows with the first two outcomes get the original's `payload` and `headers`, with the capture's
    `permitted_headers` overriding those of the same name. Records are deduplicated by id, URL and
    date. Null ids and null headers are treated as empty.
    """
    captures = records.select(
        canonical_url(F.col("target_uri")).alias("canonical_url"),
        "warc_date",
        F.coalesce("record_id", F.lit("")).alias("record_id"),
        F.expr(f"coalesce({_IS_FULL_RESPONSE_SQL}, false) AS is_full"),
        F.expr(f"coalesce({_IS_NOT_MODIFIED_SQL}, false) AS is_revisit"),
        F.coalesce("headers", F.array()).alias("headers"),
        "payload",
    ).filter(
        "is_revisit OR is_full AND canonical_url IS NOT NULL AND warc_date IS NOT NULL"
    )
    with lean_steps(records.sparkSession):
        revisits = materialize(_as_of_join(materialize(captures.drop("payload"))))

    full_responses = captures.filter("is_full").drop("is_full", "is_revisit")
    originals = full_responses.toDF(*_ORIGINAL_KEYS, "stored_headers", "payload")
    matched = originals.join(
        revisits.select(*_ORIGINAL_KEYS).distinct(), _ORIGINAL_KEYS, "left_semi"
    )
    joined = salted_join(
        revisits, matched.dropDuplicates(_ORIGINAL_KEYS), _ORIGINAL_KEYS, "left"
    )

    is_resolved = F.col("outcome").isin("validated", "unvalidated")
    return joined.withColumn("outcome", _classify_outcome()).select(
        *(
            "record_id",
            "canonical_url",
            "warc_date",
            "outcome",
            "original_id",
            "original_date",
        ),
        F.when(is_resolved, _merge_headers(permitted_headers)).alias("headers"),
        F.when(is_resolved, F.col("payload")).alias("payload"),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        character = F.decode(F.unhex(F.substring(chunk, 2, 2)), "ISO-8859-1")
        escape = F.upper(F.substring(chunk, 1, 3))
        normalized = F.when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            escape
        )
        rest = F.substr(chunk, F.lit(4))
        return F.when(
            chunk.rlike("^%[0-9A-Fa-f]{2}"), F.concat(normalized, rest)
        ).otherwise(chunk)

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve '.' and '..' path segments, ignoring '..' at the root.

    A path that is empty or ends in a dot segment gets a trailing slash.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.concat(acc, F.array(segment))
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"(^|/\.\.?)$", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _as_of_join(captures: DataFrame) -> DataFrame:
    """Return each revisit with the date and id of its original.

    Orders revisits and full responses on one timeline per URL and forward-fills the latest full
    response. Each timeline is split into blocks so that a hot URL is spread across tasks.
    """
    keys = ["canonical_url", "warc_date", "is_full", "record_id"]
    timeline = captures.groupBy(*keys).agg(
        F.expr("max(IF(is_full, NULL, headers)) AS headers")
    )
    aggregates = {
        "original": ("max", "IF(is_full, struct(warc_date, record_id), NULL)")
    }
    forward_filled = running_aggregates(timeline, keys[1:], aggregates, by=keys[:1])
    return forward_filled.filter("NOT is_full").selectExpr(
        *("record_id", "canonical_url", "warc_date", "headers"),
        "original.warc_date AS original_date",
        "original.record_id AS original_id",
    )


def _get_header(headers_col: str, name: str) -> Column:
    matches = F.filter(headers_col, lambda header: F.lower(header["name"]) == name)
    return F.nullif(F.trim(F.get(matches, 0)["value"]), F.lit(""))


def _classify_outcome() -> Column:
    etag = _get_header("headers", "etag")
    stored_etag = _get_header("stored_headers", "etag")
    # A strong ETag must match the stored one exactly. A weak ETag also matches its strong form.
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    date_matches = _get_header("headers", "last-modified") == _get_header(
        "stored_headers", "last-modified"
    )
    validators_match = F.coalesce(etag_matches, date_matches)
    return (
        F.when(F.col("original_id").isNull(), "no_original")
        .when(validators_match, "validated")
        .when(~validators_match, "mismatch")
        .otherwise("unvalidated")
    )


def _merge_headers(permitted_headers: Sequence[str]) -> Column:
    names = [name.lower() for name in permitted_headers]
    updates = F.filter("headers", lambda header: F.lower(header["name"]).isin(names))

    def should_keep(stored_header: Column) -> Column:
        name = F.lower(stored_header["name"])
        is_updated = name.isin(names) & F.exists(
            "headers", lambda h: F.lower(h["name"]) == name
        )
        return ~F.coalesce(is_updated, F.lit(False))

    return F.concat(F.filter("stored_headers", should_keep), updates)
