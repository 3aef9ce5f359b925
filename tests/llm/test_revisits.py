"""All URLs, credentials and archive records in this module are synthetic test data."""

import datetime as dt
import gzip
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from ebbline.llm.revisits import canonical_url, resolve_revisits
from ebbline.llm.warc import RECORD_SCHEMA, parse_warc
from ebbline.llm.warc_files import read_warc
from ebbline.sources.tables import create_small_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import collect_sorted_rows, utc

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_capture(
    record_id,
    url,
    minute,
    payload=None,
    status=None,
    truncated=None,
    profile=None,
    **headers,
):
    """Build a WARC record row: a response if a payload is given, otherwise a revisit."""
    is_revisit = payload is None
    return (
        record_id,
        "revisit" if is_revisit else "response",
        url and f"http://example.org/{url}",
        None if minute is None else utc("2024-01-01") + dt.timedelta(minutes=minute),
        profile or (NOT_MODIFIED_PROFILE if is_revisit else None),
        truncated,
        status or (None if is_revisit else 200),
        [(key.replace("_", "-"), value) for key, value in headers.items()] or None,
        payload,
    )


def resolve_captures(spark, captures):
    return resolve_revisits(
        add_conflicting_columns(spark.createDataFrame(captures, RECORD_SCHEMA))
    )


def record(kind, block, **fields):
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.1\r\nWARC-Type: {kind}\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "<https://me:secret@example.org:443/A/b#top>": "https://example.org/A/b",
        "https://example.org:80/?b=2&utm_source=feed&a=1&": "https://example.org:80/?a=1&b=2",
        "http://example.org?gclid=1": "http://example.org/",
        "http://[::1]:8080/é@x": "http://[::1]:8080/é@x",
        "http://example.org/%7eme/a%2fb%c3%a9%": "http://example.org/~me/a%2Fb%C3%A9%",
        "http://example.org/?%75tm_term=1&q=%26%zz%2541": "http://example.org/?q=%26%zz%2541",
        "http://example.org/a/./b/../c//d": "http://example.org/a/c//d",
        "http://example.org/../a/b/%2E%2E": "http://example.org/a/",
        "http://example.org/.hidden/.../.?up=/..": "http://example.org/.hidden/.../?up=/..",
        "no url": None,
        None: None,
    }
    urls_df = create_small_df(spark, [(url,) for url in cases], "url string")
    assert (
        dict(collect_sorted_rows(urls_df.select("url", canonical_url(F.col("url")))))
        == cases
    )


def test_revisit_resolution_outcomes_and_edge_cases(spark):
    large_payload = b"x" * 3_000_000
    captures = [
        make_capture("old", "a", 1, b"old", ETag='"1"'),
        *[
            make_capture(
                "new", "a", 5, large_payload, ETag='"2"', Last_Modified="Monday"
            )
        ]
        * 2,
        make_capture("error", "a", 6, b"oops", status=500),
        make_capture("cut", "a", 7, b"ne", truncated="length"),
        make_capture(None, "b", 1, b"", ETag='W/"1"'),
        make_capture("undated", "c", None, b"?"),
        make_capture("nowhere", None, 1, b"?"),
        make_capture("before all", "a", 0, ETag='"1"'),
        *[make_capture("same moment", "a#x", 5, etag='"1"')] * 2,
        make_capture("weak", "a", 9, ETag='W/"2"', Last_Modified="Tuesday"),
        make_capture("stale", "a", 9, ETag='"1"', Last_Modified="Monday"),
        make_capture("by time", "a", 9, b"", status=304, Last_Modified="Monday"),
        make_capture("strong on weak", "b", 2, ETag='"1"'),
        make_capture("bare", "b", 2),
        make_capture("no date", "a", None),
        make_capture("no url", None, 9),
        make_capture("after undated", "c", 9),
        make_capture("other profile", "a", 9, profile="identical-payload-digest"),
    ]
    assert collect_sorted_rows(
        resolve_captures(spark, captures),
        "record_id",
        "outcome",
        "original_id",
        "payload",
    ) == [
        ("after undated", "no_original", None, None),
        ("bare", "unvalidated", "", b""),
        ("before all", "no_original", None, None),
        ("by time", "validated", "new", large_payload),
        ("no date", "no_original", None, None),
        ("no url", "no_original", None, None),
        ("same moment", "validated", "old", b"old"),
        ("stale", "mismatch", "new", None),
        ("strong on weak", "mismatch", "", None),
        ("weak", "validated", "new", large_payload),
    ]


def test_skewed_urls_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    urls = [rng.choice(["hot", f"cold{n % 90}"]) for n in range(5_000)]
    fetches = [
        (f"{n:04}", url, rng.randrange(99), n % 400 == 0 or n < 60)
        for n, url in enumerate(urls)
    ]
    responses = [fetch for fetch in fetches if fetch[-1]]
    expected = []
    for record_id, url, minute, is_response in fetches:
        candidates = [
            (ts, response_id)
            for response_id, response_url, ts, _ in responses
            if response_url == url and ts < minute
        ]
        if not is_response:
            expected.append(
                (record_id, max(candidates)[1].encode() if candidates else None)
            )
    captures = [
        make_capture(*fetch, fetch[0].encode() if is_response else None)
        for *fetch, is_response in fetches
    ]
    assert (
        collect_sorted_rows(resolve_captures(spark, captures), "record_id", "payload")
        == expected
    )


def test_only_permitted_headers_are_merged_from_archive_files(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\n"
    response_headers = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nVary: a\r\nVARY: b\r\nContent-Length: 15\r\n\r\n'
    revisit_headers = b'HTTP/1.1 304\r\netag: "1"\r\nVary: c,\r\n d\r\nContent-Length: 0\r\nAge: 1\r\n\r\n'
    uri_field = {"Target_URI": "http://example.org/"}
    response = record(
        "response", response_headers + body, Date="2024-01-01T00:00:00Z", **uri_field
    )
    members = [record("warcinfo", b"note"), response]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    revisit = record(
        "revisit",
        revisit_headers,
        Date="2024-02-01T00:00:00Z",
        Profile=NOT_MODIFIED_PROFILE,
        **uri_field,
    )
    (tmp_path / "second.warc").write_bytes(revisit)
    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    merged_headers = [("Content-Length", "15"), ("etag", '"1"'), ("Vary", "c, d")]
    assert collect_sorted_rows(resolved_df, "outcome", "headers", "payload") == [
        ("validated", merged_headers, body)
    ]


def test_corruption_is_reported_after_valid_records(spark):
    # Intentionally corrupt archives.
    valid_record = record("resource", b"data", Date="never")
    archives = [
        valid_record + valid_record[:-9],
        gzip.compress(valid_record)[:20],
        b"junk",
        b"",
        None,
    ]
    records_df = parse_warc(
        create_small_df(spark, [(archive,) for archive in archives], "content binary")
    )
    expected = [("resource", None), *[("unreadable", None)] * 3]
    assert collect_sorted_rows(records_df, "warc_type", "warc_date") == expected


def read_payloads(spark, archive):
    """Return the payloads in archive order, with None for unreadable records."""
    records = parse_warc(
        create_small_df(spark, [(archive,)], "content binary")
    ).collect()
    return [None if row.warc_type == "unreadable" else row.payload for row in records]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parsing_resumes_after_each_corrupt_section(spark, pack):
    # Intentionally corrupt input: a truncated record, non-WARC bytes and an oversized Content-Length.
    large_payload = random.Random(0).randbytes(100_000)
    truncated_record = pack(record("resource", large_payload))[:60_000]
    bad_length_record = pack(
        record("resource", b"x").replace(b"Length: 1", b"Length: " + b"9" * 15)
    )
    first, second, third = (
        pack(record("resource", block)) for block in (b"1", large_payload, b"3")
    )
    archive = (
        first
        + truncated_record
        + second
        + b"junk WARC/1.1 junk\r\n"
        + bad_length_record
        + third
    )
    assert read_payloads(spark, archive) == [b"1", None, large_payload, None, b"3"]


@pytest.mark.parametrize(
    "pack", [bytes, partial(gzip.compress, compresslevel=0), gzip.compress]
)
def test_split_read_matches_sequential_read(spark, tmp_path, pack):
    # Includes a nested archive as a payload and intentionally corrupt records.
    valid_records = [pack(record("resource", b"%d " % i * i)) for i in range(30)]
    nested_record = pack(record("resource", b"\r\n\r\n" + b"".join(valid_records[:20])))
    corrupt_bytes = b"junk" * 400 + valid_records[3][:40]
    archive = b"".join(
        [
            *valid_records[:9],
            nested_record,
            *valid_records[9:20],
            corrupt_bytes,
            *valid_records[20:],
        ]
    )
    (tmp_path / "one archive").write_bytes(archive)
    split_df = read_warc(spark, str(tmp_path), split_bytes=701)
    sequential_df = parse_warc(create_small_df(spark, [(archive,)], "content binary"))
    assert collect_sorted_rows(split_df, "warc_type", "payload") == collect_sorted_rows(
        sequential_df, "warc_type", "payload"
    )
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_gzip_member_with_bad_checksum_is_unreadable(spark):
    first, second, third = (
        gzip.compress(record("resource", b"%d" % n)) for n in (1, 2, 3)
    )
    # Intentionally corrupt the second member's CRC-32 checksum.
    archive = first + second[:-8] + bytes(4) + second[-4:] + third
    assert read_payloads(spark, archive) == [b"1", None, b"3"]


def test_reads_multiple_records_per_gzip_member(spark):
    blocks = [b"%d" % i * (i * 97) for i in range(200)]
    member = gzip.compress(b"".join(record("resource", block) for block in blocks))
    assert read_payloads(spark, member * 2) == blocks * 2


def test_chunked_encoding_is_decoded_only_if_declared_and_complete(spark):
    chunked_body = b"4;note=1\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\nExpires: 0\r\n\r\n"
    no_header = b""
    chunked_header = b"transfer-encoding: Chunked\r\n"
    cases = [
        (chunked_header, chunked_body),
        (chunked_header, chunked_body[:20]),
        (chunked_header, b"<p>"),
        (no_header, chunked_body),
    ]
    responses = (b"HTTP/1.1 200 OK\r\n%b\r\n%b" % case for case in cases)
    archive = b"".join(record("response", response) for response in responses)
    assert read_payloads(spark, archive) == [
        b"ab\r\n0123456789",
        chunked_body[:20],
        b"<p>",
        chunked_body,
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(resolve_captures(spark, [])) == []
