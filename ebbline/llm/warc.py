"""Parse web archives (WARC, ISO 28500) into a DataFrame with one row per record."""

import io
import math
import re
import zlib
from collections.abc import Callable, Generator, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ebbline.llm.tasks import SLICE_BYTES

HEADERS_TYPE = "array<struct<name: string, value: string>>"
RECORD_SCHEMA = f"""
    record_id string, warc_type string, target_uri string, warc_date timestamp, profile string,
    truncated string, status int, headers {HEADERS_TYPE}, payload binary
"""

# WARC header fields that populate the leading columns of `RECORD_SCHEMA`.
_WARC_HEADER_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-profile",
    "warc-truncated",
)
_UNREADABLE_RECORD = (None, "unreadable", None, None, None, None, None, [], b"")
_RECORD_OVERHEAD_BYTES = 512
_MAX_BLOCK_BYTES = 2**31 - 1

# Markers for the start of a gzip member, a WARC record and an HTTP body chunk.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\s*")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse the binary `content` column, optionally gzip-compressed, into `RECORD_SCHEMA` rows.

    `status`, `headers` and `payload` come from the record's HTTP response; for other records, the
    payload is the entire content block. Chunked transfer encoding is decoded, but Content-Encoding
    is not. Each corrupt byte range produces one record of type 'unreadable', and parsing resumes at
    the next record or gzip member. Null and empty archives produce no rows.
    """

    def open_scanners(batch: pa.RecordBatch) -> Iterator[Walk]:
        return (
            Walk(io.BytesIO(content.as_py() or b"")) for content in batch["content"]
        )

    return scan_records(archives.select("content"), open_scanners)


def scan_records(
    sources: DataFrame, open_scanners: Callable[[pa.RecordBatch], Iterator["Walk"]]
) -> DataFrame:
    """Read `RECORD_SCHEMA` rows from the scanners opened for each batch of `sources`."""
    schema = StructType.fromDDL(RECORD_SCHEMA.replace("timestamp", "string"))
    record_type = to_arrow_type(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for record in (
            record
            for batch in batches
            for scanner in open_scanners(batch)
            for record in scanner
        ):
            pending.append(record)
            pending_bytes += len(record[-1]) + _RECORD_OVERHEAD_BYTES
            if pending_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(pending, record_type))
                pending, pending_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(pending, record_type))

    records_df = sources.mapInArrow(parse_batches, schema)
    return records_df.withColumn("warc_date", F.try_to_timestamp("warc_date"))


class Walk:
    """Scans the records and gzip members of a file that begin in the byte range [start, stop).

    `start` advances with the scan, and `in_damage` is True if the last read attempt failed.
    """

    def __init__(
        self,
        file: BinaryIO,
        start: int = 0,
        stop: float = math.inf,
        in_damage: bool = False,
    ):
        self._file = file
        self._is_zipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self.start, self.in_damage = start, in_damage
        self.stop = min(stop, file.seek(0, io.SEEK_END))

    def __iter__(self) -> Iterator[tuple]:
        read, magic = (
            (_read_gzip_member, _GZIP_MAGIC)
            if self._is_zipped
            else (_read_uncompressed_record, _WARC_MAGIC)
        )
        while True:
            if self.in_damage:
                self.start = self._next(magic)
            if self.start >= self.stop:
                return
            try:
                self._file.seek(self.start)
                self.start, self.in_damage = (yield from read(self._file)), False
            except (ValueError, zlib.error):
                if not self.in_damage:
                    yield _UNREADABLE_RECORD
                self.start, self.in_damage = self.start + 1, True

    def _next(self, magic: bytes) -> int:
        for start in range(self.start, self.stop, io.DEFAULT_BUFFER_SIZE):
            self._file.seek(start)
            match_offset = self._file.read(io.DEFAULT_BUFFER_SIZE + len(magic)).find(
                magic
            )
            if match_offset >= 0:
                return start + match_offset
        return self.stop


class _GzipMember(io.RawIOBase):
    """Streaming decompressor for one gzip member. Once consumed, `end` is the next one's offset."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    @property
    def end(self) -> int:
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not (data or inflater.eof):
            compressed = inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            data = inflater.decompress(compressed, len(buffer))
            if not (compressed or data or inflater.eof):
                raise ValueError("The member is cut short.")
        buffer[: len(data)] = data
        return len(data)


def _read_gzip_member(file: BinaryIO) -> Generator[tuple, None, int]:
    """Yield the records of the next gzip member and return its end offset."""
    member = _GzipMember(file)
    stream = io.BufferedReader(member)
    line = _read_nonblank_line(stream)
    while line:
        record = _parse_record(line, stream)
        # Read ahead so the member's checksum is verified before its last record is yielded.
        line = _read_nonblank_line(stream)
        yield record
    return member.end


def _read_uncompressed_record(file: BinaryIO) -> Generator[tuple, None, int]:
    """Yield the next record, if any, and return the offset after its trailing blank lines."""
    if line := _read_nonblank_line(file):
        yield _parse_record(line, file)
    next_line = _read_nonblank_line(file)
    return file.tell() - len(next_line)


def _read_nonblank_line(stream: BinaryIO) -> bytes:
    return next(filter(bytes.strip, stream), b"")


def _parse_record(first_line: bytes, stream: BinaryIO) -> tuple:
    if not _VERSION_LINE_PATTERN.fullmatch(first_line):
        raise ValueError("No record starts here.")
    fields = {name.lower(): value for name, value in _parse_headers(stream, "utf-8")}
    content_length = int(fields.get("content-length", ""))
    if not 0 <= content_length <= _MAX_BLOCK_BYTES:
        raise ValueError("The record has an impossible length.")
    block = stream.read(content_length)
    if len(block) != content_length or stream.read(2).strip(b"\r\n"):
        raise ValueError("The record does not end where it should.")
    if not block.startswith(b"HTTP/"):
        return *map(fields.get, _WARC_HEADER_FIELDS), None, [], block
    response = io.BytesIO(block)
    raw_status = response.readline().partition(b" ")[2][:3]
    status = int(raw_status) if raw_status.isdigit() else None
    headers = _parse_headers(response, "latin-1")
    body = response.read()
    if _CHUNK_HEADER_PATTERN.match(body) and any(map(_is_chunked_encoding, headers)):
        body = _decode_chunked_body(body)
    return *map(fields.get, _WARC_HEADER_FIELDS), status, headers, body


def _is_chunked_encoding(header: tuple[str, str]) -> bool:
    name, value = header
    return name.lower() == "transfer-encoding" and value.lower().endswith("chunked")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body (RFC 9112, 7.1), or return it unchanged if malformed or incomplete.

    Some crawlers decode the chunks themselves but keep the Transfer-Encoding header.
    """
    chunks, start = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, start):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        start = end + 2
    return body


def _parse_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Parse (name, value) pairs up to the next empty line, unfolding indented continuation lines."""
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(encoding, "replace"):
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers
