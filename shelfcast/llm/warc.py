"""Parse web archives (WARC 1.0 and 1.1) into a DataFrame of records, and serialise records back to WARC."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import takewhile
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PARSED_SCHEMA = """path string, record_no long, fields map<string, string>, status int, headers map<string, string>,
    payload binary, error string"""
_BATCH_BYTES = 8 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*\n?")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_CHUNK_BYTES = 1 << 14
CRLF = "\r\n"


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all .warc and .warc.gz files under `folder`. See `read_records` for the output schema.

    Spark lists the files and distributes them to tasks, which stream them, so a task holds one batch of records in
    memory rather than a whole archive. For file systems that PyArrow does not support, load the files with Spark's
    `binaryFile` source and pass them to `read_records` instead.
    """
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return _parse_archives(
        files.select("path", F.col("_metadata.file_path").alias("source")), _open_file
    )


def read_records(
    files: DataFrame, path: str = "path", content: str = "content"
) -> DataFrame:
    """Parse plain or gzipped archives into one row per record.

    Returns `path`, `record_no` (zero-based), `record_id`, `record_type`, `url`, `captured_at` (timezone-naive UTC),
    `profile`, `payload_digest`, `is_partial`, the HTTP `status`, `headers` and raw `payload`, and `error`. Header
    names are lowercased, and the values of a repeated header are joined with newlines. Missing fields are null.

    Each corrupt section of a file produces one row with `error` set, and parsing resumes at the next record header
    or gzip member. A null or empty file produces no rows.
    """
    archives = files.select(
        F.col(path).alias("path"), F.col(content).cast("binary").alias("source")
    )
    return _parse_archives(archives, lambda archive: io.BytesIO(archive or b""))


def _open_file(uri: str) -> pa.NativeFile:
    """Open a Hadoop URI with PyArrow, mapping s3a/s3n to s3 and escaping the non-ASCII characters Hadoop leaves raw."""
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@")
    )
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    )


def _parse_archives(archives: DataFrame, open_source: Callable) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, source in zip(batch["path"].to_pylist(), batch["source"]):
                for record_no, (*metadata, payload, error) in enumerate(
                    _iter_records(open_source(source.as_py()))
                ):
                    rows.append((path, record_no, *metadata, payload, error))
                    buffered_bytes += len(payload or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    def get_field(name: str) -> Column:
        return F.col("fields")[f"warc-{name}"]

    return archives.mapInArrow(parse_batches, _PARSED_SCHEMA).select(
        "path",
        "record_no",
        F.btrim(get_field("record-id"), F.lit("<>")).alias("record_id"),
        F.lower(get_field("type")).alias("record_type"),
        F.btrim(get_field("target-uri"), F.lit("<>")).alias("url"),
        get_field("date").try_cast("timestamp_ntz").alias("captured_at"),
        get_field("profile").alias("profile"),
        get_field("payload-digest").alias("payload_digest"),
        (
            get_field("truncated").isNotNull() | get_field("segment-number").isNotNull()
        ).alias("is_partial"),
        "status",
        "headers",
        "payload",
        "error",
    )


def format_record(
    fields: Mapping[str, Column],
    status: Column,
    headers: Mapping[str, Column],
    payload: Column,
) -> Column:
    """Serialise an HTTP response as a binary WARC record. Null fields and headers are omitted."""

    def format_headers(first_line: Column, entries: Mapping[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in entries.items()
        )
        return F.concat_ws(CRLF, first_line, *lines, F.lit(CRLF)).cast("binary")

    http_head = format_headers(F.concat(F.lit("HTTP/1.1 "), status), headers)
    payload = payload.cast("binary")
    framing = {
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_head) + F.octet_length(payload),
    }
    return F.concat(
        format_headers(F.lit("WARC/1.1"), {**fields, **framing}),
        http_head,
        payload,
        F.lit(b"\r\n\r\n"),
    )


def _iter_records(source: io.IOBase) -> Iterator[tuple]:
    """Yield (fields, status, headers, payload, error) per record. Unlike corrupt data, I/O errors fail the task."""
    with io.BufferedReader(source) as archive:
        stream = (
            io.BufferedReader(_GzipMemberReader(archive))
            if archive.peek(3).startswith(_GZIP_MAGIC)
            else archive
        )
        error_reported = False
        while True:
            try:
                if (record := _read_next_record(stream)) is None:
                    return
                error_reported = False
                yield *record, None
            except (ValueError, zlib.error) as error:
                if not error_reported:
                    yield None, None, None, None, str(error)
                error_reported = True


def _read_next_record(stream: io.BufferedReader) -> tuple | None:
    if (line := next(filter(bytes.strip, stream), None)) is None:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    fields = _parse_headers(b"".join(takewhile(bytes.strip, stream)))
    return fields, *_parse_http_response(
        _read_exactly(stream, int(fields.get("content-length", "")))
    )


class _GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members. Reading can resume after a corrupt member raises an error."""

    def __init__(self, source: io.BufferedReader):
        self._source = source
        self._pending = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            self._pending += self._source.read(_GZIP_CHUNK_BYTES - len(self._pending))
            if not self._pending and self._member is None:
                return 0
            chunk = self._pending
            decoder = self._member or zlib.decompressobj(zlib.MAX_WBITS | 16)
            # If this member is corrupt, resume at the next possible gzip header, which may span the chunk boundary.
            next_header = chunk.find(_GZIP_MAGIC, 1)
            self._pending, self._member = (
                chunk[next_header if next_header > 0 else max(len(chunk) - 2, 1) :],
                None,
            )
            content = decoder.decompress(chunk, len(buffer))
            if not (chunk or content or decoder.eof):
                raise ValueError("a gzip member is cut off")
            self._pending, self._member = (
                (decoder.unused_data, None)
                if decoder.eof
                else (decoder.unconsumed_tail, decoder)
            )
            if content:
                buffer[: len(content)] = content
                return len(content)


def _read_exactly(stream: io.IOBase, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record is not as long as it says")
    return b"".join(chunks)


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, dict[str, str] | None, bytes]:
    if not (status_match := _STATUS_LINE.match(block)):
        return None, None, block
    head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return (
        int(status_match[1]),
        _parse_headers(head[status_match.end() :]),
        b"".join(payload),
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = {}
    for line in _HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = (
                f"{headers[name]}\n{value.strip()}"
                if name in headers
                else value.strip()
            )
    return headers
