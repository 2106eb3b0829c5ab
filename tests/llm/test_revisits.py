"""Tests for WARC parsing and revisit resolution. All crawl data and corruption are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.revisits import resolve_archives, resolve_revisits, with_payloads
from shelfcast.llm.urls import canonicalize_url
from shelfcast.llm.warc import format_record, read_records, scan_archives

START = datetime(2024, 3, 10, 2, 0)


def record(
    name: str,
    minute: int | None,
    status: int,
    *headers,
    url="http://a.test/",
    fields=(),
    body=None,
) -> bytes:
    body = b"" if status == 304 else body or name.encode()
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {'soon' if minute is None else (START + timedelta(minutes=minute)).isoformat()}Z",
        *fields,
        f"Content-Length: {len(http_block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_block + b"\r\n\r\n"


def read_crawl_records(spark, *archives: bytes | None):
    files = [(str(i), content) for i, content in enumerate(archives)]
    return read_records(spark.createDataFrame(files, "path string, content binary"))


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://User:pw@Example.TEST.:80": "http://example.test/",
        "https://a.test:443/x/./y/../Z/..?b=2&utm_source=s&&a=1#top": "https://a.test/x/?a=1&b=2",
        "https://a.test:80/../%7euser/%2f%zz%?": "https://a.test:80/~user/%2F%zz%",
        "http://[::1]:8080//é/?q=%c3%a9": "http://[::1]:8080//é/?q=%C3%A9",
        "dns:a.test": "dns:a.test",
        " ": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect()) == cases
    )


def test_reads_archive_files_up_to_corrupt_record(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\n" * 700_000
    first = record("a", 30, 200, "X: 1", "x: 2,", " 3", body=body)
    second = record("b", 31, 304)
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)
    )
    (tmp_path / "torn.warc").write_bytes(second + second[:-12])
    rows = sorted(scan_archives(spark, str(tmp_path)).collect())
    assert [row.record_id or row.error for row in rows] == [
        "b",
        "a record is not as long as it says",
        "a",
        "b",
    ]
    assert (rows[2].captured_at, rows[2].headers, rows[2].payload) == (
        START.replace(minute=30),
        {"x": "1\n2, 3"},
        body,
    )
    unreadable_df = read_crawl_records(
        spark, None, b"", b"junk", gzip.compress(second)[:30]
    )
    assert [bool(row.error) for row in unreadable_df.collect()] == [True] * 2


@pytest.mark.parametrize(
    "pack, damage",
    [
        (bytes, b"junk\r\nmore junk\r\n"),
        (bytes, b"WARC/1.1\r\nContent-Length: many\r\n\r\nlost\r\n"),
        (gzip.compress, gzip.compress(b"junk\r\n")),
        (gzip.compress, gzip.compress(record("lost", 0, 304))[:-8] + bytes(8)),
        (gzip.compress, gzip.compress(record("lost", 0, 304))[:11]),
        (gzip.compress, random.Random(0).randbytes(50_000)),
    ],
    ids=range(6),
)
def test_reports_corruption_and_resolves_subsequent_revisits(spark, pack, damage):
    response, *revisits = (
        pack(record(name, i, 304 if i else 200, 'ETag: "1"'))
        for i, name in enumerate("abc")
    )
    result_df = resolve_revisits(
        read_crawl_records(spark, b"".join([response, damage, *revisits]))
    ).select("record_id", "outcome")
    assert sorted(result_df.collect()) == [
        ("0#1", "damaged_archive"),
        ("b", "resolved"),
        ("c", "resolved"),
    ]


def test_streams_archives_regardless_of_file_size_or_name(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 10)
    (tmp_path / "first crawl 100%.warc").write_bytes(record("a", 0, 200, 'ETag: "1"'))
    (tmp_path / "é#2.warc.gz").write_bytes(
        gzip.compress(record("b", 1, 304, 'ETag: "1"'))
    )
    [revisit] = resolve_archives(session, str(tmp_path)).collect()
    assert (revisit.record_id, revisit.outcome, revisit.original_id) == (
        "b",
        "resolved",
        "a",
    )


def test_formatted_record_round_trips(spark):
    headers = {"A": F.lit("é"), "B": F.lit(None)}
    content = format_record(
        {"WARC-Type": F.lit("response")}, F.lit("200 OK"), headers, F.lit("ü")
    )
    [row] = read_records(
        spark.range(1).select(F.lit("a").alias("path"), content.alias("content"))
    ).collect()
    assert (row.record_type, row.status, row.headers, row.payload) == (
        "response",
        200,
        {"a": "é"},
        "ü".encode(),
    )


def test_validators_determine_outcome_and_only_allowed_headers_are_merged(spark):
    stored_headers = [
        'ETag: "1"',
        "Last-Modified: Monday",
        "Content-Length: 4",
        "Expires: soon",
    ]
    revisit_headers = [
        'ETag: W/"1"',
        "Last-Modified: Friday",
        "Content-Length: 0",
        "Connection: X-Hop",
        "X-Hop: 1",
        "Age: 5",
    ]
    revisits = {
        record(
            "weak tag", 1, 304, *revisit_headers, url="<HTTP://A.test:80#x>"
        ): "resolved",
        record("date", 5, 304, "Last-Modified: Monday"): "resolved",
        record(
            "other tag", 5, 304, 'ETag: "2"', "Last-Modified: Monday"
        ): "validator_mismatch",
        record(
            "other digest", 5, 304, 'ETag: "1"', fields=["WARC-Payload-Digest: sha1:B"]
        ): "validator_mismatch",
        record("bare", 5, 304): "unverified",
        record("early", 0, 304, 'ETag: "1"'): "no_earlier_response",
        record("no time", None, 304): "unplaced",
        record("no url", 5, 304, url=""): "unplaced",
    }
    other_records = [
        record("page", 1, 200, *stored_headers, fields=["WARC-Payload-Digest: sha1:A"]),
        record("error", 2, 503),
        record("cut", 3, 200, fields=["WARC-Truncated: length"]),
        record(
            "same digest",
            4,
            304,
            fields=["WARC-Profile: revisit/identical-payload-digest"],
        ),
    ]
    records_df = read_crawl_records(
        spark, *revisits, *other_records, other_records[0]
    ).withColumns({"row": F.lit(1), "outcome": F.lit("own")})
    resolved_df = resolve_revisits(records_df)
    outcomes = {row.record_id: row.outcome for row in resolved_df.collect()}
    assert [
        outcomes.pop(row.record_id)
        for row in sorted(read_crawl_records(spark, *revisits).collect())
    ] == list(revisits.values())
    assert not outcomes
    payloads_df = with_payloads(
        resolved_df.withColumn("payload", F.lit("own")), records_df
    )
    pages = {row.record_id: row for row in payloads_df.collect()}
    assert [(name, page.payload) for name, page in sorted(pages.items())] == [
        ("date", b"page"),
        ("weak tag", b"page"),
    ]
    expected_headers = {
        "etag": 'W/"1"',
        "last-modified": "Friday",
        "content-length": "4",
        "expires": "soon",
        "age": "5",
    }
    assert pages["weak tag"].headers == expected_headers


def test_url_spanning_range_partitions_matches_brute_force_search(spark):
    session = spark.newSession()
    rng = random.Random(10)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    captures = [
        (
            rng.randrange(300),
            f"{i:04d}",
            rng.choice("aaaaabc"),
            rng.choices([200, 304], [1, 40])[0],
        )
        for i in range(1500)
    ]
    captures += captures[:50]
    expected = [
        (
            name,
            max(
                (
                    prior[:2]
                    for prior in captures
                    if prior[2:] == (host, 200) and prior[0] <= minute
                ),
                default=(0, None),
            )[1],
        )
        for minute, name, host, status in captures
        if status == 304
    ]
    archives = [
        record(name, minute, status, url=f"http://{host}.test")
        for minute, name, host, status in captures
    ]
    actual = (
        resolve_revisits(read_crawl_records(session, *archives))
        .select("record_id", "original_id")
        .collect()
    )
    assert sorted(actual) == sorted(expected)


def test_empty_crawl_has_no_revisits(spark):
    assert resolve_revisits(read_crawl_records(spark)).isEmpty()
