"""All archives in this module, including the corrupt ones, are synthetic test data."""

import gzip
import random
from datetime import UTC, datetime, timedelta
from operator import itemgetter

from tallyard.llm.revisits import canonical_url, resolve_revisits
from tallyard.llm.warc import parse_archives, read_archives
from tests.compare import simulate_large_tables, index_by_key, records

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def record(
    name, url, second, kind="response", status=200, headers="", body=b"", extra=""
) -> bytes:
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + body
    date = (
        "never"
        if second is None
        else f"{START_TIME + timedelta(seconds=second):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_header = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: {date}\r\n"
    warc_header += f"WARC-Target-URI: {url}\r\n" if url else ""
    return (
        f"{warc_header}{extra}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def revisit(name, url, second, headers="", profile=REVISIT_PROFILE) -> bytes:
    return record(
        name, url, second, "revisit", 304, headers, extra=f"WARC-Profile: {profile}\r\n"
    )


def parsed(table, *archives: bytes | None):
    rows = [(str(index), content, "clash") for index, content in enumerate(archives)]
    return parse_archives(table("source string, content binary, payload string", rows))


def test_reads_uncompressed_and_gzipped_archives(spark, tmp_path):
    body = b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 500_000
    warc_records = [
        record(
            "a", "http://a.example/", 1, headers="X-Long: one\r\n two\r\n", body=body
        ),
        record("b", None, None),
    ]
    (tmp_path / "plain file.warc").write_bytes(b"".join(warc_records))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, warc_records))
    )
    rows = records(read_archives(spark, str(tmp_path)))
    assert (
        sorted((row["record_id"], row["payload"]) for row in rows)
        == [("a", body)] * 2 + [("b", b"")] * 2
    )
    for row in rows:
        is_first = row["record_id"] == "a"
        assert row["fetched_at"] == (
            START_TIME + timedelta(seconds=1) if is_first else None
        )
        assert row["headers"] == (
            [{"name": "x-long", "value": "one two"}] if is_first else []
        )


def test_reports_corrupt_records_and_continues_parsing(table):
    valid_record = record("good", "http://a.example/", 1, body=b"hello")
    archives = [
        b"junk\nmore\n" + valid_record,
        valid_record.replace(b"Length", b"Width") + valid_record,
        valid_record[:-7],
    ]
    rows = records(
        parsed(
            table, *archives, gzip.compress(valid_record) + b"\x1f\x8b\x08", None, b""
        )
    )
    assert sorted((row["source"], row["error"] or "") for row in rows) == [
        ("0", ""),
        ("0", "bytes outside any record"),
        ("1", ""),
        ("1", "no content length"),
        ("2", "block cut short"),
        ("3", ""),
        ("3", "broken compression"),
    ]


def test_canonical_urls(table):
    expected = {
        "HTTP://User@Example.ORG:80#top": "http://example.org/",
        "<https://example.org:443/A?b=2&utm_source=x&a=1>": "https://example.org/A?a=1&b=2",
        "https://example.org:80/a?utm_medium=feed": "https://example.org:80/a",
        "not a url": None,
        None: None,
    }
    urls_df = table("url string", [(url,) for url in expected])
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_resolves_revisit_outcomes_and_merges_headers(table):
    url = "http://a.example/"
    last_modified = "Last-Modified: Monday\r\n"
    stored_headers = (
        f'ETag: "2"\r\n{last_modified}Vary: a\r\nVary: b\r\nContent-Length: 3\r\n'
    )
    warc_records = [
        record("old", url, 10, headers='ETag: "1"\r\n', body=b"old"),
        record("new", url, 20, headers=stored_headers, body=b"new"),
        record("new", url, 20, headers=stored_headers, body=b"new"),
        record("a tie", url, 20, body=b"loses"),
        record("error", url, 21, status=500),
        record("partial", url, 22, extra="WARC-Truncated: length\r\n"),
        record("undated", url, None),
        revisit("same second", url, 10),
        revisit("between", url, 15, 'ETag: W/"1"\r\n'),
        revisit(
            "merged",
            "HTTP://A.example:80#x",
            30,
            'ETag: "2"\r\nVary: c\r\nContent-Length: 0\r\n',
        ),
        revisit("stale", url, 30, f'ETag: "1"\r\n{last_modified}'),
        revisit("by date", url, 30, last_modified),
        record("plain 304", url, 30, status=304),
        revisit("elsewhere", "http://b.example/", 30),
        revisit("no url", None, 30),
        revisit("no time", url, None),
        revisit("other profile", url, 30, profile="identical-payload-digest"),
    ]
    resolved_by_id = index_by_key(
        resolve_revisits(
            parsed(table, b"".join(warc_records)).selectExpr(
                "*", "1 AS url", "2 AS row_no"
            )
        ),
        "record_id",
    )
    expected_orphans = dict.fromkeys(
        ["same second", "elsewhere", "no url", "no time"], ("orphan", None, None)
    )
    get_resolution = itemgetter("outcome", "original_id", "payload")
    assert {
        record_id: get_resolution(row) for record_id, row in resolved_by_id.items()
    } == {
        **expected_orphans,
        "between": ("validated", "old", b"old"),
        "merged": ("validated", "new", b"new"),
        "stale": ("mismatch", "new", None),
        "by date": ("validated", "new", b"new"),
        "plain 304": ("unverified", "new", b"new"),
    }
    merged_headers = [
        (field["name"], field["value"]) for field in resolved_by_id["merged"]["headers"]
    ]
    assert merged_headers == [
        ("last-modified", "Monday"),
        ("content-length", "3"),
        ("etag", '"2"'),
        ("vary", "c"),
    ]


def test_matches_brute_force_on_skewed_urls_and_duplicate_revisits(spark, table):
    rng = random.Random(6)
    fetches = [
        (
            f"{n:04}",
            f"http://{n % 3 and n % 40}.example/",
            rng.randrange(500),
            rng.random() < 0.02,
        )
        for n in range(4000)
    ]
    fetches += fetches[:100]
    archives = [
        (record if is_response else revisit)(record_id, url, ts)
        for record_id, url, ts, is_response in fetches
    ]
    responses = [fetch for fetch in fetches if fetch[3]]
    expected = [
        (
            record_id,
            max(
                (
                    (resp_ts, resp_id)
                    for resp_id, resp_url, resp_ts, _ in responses
                    if resp_url == url and resp_ts < ts
                ),
                default=(0, None),
            )[1],
        )
        for record_id, url, ts, is_response in fetches
        if not is_response
    ]
    with simulate_large_tables(spark):
        actual = (
            resolve_revisits(parsed(table, *archives))
            .select("record_id", "original_id")
            .collect()
        )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_input_returns_no_rows(table):
    assert records(resolve_revisits(parsed(table))) == []
