"""Test that WARC revisits resolve to the correct earlier response. All records are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from ticketloom.llm.warc import canonical_url, parse_records, resolve_revisits

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
MONDAY, FRIDAY = (
    f"Last-Modified: {day} Jan 2024 00:00:00 GMT" for day in ("Mon, 01", "Fri, 05")
)


def record(record_type, name, page, minute, status, headers, body=b"", fields=()):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    lines = ["WARC/1.1", f"WARC-Type: {record_type}", f"warc-record-id:{name}", *fields]
    if page is not None:
        lines.append(f"WARC-Target-URI: http://example.org/{page}")
    if minute is not None:
        lines.append(
            f"WARC-Date: {(datetime(2024, 2, 1) + timedelta(minutes=minute)).isoformat()}Z"
        )
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def response(name, page, minute, *headers, status=200, body=None, fields=()):
    body = name.encode() if body is None else body
    return record("response", name, page, minute, status, headers, body, fields)


def revisit(name, page, minute, *headers, fields=()):
    return record(
        "revisit", name, page, minute, 304, headers, fields=[NOT_MODIFIED, *fields]
    )


def resolve(spark, records):
    raw_df = spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))
    conflicting_columns = {
        name: F.lit(0) for name in ("url", "capture", "revisit", "response", "outcome")
    }
    return resolve_revisits(
        parse_records(raw_df.withColumn("heads", F.lit(0))).withColumns(
            conflicting_columns
        )
    )


def test_canonicalizes_urls(spark):
    cases = {
        " <HTTP://Example.ORG:80> ": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&a=1#top": "https://example.org/A?a=1&b=2",
        "http://example.org:443/?gclid=1": "http://example.org:443/",
        "http://example.org:8080/a?": "http://example.org:8080/a",
        "not a url": "not a url",
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame(pa.table({"url": list(cases)}))
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_validators_determine_revisit_outcome(spark):
    sha_a, sha_b, md5 = (
        [f"WARC-Payload-Digest: {d}"] for d in ("sha1:A", "sha1:B", "md5:C")
    )
    cases = [
        (['ETag: "1"'], [], ['etag: "1"'], [], "resolved"),
        (['ETag: "1"'], [], ['ETag: W/"1"'], [], "resolved"),
        (['ETag: W/"1"'], [], ['ETag: "1"'], [], "validator_mismatch"),
        (['ETag: "1"', MONDAY], [], ['ETag: "2"', MONDAY], [], "validator_mismatch"),
        (['ETag: "1"', MONDAY], [], ['ETag: "1"', FRIDAY], [], "resolved"),
        ([MONDAY], [], ['ETag: "1"', MONDAY], [], "resolved"),
        ([MONDAY], [], [FRIDAY], [], "validator_mismatch"),
        (['ETag: "1"'], sha_a, ['ETag: "1"'], sha_b, "validator_mismatch"),
        ([], sha_a, [], sha_a, "resolved"),
        ([], sha_a, [], md5, "unverified"),
        (['ETag: "1"'], [], [MONDAY], [], "unverified"),
    ]
    records = []
    for page, (
        original_headers,
        original_fields,
        revisit_headers,
        revisit_fields,
        _,
    ) in enumerate(cases):
        records.append(
            response(f"full{page}", page, 1, *original_headers, fields=original_fields)
        )
        records.append(
            revisit(f"{page:02}", page, 2, *revisit_headers, fields=revisit_fields)
        )
    rows = sorted(resolve(spark, records).collect())
    assert [row.outcome for row in rows] == [case[-1] for case in cases]
    assert all((row.payload is not None) == (row.outcome == "resolved") for row in rows)


def test_only_permitted_headers_are_merged(spark):
    body = b"\xff\x00binary\r\n\r\n" * 20_000
    original_headers = [
        "Content-Length: 9",
        "Vary: a",
        "vary: b",
        "Server: old,\r\n\tfolded",
        "X-Hop: 1",
        MONDAY,
    ]
    revisit_headers = [
        MONDAY,
        "VARY: c",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 2",
        "Age: 7",
    ]
    records = [
        response("full", "é", 1, *original_headers, body=body),
        revisit("again", "é#top", 2, *revisit_headers),
    ]
    (row,) = resolve(spark, records).collect()
    assert (row.status, row.original_id, bytes(row.payload)) == (200, "full", body)
    expected = [
        "Content-Length: 9",
        "Server: old, folded",
        "X-Hop: 1",
        MONDAY,
        "VARY: c",
        "Age: 7",
    ]
    assert [f"{name}: {value}" for name, value in row.headers] == expected


def test_edge_case_records_have_defined_outcomes(spark):
    records = [
        None,
        b"",
        b"\xff garbage",
        *[response("a", "p", 1, MONDAY), response("b", "p", 1, MONDAY, body=b"")] * 2,
        response("error", "p", 2, MONDAY, status=503),
        response("cut", "p", 3, MONDAY, fields=["WARC-Truncated: time"]),
        response("short", "p", 3, MONDAY, body=b"x" * 50)[:-20],
        response("undated", "p", None, MONDAY),
        response("nowhere", None, 1, MONDAY),
        record(
            "revisit",
            "by digest",
            "p",
            5,
            200,
            [MONDAY],
            fields=["WARC-Profile: other"],
        ),
        revisit("simultaneous", "p", 1, MONDAY),
        revisit("no date", "p", None, MONDAY),
        revisit("no url", None, 5, MONDAY),
        *[revisit("twice", "p", 5, MONDAY)] * 2,
    ]
    result_df = resolve(spark, records).select(
        "record_id", "outcome", "original_id", "payload"
    )
    unresolved = [
        (record_id, "no_original", None, None)
        for record_id in ("no date", "no url", "simultaneous")
    ]
    assert sorted(result_df.collect()) == [
        *unresolved,
        *[("twice", "resolved", "b", b"")] * 2,
    ]
    assert resolve(spark, []).collect() == []


def test_skewed_url_resolution_matches_brute_force_across_partitions(spark, many_tasks):
    rng = random.Random(5)
    events = [
        (f"{i:04}", max(0, rng.randrange(-20, 20)), rng.randrange(300), i % 25 == 0)
        for i in range(1_200)
    ]
    records = [
        (response if is_response else revisit)(*args, MONDAY)
        for *args, is_response in events
    ]
    expected = {}
    for record_id, page, minute, is_response in events:
        earlier_responses = [
            (t, other_id)
            for other_id, p, t, other_is_response in events
            if other_is_response and p == page and t < minute
        ]
        if not is_response:
            expected[record_id] = (
                max(earlier_responses)[1].encode() if earlier_responses else None
            )
    rows = resolve(spark, records).select("record_id", "payload").collect()
    assert len(rows) == len(expected) and dict(rows) == expected
