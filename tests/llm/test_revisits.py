"""Tests for WARC record parsing and revisit resolution. All records are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from furrow.llm.revisits import resolve_revisits
from furrow.llm.warc import canonicalize_url, parse_records
from tests.comparison import create_df
from tests.llm.texts import with_clashing_columns

LAST_MODIFIED_HEADER = "Last-Modified: Fri, 01 Mar 2024 00:00:00 GMT"


def make_warc_record(
    record_id, url, seconds, status, *http_headers, payload=b"", warc_fields=()
):
    message = (
        "\r\n".join([f"HTTP/1.1 {status} Whatever", *http_headers, "", ""]).encode()
        + payload
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        *([f"WARC-Target-URI: {url}"] if url else []),
        f"WARC-Date: 2024-03-01T00:{seconds // 60:02}:{seconds % 60:02}Z",
        *warc_fields,
        f"Content-Length: {len(message)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + message + b"\r\n\r\n"


def parse_raw_records(spark, records):
    return parse_records(create_df(spark, [(raw,) for raw in records], "record binary"))


def parse_and_resolve_revisits(spark, records):
    extra_columns = [
        "'mine' AS source",
        "'mine' AS canonical_url",
        "'mine' AS outcome",
        "'mine' AS stored",
    ]
    return resolve_revisits(
        with_clashing_columns(parse_raw_records(spark, records)).selectExpr(
            "*", *extra_columns
        )
    ).collect()


def test_parses_record_fields_and_preserves_payload_bytes(spark):
    payload = b"\r\n\r\n" + bytes(range(256)) * 4000
    record = make_warc_record(
        "r", "http://a.test/é", 5, 200, "A: 1", "b:\tx:y", "  folded", payload=payload
    )
    parsed, truncated, *malformed = parse_raw_records(
        spark, [record, record[:-9], b"\xff no record", b"", None]
    ).collect()
    assert (parsed.record_id, parsed.url, parsed.status, parsed.is_truncated) == (
        "r",
        "http://a.test/é",
        200,
        False,
    )
    assert (
        parsed.headers == [("A", "1"), ("b", "x:y folded")]
        and parsed.payload == payload
    )
    assert (
        truncated.is_truncated
        and [(row.warc_type, row.status, row.payload) for row in malformed]
        == [(None,) * 3] * 3
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://User@A.Test:80?b=2&utm_source=x&a=1#top": "http://a.test/?a=1&b=2",
        "<https://a.test:443/Path/?>": "https://a.test/Path/",
        "https://a.test:80/": "https://a.test:80/",
        None: None,
    }
    urls = create_df(spark, [(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonicalize_url(col("url"))).collect()) == cases


@pytest.fixture(scope="module")
def resolved(spark):
    validators = {
        "same tag": (['ETag: "a"'], ['etag: "a"']),
        "weak confirms strong": (['ETag: "a"'], ['ETag: W/"a"']),
        "strong against weak": (['ETag: W/"a"'], ['ETag: "a"']),
        "tag before date": (
            ['ETag: "a"', LAST_MODIFIED_HEADER],
            ['ETag: "b"', LAST_MODIFIED_HEADER],
        ),
        "same date": (['ETag: "a"', LAST_MODIFIED_HEADER], [LAST_MODIFIED_HEADER]),
        "nothing in common": (['ETag: "a"'], [LAST_MODIFIED_HEADER]),
        "no validators": ([], []),
        "headers": (
            [
                "Content-Length: 4",
                "Set-Cookie: a",
                "Set-Cookie: b",
                "Server: old",
                "X-Hop: old",
            ],
            [
                "content-length: 0",
                "set-cookie: c",
                "Connection: close, X-Hop",
                "X-Hop: new",
                "Age: 1",
            ],
        ),
    }
    records = [
        None,
        make_warc_record("no address", None, 9, 304),
        make_warc_record("anonymous", None, 1, 200),
    ]
    for name, (stored_headers, revisit_headers) in validators.items():
        records += [
            make_warc_record(
                "full",
                f"http://a.test/{name}",
                1,
                200,
                *stored_headers,
                payload=b"body",
            )
        ] * 2
        records.append(
            make_warc_record(
                name, f"http://A.test/{name}#again", 2, 304, *revisit_headers
            )
        )
    records += [
        make_warc_record(
            "cut", "http://b.test/", 1, 200, warc_fields=["WARC-Truncated: length"]
        ),
        make_warc_record("partial", "http://b.test/", 2, 206),
        make_warc_record("simultaneous", "http://b.test/", 3, 200),
        make_warc_record("too early", "http://b.test/", 3, 304),
        make_warc_record(
            "stored",
            "http://c.test/",
            1,
            200,
            LAST_MODIFIED_HEADER,
            warc_fields=["WARC-Payload-Digest: sha1:AA"],
        ),
        make_warc_record(
            "other digest",
            "http://c.test/",
            2,
            304,
            LAST_MODIFIED_HEADER,
            warc_fields=["WARC-Payload-Digest: sha1:BB"],
        ),
    ]
    rows = parse_and_resolve_revisits(spark, records)
    assert len(rows) == len(validators) + 3
    return {row.record_id: row for row in rows}


def test_cache_validators_determine_outcome(resolved):
    assert {name: row.outcome for name, row in resolved.items()} == {
        **dict.fromkeys(
            [
                "same tag",
                "weak confirms strong",
                "same date",
                "no validators",
                "headers",
            ],
            "resolved",
        ),
        **dict.fromkeys(
            ["strong against weak", "tag before date", "other digest"], "mismatch"
        ),
        **dict.fromkeys(["no address", "too early"], "no_response"),
        "nothing in common": "unvalidated",
    }
    assert all(
        row.payload == (b"body" if row.outcome == "resolved" else None)
        for row in resolved.values()
    )


def test_only_permitted_headers_are_updated(resolved):
    unchanged_headers = [("Content-Length", "4"), ("Server", "old"), ("X-Hop", "old")]
    assert resolved["headers"].headers == [
        *unchanged_headers,
        ("set-cookie", "c"),
        ("Age", "1"),
    ]


def test_skewed_url_matches_brute_force_across_partitions(
    spark, without_broadcasts, without_merged_partitions
):
    rng = random.Random(4)
    urls = [f"http://a.test/{max(0, i)}" for i in range(-60, 40)]
    statuses = [200] + [304] * 30
    visits = [
        (f"{i:04}", rng.choice(urls), rng.randrange(900), rng.choice(statuses))
        for i in range(1500)
    ]
    visits += visits[:50]

    def get_latest_prior_payload(url, revisit_ts):
        earlier = [
            (ts, record_id)
            for record_id, visit_url, ts, status in visits
            if (visit_url, status) == (url, 200) and ts < revisit_ts
        ]
        return max(earlier)[1].encode() if earlier else None

    rows = parse_and_resolve_revisits(
        spark, [make_warc_record(*visit, payload=visit[0].encode()) for visit in visits]
    )
    expected = [
        (record_id, get_latest_prior_payload(url, ts))
        for record_id, url, ts, status in visits
        if status == 304
    ]
    assert sorted((row.record_id, row.payload) for row in rows) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark, []) == []
