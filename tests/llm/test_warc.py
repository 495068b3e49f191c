from __future__ import annotations

import gzip
import hashlib
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import capture_index, warc, warc_format
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import with_passthrough_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 9), max_size=8), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(capture_index.loser_tree_merge(list(map(sorted, runs)))) == sorted(
        sum(runs, [])
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com/a/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://user@blog.example.org:80", "org,example,blog)/"),
        ("https://example.net:8443/?", "net,example:8443)/"),
        ("About:Blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_to_surt(url, key):
    assert capture_index.url_key(url) == key


def test_pages_round_trip_through_archives(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # This synthetic page and one URL below mimic WARC record boundaries and headers.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    pages = [
        (1, "http://example.com/a", large_html),
        (7, "http://example.com/b", large_html),
        (7, "http://example.com/b", large_html),
        (None, None, large_html),
        (2, "http://example.com/a b\r\nWARC-Type: revisit", small_html),
        (3, "", small_html),
        (4, None, None),
        (5, "http://example.com/ü", warc_like_html),
        (6, "http://example.com/long", "<p>long</p>" * 1_600_000),
    ]
    archive_dir = tmp_path / "archives"
    pages_df = with_passthrough_columns(
        create_df(spark, PAGES_SCHEMA, pages), "payload", "capture", "content"
    )
    warc.write_archives(pages_df.coalesce(2), str(archive_dir), records_per_archive=3)
    records = collect_rows(warc.read_archives(spark, str(archive_dir)))
    actual = [
        (r["page_id"], r["refers_to"], r["payload_bytes"], r["payload_digest"])
        for r in records
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = [
        (
            expected_id,
            7 if expected_id in (1, None) else None,
            len(payloads[expected_id]),
            hashlib.sha1(payloads[expected_id]).hexdigest(),
        )
        for expected_id, _, _ in pages
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for record in records:
        is_revisit = record["refers_to"] is not None
        assert record["record_type"] == ("revisit" if is_revisit else "response")
        assert record["payload"] == (
            None if is_revisit else payloads[record["page_id"]]
        )
        archive = (archive_dir / record["archive"].rpartition("/")[2]).read_bytes()
        gzip_member = archive[
            record["offset"] : record["offset"] + record["stored_bytes"]
        ]
        assert gzip.decompress(gzip_member).startswith(b"WARC/1.1\r\nWARC-Type: ")
        assert gzip.decompress(archive).endswith(b"\r\n\r\n")


def test_index_is_globally_sorted_with_skewed_urls(spark, tmp_path):
    start = datetime(2024, 3, 10, 2)
    pages = [
        (
            i,
            f"https://h{i % 17 if i % 3 else 0}.example.com/",
            "",
            start + timedelta(hours=i * 7 % 50),
        )
        for i in range(300)
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA + ", fetched timestamp_ntz",
        [*pages, (300, None, None, None)],
    )
    warc.write_archives(
        pages_df, f"{tmp_path}/archives", captured_at="fetched", records_per_archive=20
    )
    index_df = capture_index.merge_runs(
        capture_index.read_capture_runs(spark, f"{tmp_path}/archives"), 25
    )
    captures = sorted(
        index_df.collect(), key=lambda row: (row.index_part, row.index_line)
    )
    expected = [
        (capture_index.url_key(url), f"{time:%Y%m%d%H%M%S}")
        for _, url, _, time in pages
    ]
    expected = [("about:blank", "19700101000000"), *sorted(expected)]
    assert [(row.url_key, row.timestamp) for row in captures] == expected
    assert (
        len({row.index_part for row in captures if row.url_key == "com,example,h0)/"})
        > 2
    )

    capture_index.write_index(index_df, f"{tmp_path}/index")
    lines = "".join(
        path.read_text() for path in sorted(tmp_path.glob("index/part-*"))
    ).splitlines()
    assert [tuple(line.split(" ")[:2]) for line in lines] == expected


def test_rejects_corrupt_archives():
    # Simulate corruption by truncating, overwriting or appending bytes.
    record = warc_format.encode_record({"WARC-Type": "response"}, b"payload")
    uncompressed = gzip.decompress(record)
    assert [
        block for *_, block in warc_format.decode_records(memoryview(uncompressed * 2))
    ] == [b"payload"] * 2
    for corrupted in (
        record[:-5],
        record[:30] + bytes(9) + record[39:],
        uncompressed[:-6],
        uncompressed + b"junk",
    ):
        with pytest.raises(ValueError):
            list(warc_format.decode_records(memoryview(corrupted)))


def test_reads_archives_with_hex_digests_and_folded_headers(spark, tmp_path):
    digest = hashlib.sha1(b"page").hexdigest()
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI:\r\n\thttp://example.com/\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 4\r\n\r\npage\r\n\r\n"
        % digest.encode()
    )
    (record,) = warc.read_archives(spark, str(tmp_path)).collect()
    assert (record.url, record.payload_digest) == ("http://example.com/", digest)
