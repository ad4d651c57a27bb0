"""Exact round trips of pages through archives, and broken segments."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ligandscape.llm import warc


def test_pages_come_back_with_repeats_as_revisits(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 20_000
    html = {5: long, 3: long, 9: "short", 8: "short", 4: None, 7: "", 6: "x" * 100, 2: "x" * 99 + "\n", 11: "x" * 100}
    rows = [(k, f"http://a/{k}\r\nX: y", v) for k, v in html.items()] + [(6, None, html[6])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'z' AS digest")
    got = warc.archived_pages(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        body = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(5, 3), (11, 6)}
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_revisits_of_pages_that_share_an_id(spark):
    rows = [(1, "u", "a" * 500), (1, "v", "b" * 200), (2, "w", "b" * 200), (3, "x", "a" * 500)]
    got = warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.payload_bytes, r.refers_to) for r in got if r.record_type == "revisit") == [(2, 200, 1), (3, 500, 1)]


def test_segments_join_in_order_and_gaps_are_reported(spark, tmp_path):
    body = bytes(range(256)) * 50
    pages = spark.createDataFrame([("urn:a", "u", body, "d", None), ("urn:b", "v", body[:40], "e", None)],
                                  "record_id string, url string, payload binary, digest string, refers_to string")
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path, segment_bytes=1_000)
    records = warc.read_records(spark, path)
    assert records.where("record_type = 'continuation'").count() > 10
    assert {r.record_id: bytes(r.payload) for r in warc.reassemble(records).collect()} == {"urn:a": body, "urn:b": body[:40]}
    gap = warc.reassemble(records.where("segment_number is null or segment_number <> 3"))
    assert {r.record_id: r.intact for r in gap.collect()} == {"urn:a": False, "urn:b": True}
    headless = warc.reassemble(records.where(F.coalesce("segment_number", F.lit(0)) != 1))
    assert {r.record_id: r.intact for r in headless.collect()} == {"urn:a": False, "urn:b": True}


def test_chunk_framing():
    assert warc.payload_of(b"HTTP/1.1 200\r\nTransfer-Encoding: chunked\r\n\r\n" + warc.chunked(b"abc" * 9, 4)) == b"abc" * 9
    assert warc.payload_of(b"HTTP/1.1 200\r\nTransfer-Encoding: chunked\r\n\r\n5;x=1\r\nabcde\r\n0\r\n\r\n") == b"abcde"
    assert warc.payload_of(b"HTTP/1.1 200\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nabc") is None
    assert warc.payload_of(b"HTTP/1.1 200\r\n\r\nplain") == b"plain"
