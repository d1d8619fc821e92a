"""Round-trip tests for WARC files. All pages and records are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from afterbill.llm import frames
from afterbill.llm.warc import read_warc, write_warc
from afterbill.llm.warc_records import format_record
from tests.llm.corpus import (
    to_multiset,
    collect_dicts,
    create_df,
    generate_text,
    with_colliding_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(payload: bytes, gzip_level: int | None = None) -> bytes:
    return format_record({"WARC-Type": "resource"}, payload, gzip_level)


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, gzip_level):
    long_html = generate_text(random.Random(0), 40_000)
    long_url = "http://a/" + "u" * 20_000
    embedded_record = make_resource_record(b"x").decode()
    pages = [
        (5, "http://a/5", "<p>é</p>"),
        (3, "http://a/é 3\r\nWARC-Type: x", "<p>é</p>"),
        (None, "http://a/none", "<p>é</p>"),
        (6, None, None),
        (7, "", ""),
        (8, long_url, long_html),
        (9, "http://a/9", embedded_record),
        (9, "http://a/9", embedded_record),
        (5, "http://a/5", "other"),
    ]
    write_warc(
        with_colliding_columns(create_df(spark, pages, PAGES_SCHEMA)),
        str(tmp_path),
        gzip_level=gzip_level,
    )
    actual = collect_dicts(read_warc(spark, str(tmp_path), range_bytes=50_000))
    assert to_multiset(actual, "page_id", "record_type", "url", "payload") == {
        (
            3,
            "response",
            "http://a/%C3%A9%203%0D%0AWARC-Type:%20x",
            "<p>é</p>".encode(),
        ): 1,
        (5, "revisit", "http://a/5", b""): 1,
        (None, "revisit", "http://a/none", b""): 1,
        (6, "response", "about:blank", b""): 1,
        (7, "revisit", "", b""): 1,
        (8, "response", long_url, long_html.encode()): 1,
        (9, "response", "http://a/9", embedded_record.encode()): 2,
        (5, "response", "http://a/5", b"other"): 1,
    }
    records_by_id = {row["record_id"]: row for row in actual}
    original_page_ids = {
        row["page_id"]: records_by_id[row["refers_to"]]["page_id"]
        for row in actual
        if row["refers_to"]
    }
    assert original_page_ids == {5: 3, None: 3, 7: 6}
    for row in actual:
        digest = hashlib.sha1(
            records_by_id[row["refers_to"] or row["record_id"]]["payload"]
        ).digest()
        assert row["stated_digest"] == f"sha1:{base64.b32encode(digest).decode()}"


def test_duplicates_below_min_revisit_bytes_are_serialized_as_full_responses(
    spark, tmp_path
):
    pages = create_df(
        spark, [(1, "http://a/", "hi"), (2, "http://b/", "hi")], PAGES_SCHEMA
    ).coalesce(1)
    write_warc(
        pages,
        str(tmp_path),
        min_revisit_bytes=3,
        captured_at=datetime(2024, 1, 2, tzinfo=UTC),
    )
    (file,) = tmp_path.glob("*.warc.gz")
    lines = gzip.decompress(file.read_bytes()).decode().split("\r\n")
    assert (
        lines.count("WARC-Type: response")
        == lines.count("WARC-Date: 2024-01-02T00:00:00Z")
        == 2
    )
    assert lines[0] == "WARC/1.1"
    assert lines[-9:] == [
        *(
            "Content-Length: 80",
            "",
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
        ),
        *("Content-Length: 2", "", "hi", "", ""),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


@pytest.mark.parametrize("range_bytes", [150, 1 << 20])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    expected = Counter()
    for filename, gzip_level in {"plain.warc": None, "stored.warc.gz": 0}.items():
        embedded_archive = make_resource_record(b"decoy", gzip_level) * 6
        # In the third payload, the embedded records end where the outer record does, so they chain into the next real one.
        payloads = [
            b"first",
            embedded_archive,
            embedded_archive[:-4],
            b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n\x1f\x8b\x08",
            b"",
        ]
        (tmp_path / filename).write_bytes(
            b"".join(make_resource_record(payload, gzip_level) for payload in payloads)
        )
        expected.update((payload,) for payload in payloads)
    assert (
        to_multiset(
            collect_dicts(read_warc(spark, str(tmp_path), range_bytes)), "payload"
        )
        == expected
    )


def test_truncated_record_raises_if_strict_and_stops_reading_otherwise(spark, tmp_path):
    third_party_record = (
        b"WARC/1.0\r\nwarc-type:\r\n\tmetadata\r\ncontent-length:2\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "cut.warc").write_bytes(
        third_party_record
        + make_resource_record(b"lost")[:-6]
        + make_resource_record(b"beyond")
    )
    with pytest.raises(
        ValueError,
        match=f"cut.warc has no whole record at offset {len(third_party_record)}",
    ):
        read_warc(spark, str(tmp_path))
    (tmp_path / "cut.warc.gz").write_bytes(make_resource_record(b"lost", 3)[:-1])
    (tmp_path / "empty.warc").touch()
    actual = collect_dicts(read_warc(spark, str(tmp_path), strict=False))
    assert to_multiset(actual, "record_type", "payload") == {("metadata", b"ok"): 1}


def test_detects_revisits_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (1, None, "a"),
        (2, None, "a"),
        (2, None, "a"),
        (2, None, "b"),
        (None, None, "b"),
        (3, None, "c"),
    ]
    write_warc(
        create_df(spark, rows, "page_id long, url string, html string"), str(tmp_path)
    )
    records = (
        read_warc(spark, str(tmp_path))
        .orderBy("page_id", "record_type")
        .select("page_id", "payload")
    )
    assert records.collect() == [
        (None, b""),
        (1, b"a"),
        (2, b"b"),
        (2, b""),
        (2, b""),
        (3, b"c"),
    ]
