"""Tests for WARC round trips and byte-level compliance with the standard. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest

from orderloom.llm.warc import (
    read_records,
    resolve_revisits,
    restore_pages,
    write_archives,
)
from orderloom.operators import joins
from orderloom.session import checkpoint_to_parquet
from tests.llm.support import table
from tests.support.event_log import recording
from tests.support.rows import values

SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n" * 30
)


def members(path):
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        header_bytes, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        data = decompressor.unused_data
        version, *lines = header_bytes.decode("ascii").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        yield headers, body[:-4]


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    rows = [
        (1, "http://a.example/é x\r\nWARC-Type: forged", "p" * 1000),
        (2, "http://b.example/", "p" * 1000),
    ]
    assert (
        write_archives(
            table(spark, SCHEMA, rows),
            str(tmp_path),
            captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        )
        == 2
    )
    records = [
        record for path in tmp_path.glob("*.warc.gz") for record in members(path)
    ]
    by_type = {headers["WARC-Type"]: (headers, block) for headers, block in records}
    (response, response_block), (revisit, revisit_block) = (
        by_type["response"],
        by_type["revisit"],
    )

    assert by_type.keys() == {"warcinfo", "response", "revisit"}
    assert len({headers["WARC-Record-ID"] for headers, _ in records}) == len(records)
    assert response_block == revisit_block + b"p" * 1000
    assert (
        revisit["WARC-Target-URI"]
        == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    )
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "http://b.example/"
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-05-06T00:00:00Z"
    )
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"p" * 1000).digest()).decode()
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"] == digest


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_edge_case_rows_and_heavily_duplicated_payload_round_trip(
    scattered, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "long " * 10**6,
        *[RECORD_LIKE_PAYLOAD] * 30,
    ]
    rows = [
        (n, f"http://pages.example/{n}" if n else None, html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[4], rows[5], (None, "http://pages.example/", "é" * 500)]
    pages = table(
        scattered, SCHEMA, rows, digest="clash", payload="clash", original="clash"
    )
    archive_dir = str(tmp_path / "my archives")
    assert write_archives(pages, archive_dir, archive_bytes=3000) == len(rows)

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            other_id or 0 for other_id, _, other_html in rows if other_html == html
        )
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 1000 and page_id != original_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    records = read_records(scattered, archive_dir)
    assert values(resolve_revisits(records)) == expected
    assert values(restore_pages(records)) == [
        (n, url or "about:blank", (html or "").encode()) for n, url, html in rows
    ]
    assert len(list(tmp_path.glob("*/*.warc.gz"))) > 5


def test_payloads_are_not_shuffled_when_duplicates_exceed_broadcast_limit(
    static, rng, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    htmls = [rng.randbytes(10_000).hex() for _ in range(950)]
    pages = checkpoint_to_parquet(
        table(
            static,
            SCHEMA,
            [(n, None, html) for n, html in enumerate(htmls + htmls[:50])],
        )
    )
    with recording(static, tmp_path / "events") as log:
        assert write_archives(pages, str(tmp_path / "archives")) == 1000
    assert log.bytes_shuffled < 0.02 * 1000 * 20_000
    revisits = resolve_revisits(
        read_records(static, str(tmp_path / "archives"))
    ).filter("record_type = 'revisit'")
    assert values(revisits, "page_id", "refers_to") == [(n, 950 + n) for n in range(50)]


def make_external_record(record_type, record_id, *extra_headers, payload=""):
    block = f"HTTP/1.1 200 OK\r\n\r\n{payload}"
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        "WARC-Record-ID:",
        f" <urn:test:{record_id}>",
        *extra_headers,
    ]
    lines += [
        f"WARC-Target-URI: http://x.example/{record_id}",
        "Content-Type: application/http",
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def test_external_archives_are_deduplicated(spark, tmp_path):
    (source := tmp_path / "source").mkdir()
    first, second = (
        make_external_record("response", record_id, payload="p" * 1000)
        for record_id in (1, 3)
    )
    revisits = make_external_record(
        "revisit", 2, "WARC-Refers-To: <urn:test:1>"
    ) + make_external_record("revisit", 4)
    (source / "a.warc").write_bytes(make_external_record("request", 0) + first)
    (source / "b.warc.gz").write_bytes(gzip.compress(revisits + second))

    records = read_records(spark, str(source))
    assert values(resolve_revisits(records), "payload_bytes") == [
        None,
        1000,
        1000,
        1000,
    ]
    write_archives(restore_pages(records), str(tmp_path / "target"))
    record_types = values(
        read_records(spark, str(tmp_path / "target")), "url", "record_type"
    )
    assert [record_type for _, record_type in record_types] == [
        "revisit",
        "revisit",
        "response",
        "response",
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_revisit_without_refers_to_is_resolved_by_digest(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    responses = [
        make_external_record("response", n, payload=payload)
        for n, payload in enumerate(["one", "one", "two"])
    ]
    digests = [
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}"
        for payload in (b"one", b"lost")
    ]
    revisits = [
        make_external_record("revisit", n, digest)
        for n, digest in enumerate(digests, start=3)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(responses + revisits))
    restored = values(restore_pages(read_records(spark, str(tmp_path))), "url", "html")
    assert [html for _, html in restored] == [b"one", b"one", b"two", b"one", None]


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "a.warc").write_bytes(
        make_external_record("response", 1, payload="p" * 100)[:-50]
    )
    with pytest.raises(Exception, match=re.escape("record <urn:test:1> is cut short")):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(table(spark, SCHEMA, []), str(tmp_path / "none")) == 0
    assert resolve_revisits(read_records(spark, str(tmp_path / "none"))).collect() == []
