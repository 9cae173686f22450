"""Read and write WARC 1.1 archives, deduplicating repeated payloads with revisit records.

Only headers are grouped by payload digest (with map-side partial aggregation) and joined to the original capture.
Revisit records are written from those headers alone. All other pages are written from their input partition, so
payloads are not shuffled. Every record gets new headers and is compressed as a separate gzip member.

To deduplicate existing archives, pass ``restore_pages(read_records(...))`` to ``write_archives``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.row_masks import anti_join_with_masks
from orderloom.llm.task_files import create_file, open_stream, partition_name
from orderloom.llm.tasks import SLICE_BYTES
from orderloom.operators.joins import (
    bloom_join,
    join_many_to_one,
    broadcast_join_if_fits,
    union_all,
)
from orderloom.session import released_afterwards, checkpoint_to_parquet
from orderloom.sources.files import Folder

# A revisit record has longer headers than a response, so deduplicating small payloads saves no space.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_GZIP_LEVEL = 4
_ROWS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "stored_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_header_url(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection through line breaks."""
    return quote(url, safe=punctuation) if url else _PLACEHOLDER_URL


def _encode_record(headers: dict[str, object], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", _GZIP_LEVEL, mtime=0
    )


def _encode_warcinfo_record(folder: str, filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{folder}/{filename}"),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: orderloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_page_record(page: dict, folder: str, date: str) -> bytes:
    def make_record_id(capture: dict) -> str:
        return _record_id(
            f"{folder}/{page['digest']}/{capture['page_id']}/{capture['url']!r}"
        )

    capture = page["capture"]
    original = page["original"] or page["capture"]
    headers = {
        "WARC-Type": "response" if capture == original else "revisit",
        "WARC-Record-ID": make_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_url(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    if capture == original:
        return _encode_record(headers, http_headers.encode() + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": _encode_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _encode_record(headers | revisit_headers, http_headers.encode())


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[i : i + _ROWS_PER_BATCH]
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    )
    members = (
        _encode_page_record(page, folder, date)
        for rows in slices
        for page in rows.to_pylist()
    )
    for file_index in count():
        if (first_member := next(members, None)) is None:
            return
        filename = f"{partition_name()}-{file_index:05d}.warc.gz"
        pages_written = 0
        with create_file(folder, filename) as file:
            file.write(_encode_warcinfo_record(folder, filename, date))
            for member in chain([first_member], members):
                file.write(member)
                pages_written += 1
                if file.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"pages": [pages_written]})


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the headers of duplicate captures, each with the ``original`` capture that stores its payload."""
    originals = headers.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = checkpoint_to_parquet(
        originals.where("copies > 1").drop("copies")
    )
    return broadcast_join_if_fits(
        headers, duplicate_digests, "digest", row_id="capture"
    ).where("capture <> original")


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id``,
    then ``url``, becomes the response and the rest become revisits. Records are dated ``captured_at`` (default:
    now). Output rolls over to a new archive at ``archive_bytes``; payloads are never split or truncated.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. A null ID sorts lowest
    and its header is omitted. Exact duplicate rows are each written as an identical record. Other columns are
    ignored, and empty input produces an empty folder.
    """
    folder = Folder(pages.sparkSession, path)
    folder.create()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url")
        ).alias("capture"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})

    with released_afterwards(pages.sparkSession):
        headers = checkpoint_to_parquet(captures.drop("payload"))
        revisits = checkpoint_to_parquet(
            _find_revisits(headers.where(F.col("size") >= min_revisit_bytes))
        )
        records = union_all(
            [
                anti_join_with_masks(
                    captures, revisits, ["digest", "capture"], all_keys=headers
                ),
                revisits,
            ]
        )
        write_partition = partial(
            _write_partition, folder=folder.path, date=date, archive_bytes=archive_bytes
        )
        # Sort deterministically so that task retries write identical files.
        sorted_records = records.sortWithinPartitions(
            "capture.page_id", "capture.url", "digest"
        )
        return (
            sorted_records.mapInArrow(write_partition, "pages long")
            .agg(F.zeroifnull(F.sum("pages")))
            .first()[0]
        )


def _parse_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and content block, streaming one record at a time."""
    with io.BufferedReader(open_stream(path), SLICE_BYTES) as stream:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{path}: expected a record but found {version[:40]!r}"
                )
            headers, name = {}, ""
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t":
                    headers[name] = f"{headers.get(name, '')} {line.strip()}".strip()
                else:
                    name = line.partition(":")[0].lower()
                    headers[name] = line.partition(":")[2].strip()
            length = int(headers.get("content-length", -1))
            if length < 0 or len(block := stream.read(length)) < length:
                raise ValueError(
                    f"{path}: record {headers.get('warc-record-id')} is cut short"
                )
            yield headers, block


def _hex_digest(labelled_digest: str | None) -> str | None:
    digest = labelled_digest and labelled_digest.partition(":")[2]
    if digest and labelled_digest.lower().startswith("sha1:") and len(digest) == 32:
        return base64.b32decode(digest, casefold=True).hex()
    return digest and digest.lower()


def _parse_record(headers: dict[str, str], block: bytes) -> dict[str, object]:
    if headers.get("content-type", "").startswith("application/http"):
        header_end = re.search(rb"\r?\n\r?\n", block)
        block = block[header_end.end() :] if header_end else b""
    page_id = headers.get("warc-page-id", "")
    header_digest = headers.get("warc-payload-digest")
    is_revisit = headers["warc-type"] == "revisit"
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]+", page_id) else None,
        "url": headers.get("warc-target-uri"),
        "payload_digest": (
            _hex_digest(header_digest)
            if is_revisit
            else hashlib.sha1(block).hexdigest()
        ),
        "refers_to_record": headers.get("warc-refers-to"),
        "stored_bytes": len(block),
        "payload": block,
    }


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    for headers, block in chain.from_iterable(map(_parse_archive, paths)):
        if headers.get("warc-type") in ("response", "revisit"):
            records.append(_parse_record(headers, block))
            buffered_bytes += len(block)
        if buffered_bytes >= SLICE_BYTES or len(records) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files, streaming each file.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest`` (hex), ``refers_to_record``,
    the ``payload`` stored in the record and its size, ``stored_bytes``. The digest is recomputed from the payload
    for responses and read from the header for revisits. A corrupt archive raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path").mapInArrow(
        _read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _join_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that stores each record's payload.

    A revisit that references no record ID is joined on payload digest. If several responses match, the maximum
    struct is used.
    """
    records = checkpoint_to_parquet(records)
    responses = records.where("record_type = 'response'").withColumn(
        "original", F.struct(*columns)
    )
    join_key = F.coalesce("refers_to_record", "payload_digest")
    revisits = records.where("record_type = 'revisit'").withColumn("target", join_key)
    target_keys = checkpoint_to_parquet(revisits.select("target").dropna().distinct())
    candidates = responses.selectExpr(
        "explode(array(record_id, payload_digest)) AS target", "record_id", "original"
    )
    matched_responses = bloom_join(
        candidates, target_keys, "target", "left_semi", row_id="record_id"
    )
    originals = matched_responses.groupBy("target").agg(
        F.max("original").alias("original")
    )
    return responses.unionByName(
        join_many_to_one(
            revisits, originals, "target", "left", row_id="record_id"
        ).drop("target")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, full payload size and digest, ``record_type`` and ``refers_to`` page ID.

    Only headers are joined. The size and ``refers_to`` are null for a revisit whose response is not in ``records``.
    """
    return _join_originals(
        records.drop("payload", "url"), "page_id", "stored_bytes"
    ).selectExpr(
        "page_id",
        "original.stored_bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and full payload as binary ``html`` (null if no response matches)."""
    return _join_originals(records, "payload").selectExpr(
        "page_id", "url", "original.payload AS html"
    )
