"""Compressed binary storage for a tokenized corpus, sorted by ascending ``doc_id``.

A store is a folder containing:

- ``frequencies.bin``: the corpus-wide frequency table shared by all blocks, with one 32-bit entry per token id;
- ``part-*.rans``: blocks of whole documents; each block can be verified and decoded independently;
- ``index``: one Parquet row per block with its location, ``doc_id`` range and global token offset.
  It is written last, so a store without it is incomplete.

The table and each block are framed by the magic bytes ``RANS``, a 32-bit length and a CRC-32. A block holds
its document count and null ``doc_id`` count, the 64-bit document ids and 32-bit lengths, and the encoded token
ids (see ``rans``). All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.rans import RansCoder, scale_counts
from orderloom.llm.task_files import create_file, partition_name, read_range
from orderloom.llm.tasks import (
    PerWorker,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from orderloom.operators.ordered import with_running_aggregates, total_before
from orderloom.operators.parallelism import shuffle_partitions
from orderloom.session import ScratchSpace
from orderloom.sources.files import Folder

BLOCK_TOKENS = 2**20

_MAGIC = b"RANS"
_FRAME, _BLOCK_HEADER = "<4sII", "<II"
_FREQUENCIES_FILE = "frequencies.bin"
_BLOCK_INDEX_SCHEMA = "file string, offset long, n_bytes long, n_tokens long, first_doc_id long, last_doc_id long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _frame(body: bytes) -> bytes:
    return struct.pack(_FRAME, _MAGIC, len(body), zlib.crc32(body)) + body


def _unframe(framed: bytes, location: str) -> bytes:
    body = framed[struct.calcsize(_FRAME) :]
    if not framed.startswith(struct.pack(_FRAME, _MAGIC, len(body), zlib.crc32(body))):
        raise ValueError(f"Checksum mismatch in {location}")
    return body


def _pack_token_ids(
    docs: DataFrame, end_id: int, vocabulary_size: int, id_type: np.dtype
) -> DataFrame:
    """Append ``end_id`` and pack ids in the smallest dtype that fits, halving shuffle size for most vocabularies."""

    def pack(id_lists):
        ids, offsets = flatten_lists(id_lists)
        if (
            not 0
            <= ids.min(initial=end_id)
            <= ids.max(initial=end_id)
            < vocabulary_size
        ):
            raise ValueError(f"Token ids must lie between 0 and {vocabulary_size - 1}")
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        return to_binary_array(
            terminated_ids, (offsets + np.arange(len(offsets))) * id_type.itemsize
        )

    return docs.select(
        F.col("doc_id").cast("long"),
        F.arrow_udf(pack, "binary")("token_ids").alias("ids"),
    )


def _count_ids(
    packed_df: DataFrame, vocabulary_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            ids = flatten_bytes(batch["ids"])[0].view(id_type)
            for offset in range(0, len(ids), BLOCK_TOKENS):
                counts += np.bincount(
                    ids[offset : offset + BLOCK_TOKENS], minlength=vocabulary_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = packed_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["id"].to_numpy(), totals["count"].to_numpy(), vocabulary_size
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group whole documents, in order, into blocks of up to ``block_bytes``. An oversized one gets its own block."""
    pending, size = [], 0
    for batch in batches:
        start_row = 0
        for row, length in enumerate(pc.binary_length(batch["ids"]).to_pylist()):
            if size and size + length > block_bytes:
                yield pa.concat_batches([*pending, batch[start_row:row]])
                pending, size, start_row = [], 0, row
            size += length
        pending.append(batch[start_row:])
    if size:
        yield pa.concat_batches(pending)


def _encode_block(block: pa.RecordBatch, coder: RansCoder, id_type: np.dtype) -> bytes:
    data, offsets = flatten_bytes(block["ids"])
    header = struct.pack(_BLOCK_HEADER, len(block), block["doc_id"].null_count)
    doc_ids = block["doc_id"].fill_null(0).to_numpy().astype("<i8")
    lengths = (np.diff(offsets) // id_type.itemsize).astype("<u4")
    return _frame(
        b"".join([header, doc_ids, lengths, coder.encode(data.view(id_type))])
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    coder: PerWorker,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    blocks = _split_into_blocks(batches, block_tokens * id_type.itemsize)
    if (first_block := next(blocks, None)) is None:
        return
    file_name = f"{partition_name()}.rans"
    index_entries = []
    with create_file(folder, file_name) as file:
        for block in chain([first_block], blocks):
            encoded = _encode_block(block, coder.get(), id_type)
            entry = {
                "file": [file_name],
                "offset": [file.tell()],
                "n_bytes": [len(encoded)],
                "n_tokens": [block["ids"].total_values_length // id_type.itemsize],
                "first_doc_id": pa.array([pc.min(block["doc_id"])]),
                "last_doc_id": pa.array([pc.max(block["doc_id"])]),
            }
            index_entries.append(pa.record_batch(entry))
            file.write(encoded)
    yield pa.concat_batches(index_entries)


def write_token_store(
    docs: DataFrame,
    path: str,
    *,
    vocabulary_size: int,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write each row's ``token_ids``, followed by ``end_id``, to a new folder. The ids go through one shuffle.

    A null or empty list is stored as just ``end_id``. Rows with a null ``doc_id`` sort first. Rows with a duplicate
    ``doc_id`` are all kept, ordered deterministically by content hash. Other columns are ignored, and empty
    input produces an empty store. Null or out-of-vocabulary token ids raise an error.
    """
    spark = docs.sparkSession
    id_type = np.min_scalar_type(vocabulary_size - 1)
    folder = Folder(spark, path)
    folder.create()
    with ScratchSpace(spark) as scratch:
        packed_df = scratch.write(
            _pack_token_ids(docs, end_id, vocabulary_size, id_type), compression="zstd"
        )
        counts = _count_ids(packed_df, vocabulary_size, id_type)
        counts[end_id] = max(counts[end_id], 1)
        frequencies = scale_counts(counts)
        folder.write_bytes(_FREQUENCIES_FILE, _frame(frequencies.tobytes()))

        coder = PerWorker(spark, RansCoder, frequencies)
        write = partial(
            _write_partition,
            folder=folder.path,
            coder=coder,
            id_type=id_type,
            block_tokens=block_tokens,
        )
        sort_keys = ["doc_id", F.xxhash64("ids")]
        blocks_df = scratch.write(
            packed_df.orderBy(*sort_keys).mapInArrow(write, _BLOCK_INDEX_SCHEMA)
        )
        index_df = with_running_aggregates(
            blocks_df, order=["file", "offset"], start=total_before("n_tokens")
        )
        index_df.write.parquet(f"{folder.path}/index")


def _decode_block(
    body: bytes, coder: RansCoder, start: int, between: tuple[int, int] | None
) -> pa.RecordBatch:
    doc_count, null_count = struct.unpack_from(_BLOCK_HEADER, body)
    payload = memoryview(body)[struct.calcsize(_BLOCK_HEADER) :]
    doc_ids = np.frombuffer(payload, "<i8", doc_count)
    offsets = lengths_to_offsets(
        np.frombuffer(payload[8 * doc_count :], "<u4", doc_count)
    )
    start_row, stop_row = 0, doc_count
    if between:
        start_row = null_count + np.searchsorted(
            doc_ids[null_count:], between[0], "left"
        )
        stop_row = max(
            start_row,
            null_count + np.searchsorted(doc_ids[null_count:], between[1], "right"),
        )
    ids = coder.decode(
        payload[12 * doc_count :], offsets[start_row], offsets[stop_row]
    ).astype("<i4")
    bounds = offsets[start_row : stop_row + 1] - offsets[start_row]
    columns = {
        "doc_id": pa.array(doc_ids, mask=np.arange(doc_count) < null_count)[
            start_row:stop_row
        ],
        "start": start + offsets[start_row:stop_row],
        "n_tokens": np.diff(bounds),
        "ids_crc32": pa.array(
            [zlib.crc32(ids[begin:end]) for begin, end in zip(bounds, bounds[1:])],
            pa.int64(),
        ),
        "token_ids": to_list_array(ids, bounds),
    }
    return pa.record_batch(columns)


def read_token_store(
    spark: SparkSession,
    path: str,
    *,
    between: tuple[int, int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read the stored documents, decoding blocks in parallel. A corrupt block raises an error with its location.

    Each row has ``doc_id``, ``start`` (its global token offset), ``n_tokens``, ``ids_crc32`` (the checksum of its ids
    as little-endian 32-bit integers) and, if ``with_ids``, ``token_ids``. All token fields include the end id.
    ``between`` filters to an inclusive ``doc_id`` range, in which case decoding starts at the nearest checkpoint.
    """
    folder = Folder(spark, path)
    root = folder.path
    coder = PerWorker(
        spark,
        RansCoder,
        np.frombuffer(
            _unframe(folder.read_bytes(_FREQUENCIES_FILE), _FREQUENCIES_FILE), "<u4"
        ),
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            framed = read_range(
                f"{root}/{entry['file']}", entry["offset"], entry["n_bytes"]
            )
            body = _unframe(framed, f"{entry['file']} at byte {entry['offset']}")
            documents = _decode_block(body, coder.get(), entry["start"], between)
            yield documents if with_ids else documents.drop_columns(["token_ids"])

    index_df = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start long").parquet(
        f"{root}/index"
    )
    if between:
        index_df = index_df.filter(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )
    # The index is tiny relative to the decoding work, so repartition to keep its size from limiting parallelism.
    repartitioned_df = index_df.repartition(shuffle_partitions(index_df), "start")
    return repartitioned_df.mapInArrow(
        decode_blocks,
        f"{_DOCUMENT_SCHEMA}, token_ids array<int>" if with_ids else _DOCUMENT_SCHEMA,
    )
