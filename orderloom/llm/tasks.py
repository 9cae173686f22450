"""Helpers for running vectorized code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target bytes of text per slice. Vectorized code needs several times its input size in working memory.
SLICE_BYTES = 2 * 2**20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a quarter of ``SLICE_BYTES``, unless the session already sets a limit.

    Spark's default suits short rows. With documents, each task holds several such batches outside the JVM heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, SLICE_BYTES // 4)


class PerWorker:
    """An object built lazily from broadcast arguments, once per Python worker, and cached across a job's tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of all ``[start, stop)`` ranges, and the offsets of the ranges in that array."""
    offsets = lengths_to_offsets(stops - starts)
    return (
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts),
        offsets,
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the bytes."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def sanitize_text(column: str) -> Column:
    """Make a text column safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of whole texts at a time.

    Nulls are passed as empty strings, and invalid UTF-8 as U+FFFD.
    """

    def map_slices(texts):
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(map_slices, return_type)(sanitize_text(column))


def stream_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Like ``map_texts``, but emit each slice's result immediately. Use when the output is larger than the input."""

    def stream_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(text_slice)
            for texts in batches
            for text_slice in iter_text_slices(texts)
        )

    return F.arrow_udf(stream_slices, return_type)(sanitize_text(column))
